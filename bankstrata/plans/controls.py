"""Control totals: a row count and one sum per table, for quick reconciliation between runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.money import sum_finite
from bankstrata.operators.frames import union_all

# For each table, a metric that is sensitive to cleaning or join errors.
CONTROL_TOTALS = {
    "accounts": "balance",
    "branches": "int(bank_name IS NOT NULL)",
    "credits": "annual_income",
    "customers": "int(customer_phone IS NOT NULL)",
    "loans": "annual_income",
    "transactions": "amount",
    "kpi_account_mix": "nvl(business_accounts, 0) + nvl(current_accounts, 0) + nvl(savings_accounts, 0)",
    "kpi_accounts_per_branch": "count_of_accounts",
    "kpi_accounts_per_customer": "total_no_of_accounts",
    "kpi_customer_average_transaction": "total_transactions",
    "kpi_customer_transactions": "total_transactions",
    "kpi_debt_to_income": "debt_income_ratio",
}

# For each table with monetary amounts, the column to reconcile against the ledger.
MONEY_TOTALS = {
    "accounts": "balance",
    "credits": "annual_income",
    "loans": "monthly_debt",
    "transactions": "amount",
    "kpi_customer_average_transaction": "total_transactions",
    "kpi_customer_transactions": "total_transactions",
}


def compute_table_totals(
    tables: Mapping[str, DataFrame], metrics: Mapping[str, str], total_name: str
) -> DataFrame:
    """Return each table's ``table_name``, ``row_count`` and the sum of its metric's finite values.

    The sum is null for tables not listed in ``metrics``.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        metric_df = df.select(
            F.expr(metrics.get(name, "NULL")).cast("double").alias("figure")
        )
        total = sum_finite("figure") if name in metrics else F.lit(None).cast("double")
        return metric_df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.alias(total_name),
        )

    return union_all(compute_totals(name, df) for name, df in tables.items())


def transaction_totals_per_run(silver_transactions: DataFrame) -> DataFrame:
    """Return the row count and total amount per run and transaction type, to reconcile against the source."""
    return silver_transactions.groupBy("run_no", "transaction_type").agg(
        F.count("*").alias("row_count"), sum_finite("amount").alias("amount_total")
    )
