"""Gold-layer KPIs computed from the silver tables.

Silver keys are not unique, and every join match counts: a duplicated customer row doubles that
customer's metrics. To avoid join fan-out, each side is pre-aggregated to one row per key with a
row count, and the counts are multiplied. Even a hot account is therefore a single row when joined.

The ``kpi_*`` jobs clean the bronze archive as one batch and overwrite one gold table each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import (
    ACCOUNTS,
    BRANCHES,
    CREDITS,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
    Feed,
)
from bankstrata.functions.money import debt_income_ratio
from bankstrata.operators.frames import count_by_keys
from bankstrata.operators.skew import skew_join
from bankstrata.plans.outputs import overwrite_table
from bankstrata.plans.silver.cleaning import clean
from bankstrata.sources.archive import read_archive

# Account types in the default account mix, mapped to their output columns.
MAIN_ACCOUNT_TYPES = {
    "Business": "business_accounts",
    "Current": "current_accounts",
    "Savings": "savings_accounts",
}
# Maximum account count at which Spark may use broadcast joins to compute transaction totals.
_MAX_BROADCAST_ACCOUNTS = 100_000


def account_mix(
    accounts: DataFrame,
    branches: DataFrame,
    types: Mapping[str, str] = MAIN_ACCOUNT_TYPES,
) -> DataFrame:
    """Pivot account counts per branch into one column per entry of ``types``, with null for no accounts.

    ``branch_id`` comes from the accounts side of the join, so it is null for branches without accounts.
    """
    account_counts = count_by_keys(
        accounts, "branch_id", "account_type", name="accounts"
    )
    joined = skew_join(
        _build_branch_labels(branches, "branch"), account_counts, ["branch_id"], "left"
    )
    aggs = [
        F.sum(
            F.when(
                F.col("account_type") == label,
                _weight_by_row_count("accounts", "branch_rows"),
            )
        ).alias(column)
        for label, column in types.items()
    ]
    counts = joined.withColumn(
        "branch_id", F.when(F.col("accounts").isNotNull(), F.col("branch_id"))
    )
    return (
        counts.groupBy("branch_id", "branch").agg(*aggs)
        if aggs
        else counts["branch_id", "branch"].distinct()
    )


def account_mix_all_types(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute ``account_mix`` with a column for every distinct account type, exposing inconsistent spellings.

    Types that differ only in case or punctuation are numbered in code point order: ``Savings`` becomes
    ``savings_accounts`` and ``savings`` becomes ``savings_accounts_2``. Column comments store the original values.
    """
    max_pivot_values = int(accounts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    type_rows = (
        accounts.select("account_type")
        .dropna()
        .distinct()
        .orderBy("account_type")
        .take(max_pivot_values + 1)
    )
    if len(type_rows) > max_pivot_values:
        raise ValueError(
            f"more than {max_pivot_values} account types; raise spark.sql.pivotMaxValues to tabulate them"
        )

    type_columns, name_counts = {}, Counter()
    for (label,) in type_rows:
        base_name = "_".join([*re.findall(r"[^\W_]+", label.casefold()), "accounts"])
        name_counts[base_name] += 1
        type_columns[label] = (
            base_name
            if name_counts[base_name] == 1
            else f"{base_name}_{name_counts[base_name]}"
        )
    output_cols = [
        F.col(column).alias(column, metadata={"comment": label})
        for label, column in type_columns.items()
    ]
    return account_mix(accounts, branches, type_columns).select(
        "branch_id", "branch", *output_cols
    )


def accounts_per_branch(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Count accounts per branch, excluding branches without accounts."""
    account_counts = count_by_keys(accounts, "branch_id", name="accounts")
    return (
        _build_branch_labels(branches, "bank_name")
        .join(account_counts, "branch_id")
        .select(
            "branch_id",
            "bank_name",
            _weight_by_row_count("accounts", "branch_rows").alias("count_of_accounts"),
        )
    )


def accounts_per_customer(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count accounts for each customer with at least one. Customers with the same name keep separate rows."""
    account_counts = count_by_keys(accounts, "customer_id", name="accounts")
    return _join_without_broadcast(
        _count_customer_rows(customers), account_counts, ["customer_id"]
    ).select(
        "full_name",
        _weight_by_row_count("accounts", "customer_rows").alias("total_no_of_accounts"),
    )


def customer_average_transaction(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each customer's total and average transaction amount across all their accounts."""
    join_fn = (
        skew_join
        if accounts.count() <= _MAX_BROADCAST_ACCOUNTS
        else _join_without_broadcast
    )
    account_totals = transactions.groupBy("account_id").agg(
        F.sum("amount").alias("amount"), F.count("amount").alias("amounts")
    )
    account_row_counts = count_by_keys(
        accounts, "account_id", "customer_id", name="account_rows"
    )
    customer_totals = (
        join_fn(account_row_counts, account_totals, ["account_id"])
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(_weight_by_row_count(metric, "account_rows")).alias(metric)
                for metric in ("amount", "amounts")
            ]
        )
    )
    return join_fn(
        _count_customer_rows(customers), customer_totals, ["customer_id"]
    ).select(
        "customer_id",
        "full_name",
        _weight_by_row_count("amount", "customer_rows").alias("total_transactions"),
        F.try_divide("amount", "amounts").alias("avg_transaction"),
    )


def customer_transactions(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Sum transaction amounts per customer name. Customers with the same name are combined into one row."""
    customer_totals = customer_average_transaction(customers, accounts, transactions)
    return customer_totals.groupBy("full_name").agg(
        F.sum("total_transactions").alias("total_transactions")
    )


def debt_to_income(
    customers: DataFrame, loans: DataFrame, credits: DataFrame
) -> DataFrame:
    """Compute each borrower's ratio of monthly loan debt to monthly income, with one row per credit record."""
    monthly_debts = loans.groupBy("customer_id").agg(
        F.sum("monthly_debt").alias("debt")
    )
    borrowers = _join_without_broadcast(
        _count_customer_rows(customers), monthly_debts, ["customer_id"]
    )
    return _join_without_broadcast(credits, borrowers, ["customer_id"]).select(
        "full_name",
        debt_income_ratio(
            _weight_by_row_count("debt", "customer_rows"), F.col("annual_income")
        ).alias("debt_income_ratio"),
        "credit_score",
        "number_of_open_accounts",
    )


def _join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that scale with the customer count, without broadcasting either.

    Spark estimates each side by its compressed size, so it would otherwise collect whole tables on the driver per KPI.
    """
    return skew_join(left, right.hint("merge"), keys)


def _build_branch_labels(branches: DataFrame, label_col: str) -> DataFrame:
    """Count rows per branch id and label. The label concatenates name and city, and is null if either is null."""
    labelled = branches.select(
        "branch_id", F.concat("bank_name", F.lit(" "), "bank_city").alias(label_col)
    )
    return count_by_keys(labelled, "branch_id", label_col, name="branch_rows")


def _count_customer_rows(customers: DataFrame) -> DataFrame:
    return count_by_keys(customers, "customer_id", "full_name", name="customer_rows")


def _weight_by_row_count(metric_col: str, row_count_col: str) -> Column:
    return F.col(metric_col) * F.col(row_count_col)


# Maps each gold table to its KPI function and silver input tables.
KPIS: dict[str, tuple[Callable[..., DataFrame], tuple[Feed, ...]]] = {
    "kpi_account_mix": (account_mix, (ACCOUNTS, BRANCHES)),
    "kpi_account_mix_all_types": (account_mix_all_types, (ACCOUNTS, BRANCHES)),
    "kpi_accounts_per_branch": (accounts_per_branch, (ACCOUNTS, BRANCHES)),
    "kpi_accounts_per_customer": (accounts_per_customer, (CUSTOMERS, ACCOUNTS)),
    "kpi_customer_average_transaction": (
        customer_average_transaction,
        (CUSTOMERS, ACCOUNTS, TRANSACTIONS),
    ),
    "kpi_customer_transactions": (
        customer_transactions,
        (CUSTOMERS, ACCOUNTS, TRANSACTIONS),
    ),
    "kpi_debt_to_income": (debt_to_income, (CUSTOMERS, LOANS, CREDITS)),
}


def get_report_kpi_names(strict: bool = False) -> list[str]:
    """Return the names of a report's five KPIs. Strict mode keeps customers with the same name separate."""
    txn_kpi = (
        "kpi_customer_average_transaction" if strict else "kpi_customer_transactions"
    )
    return [
        txn_kpi,
        "kpi_account_mix",
        "kpi_accounts_per_branch",
        "kpi_accounts_per_customer",
        "kpi_debt_to_income",
    ]


def compute_kpi(kpi_name: str, load_silver: Callable[[Feed], DataFrame]) -> DataFrame:
    """Compute the named KPI from the tables returned by ``load_silver``."""
    kpi_fn, feeds = KPIS[kpi_name]
    return kpi_fn(*map(load_silver, feeds))


def _refresh_kpi(
    spark: SparkSession, archive_dir: str, gold_dir: str | None, kpi_name: str
) -> DataFrame:
    kpi = compute_kpi(
        kpi_name, lambda feed: clean(read_archive(spark, archive_dir, feed), feed)
    )
    return overwrite_table(kpi, gold_dir, kpi_name)


def kpi_account_mix(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count business, current and savings accounts per branch, keeping branches without accounts."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_account_mix")


def kpi_account_mix_all_types(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accounts per branch with one column per distinct account type."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_account_mix_all_types")


def kpi_accounts_per_branch(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the accounts opened at each branch."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_accounts_per_branch")


def kpi_accounts_per_customer(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accounts per customer."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_accounts_per_customer")


def kpi_customer_average_transaction(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the total and average transaction amount per customer."""
    return _refresh_kpi(
        spark, archive_dir, output_dir, "kpi_customer_average_transaction"
    )


def kpi_customer_transactions(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum transaction amounts per customer name."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_customer_transactions")


def kpi_debt_to_income(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each borrower's debt-to-income ratio, credit score and number of open accounts."""
    return _refresh_kpi(spark, archive_dir, output_dir, "kpi_debt_to_income")
