"""Branch-level reports. Each account is assigned to the branch in its latest record.

Transactions are pre-aggregated per account before joining to accounts, to avoid join skew from hot accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.functions.dates import month_start, parse_day
from bankstrata.functions.money import (
    MONEY_TYPE,
    is_valid_amount,
    is_finite,
    round_to_cents,
    total,
)
from bankstrata.functions.text import normalize_label
from bankstrata.operators.ranking import first_per_key, top_per_key
from bankstrata.operators.skew import skew_join
from bankstrata.sources.archive import read_archive, read_current

# KYC checks are valid for two years, measured back from the end of 2024.
KYC_CUTOFF_DATE = date(2023, 1, 1)
# Maximum guaranteed amount per customer, across all their accounts.
DEPOSIT_GUARANTEE_LIMIT = 100_000


def branch_monthly_flows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate inflows, outflows and active accounts per branch and month.

    Transactions with no matching account are grouped under a null branch so that totals reconcile.
    """
    transaction_type = F.col("kind")
    flow_conditions = {
        "credit_total": transaction_type == "CREDIT",
        "debit_total": transaction_type == "DEBIT",
        "other_total": ~transaction_type.isin("CREDIT", "DEBIT"),
    }
    account_totals = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(F.col("transaction_date").isNotNull() & is_finite("amount"))
        .withColumn("kind", normalize_label("transaction_type", ""))
        .groupBy("account_id", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            *[
                F.sum(F.when(condition, F.col("amount"))).alias(name)
                for name, condition in flow_conditions.items()
            ],
        )
    )
    return (
        account_totals.join(
            read_current(spark, archive_dir, ACCOUNTS, "branch_id"),
            "account_id",
            "left",
        )
        .groupBy("branch_id", "month_start")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.count("account_id").alias("active_accounts"),
            *[total(name).alias(name) for name in flow_conditions],
        )
    )


def top_customers_per_branch(
    spark: SparkSession, archive_dir: str, count: int = 10
) -> DataFrame:
    """Rank each branch's customers by turnover, the exact sum of their absolute transaction amounts."""
    account_totals = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(is_valid_amount("amount"))
        .groupBy("account_id")
        .agg(
            F.sum(F.abs(round_to_cents("amount"))).alias("turnover"),
            F.count("*").alias("transactions"),
        )
    )
    customer_totals = (
        read_current(spark, archive_dir, ACCOUNTS, "customer_id", "branch_id")
        .dropna()
        .join(account_totals, "account_id")
        .groupBy("branch_id", "customer_id")
        .agg(
            F.sum("turnover").cast(MONEY_TYPE).alias("turnover"),
            F.sum("transactions").alias("transaction_count"),
        )
    )
    return top_per_key(
        customer_totals, ["branch_id"], [F.desc("turnover"), "customer_id"], count
    ).select("branch_id", "rank_no", "customer_id", "turnover", "transaction_count")


def kyc_age_by_branch(
    spark: SparkSession, archive_dir: str, valid_from: date = KYC_CUTOFF_DATE
) -> DataFrame:
    """Count accounts and sum balances per branch and KYC status (current, overdue or unknown)."""
    kyc_date = F.col("checked_on")
    status = (
        F.when(kyc_date.isNull(), "unknown")
        .when(kyc_date < valid_from, "overdue")
        .otherwise("current")
    )
    return (
        read_current(
            spark, archive_dir, ACCOUNTS, "branch_id", "balance", "last_kyc_updated"
        )
        .withColumn("checked_on", parse_day("last_kyc_updated"))
        .groupBy("branch_id", status.alias("kyc_status"))
        .agg(
            F.count("*").alias("account_count"),
            total("balance").alias("total_balance"),
            F.min(kyc_date).alias("oldest_check"),
        )
    )


def deposit_guarantee_by_branch(
    spark: SparkSession, archive_dir: str, limit: int = DEPOSIT_GUARANTEE_LIMIT
) -> DataFrame:
    """Split each branch's deposits into amounts that are guaranteed, exceed the limit or have no customer id.

    A customer's coverage is allocated across their branches pro rata by balance, and overdrafts are
    not netted. ``largest_share`` is the fraction of the branch's deposits held by its largest depositor.
    """
    deposits = (
        read_current(
            spark, archive_dir, ACCOUNTS, "customer_id", "balance", "branch_id"
        )
        .filter(F.col("balance") > 0)
        .groupBy("customer_id", "branch_id")
        .agg(F.sum("balance").alias("held"))
    )
    customer_totals = deposits.groupBy("customer_id").agg(
        F.sum("held").alias("held_overall")
    )
    balance = F.col("held")
    customer_total = F.col("held_overall")
    coverage_ratio = F.least(customer_total, F.lit(limit)) / customer_total
    return (
        skew_join(deposits, customer_totals, ["customer_id"], "left")
        .groupBy("branch_id")
        .agg(
            F.count("customer_id").alias("depositor_count"),
            F.sum(balance).alias("deposit_total"),
            total(balance * coverage_ratio).alias("covered_total"),
            total(balance * (1 - coverage_ratio)).alias("uncovered_total"),
            total(F.when(F.isnull("customer_id"), balance)).alias("ownerless_total"),
            (F.max(F.when(F.isnotnull("customer_id"), balance)) / F.sum(balance)).alias(
                "largest_share"
            ),
        )
    )


def branch_month_end_balances(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build month-end snapshots per branch: account count, total balance, and accounts added or transferred.

    To avoid replicating accounts for every month, each change emits a delta adding the new state and one reversing
    the previous state. Running sums of the monthly deltas give the snapshots. A null branch is its own group.
    """
    accounts = read_archive(spark, archive_dir, ACCOUNTS).withColumn(
        "month_start", month_start("landed_at")
    )
    # account_created follows balance and branch_id in the tie-break order, so dropping it affects neither.
    valid_accounts = accounts.dropna(subset="account_id").drop(
        "source_file", "account_created"
    )
    monthly_states = first_per_key(
        valid_accounts, ["account_id", "month_start"], F.desc("landed_at")
    )
    prev_state = F.lag(F.struct("branch_id", "balance")).over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    deltas = (
        monthly_states.withColumn("before", prev_state)
        .withColumn(
            "moved",
            F.expr("int(before IS NOT NULL AND NOT before.branch_id <=> branch_id)"),
        )
        .selectExpr(
            "month_start",
            """stack(2,
                branch_id, 1, bigint(nvl(balance, 0)), int(before IS NULL), moved, 0,
                before.branch_id, nvl2(before, -1, 0), -bigint(nvl(before.balance, 0)), 0, 0, moved
            ) AS (branch_id, account_count, total_balance, accounts_added, accounts_moved_in, accounts_moved_out)""",
        )
        .filter("account_count != 0")
    )
    cumulative_cols = deltas.columns[2:4]
    flow_cols = deltas.columns[4:]
    monthly = deltas.groupBy("branch_id", "month_start").agg(
        *[F.sum(c).alias(c) for c in cumulative_cols + flow_cols]
    )

    branch_window = Window.partitionBy("branch_id").orderBy("month_start")
    last_month = accounts.agg(F.max("month_start")).scalar()
    valid_until = F.coalesce(
        F.add_months(F.lead("month_start").over(branch_window), -1), last_month
    )
    return (
        monthly.withColumns(
            {
                "until": valid_until,
                **{c: F.sum(c).over(branch_window) for c in cumulative_cols},
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(until, month_start)))) AS quiet_months",
        )
        .selectExpr(
            "add_months(month_start, quiet_months) AS month_start",
            "branch_id",
            *cumulative_cols,
            *[f"if(quiet_months = 0, {c}, 0) AS {c}" for c in flow_cols],
        )
        .filter("account_count > 0 OR accounts_moved_out > 0")
    )
