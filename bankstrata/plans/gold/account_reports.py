"""Account reports. An account's current state is the most recently landed row for its ID."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.functions.dates import timestamp_ntz_literal, month_start, parse_day
from bankstrata.functions.money import (
    MONEY_TYPE,
    is_valid_amount,
    round_to_cents,
    total,
)
from bankstrata.functions.text import concat_matching_names, normalize_label
from bankstrata.operators.frames import count_by_keys
from bankstrata.sources.archive import (
    MIDYEAR,
    get_latest_rows,
    read_archive,
    read_business_rows,
    read_current,
    split_by_landing,
)

YEAR_END = datetime(2025, 1, 1)


def account_change_feed(
    spark: SparkSession, archive_dir: str, since: datetime = MIDYEAR
) -> DataFrame:
    """List accounts inserted or updated after the snapshot at ``since``, for consumers of that snapshot."""
    tracked_columns = ACCOUNTS.columns[1:]
    baseline_df, increment_df = split_by_landing(
        read_archive(spark, archive_dir, ACCOUNTS), [since]
    )
    old_df = get_latest_rows(baseline_df, ACCOUNTS).select(
        "account_id", F.struct(*tracked_columns).alias("old")
    )
    new_df = get_latest_rows(increment_df, ACCOUNTS).select(
        "account_id", F.struct(*tracked_columns).alias("new")
    )

    is_existing = F.col("old").isNotNull()
    change_flags = {
        name: F.expr(f"old.{name} IS DISTINCT FROM new.{name}")
        for name in tracked_columns
    }
    return (
        new_df.join(old_df, "account_id", "left")
        .filter("old IS DISTINCT FROM new")
        .select(
            "account_id",
            F.when(is_existing, "update").otherwise("insert").alias("change_type"),
            F.when(is_existing, concat_matching_names(change_flags)).alias(
                "changed_columns"
            ),
            F.col("old.balance").alias("old_balance"),
            F.col("new.balance").alias("new_balance"),
        )
    )


def account_daily_statement(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each account's daily credits, debits and running net total, exact to the cent.

    Duplicate rows are counted once. The running sum is computed over daily totals, so even
    the busiest account has at most one row per day in its window partition.
    """
    transaction_type = normalize_label("transaction_type")
    transactions = (
        read_business_rows(spark, archive_dir, TRANSACTIONS)
        .filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .filter(is_valid_amount("amount") & transaction_type.isin("CREDIT", "DEBIT"))
        .distinct()
    )
    daily_totals = transactions.groupBy(
        "account_id", F.to_date("transaction_date").alias("transaction_day")
    ).agg(
        total(F.when(transaction_type == "CREDIT", round_to_cents("amount"))).alias(
            "credits"
        ),
        total(F.when(transaction_type == "DEBIT", round_to_cents("amount"))).alias(
            "debits"
        ),
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("transaction_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.select(
        "account_id",
        "transaction_day",
        F.col("credits").cast(MONEY_TYPE).alias("credit_total"),
        F.col("debits").cast(MONEY_TYPE).alias("debit_total"),
        F.sum(F.col("credits") - F.col("debits"))
        .over(running_window)
        .cast(MONEY_TYPE)
        .alias("running_net"),
    )


def dormant_accounts(
    spark: SparkSession,
    archive_dir: str,
    idle_since: datetime = MIDYEAR,
    as_of: datetime = YEAR_END,
) -> DataFrame:
    """List accounts with no transactions from ``idle_since`` until ``as_of``, with their last activity."""
    activity = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(F.col("transaction_date") < timestamp_ntz_literal(as_of))
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction"))
    )
    last_transaction = F.col("last_transaction")
    return (
        read_current(
            spark, archive_dir, ACCOUNTS, "customer_id", "branch_id", "balance"
        )
        .join(activity, "account_id", "left")
        .filter(
            last_transaction.isNull()
            | (last_transaction < timestamp_ntz_literal(idle_since))
        )
        .withColumn(
            "idle_days",
            F.datediff(
                F.to_date(timestamp_ntz_literal(as_of)), F.to_date(last_transaction)
            ),
        )
    )


def account_opening_cohorts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the share of accounts in each monthly opening cohort that transact in each month since opening."""
    cohort_accounts = (
        read_current(spark, archive_dir, ACCOUNTS, "account_created")
        .select(
            "account_id",
            month_start(parse_day("account_created")).alias("cohort_month"),
        )
        .filter(F.col("cohort_month").isNotNull())
    )
    active_months = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .select("account_id", month_start("transaction_date").alias("month"))
        .distinct()
    )
    active_counts = count_by_keys(
        cohort_accounts.join(active_months, "account_id"),
        "cohort_month",
        "month",
        name="active_accounts",
    )
    months_since_opening = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        active_counts.filter(F.col("month") >= F.col("cohort_month"))
        .join(
            count_by_keys(cohort_accounts, "cohort_month", name="cohort_size"),
            "cohort_month",
        )
        .select(
            "cohort_month",
            months_since_opening.alias("months_since_opening"),
            "cohort_size",
            "active_accounts",
            (F.col("active_accounts") / F.col("cohort_size")).alias("active_share"),
        )
    )
