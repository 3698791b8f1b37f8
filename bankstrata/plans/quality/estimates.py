"""Approximate statistics on the archive, each computed in one pass that shuffles sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.functions.dates import month_start
from bankstrata.functions.money import is_finite, total
from bankstrata.functions.text import normalize_label
from bankstrata.operators.sketches import (
    approx_quantiles,
    distinct_estimate,
    distinct_sketch,
    approx_frequent_values,
    group_by_keys_and_partition,
)
from bankstrata.plans.silver.cleaning import UNKNOWN_LABEL
from bankstrata.sources.archive import union_table_reports, read_archive

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_accounts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the number of accounts with transactions per month. The row with a null month is the grand total."""
    transactions = read_archive(spark, archive_dir, TRANSACTIONS).filter(
        F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    partial_aggs = group_by_keys_and_partition(
        transactions, month_start("transaction_date").alias("month_start")
    ).agg(
        F.count("*").alias("transactions"),
        distinct_sketch("account_id").alias("accounts"),
    )
    return partial_aggs.rollup("month_start").agg(
        F.sum("transactions").alias("transaction_count"),
        distinct_estimate("accounts").alias("active_accounts"),
    )


def approx_column_cardinality(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the distinct count of every business column, to detect broken keys and new labels."""

    def estimate_cardinalities(df: DataFrame, feed: Feed) -> DataFrame:
        partial_aggs = group_by_keys_and_partition(df).agg(
            *[F.count(name).alias(f"{name}_count") for name in feed.columns],
            *[distinct_sketch(name).alias(f"{name}_sketch") for name in feed.columns],
        )
        column_stats = [
            F.struct(
                F.lit(name), total(f"{name}_count"), distinct_estimate(f"{name}_sketch")
            )
            for name in feed.columns
        ]
        merged = partial_aggs.agg(F.array(*column_stats).alias("columns"))
        return merged.select(
            F.inline("columns").alias("column_name", "value_count", "distinct_estimate")
        )

    return union_table_reports(spark, archive_dir, estimate_cardinalities)


def approx_amount_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount for each transaction operation."""
    amounts = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(is_finite("amount"))
        .select(
            normalize_label("transaction_operation", UNKNOWN_LABEL).alias(
                "transaction_operation"
            ),
            "amount",
        )
    )
    estimates = approx_quantiles(amounts, "transaction_operation", "amount", QUANTILES)
    return estimates.withColumnRenamed("value_count", "amount_count")


def approx_heavy_accounts(
    spark: SparkSession, archive_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: every account above ``share`` of all transactions, and none below half that threshold."""
    return approx_frequent_values(
        read_archive(spark, archive_dir, TRANSACTIONS), "account_id", 0.75 * share
    )
