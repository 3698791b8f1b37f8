"""Streaming transaction aggregates. No watermark is used, so late rows are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.money import finite_or_null, sum_finite
from bankstrata.functions.text import normalize_label
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.plans.silver.cleaning import UNKNOWN_LABEL
from bankstrata.runtime import materialize
from bankstrata.sources.tables import SnapshotTable
from bankstrata.streaming.runner import store_batches


def keep_daily_totals(
    transactions: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Write the count, total and maximum amount per day and type after each micro-batch, and return the table.

    The state holds only one row per day and type, so it needs no watermark and is written in complete mode.
    """
    totals_df = (
        transactions.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            F.to_date("transaction_date").alias("transaction_day"),
            normalize_label("transaction_type", UNKNOWN_LABEL).alias(
                "transaction_type"
            ),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            sum_finite("amount").alias("amount_total"),
            F.max(finite_or_null("amount")).alias("max_amount"),
        )
    )
    table = SnapshotTable(transactions.sparkSession, table_dir)
    store_batches(
        totals_df,
        lambda batch_df, _: table.overwrite(batch_df),
        checkpoint_dir,
        "complete",
    )
    return table.read(totals_df.schema)


def update_customer_totals(
    transactions: DataFrame, owners: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Incrementally update each customer's transaction count, total and latest date, and return the table.

    ``owners`` has one row per ``account_id``, with its ``customer_id``. Unmatched transactions are grouped
    under a null customer. Each micro-batch is pre-aggregated by account before the join to avoid skew from hot
    accounts, and only the owner rows for the batch's accounts are shuffled.
    """

    def aggregate_totals(df: DataFrame, key: str = "customer_id") -> DataFrame:
        return df.groupBy(key).agg(
            F.sum("transaction_count").alias("transaction_count"),
            sum_finite("amount_total").alias("amount_total"),
            F.max("last_transaction").alias("last_transaction"),
        )

    def aggregate_and_join_owners(df: DataFrame) -> DataFrame:
        lookup_df, _ = split_by_keys(
            owners.select("account_id", "customer_id"), df, ["account_id"]
        )
        return (
            aggregate_totals(df, "account_id")
            .join(lookup_df, "account_id", "left")
            .drop("account_id")
        )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.merge(
            materialize(aggregate_and_join_owners(batch_df), "owned-totals"),
            ["customer_id"],
            aggregate_totals,
            batch_no,
        )

    table = SnapshotTable(transactions.sparkSession, table_dir)
    increments_df = transactions.selectExpr(
        "account_id",
        "1L AS transaction_count",
        "amount AS amount_total",
        "transaction_date AS last_transaction",
    )
    store_batches(increments_df, upsert_batch, checkpoint_dir)
    return table.read(
        aggregate_totals(
            increments_df.withColumnRenamed("account_id", "customer_id")
        ).schema
    )
