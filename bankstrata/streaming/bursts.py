"""Detect bursts of rapid transactions on an account.

A late row may extend a burst or merge two, so state can never be evicted, and Spark's session windows
would either drop such rows or keep every session of an account in one task. Two tables hold the state instead:

* ``slots`` stores each batch's transactions, aggregated by account and time bucket;
* ``runs`` stores the sessions within one month that have enough events to be a burst, or are close enough
  to a month boundary to continue across it. A batch recomputes only its own accounts in the affected
  months; the other sessions in those months are carried over without a shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_start
from bankstrata.functions.money import finite_or_null
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.operators.sessions import aggregate_time_buckets, merge_spans
from bankstrata.sources.tables import BatchTable, SnapshotTable
from bankstrata.streaming.runner import store_batches

MAX_BURST_GAP = timedelta(minutes=10)
MIN_BURST_EVENTS = 5

_SESSION_SCHEMA = (
    "account_id string, month_start date, first_time timestamp_ntz, last_time timestamp_ntz,"
    " event_count bigint, value_total double"
)


def detect_bursts(
    transactions: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Incrementally update the stored bursts from each micro-batch and return them."""
    spark = transactions.sparkSession
    buckets_table = BatchTable(
        spark, f"{table_dir}/slots", "batch_no", partition_column="month_start"
    )
    sessions_table = SnapshotTable(spark, f"{table_dir}/runs", "month_start")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if sessions_table.has_version(batch_no):
            return
        spans_df = aggregate_time_buckets(
            batch_df,
            ["account_id"],
            "transaction_date",
            F.abs(finite_or_null("amount")),
            MAX_BURST_GAP,
        )
        spans_df = spans_df.withColumn("month_start", month_start("first_time"))
        buckets_table.append(spans_df, batch_no)

        months = buckets_table.partitions_of(batch_no)
        stored_spans_df = buckets_table.read(spans_df.schema, months)
        keys = ["account_id", "month_start"]
        new_spans_df = stored_spans_df.filter(F.col("batch_no") == batch_no)
        affected_df, _ = split_by_keys(stored_spans_df, new_spans_df, keys)
        _, unchanged_df = split_by_keys(
            sessions_table.read(_SESSION_SCHEMA, months), new_spans_df, keys
        )
        merged_df = merge_spans(affected_df, keys, MAX_BURST_GAP).filter(
            _is_burst_candidate()
        )
        sessions_table.overwrite(
            merged_df.hint("rebalance", "month_start").unionByName(unchanged_df),
            batch_no,
            months,
        )

    events_df = transactions.select("account_id", "transaction_date", "amount")
    store_batches(
        events_df.dropna(subset=["account_id", "transaction_date"]),
        process_batch,
        checkpoint_dir,
    )
    return read_bursts(spark, table_dir)


def read_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the bursts as of the last committed batch, with their transaction count and sum of absolute amounts."""
    sessions_df = SnapshotTable(spark, f"{table_dir}/runs").read(_SESSION_SCHEMA)
    return (
        merge_spans(sessions_df, ["account_id"], MAX_BURST_GAP)
        .filter(F.col("event_count") >= MIN_BURST_EVENTS)
        .toDF(
            "account_id",
            "burst_start",
            "burst_end",
            "transaction_count",
            "amount_total",
        )
    )


def _is_burst_candidate() -> Column:
    near_boundary = month_start(F.col("first_time") - MAX_BURST_GAP) != month_start(
        F.col("last_time") + MAX_BURST_GAP
    )
    return (F.col("event_count") >= MIN_BURST_EVENTS) | near_boundary
