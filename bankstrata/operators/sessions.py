"""Gap-based sessionization, computed in stages so that no task has to collect all events for a key.

A *span* is a row with ``first_time``, ``last_time``, ``event_count`` and ``value_total`` that summarizes
events for one key with no gap above the threshold. Merging spans is commutative and associative.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import epoch_micros
from bankstrata.functions.money import total


def aggregate_time_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value: Column,
    gap: timedelta,
) -> DataFrame:
    """Aggregate to one span per key and time bucket of width ``gap``, so the time range bounds the rows per key."""
    time_bucket = F.call_function(
        "div", epoch_micros(time_column), F.lit(gap // timedelta(microseconds=1))
    )
    return (
        events.groupBy(
            *keys, F.to_date(time_column).alias("_day"), time_bucket.alias("_slot")
        )
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            F.count("*").alias("event_count"),
            total(value).alias("value_total"),
        )
        .drop("_day", "_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("first_time") > max_previous_end + gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
            F.sum("value_total").alias("value_total"),
        )
        .drop("_run")
    )
