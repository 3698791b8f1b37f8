"""Approximate aggregations that shuffle small, mergeable sketches instead of raw values.

A single-stage aggregation sends every input task's sketch to the one task that handles the group. With a
million input tasks that is hundreds of gigabytes, so sketches are merged in two stages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Maximum number of partial sketches per group after the first stage.
MERGE_SHARES = 1024
# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15
# This KLL sketch size gives a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def group_by_keys_and_partition(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys``, salted by input partition ID, as the first stage of a two-stage aggregation."""
    salt = F.pmod(F.spark_partition_id(), F.lit(MERGE_SHARES))
    return rows.withColumn("_share", salt).groupBy(*keys, "_share")


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch."""
    # Hash the values first because the sketch does not support doubles, timestamps or empty strings.
    return F.hll_sketch_agg(
        F.expr(f"nvl2(`{column}`, xxhash64(`{column}`), NULL)"), REGISTER_BITS
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Aggregate a column of ``distinct_sketch`` results into an estimated distinct count."""
    merged = F.hll_union_agg(sketch_column)
    # Union the sketch with itself because the estimate of a never-merged sketch depends on input order.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_frequent_values(
    rows: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Find the values that make up at least a ``min_support`` fraction of the non-null rows, in one pass.

    Returns ``column``, ``estimated_count`` and the exact ``total_count``. The error in an estimated
    frequency is less than ``min_support / 5``.
    """
    top_k = math.ceil(1.25 / min_support)
    max_tracked = F.lit(16 * top_k)
    partial_sketches = group_by_keys_and_partition(
        rows.filter(F.col(column).isNotNull())
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, returns no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_count"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    candidates = merged.select(
        F.inline(top_items).alias(column, "estimated_count"), "total_count"
    )
    return candidates.filter(
        F.col("estimated_count") >= F.col("total_count") * min_support
    )


def approx_quantiles(
    rows: DataFrame, key: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and an estimate of each named quantile per ``key``, for a column of finite doubles."""
    partial_sketches = group_by_keys_and_partition(rows, key).agg(
        F.count(column).alias("values"),
        F.kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_sketches.groupBy(key).agg(
        F.sum("values").alias("value_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in quantiles.items()
    }
    return merged.withColumns(estimates).drop("sketch")
