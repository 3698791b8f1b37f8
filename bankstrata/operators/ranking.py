"""Select rows by rank within a group without sorting the whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SAMPLE_BUCKET_BITS = 14
_BUCKETS_PER_DOUBLING = 4096
_BROADCAST_GROUPS = 10_000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``rank_no``. Null keys form a group.

    Spark rewrites the rank filter as a window group limit that also runs before the shuffle, so even a
    hot key shuffles at most ``limit`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def first_per_key(rows: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``, then by the other columns (ascending, nulls last).

    All non-key columns break ties, so input order and duplicate rows do not affect the result.
    """
    tie_breakers = [
        F.asc_nulls_last(column) for column in rows.columns if column not in keys
    ]
    return top_per_key(rows, keys, [*order, *tie_breakers], 1).drop("rank_no")


def first_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, numbered in a leading ``row_no`` column, without a full sort."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def exact_median(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return the exact ``median`` of a numeric column's non-null values per ``key``. Null keys form a group.

    Avoids Spark's built-in ``median``, which collects all of a group's values in one task.
    """
    value = F.col(column)
    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(key, column)
        .agg(F.count("*").alias("copies"))
    )
    # Buckets are monotonic in the value. The log2 of a positive finite double lies between -1100 and 1100.
    magnitude = (
        F.least(F.coalesce(F.log2(F.abs(value)), F.lit(0.0)), F.lit(1100.0)) + 1100
    )
    bucket = F.floor(
        F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
        * _BUCKETS_PER_DOUBLING
    )

    def get_median_ranks(size: Column) -> tuple[Column, Column]:
        return F.shiftright(size + 1, 1), F.shiftright(size, 1) + 1

    median_rows = _select_rows_at_ranks(
        value_counts, key, bucket, [column], F.col("copies"), get_median_ranks
    )
    return median_rows.groupBy(key).agg(F.avg(column).alias("median"))


def stratified_sample(
    rows: DataFrame, key: str, downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(group_size / downsample_factor)`` rows per group and add a ``group_size`` column.

    Input rows must be distinct. The rows with the lowest hashes are selected, so the sample is uniform,
    deterministic and independent of input order.
    """
    row_hash = F.xxhash64(F.lit(seed), *rows.columns)
    bucket = F.shiftright(row_hash, 64 - _SAMPLE_BUCKET_BITS)

    def get_sample_ranks(size: Column) -> tuple[Column, Column]:
        return F.lit(1), F.ceil(size / downsample_factor)

    return _select_rows_at_ranks(
        rows, key, bucket, [row_hash, *rows.columns], F.lit(1), get_sample_ranks
    )


def _select_rows_at_ranks(
    rows: DataFrame,
    key: str,
    bucket: Column,
    order: Sequence[Column | str],
    weight: Column,
    get_rank_range: Callable[[Column], tuple[Column, Column]],
) -> DataFrame:
    """Return the rows ranked within the inclusive ``get_rank_range(group_size)``, with their ``group_size``.

    Each row spans ``weight`` ranks. ``bucket`` splits ``order`` into a bounded number of ranges. The bucket sizes
    determine which buckets contain the requested ranks, and only those are sorted, each independently.
    """
    # Wrap the key and bucket in a struct to make the join null-safe.
    bucketed = rows.withColumns(
        {"_cell": F.struct(key, bucket.alias("bucket")), "_weight": weight}
    )
    min_rank, max_rank = get_rank_range(F.col("group_size"))

    group_window = Window.partitionBy(f"_cell.{key}")
    target_buckets = (
        bucketed.groupBy("_cell")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("group_size", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_cell.bucket")) - F.col("_size"),
        )
        .filter(
            (F.col("_before") < max_rank)
            & (F.col("_before") + F.col("_size") >= min_rank)
        )
    )
    # Prune unneeded buckets from the largest groups before the shuffle. Other groups are shuffled in full.
    bucket_ranges = (
        target_buckets.groupBy(
            F.col(f"_cell.{key}").alias("_key"), F.col("group_size").alias("_rows")
        )
        .agg(F.min("_cell.bucket").alias("_from"), F.max("_cell.bucket").alias("_to"))
        .orderBy(F.desc("_rows"), "_key")
        .limit(_BROADCAST_GROUPS)
    )
    cumulative_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(
            F.broadcast(bucket_ranges), F.col(key).eqNullSafe(F.col("_key")), "left"
        )
        .filter("_from IS NULL OR _cell.bucket BETWEEN _from AND _to")
        .join(target_buckets, "_cell")
        .withColumn(
            "_reach", F.col("_before") + F.sum("_weight").over(cumulative_window)
        )
        .filter(
            (F.col("_reach") - F.col("_weight") < max_rank)
            & (F.col("_reach") >= min_rank)
        )
        .select(*rows.columns, "group_size")
    )
