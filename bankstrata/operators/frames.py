"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.runtime import get_shuffle_partitions

_COPIES_PER_CHUNK = 1000
# A task can sort or group this many narrow rows in a few hundred megabytes of memory.
_ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def fits_one_task(row_count: int) -> bool:
    """Return whether a single task can comfortably sort or group this many narrow rows."""
    return row_count <= _ROWS_PER_TASK


def spread(df: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Repartition up to ``row_count`` narrow rows by ``keys`` before a window or high-cardinality aggregation.

    The partition count scales with the row count. With the session's fixed count, per-task memory would grow instead.
    """
    if fits_one_task(row_count):
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, row_count // _ROWS_PER_TASK + 1), *keys)


def count_by_keys(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count the rows for each combination of ``keys``, returning the count in column ``name``.

    Joining these results and multiplying their counts gives the row counts of a many-to-many join
    without producing the matching pairs.
    """
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive ``count_column`` and drop that column. The inverse of ``count_by_keys``.

    Large counts are split into chunks and repartitioned before being exploded. Other rows are not shuffled.
    """
    value_columns = [column for column in df.columns if column != count_column]
    count = F.col(count_column)
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunks = (
        df.filter(count > chunk_size)
        .withColumn("_before", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *value_columns, "_before")
        .select(
            *value_columns,
            F.least(chunk_size, count - F.col("_before")).alias(count_column),
        )
    )
    all_chunks = df.filter(count <= chunk_size).unionByName(chunks)
    return all_chunks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), count))
    ).select(*value_columns)
