"""Joins on skewed data, where a single key may account for a large share of the rows.

A hot key is salted: it is split into several salt buckets, and the salt becomes part of the join key. Each row
on the skewed side gets one salt value, and its few matching rows are replicated for every salt value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.operators.sketches import approx_frequent_values
from bankstrata.runtime import get_shuffle_partitions

# A hot key has at least this share of the rows, so there are at most 1,000 hot keys.
HOT_KEY_MIN_SHARE = 0.001
# Keys with fewer rows than this do not cause straggler tasks, regardless of their share.
HOT_KEY_MIN_ROWS = 10_000

_SALT_COLUMN = "_lane"


def find_hot_keys(
    df: DataFrame, *columns: str, min_rows: int = HOT_KEY_MIN_ROWS
) -> list:
    """Return the keys with too many rows for one task. ``HOT_KEY_MIN_SHARE`` bounds the result size.

    Single-column keys are returned as values and composite keys as hashes.
    """
    frequent_keys = approx_frequent_values(
        df.select(_composite_key(columns).alias("key")), "key", HOT_KEY_MIN_SHARE
    )
    return sorted(
        row.key
        for row in frequent_keys.filter(F.col("estimated_count") >= min_rows).collect()
    )


def preaggregate_hot_keys(
    df: DataFrame, key: str, hot: Sequence, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate rows with a ``hot`` key using ``agg_fn``, which must preserve the columns. Other rows pass through.

    Use this before shuffling wide rows by a mostly unique key, where a full aggregation would gain nothing.
    """
    if not hot:
        return df
    is_hot = F.col(key).isin(list(hot))
    return df.filter(F.isnull(key) | ~is_hot).unionByName(agg_fn(df.filter(is_hot)))


def get_salt_count(spark: SparkSession) -> int:
    """Return the salt count for a hot key. Salts are hash-partitioned, so an even spread needs several per task."""
    return 4 * get_shuffle_partitions(spark)


def assign_salt(df: DataFrame, salt_count: Column) -> Column:
    """Assign each row a salt in the range ``[0, salt_count)``."""
    # The partition ID spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    return F.pmod(F.hash(F.spark_partition_id(), *df.columns), salt_count)


def explode_salts(salt_count: Column) -> Column:
    """Replicate each row once per salt value so that it matches rows salted with ``assign_salt``."""
    return F.explode(F.sequence(F.lit(0), salt_count - 1))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence = (),
) -> DataFrame:
    """Perform ``left.join(right, keys, how)``, spreading the skewed keys of ``left`` across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle, which is not true of a side just aggregated on the key. Adding a salt to the join key
    re-enables the split, and a side that Spark measures as small is still broadcast.

    ``hot`` takes the result of ``find_hot_keys`` for the same columns; those keys are salted explicitly.
    Left rows whose first key is null can never match, so they are always spread across partitions.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot split the left side's keys")
    left_salt = right_salt = F.hash(*keys).cast("long")
    if how in ("left", "anti"):
        left_salt = left_salt + F.when(
            F.isnull(keys[0]), F.spark_partition_id()
        ).otherwise(0)
    if hot:
        salt_count = F.when(
            _composite_key(keys).isin(list(hot)), get_salt_count(left.sparkSession)
        ).otherwise(1)
        left_salt = left_salt + assign_salt(left, salt_count)
        right = right.withColumn(_SALT_COLUMN, explode_salts(salt_count))
        right_salt = right_salt + F.col(_SALT_COLUMN)
    # Put the salt first so that a sort-merge join compares numbers instead of IDs with a common prefix.
    joined = left.withColumn(_SALT_COLUMN, left_salt).join(
        right.withColumn(_SALT_COLUMN, right_salt), [_SALT_COLUMN, *keys], how
    )
    return joined.drop(_SALT_COLUMN)


def _composite_key(columns: Sequence[str]) -> Column:
    return F.col(columns[0]) if len(columns) == 1 else F.xxhash64(*columns)
