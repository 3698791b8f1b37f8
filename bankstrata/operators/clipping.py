"""Means with iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.frames import union_all
from bankstrata.operators.skew import skew_join
from bankstrata.runtime import materialize

# Number of passes chained into one query plan before materializing and checking for convergence.
_PASSES_PER_STEP = 4
# Maximum number of groups for which the per-group bounds are broadcast.
_BROADCAST_GROUPS = 100_000
# Tolerance factor that stops floating-point error from dropping a value exactly on a bound.
_SLACK = 1 + 1e-12


def sigma_clipped_means(
    rows: DataFrame, key: str, column: str, sigma: float = 3.0
) -> DataFrame:
    """Average finite values per key, iteratively dropping those over ``sigma`` standard deviations from the mean.

    Returns ``key``, the initial ``value_count`` and ``plain_mean``, the final ``kept_count`` and
    ``clipped_mean``, and ``round_count``, the number of passes that dropped at least one value.

    A group's remaining values always form an interval, so each pass only aggregates the materialized values
    within the group's bounds. The values are never rewritten, and converged groups are skipped.
    """
    if sigma < 1:
        raise ValueError(
            "below one standard deviation a group could lose all its values"
        )
    # Wrap the key in a struct to make joins null-safe.
    values = materialize(
        rows.select(F.struct(key).alias("group"), F.col(column).alias("value")),
        "clipping",
    )
    initial_columns = {
        "value_count": F.col("kept"),
        "plain_mean": F.col("mean"),
        "passes": F.lit(0),
    }
    active = _compute_group_stats(values, "group").withColumns(initial_columns)

    converged = []
    while True:
        group_stats = materialize(active, "clipping")
        converged.append(group_stats.filter(~_has_outliers(sigma)))
        active = group_stats.filter(_has_outliers(sigma))
        group_count = active.count()
        if not group_count:
            break
        for _ in range(_PASSES_PER_STEP):
            active = _clip_once(
                values, active, sigma, few_groups=group_count <= _BROADCAST_GROUPS
            )

    return union_all(converged).selectExpr(
        "group.*",
        "value_count",
        "plain_mean",
        "kept AS kept_count",
        "mean AS clipped_mean",
        "passes AS round_count",
    )


def _clip_once(
    values: DataFrame, group_stats: DataFrame, sigma: float, few_groups: bool
) -> DataFrame:
    """Run one clipping pass and return the updated statistics. Groups without outliers are unchanged."""
    (lower, upper), has_outliers = _clipping_bounds(sigma), _has_outliers(sigma)
    passthrough_columns = ["group", "value_count", "plain_mean"]
    bounds = group_stats.select(
        *passthrough_columns,
        F.greatest("least", F.when(has_outliers, lower)).alias("low"),
        F.least("most", F.when(has_outliers, upper)).alias("high"),
        (F.col("passes") + has_outliers.cast("int")).alias("passes"),
    )
    with_bounds = skew_join(
        values, F.broadcast(bounds) if few_groups else bounds, ["group"]
    )
    return _compute_group_stats(
        with_bounds.filter("value BETWEEN low AND high"), *passthrough_columns, "passes"
    )


def _clipping_bounds(sigma: float) -> tuple[Column, Column]:
    max_deviation = F.col("spread") * (sigma * _SLACK)
    return F.col("mean") - max_deviation, F.col("mean") + max_deviation


def _has_outliers(sigma: float) -> Column:
    lower, upper = _clipping_bounds(sigma)
    min_value = F.col("least")
    max_value = F.col("most")
    # A group of identical values has no outliers, even if its computed mean has a rounding error.
    return (min_value < max_value) & ((min_value < lower) | (max_value > upper))


def _compute_group_stats(values: DataFrame, *keys: str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("kept"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("spread"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
