"""Count missing values and impute them with statistics computed from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Name of the row count metric reported by ``observe_nulls``.
ROW_COUNT = "row_count"


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.nanvl(column, F.lit(None))


def compute_imputation_values(
    df: DataFrame,
    modes: Sequence[str] = (),
    means: Sequence[str] = (),
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the mode of each column in ``modes`` and the mean of each column in ``means``, per ``by`` group.

    Nulls and NaNs are ignored, and ties go to the lowest value. ``weight`` optionally names a column of
    frequency weights. All statistics are computed in one pass. Values are counted with a shuffle because
    Spark's built-in ``mode`` would hold all of them in one task.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * row_weight) / F.sum(F.when(value.isNotNull(), row_weight))

    mean_exprs = [weighted_mean(nan_to_null(name)).alias(name) for name in means]
    if not modes:
        return df.groupBy(*by).agg(*mean_exprs)

    grouping_sets = [[*by, name] for name in modes] + ([list(by)] if means else [])
    is_group_total = F.grouping_id() == 2 ** len(modes) - 1
    counts = df.groupingSets(grouping_sets, *by, *modes).agg(
        F.sum(row_weight).alias("_count"),
        is_group_total.alias("_is_whole_group"),
        *mean_exprs,
    )

    def mode_sort_key(name: str) -> Column:
        return F.when(F.isnotnull(name), F.struct(-F.col("_count"), name))

    return counts.groupBy(*by).agg(
        *[F.min_by(name, mode_sort_key(name)).alias(name) for name in modes],
        *[F.max_by(name, "_is_whole_group").alias(name) for name in means],
    )


def impute_missing(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Replace nulls and NaNs with the value of the matching column in the single-row ``stats_df``.

    The statistics are read through a scalar subquery, which needs no separate action and reuses any shuffles
    shared with the main query. If the statistic is also null, the result is null.
    """
    imputed_columns = {
        name: F.coalesce(
            nan_to_null(name) if data_type == "double" else name,
            F.col("_statistics")[name],
        )
        for name, data_type in stats_df.dtypes
    }
    stats_subquery = stats_df.select(F.struct("*")).scalar()
    return (
        df.withColumn("_statistics", stats_subquery)
        .withColumns(imputed_columns)
        .drop("_statistics")
    )


def observe_nulls(df: DataFrame, observation: Observation | None) -> DataFrame:
    """Record the row count and per-column null counts in ``observation``, if given, without an extra scan."""
    if observation is None:
        return df
    null_counts = [
        F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in df.columns
    ]
    return df.observe(observation, F.count("*").alias(ROW_COUNT), *null_counts)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``null_count`` and ``nan_count`` for every column in one pass."""

    def build_column_stats(name: str, data_type: str) -> Column:
        nan_count_sql = (
            f"count_if(isnan(`{name}`))" if data_type in ("float", "double") else "0L"
        )
        return F.struct(
            F.lit(name), F.expr(f"count_if(`{name}` IS NULL)"), F.expr(nan_count_sql)
        )

    column_stats = F.array(
        *[build_column_stats(name, data_type) for name, data_type in df.dtypes]
    )
    return (
        df.agg(F.count("*").alias("row_count"), column_stats.alias("columns"))
        .select(
            F.inline("columns").alias("column_name", "null_count", "nan_count"),
            "row_count",
        )
        .select("column_name", "row_count", "null_count", "nan_count")
    )
