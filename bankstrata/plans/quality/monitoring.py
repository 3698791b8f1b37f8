"""Feed monitoring reports: delivery freshness and volume, label drift, cleaning impact and KPI inflation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, Feed
from bankstrata.functions.dates import timestamp_ntz_literal
from bankstrata.operators.frames import union_all
from bankstrata.plans.controls import CONTROL_TOTALS, compute_table_totals
from bankstrata.plans.gold.kpis import compute_kpi, get_report_kpi_names
from bankstrata.plans.quality.audits import LABEL_COLUMNS
from bankstrata.plans.silver.cleaning import CLEANING_RULES, clean
from bankstrata.runtime import materialize
from bankstrata.sources.archive import (
    MIDYEAR,
    union_table_reports,
    read_archive,
    read_current,
)

# Number of preceding delivery days in the baseline, and the deviation factor that flags a day as anomalous.
BASELINE_DELIVERY_COUNT = 7
VOLUME_ANOMALY_FACTOR = 2
# Sentinel for the latest landing date across all feeds.
MAX_LANDING_DATE = date.max


def delivery_volume_monitor(
    spark: SparkSession, archive_dir: str, as_of: date = MAX_LANDING_DATE
) -> DataFrame:
    """Compare each feed's daily deliveries with their rolling medians, to detect outages and volume spikes.

    ``status`` is ``late`` after an unusually long gap, ``low`` or ``high`` for an anomalous row count, and
    otherwise ``ok``. A feed whose unusually long gap is still open on ``as_of`` gets an ``overdue`` row for that day.
    """

    def aggregate_daily_volume(df: DataFrame, _: Feed) -> DataFrame:
        uploads = (
            df.filter(F.to_date("landed_at") <= as_of)
            .groupBy("source_file", "landed_at")
            .count()
        )
        return uploads.groupBy(F.to_date("landed_at").alias("landed_day")).agg(
            F.count("*").alias("upload_count"), F.sum("count").alias("row_count")
        )

    daily_volume = materialize(
        union_table_reports(spark, archive_dir, aggregate_daily_volume), "delivery-days"
    )
    report_date = (
        daily_volume.agg(F.max("landed_day")).scalar()
        if as_of == MAX_LANDING_DATE
        else F.lit(as_of)
    )
    missing_deliveries = (
        daily_volume.groupBy("table_name")
        .agg(F.max("landed_day").alias("last_day"))
        .withColumn("landed_day", report_date)
        .filter("last_day < landed_day")
        .selectExpr("table_name", "landed_day", "0L AS upload_count", "0L AS row_count")
    )
    feed_window = Window.partitionBy("table_name").orderBy("landed_day")

    def rolling_median(column: str) -> Column:
        return F.percentile(column, 0.5).over(
            feed_window.rowsBetween(-BASELINE_DELIVERY_COUNT, -1)
        )

    is_late = F.col("pause_days") >= VOLUME_ANOMALY_FACTOR * rolling_median(
        "pause_days"
    )
    status = (
        F.when(F.col("upload_count") == 0, F.when(is_late, "overdue"))
        .when(is_late, "late")
        .when(F.col("row_count") * VOLUME_ANOMALY_FACTOR <= F.col("usual_rows"), "low")
        .when(F.col("row_count") >= VOLUME_ANOMALY_FACTOR * F.col("usual_rows"), "high")
        .otherwise("ok")
    )
    return (
        daily_volume.union(missing_deliveries)
        .withColumn("usual_rows", rolling_median("row_count"))
        .withColumn(
            "pause_days",
            F.datediff("landed_day", F.lag("landed_day").over(feed_window)),
        )
        .withColumn("status", status)
        .dropna(subset="status")
    )


def label_drift_report(
    spark: SparkSession, archive_dir: str, split_at: datetime = MIDYEAR
) -> DataFrame:
    """Measure the distribution drift of each label column, since drift affects the imputed values.

    ``moved_share`` is the total variation distance: the fraction of later rows that would need a different label
    to restore the earlier distribution. It is null if either period has no values. Nulls are ignored.
    """
    is_later = F.col("landed_at") > timestamp_ntz_literal(split_at)
    label_counts = (
        union_all(
            read_archive(spark, archive_dir, feed).unpivot(
                "landed_at", columns, "column_name", "label"
            )
            for feed, columns in LABEL_COLUMNS.items()
        )
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(
            F.count_if(~is_later).alias("earlier"), F.count_if(is_later).alias("later")
        )
    )
    column_totals = label_counts.groupBy("column_name").agg(
        F.sum("earlier").alias("earlier_count"), F.sum("later").alias("later_count")
    )

    def mode(period: str) -> Column:
        sort_key = F.when(F.col(period) > 0, F.struct(-F.col(period), "label"))
        return F.min_by("label", sort_key).alias(f"{period}_mode")

    share_delta = F.try_divide("later", "later_count") - F.try_divide(
        "earlier", "earlier_count"
    )
    return (
        label_counts.join(F.broadcast(column_totals), "column_name")
        .groupBy("column_name", "earlier_count", "later_count")
        .agg(
            mode("earlier"),
            mode("later"),
            (F.sum(F.abs(share_delta)) / 2).alias("moved_share"),
        )
    )


def cleaning_impact_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the values in each column that the standard cleaning rules impute, nullify or rewrite.

    Applies the same rules as the loads, treating each table as one batch and keeping the raw values on each row
    for comparison. Nullified values represent lost data; imputed values have no counterpart in the source.
    """

    def compute_impact(df: DataFrame, feed: Feed) -> DataFrame:
        with_raw = df.selectExpr(
            *feed.columns, *[f"{name} AS delivered_{name}" for name in feed.columns]
        )
        changes = [F.expr(f"""struct(
                    '{name}' AS column_name,
                    count(*) AS rows_kept,
                    count_if(delivered_{name} IS NULL AND {name} IS NOT NULL) AS filled_count,
                    count_if(delivered_{name} IS NOT NULL AND {name} IS NULL) AS blanked_count,
                    count_if(delivered_{name} != {name}) AS rewritten_count
                )""") for name in feed.columns]
        return (
            CLEANING_RULES[feed.name](with_raw)
            .agg(F.array(*changes).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_table_reports(spark, archive_dir, compute_impact)


def kpi_inflation_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how much duplicate keys inflate each KPI by recomputing it from the latest row per key.

    Silver keeps every delivery and the KPIs count every join match, so they drift upwards as ids are
    redelivered. ``inflation`` is the fraction by which a KPI's control total exceeds the deduplicated total.
    """

    def compute_control_totals(
        reader: Callable[[SparkSession, str, Feed], DataFrame], prefix: str
    ) -> DataFrame:
        silver = {
            feed: clean(reader(spark, archive_dir, feed), feed)
            for feed in FEEDS.values()
        }
        kpis = {name: compute_kpi(name, silver.get) for name in get_report_kpi_names()}
        return compute_table_totals(kpis, CONTROL_TOTALS, "total").toDF(
            "kpi", f"{prefix}_rows", f"{prefix}_total"
        )

    return (
        compute_control_totals(read_archive, "reported")
        .join(compute_control_totals(read_current, "unrepeated"), "kpi")
        .withColumn("inflation", F.try_divide("reported_total", "unrepeated_total") - 1)
    )
