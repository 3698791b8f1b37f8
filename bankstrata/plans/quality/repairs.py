"""Reports of repairable values that the loads lose or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.functions.dates import parse_day
from bankstrata.functions.money import finite_or_null
from bankstrata.functions.text import normalize_label
from bankstrata.operators.frames import count_by_keys, union_all
from bankstrata.operators.skew import skew_join
from bankstrata.plans.quality.audits import CHILD_PARENT_FEEDS, FORMAT_CHECKS
from bankstrata.sources.archive import read_archive

# Alternate date formats used by source systems, as (extraction regex, Spark datetime pattern).
# Month first takes precedence, so day first only applies when month first fails to parse.
ALTERNATE_DATE_FORMATS = {
    "month first": (r"\d{1,2}/\d{1,2}/\d{4}", "M/d/yyyy"),
    "day first": (r"\d{1,2}/\d{1,2}/\d{4}", "d/M/yyyy"),
    "year first": (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
}


def repairable_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List orphaned foreign keys that match exactly one parent key when case and padding are ignored."""

    def find_key_repairs(child: Feed, parent: Feed) -> DataFrame:
        key = parent.key
        join_key = normalize_label(parent.key)
        unambiguous_keys = (
            read_archive(spark, archive_dir, parent)
            .groupBy(join_key.alias("plain"))
            .agg(F.min(key).alias("repaired_key"), F.max(key).alias("highest"))
            .filter("repaired_key = highest")
        )
        fk_counts = count_by_keys(
            read_archive(spark, archive_dir, child), key, name="row_count"
        ).withColumn("plain", join_key)
        return (
            skew_join(fk_counts, unambiguous_keys, ["plain"])
            .filter(F.col(key) != F.col("repaired_key"))
            .select(
                F.lit(child.archive_name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col(key).alias("delivered_key"),
                "repaired_key",
                "row_count",
            )
        )

    return union_all(
        find_key_repairs(child, parent) for child, parent in CHILD_PARENT_FEEDS
    )


def recoverable_dates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List date strings that cleaning nullifies but that can be parsed unambiguously, with the recovered date.

    Padding and a trailing time are ignored. Two-digit years are not recovered, since their century is ambiguous.
    """
    date_strings = union_all(
        read_archive(spark, archive_dir, feed).unpivot(
            [],
            [name for name, check in checks.items() if check is parse_day],
            "column_name",
            "delivered_text",
        )
        for feed, checks in FORMAT_CHECKS.items()
    )
    candidates = []
    for format_name, (regex, pattern) in ALTERNATE_DATE_FORMATS.items():
        day = F.try_to_date(
            F.regexp_extract(
                "delivered_text", rf"\A *({regex})(?:[ T]\d\d?:[\d:]+)? *\z", 1
            ),
            pattern,
        )
        candidates.append(
            F.when(
                day.isNotNull(),
                F.struct(
                    day.alias("recovered_day"), F.lit(format_name).alias("written_as")
                ),
            )
        )
    return (
        count_by_keys(date_strings, "column_name", "delivered_text", name="row_count")
        .withColumn(
            "reading",
            F.when(parse_day("delivered_text").isNull(), F.coalesce(*candidates)),
        )
        .filter(F.col("reading").isNotNull())
        .select("column_name", "delivered_text", "reading.*", "row_count")
    )


def transaction_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List transactions whose amount differs between their first and latest delivery.

    An append counts both amounts and an insert-only merge keeps the first, so either way the ``difference``
    needs an adjusting entry. Non-finite amounts are ignored. If a delivery has several amounts for one
    transaction, the lowest is used.
    """
    amount = F.col("amount")
    landed_at = F.col("landed_at")
    return (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .filter(
            F.col("transaction_id").isNotNull() & finite_or_null("amount").isNotNull()
        )
        .groupBy("transaction_id")
        .agg(
            F.min(landed_at).alias("first_landed"),
            F.max(landed_at).alias("last_landed"),
            F.min_by(amount, F.struct(landed_at, amount)).alias("first_amount"),
            F.max_by(amount, F.struct(landed_at, -amount)).alias("last_amount"),
        )
        .filter("first_amount != last_amount")
        .withColumn("difference", F.col("last_amount") - F.col("first_amount"))
    )
