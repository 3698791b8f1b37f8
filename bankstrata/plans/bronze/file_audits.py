"""Pre-load audits of raw files that detect data quality issues a permissive read would hide."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, Feed
from bankstrata.functions.parsing import (
    split_csv_line,
    has_content,
    is_json_object,
    parse_as,
    strip_bom,
)
from bankstrata.operators.ranking import first_per_key
from bankstrata.operators.skew import skew_join
from bankstrata.plans.outputs import table_path
from bankstrata.runtime import materialize, get_shuffle_partitions
from bankstrata.sources.archive import read_raw_files
from bankstrata.sources.bronze import feed_name_from_path
from bankstrata.sources.tables import SnapshotTable

CSV_FEEDS = [feed for feed in FEEDS.values() if feed.file_format == "csv"]

# Candidate types for schema inference, narrowest first, keyed by their reported name.
INFERRED_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
}


def header_drift_check(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each CSV file's header with the declared schema, because fields are read by position.

    ``status`` is ``ok``, ``reordered``, ``different``, or ``empty`` if the file has no non-blank lines.
    """
    files = _read_csv_headers(spark, archive_dir).withColumns(
        {
            "found": F.transform("header", F.lower),
            "declared": _csv_feed_literal(
                lambda feed: [field.declared.lower() for field in feed.fields]
            ),
        }
    )
    status = (
        F.when(F.size("found") == 0, "empty")
        .when(F.col("found") == F.col("declared"), "ok")
        .when(F.sort_array("found") == F.sort_array("declared"), "reordered")
        .otherwise("different")
    )
    return files.select(
        "path",
        "table_name",
        status.alias("status"),
        F.size("found").alias("field_count"),
        F.size(F.array_except("declared", "found")).alias("missing_count"),
    )


def csv_type_inference(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV file."""
    values = (
        _explode_lines(_read_data_files(spark, archive_dir, CSV_FEEDS))
        .filter(~F.col("is_first"))
        .select(
            "path",
            F.posexplode(split_csv_line(F.col("line_text"))).alias("position", "value"),
        )
        .filter(F.col("value") != "")
    )
    candidate_types = [
        F.when(F.every(parse_as(F.col("value"), data_type).isNotNull()), name)
        for name, data_type in INFERRED_TYPES.items()
    ]
    inferred_types = values.groupBy("path", "position").agg(
        F.coalesce(*candidate_types).alias("inferred_type"),
        F.count("*").alias("value_count"),
    )
    return (
        _read_csv_headers(spark, archive_dir)
        .select("path", F.posexplode("header").alias("position", "column_name"))
        .join(inferred_types, ["path", "position"], "left")
        .fillna({"inferred_type": "string", "value_count": 0})
        .selectExpr(
            "path",
            "position + 1 AS column_no",
            "column_name",
            "inferred_type",
            "value_count",
        )
    )


def malformed_line_quarantine(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that a permissive read would pad, truncate or null out, and return them with the reason.

    A single write partitions all data lines into ``verdict=accepted`` and ``verdict=quarantine``.
    """
    line = F.col("line_text")
    expected_field_count = _csv_feed_literal(lambda feed: len(feed.fields))
    is_json = expected_field_count.isNull()
    lines = (
        _explode_lines(_read_data_files(spark, archive_dir, FEEDS.values()))
        .filter(is_json | ~F.col("is_first"))
        .withColumn(
            "surplus",
            F.when(~is_json, F.size(split_csv_line(line)) - expected_field_count),
        )
    )
    reason = (
        F.when(is_json & ~is_json_object(line), "invalid_json")
        .when(F.col("surplus") < 0, "too_few_fields")
        .when(F.col("surplus") > 0, "too_many_fields")
    )
    classified_lines = lines.select(
        "path", "line_no", reason.alias("reason"), "line_text"
    ).withColumn(
        "verdict", F.when(F.isnull("reason"), "accepted").otherwise("quarantine")
    )
    table = SnapshotTable(spark, table_path(spark, output_dir, "raw_lines"), "verdict")
    table.overwrite(classified_lines)
    return table.read(partitions=["quarantine"]).drop("verdict")


def unreadable_value_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the formats of CSV values that a load parses as null, and how many the strict schema can parse.

    ``shape`` masks each run of digits as ``9`` and each run of letters as ``a``, so ``$12.50`` becomes ``$9.9``.
    """

    def build_parse_checks(feed: Feed) -> Column:
        checks = []
        for position, field in enumerate(feed.fields):
            if field.type != "string":
                text = F.get("fields", position)
                is_parsed = [
                    parse_as(text, dtype).isNotNull()
                    for dtype in (field.type, field.strict_type or field.type)
                ]
                checks.append(F.struct(F.lit(field.name), text, *is_parsed))
        return F.when(F.col("table_name") == feed.name, F.array(*checks))

    value_pattern = F.regexp_replace(
        F.regexp_replace("text", r"\d+", "9"), r"\p{L}+", "a"
    )
    return (
        _explode_lines(_read_data_files(spark, archive_dir, CSV_FEEDS))
        .filter(~F.col("is_first"))
        .withColumn("fields", split_csv_line(F.col("line_text")))
        .withColumn("cells", F.coalesce(*map(build_parse_checks, CSV_FEEDS)))
        .select(
            "table_name",
            F.inline("cells").alias(
                "column_name", "text", "is_read", "is_read_if_strict"
            ),
        )
        .filter("text != '' AND NOT is_read")
        .groupBy("table_name", "column_name", value_pattern.alias("shape"))
        .agg(
            F.count("*").alias("value_count"),
            F.count_if("is_read_if_strict").alias("kept_if_strict"),
            F.min("text").alias("example"),
        )
    )


def copied_file_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List data files that are byte-for-byte duplicates of an earlier file in their feed and would load twice.

    Only digests are shuffled. Files with no records are excluded because they are harmless duplicates.
    """
    has_record = F.when(
        F.col("table_name").isin([feed.name for feed in CSV_FEEDS]),
        F.col("content").rlike(r"\A[\x00-\x20]*+[^\n]*+[\x00-\x20]*+[^\x00-\x20]"),
    ).otherwise(has_content(F.col("content")))
    files = materialize(
        _read_data_files(spark, archive_dir, FEEDS.values())
        .filter(has_record)
        .select(
            "table_name", "path", "modified_at", F.sha2("content", 256).alias("digest")
        ),
        "digests",
    )
    originals = first_per_key(
        files, ["table_name", "digest"], F.asc("modified_at")
    ).selectExpr("table_name", "digest", "path AS original_path")
    return (
        skew_join(files, originals, ["digest", "table_name"])
        .filter("path != original_path")
        .select("table_name", "path", "modified_at", "original_path")
    )


def _read_data_files(
    spark: SparkSession, archive_dir: str, feeds: Iterable[Feed]
) -> DataFrame:
    files = read_raw_files(spark, archive_dir).withColumn(
        "table_name", feed_name_from_path(F.col("path"), feeds)
    )
    return files.filter(F.col("table_name").isNotNull())


def _read_csv_headers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each CSV file's ``path``, ``table_name`` and ``header`` (fields of its first non-blank line, if any)."""
    first_line = F.regexp_extract(
        "content", r"(?md)^[\x00-\x09\x0B-\x20]*+[^\x00-\x20].*+\n?", 0
    )
    fields = split_csv_line(strip_bom(F.regexp_replace("first_line", r"\r?\n", "")))
    return (
        _read_data_files(spark, archive_dir, CSV_FEEDS)
        .withColumn("first_line", first_line)
        .select(
            "path",
            "table_name",
            F.when(F.col("first_line") == "", F.array())
            .otherwise(fields)
            .alias("header"),
        )
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into non-blank lines and repartition them so that a large file is spread across tasks.

    ``line_no`` counts blank lines too, and ``is_first`` marks a file's first non-blank line.
    """
    leading_whitespace = F.regexp_extract("content", r"\A[\x00-\x20]*+", 0)
    return (
        files.withColumn(
            "first_index", F.regexp_count(leading_whitespace, F.lit(r"\n"))
        )
        .select(
            "*", F.posexplode(F.split("content", r"\r?\n")).alias("index", "line_text")
        )
        .selectExpr(
            "path",
            "table_name",
            "index + 1 AS line_no",
            "index = first_index AS is_first",
            "line_text",
        )
        .filter(has_content(F.col("line_text")))
        # Keep 1,000-line chunks together so that per-file metrics still benefit from map-side aggregation.
        .repartition(
            get_shuffle_partitions(files.sparkSession),
            "path",
            F.expr("line_no div 1000"),
        )
    )


def _csv_feed_literal(value_fn: Callable[[Feed], object]) -> Column:
    """Return a per-feed literal selected by ``table_name``, or null for non-CSV feeds."""
    table_name = F.col("table_name")
    return F.coalesce(
        *[F.when(table_name == feed.name, F.lit(value_fn(feed))) for feed in CSV_FEEDS]
    )
