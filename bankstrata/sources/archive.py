"""The bronze archive: all ingested rows, typed but not cleaned, in one Parquet table per feed.

In addition to its business columns, each row has ``source_file``, the file it came from, and ``landed_at``,
that file's arrival time. ``bronze_files`` holds raw, unparsed file contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, Feed
from bankstrata.functions.dates import timestamp_ntz_literal
from bankstrata.operators.frames import union_all
from bankstrata.operators.ranking import first_per_key
from bankstrata.sources.tables import published_folders

# The half-year close, used as the default cutoff for backfills, snapshots and training sets.
MIDYEAR = datetime(2024, 7, 1)

RAW_FILES_TABLE = "bronze_files.parquet"


def archive_path(archive_dir: str, feed: Feed) -> str:
    """Return the path of a feed's archive table, which may be a single Parquet file or a directory tree."""
    return f"{archive_dir}/{feed.archive_name}.parquet"


def read_archive(spark: SparkSession, archive_dir: str, feed: Feed) -> DataFrame:
    """Read all archived rows of a feed, including ``source_file`` and ``landed_at``."""
    folders = published_folders(spark, archive_path(archive_dir, feed))
    return spark.read.schema(feed.archive_schema).parquet(
        *folders, recursiveFileLookup=True
    )


def read_business_rows(spark: SparkSession, archive_dir: str, feed: Feed) -> DataFrame:
    """Read all archived rows of a feed, keeping only the business columns."""
    return read_archive(spark, archive_dir, feed).drop("source_file", "landed_at")


def read_current(
    spark: SparkSession, archive_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    """Read a feed's latest row per key, selecting the key and ``columns``."""
    return get_latest_rows(read_archive(spark, archive_dir, feed), feed, *columns).drop(
        "landed_at"
    )


def read_raw_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the unparsed files as one row each, with ``file_id``, ``path``, ``modified_at`` and ``content``."""
    schema = "file_id bigint, path string, modified_at timestamp_ntz, content string"
    return spark.read.schema(schema).parquet(f"{archive_dir}/{RAW_FILES_TABLE}")


def union_table_reports(
    spark: SparkSession,
    archive_dir: str,
    build_report: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Run ``build_report`` on each of the six tables and union the results, with ``table_name`` as the first column."""
    return union_all(
        build_report(read_archive(spark, archive_dir, feed), feed).select(
            F.lit(feed.archive_name).alias("table_name"), "*"
        )
        for feed in FEEDS.values()
    )


def get_latest_rows(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the latest row per non-null key, selecting the key, ``columns`` (default: all) and ``landed_at``.

    Ties on ``landed_at`` are broken by the business columns in schema order. Columns after the
    last requested one cannot affect the result, so they are pruned.
    """
    output_columns = list(columns) or feed.columns[1:]
    ranking_columns = feed.columns[: max(map(feed.columns.index, output_columns)) + 1]
    keyed_df = df.filter(F.col(feed.key).isNotNull()).select(
        *ranking_columns, "landed_at"
    )
    return first_per_key(keyed_df, [feed.key], F.desc("landed_at")).select(
        feed.key, *output_columns, "landed_at"
    )


def landed_between(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to rows where ``after < landed_at <= until`` (UTC). None leaves that side unbounded."""
    if after is not None:
        df = df.filter(F.col("landed_at") > timestamp_ntz_literal(after))
    return (
        df
        if until is None
        else df.filter(F.col("landed_at") <= timestamp_ntz_literal(until))
    )


def split_by_landing(df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split by ``landed_at`` into one DataFrame per ascending cutoff (inclusive), plus one for the remaining rows."""
    return [
        landed_between(df, after, until)
        for after, until in pairwise([None, *cutoffs, None])
    ]
