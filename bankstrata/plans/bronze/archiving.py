"""Build the bronze archive from source files. Reports, audits, merges and models read from this archive.

Text is parsed once here, so downstream jobs read Parquet and benefit from column pruning.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, Feed
from bankstrata.functions.dates import timestamp_ntz_literal
from bankstrata.operators.frames import count_by_keys
from bankstrata.operators.missing import observe_nulls
from bankstrata.plans.incremental import IncrementalLoad, LoadReport
from bankstrata.runtime import run_in_parallel
from bankstrata.sources.archive import (
    RAW_FILES_TABLE,
    archive_path,
    union_table_reports,
    read_raw_files,
)
from bankstrata.sources.bronze import Increment
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.listing import list_files
from bankstrata.sources.scans import FileSet
from bankstrata.sources.tables import BatchTable


class ArchiveLoad(IncrementalLoad):
    """Appends a feed's new bronze files to its archive table. Checkpoints are stored inside the archive."""

    def __init__(
        self, spark: SparkSession, feed: Feed, bronze_dir: str, archive_dir: str
    ):
        table = BatchTable(spark, archive_path(archive_dir, feed))
        super().__init__(spark, feed, bronze_dir, table, f"{archive_dir}/checkpoints")

    def prepare(self, increment: Increment, null_observation: Observation) -> DataFrame:
        """Return the increment's rows unchanged, with each row's source file and landing time."""
        df = increment.landed_rows.select(
            *self.feed.columns, F.col("path").alias("source_file"), "landed_at"
        )
        return observe_nulls(df, null_observation)


def archive_feeds(
    spark: SparkSession,
    bronze_dir: str,
    archive_dir: str,
    started_at: datetime | None = None,
    feeds: Iterable[Feed] = FEEDS.values(),
) -> list[LoadReport]:
    """Archive each feed's new files up to a shared cutoff time. A feed with no files gets an empty table."""
    started_at = started_at or datetime.now(UTC)

    def archive_feed(feed: Feed) -> LoadReport:
        Folder(spark, archive_path(archive_dir, feed)).create()
        return ArchiveLoad(spark, feed, bronze_dir, archive_dir).run(started_at)

    return run_in_parallel(spark, archive_feed, feeds)


def list_archived_uploads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``table_name``, ``source_file``, ``landed_at`` and ``row_count`` for every archived upload."""
    return union_table_reports(
        spark,
        archive_dir,
        lambda df, _: count_by_keys(df, "source_file", "landed_at", name="row_count"),
    )


def snapshot_raw_files(
    spark: SparkSession,
    bronze_dir: str,
    archive_dir: str,
    after: datetime | None = None,
) -> DataFrame:
    """Store and return the bronze files modified after a UTC time as unparsed text for the file audits.

    Snapshots are never overwritten, so ``archive_dir`` must not already contain one.
    """
    empty_files = list_files(spark, bronze_dir).filter(F.col("size_bytes") == 0)
    if after is not None:
        empty_files = empty_files.filter(
            F.col("modified_at") > timestamp_ntz_literal(after)
        )
    non_empty_files = FileSet(spark, bronze_dir, after=after).read(
        lambda reader, folders: reader.load(folders, "binaryFile")
        .filter("length > 0")
        .select("content"),
        lambda files: files.filter(F.length("content") > 0),
    )

    files = empty_files.select("path", "modified_at", F.lit("").alias("content")).union(
        non_empty_files.select("path", "landed_at", F.col("content").cast("string"))
    )
    files.select(F.xxhash64("path").alias("file_id"), "*").write.parquet(
        f"{archive_dir}/{RAW_FILES_TABLE}"
    )
    return read_raw_files(spark, archive_dir)
