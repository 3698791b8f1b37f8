"""Helpers for running Structured Streaming queries with the availableNow trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankstrata.feeds import Feed
from bankstrata.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    default_setting,
    get_shuffle_partitions,
)
from bankstrata.sources.archive import archive_path
from bankstrata.sources.bronze import UNLIMITED_FILE_AGE_OPTIONS
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.tables import published_folders

_LATE_DATA_MARKER_FILE = "rows-too-late.txt"


class LateDataError(RuntimeError):
    """Raised when a stream's watermark has dropped late rows, leaving its output incomplete."""


def stream_archive(
    spark: SparkSession,
    archive_dir: str,
    feed: Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed's archive table as a Parquet file stream, oldest files first."""
    path = archive_path(archive_dir, feed)
    if not Folder(spark, path).renames_atomically() and published_folders(
        spark, path
    ) != [path]:
        raise ValueError(
            f"a file stream cannot see the batches in {path}, whose store does not rename folders"
        )
    reader = spark.readStream.schema(feed.archive_schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def catch_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data available since the last checkpoint, then stop.

    Spark silently drops rows older than the watermark. Any such loss is recorded in a marker file in the checkpoint
    directory, and this run and all later runs raise ``LateDataError``, so a retry cannot hide an incomplete table.
    """
    folder = Folder(spark, checkpoint_dir)
    if not folder.count(_LATE_DATA_MARKER_FILE):
        # A query copies the session config at startup, and its state partition count is fixed after the first run.
        with default_setting(
            spark, SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark)
        ):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True)
                .start()
            )
        try:
            # Spark only retains progress for recent micro-batches, so poll it while the query runs.
            while not query.awaitTermination(1) and not _count_dropped_rows(query):
                pass
        finally:
            query.stop()
            if dropped_count := _count_dropped_rows(query):
                folder.write_text(_LATE_DATA_MARKER_FILE, str(dropped_count))
    if folder.count(_LATE_DATA_MARKER_FILE):
        dropped_count = folder.read_text(_LATE_DATA_MARKER_FILE)
        raise LateDataError(
            f"the stream at {checkpoint_dir} dropped {dropped_count} rows; rebuild it allowing more disorder"
        )


def store_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all available data, calling ``write_batch`` with each micro-batch and its 1-based batch number.

    After a failure, the last batch is replayed with the same number, and the tables commit each number only once.
    A checkpoint and its tables are therefore coupled: never reset one without the other.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id + 1)
    )
    catch_up(stream_df.sparkSession, writer, checkpoint_dir)


def _count_dropped_rows(query: StreamingQuery) -> int:
    return sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
