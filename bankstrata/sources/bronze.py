"""Typed readers for the files in a bronze folder.

A feed's data files are found recursively under ``<bronze>/<feed>/``, excluding its ``last_run/`` folder,
and must end in the feed's extension (case-sensitive). File names are otherwise unrestricted.

Parsing is permissive: a malformed field becomes null and its row is kept. CSV fields are mapped by
position, ignoring the header. JSON keys must match their declared name exactly, and a line that is
not exactly one JSON object produces one all-null row.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bankstrata.feeds import FEEDS, Feed, Field
from bankstrata.functions.dates import to_naive_utc
from bankstrata.functions.parsing import (
    split_non_blank_lines,
    has_content,
    is_json_object,
    parse_as,
)
from bankstrata.operators.frames import empty_frame
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.scans import (
    FileSet,
    parse_csv_records,
    has_hidden_names,
    with_path,
)

log = logging.getLogger(__name__)

# Legacy loaders stored their checkpoint files in this subfolder of each feed.
LEGACY_CHECKPOINT_FOLDER = "last_run"
# By default a file stream silently skips files that are a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Increment:
    """The rows from files that arrived since a checkpoint, and the checkpoint to commit after loading them.

    ``landed_rows`` has ``path``, the business columns and the file's modification time as ``landed_at``.
    """

    landed_rows: DataFrame
    next_checkpoint: datetime

    @property
    def rows(self) -> DataFrame:
        """The rows with only ``path`` and the business columns."""
        return self.landed_rows.drop("landed_at")


def read_feed(spark: SparkSession, bronze_dir: str, feed: Feed) -> DataFrame:
    """Read all of a feed's data files, returning ``path`` and the business columns."""
    return _read_files(spark, bronze_dir, feed).drop("landed_at")


def read_increment(
    spark: SparkSession,
    bronze_dir: str,
    feed: Feed,
    checkpoint: datetime | None,
    started_at: datetime | None = None,
) -> Increment:
    """Read the increment for a run starting at ``started_at`` (UTC, default: now) without committing anything.

    A file modified exactly at the start time is included. Files that arrive during the run are
    left for the next one, so no file is loaded twice. Both bounds are checked against file
    metadata, so files outside the range are never opened.
    """
    until = to_naive_utc(started_at or datetime.now(UTC))
    return Increment(_read_files(spark, bronze_dir, feed, checkpoint, until), until)


def stream_feed(spark: SparkSession, bronze_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's business columns, processing each path once regardless of its modification time.

    File streams ignore names starting with ``_`` or ``.``, so a warning is logged if any exist. Such files are
    picked up as soon as they are renamed.
    """
    extension = f".{feed.file_format}"
    if has_hidden_names(Folder(spark, bronze_dir), feed.name, extension):
        log.warning(
            "%s/%s has names beginning with _ or . that wait to be renamed",
            bronze_dir,
            feed.name,
        )
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{extension}",
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    raw_df = _load_raw_rows(reader, f"{bronze_dir}/{feed.name}", feed)
    return _apply_feed_schema(
        with_path(raw_df, bronze_dir, f"{feed.name}/{LEGACY_CHECKPOINT_FOLDER}"), feed
    ).drop("path")


def data_files(
    spark: SparkSession, bronze_dir: str, table_name: str, file_format: str
) -> FileSet:
    """Return a table's data files. The table's folder must exist."""
    return FileSet(
        spark,
        bronze_dir,
        [table_name],
        f".{file_format}",
        f"{table_name}/{LEGACY_CHECKPOINT_FOLDER}",
    )


def feed_name_from_path(path: Column, feeds: Iterable[Feed] = FEEDS.values()) -> Column:
    """Return the feed name for a path relative to the bronze folder, or null if it is not a feed's data file."""
    return F.coalesce(
        *[
            F.when(
                path.startswith(f"{feed.name}/")
                & ~path.startswith(f"{feed.name}/{LEGACY_CHECKPOINT_FOLDER}/")
                & path.endswith(f".{feed.file_format}"),
                feed.name,
            )
            for feed in feeds
        ]
    )


def _read_files(
    spark: SparkSession,
    bronze_dir: str,
    feed: Feed,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    if not Folder(spark, f"{bronze_dir}/{feed.name}").exists():
        return empty_frame(
            spark, f"path string, {feed.schema}, landed_at timestamp_ntz"
        )
    files = replace(
        data_files(spark, bronze_dir, feed.name, feed.file_format),
        after=after,
        until=until,
    )
    # Only Spark's file reader can detect record boundaries in multiline CSV.
    parser = (
        None
        if feed.multiline and feed.file_format == "csv"
        else partial(_parse_packed_files, feed=feed)
    )
    return _apply_feed_schema(
        files.read(partial(_load_raw_rows, feed=feed), parser), feed, "landed_at"
    )


def _load_raw_rows(
    reader: DataFrameReader | DataStreamReader, folders: str | list[str], feed: Feed
) -> DataFrame:
    """Load CSV fields as strings, or JSON as raw lines, as Spark's JSON reader would parse non-objects into rows."""
    if feed.file_format == "json":
        return reader.text(folders)
    schema = ", ".join(f"`{field.declared}` string" for field in feed.fields)
    return reader.csv(
        folders, schema, header=True, multiLine=feed.multiline, mode="PERMISSIVE"
    )


def _parse_packed_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ``content`` of packed files into the row format of ``_load_raw_rows``."""
    if feed.file_format == "json":
        return files.withColumn(
            "value", F.explode(split_non_blank_lines(F.col("content")))
        )
    return parse_csv_records(files, [field.declared for field in feed.fields])


def _apply_feed_schema(raw_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Select ``path``, the typed business columns and ``extra_columns`` from the output of ``_load_raw_rows``."""
    if feed.file_format == "csv":
        return raw_df.select(
            "path",
            *[_cast_field(feed, field).alias(field.name) for field in feed.fields],
            *extra_columns,
        )
    line = F.col("value")
    schema = ", ".join(f"`{field.declared}` {field.type}" for field in feed.fields)
    record = F.from_json(line, schema, {"allowNonNumericNumbers": feed.json_nan})
    # Use a generator to parse each line once. A plain expression would be duplicated in every filter on its fields.
    parsed_columns = F.inline(
        F.array(F.when(is_json_object(line, feed.json_nan), record))
    ).alias(*feed.columns)
    return raw_df.filter(has_content(line)).select(
        "path", parsed_columns, *extra_columns
    )


def _cast_field(feed: Feed, field: Field) -> Column:
    value = F.col(field.declared)
    if field.type == "timestamp_ntz" and feed.timestamp_format:
        options = {"timestampNTZFormat": feed.timestamp_format, "sep": "\x1f"}
        return F.from_csv(value, "time timestamp_ntz", options)["time"]
    return parse_as(value, field.type)
