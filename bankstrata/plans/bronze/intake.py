"""Track newly arrived files across all feeds using only file metadata."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS
from bankstrata.functions.dates import timestamp_ntz_literal, to_naive_utc
from bankstrata.operators.frames import count_by_keys
from bankstrata.plans.incremental import recover_checkpoint
from bankstrata.sources.bronze import feed_name_from_path
from bankstrata.sources.checkpoints import CheckpointStore
from bankstrata.sources.listing import list_files
from bankstrata.sources.tables import BatchTable


def list_changed_files(
    spark: SparkSession, bronze_dir: str, checkpoint_dir: str, started_at: datetime
) -> DataFrame:
    """List the data files that a run starting at ``started_at`` (UTC) would ingest, including empty files.

    Returns ``table_name``, ``path``, ``modified_at`` and ``size_bytes``.
    """
    last_runs = CheckpointStore(spark, checkpoint_dir).last_runs(FEEDS)
    return _list_files_between(spark, bronze_dir, last_runs, started_at)


def register_new_files(
    spark: SparkSession,
    bronze_dir: str,
    checkpoint_dir: str,
    manifest_dir: str,
    started_at: datetime,
) -> DataFrame:
    """Append new files to a manifest, then advance every feed's checkpoint, even if no files arrived.

    Intended for consumers that fetch the files themselves. Use a dedicated checkpoint directory, because
    a load sharing it would skip the registered files. Safe to rerun after a failure.

    Returns ``run_no``, ``table_name``, ``checkpoint_before``, ``new_files`` and ``checkpoint_after`` per feed.
    """
    checkpoints = CheckpointStore(spark, checkpoint_dir)
    manifest = BatchTable(spark, manifest_dir)
    run_no = manifest.last_number() + 1

    checkpoints_before = {
        name: recover_checkpoint(checkpoints, name, manifest).last_run for name in FEEDS
    }
    new_files = manifest.stage(
        _list_files_between(spark, bronze_dir, checkpoints_before, started_at), run_no
    )
    manifest.publish(new_files, loaded_until=to_naive_utc(started_at).isoformat())
    checkpoints_after = {
        name: checkpoints.advance(name, started_at).last_run for name in FEEDS
    }

    feeds = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FEEDS))).alias("table_name")
    )
    file_counts = count_by_keys(
        manifest.read().filter(F.col("run_no") == run_no),
        "table_name",
        name="new_files",
    )
    return feeds.join(file_counts, "table_name", "left").select(
        F.lit(run_no).alias("run_no"),
        "table_name",
        _timestamp_per_table(checkpoints_before).alias("checkpoint_before"),
        F.coalesce("new_files", F.lit(0)).alias("new_files"),
        _timestamp_per_table(checkpoints_after).alias("checkpoint_after"),
    )


def _list_files_between(
    spark: SparkSession,
    bronze_dir: str,
    last_runs: Mapping[str, datetime | None],
    started_at: datetime,
) -> DataFrame:
    modified_at = F.col("modified_at")
    last_run = _timestamp_per_table(last_runs)
    return (
        list_files(spark, bronze_dir, list(FEEDS))
        .select(feed_name_from_path(F.col("path")).alias("table_name"), "*")
        .filter(F.col("table_name").isNotNull())
        .filter(
            (last_run.isNull() | (modified_at > last_run))
            & (modified_at <= timestamp_ntz_literal(started_at))
        )
    )


def _timestamp_per_table(timestamps: Mapping[str, datetime | None]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("table_name") == name, timestamp_ntz_literal(ts))
            for name, ts in timestamps.items()
        ]
    )
