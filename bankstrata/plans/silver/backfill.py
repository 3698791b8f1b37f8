"""Backfill past silver loads from their bronze files after the cleaning rules change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Observation, SparkSession

from bankstrata.feeds import Feed
from bankstrata.operators.missing import ROW_COUNT
from bankstrata.plans.silver.cleaning import clean
from bankstrata.sources.bronze import read_increment
from bankstrata.sources.tables import BatchTable


class MissingBronzeFilesError(RuntimeError):
    """A past run's bronze files contain fewer rows than were originally loaded. Its silver rows are left unchanged."""


def backfill_silver(
    spark: SparkSession,
    feed: Feed,
    bronze_dir: str,
    silver_dir: str,
    runs: range,
    strict: bool = False,
    silver_format: str = "parquet",
    allow_fewer_rows: bool = False,
) -> list[int]:
    """Reprocess past ``runs`` of a ``SilverLoad``, replace their rows and return the backfilled run numbers.

    Each batch records its load period, so only that period's files are read and no checkpoint is modified. Each run
    is replaced atomically and keeps its previous rows until then. No-op runs and full reloads are skipped.

    Files that have since expired or been re-uploaded no longer fall in the period. Since their rows would be lost,
    a lower row count raises ``MissingBronzeFilesError`` unless ``allow_fewer_rows`` is set.
    """
    table = BatchTable(spark, f"{silver_dir}/{feed.name}", file_format=silver_format)
    feed = feed.strict() if strict else feed
    metadata_by_run = {
        run_no: table.note(run_no) for run_no in table.numbers() if run_no in runs
    }
    loads = {
        run_no: metadata
        for run_no, metadata in metadata_by_run.items()
        if "loaded_until" in metadata
    }
    for run_no, metadata in loads.items():
        period = {bound: metadata[bound] for bound in ("loaded_after", "loaded_until")}
        after, until = (
            timestamp and datetime.fromisoformat(timestamp)
            for timestamp in period.values()
        )
        bronze_df = read_increment(spark, bronze_dir, feed, after, until).rows
        observation = None if bronze_df.isEmpty() else Observation()
        silver_df = clean(bronze_df, feed, strict, observation)
        table.require_fit(silver_df)
        staged = table.stage(silver_df, run_no)

        null_counts = dict(observation.get) if observation else {}
        row_count = null_counts.pop(ROW_COUNT, 0)
        if row_count < metadata["row_count"] and not allow_fewer_rows:
            raise MissingBronzeFilesError(
                f"run {run_no} of {feed.name} read {metadata['row_count']} rows, but now {row_count}"
            )
        table.publish(
            staged, replace=True, **period, row_count=row_count, null_counts=null_counts
        )
    return list(loads)
