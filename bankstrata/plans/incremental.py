"""Incremental loads that append each new bronze file to a table exactly once."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from bankstrata.feeds import Feed
from bankstrata.operators.missing import ROW_COUNT
from bankstrata.sources.bronze import Increment, read_increment
from bankstrata.sources.checkpoints import Checkpoint, CheckpointStore
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.tables import BatchTable

log = logging.getLogger(__name__)


class NullLimitExceededError(RuntimeError):
    """Raised when a batch exceeds its feed's null limits. Nothing is published and the checkpoint is unchanged."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one run. ``null_counts`` is computed over ``row_count`` rows, and is None if no rows arrived."""

    table_name: str
    run_no: int
    checkpoint_before: datetime | None
    started_at: datetime
    row_count: int
    null_counts: dict[str, int] | None


class IncrementalLoad(ABC):
    """Appends the files that landed in ``<bronze_dir>/<feed>`` since the last run to ``table`` as one batch.

    A run stages the batch, validates it against the feed's null limits and publishes it before advancing
    the checkpoint, so a failure never skips a file. The batch metadata records which files it covers, so a
    failure before the last step never loads one twice. All state is persisted: rerun to recover.

    A file that is modified again is treated as new, and its rows are appended again.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        bronze_dir: str,
        table: BatchTable,
        checkpoint_dir: str,
    ):
        self.spark = spark
        self.feed = feed
        self.bronze_dir = bronze_dir
        self.table = table
        self.checkpoints = CheckpointStore(spark, checkpoint_dir)

    @abstractmethod
    def prepare(self, increment: Increment, observation: Observation) -> DataFrame:
        """Return the rows to write, with ``observation`` attached to count nulls (see ``observe_nulls``)."""

    def run(self, started_at: datetime | None = None) -> LoadReport:
        """Load the files modified up to ``started_at`` (UTC, default: now) and advance the checkpoint to that time.

        If uploads become visible some time after their modification time, set ``started_at`` back by
        at least that delay.
        """
        # A mistyped or unmounted directory would look empty, and the checkpoint would advance past its files.
        Folder(self.spark, self.bronze_dir).require()
        checkpoint = recover_checkpoint(self.checkpoints, self.feed.name, self.table)
        run_no = max(checkpoint.run_count, self.table.last_number()) + 1
        increment = read_increment(
            self.spark, self.bronze_dir, self.feed, checkpoint.last_run, started_at
        )
        counts = (
            (0, None)
            if increment.landed_rows.isEmpty()
            else self._store(increment, run_no, checkpoint.last_run)
        )
        self.checkpoints.advance(self.feed.name, increment.next_checkpoint)

        report = LoadReport(
            self.feed.name,
            run_no,
            checkpoint.last_run,
            increment.next_checkpoint,
            *counts,
        )
        log.info("%s", report)
        return report

    def null_report(self) -> DataFrame:
        """Return ``run_no``, ``column_name``, ``row_count`` and ``null_count`` for each run that wrote rows."""
        metadata_by_run = {
            run_no: self.table.note(run_no) for run_no in self.table.numbers()
        }
        counts = [
            (run_no, name, metadata["row_count"], null_count)
            for run_no, metadata in metadata_by_run.items()
            for name, null_count in metadata.get("null_counts", {}).items()
        ]
        return self.spark.createDataFrame(
            counts, "run_no int, column_name string, row_count long, null_count long"
        )

    def _store(
        self, increment: Increment, run_no: int, after: datetime | None
    ) -> tuple[int, dict[str, int]]:
        observation = Observation()
        batch_df = self.prepare(increment, observation)
        self.table.require_fit(batch_df)
        staged = self.table.stage(batch_df, run_no)
        metrics = observation.get
        row_count = metrics[ROW_COUNT]
        null_counts = {name: metrics[name] for name in self.feed.columns}

        for field in self.feed.fields:
            if row_count and null_counts[field.name] / row_count > field.max_null_share:
                raise NullLimitExceededError(
                    f"{self.feed.name}.{field.name} is null in {null_counts[field.name]} of {row_count} new rows;"
                    f" they can be inspected in {self.table.root}/{staged.folder}"
                )

        period = {
            "loaded_after": after and after.isoformat(),
            "loaded_until": increment.next_checkpoint.isoformat(),
        }
        self.table.publish(
            staged, **period, row_count=row_count, null_counts=null_counts
        )
        return row_count, null_counts


def recover_checkpoint(
    checkpoints: CheckpointStore, table_name: str, table: BatchTable
) -> Checkpoint:
    """Return a feed's checkpoint, advancing it first if a run failed after publishing its batch to ``table``."""
    checkpoint = checkpoints.read(table_name)
    # Full reloads append to the same tables, but their batches cover no bronze files.
    batch_metadata = (table.note(batch_no) for batch_no in reversed(table.numbers()))
    watermark = next(
        (
            metadata["loaded_until"]
            for metadata in batch_metadata
            if "loaded_until" in metadata
        ),
        None,
    )
    if watermark is None:
        return checkpoint
    loaded_until = datetime.fromisoformat(watermark)
    if checkpoint.covers(loaded_until):
        return checkpoint
    table.expose()
    return checkpoints.advance(table_name, loaded_until)
