"""Checkpoints that track when each feed was last loaded."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS
from bankstrata.functions.dates import to_naive_utc
from bankstrata.functions.parsing import parse_as
from bankstrata.operators.frames import empty_frame
from bankstrata.sources.bronze import LEGACY_CHECKPOINT_FOLDER
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.listing import list_files
from bankstrata.sources.scans import FileSet, parse_csv_records

_RUN_FILE = "run-{}.json"


@dataclass(frozen=True)
class Checkpoint:
    """The start time (UTC) of a table's latest completed run, if any, and the number of completed runs."""

    last_run: datetime | None
    run_count: int

    def covers(self, timestamp: datetime) -> bool:
        """Return whether a UTC timestamp is at or before this checkpoint."""
        return self.last_run is not None and timestamp <= self.last_run


class CheckpointStore:
    """Stores each feed's completed runs as one small JSON file per run in ``<root>/table_name=<feed>``.

    The store is append-only and writes are atomic, so an interrupted run leaves the previous checkpoint
    readable. Each file records the high-water mark of the start times, so a checkpoint never moves
    backwards and reading it opens one file regardless of the run count. ``spark.read.json(root)``
    returns the full history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table_name: str) -> Checkpoint:
        """Read a feed's latest checkpoint."""
        return self.after_run(
            table_name, self._folder_of(table_name).count(_RUN_FILE.format("*"))
        )

    def after_run(self, table_name: str, run_no: int) -> Checkpoint:
        """Read a feed's checkpoint as of the end of a run. Run numbers start at 1, so 0 returns the initial state."""
        if run_no == 0:
            return Checkpoint(None, 0)
        run_record = json.loads(
            self._folder_of(table_name).read_text(_RUN_FILE.format(run_no))
        )
        return Checkpoint(datetime.fromisoformat(run_record["last_run"]), run_no)

    def last_runs(self, table_names: Iterable[str]) -> dict[str, datetime | None]:
        """Return the checkpoint timestamp of each given feed."""
        return {name: self.read(name).last_run for name in table_names}

    def advance(self, table_name: str, started_at: datetime) -> Checkpoint:
        """Record a completed run and return the new checkpoint. Safe to call concurrently for different feeds."""
        previous = self.read(table_name)
        started_at = to_naive_utc(started_at)
        updated = Checkpoint(
            max(previous.last_run or started_at, started_at), previous.run_count + 1
        )
        run_record = {
            "run_no": updated.run_count,
            "started_at": started_at.isoformat(),
            "last_run": updated.last_run.isoformat(),
        }
        self._folder_of(table_name).write_text(
            _RUN_FILE.format(updated.run_count), json.dumps(run_record)
        )
        return updated

    def adopt(self, runs_df: DataFrame) -> None:
        """Import another loader's checkpoints, given as ``table_name`` and ``last_run``. Unknown feeds are ignored."""
        valid_df = runs_df.filter(
            F.col("table_name").isin(list(FEEDS)) & F.col("last_run").isNotNull()
        )
        for table_name, last_run in (
            valid_df.groupBy("table_name").agg(F.max("last_run")).collect()
        ):
            self.advance(table_name, last_run)

    def _folder_of(self, table_name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/table_name={table_name}")


def read_legacy_checkpoints(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return ``table_name``, ``file_count`` and ``last_run`` for the CSV files in ``<bronze>/<table>/last_run/``.

    Legacy loaders stored their state there. Pass the result to ``CheckpointStore.adopt`` to resume
    from their checkpoints. Invalid timestamps are ignored.
    """
    folders = Folder(spark, bronze_dir).paths(f"*/{LEGACY_CHECKPOINT_FOLDER}/*")
    folders = sorted({path.rpartition("/")[0] for path in folders})
    if not folders:
        return empty_frame(
            spark, "table_name string, file_count bigint, last_run timestamp_ntz"
        )

    table_name = F.substring_index("path", "/", 1).alias("table_name")
    files_df = list_files(spark, bronze_dir, folders, spread_levels=1).filter(
        F.col("path").endswith(".csv")
    )
    raw_df = FileSet(spark, bronze_dir, folders, ".csv").read(
        lambda reader, paths: reader.csv(paths, "time string", header=True),
        lambda packed_df: parse_csv_records(packed_df, ["time"]),
    )
    timestamps_df = raw_df.select(
        table_name,
        parse_as(F.regexp_replace("time", r"Z\z", ""), "timestamp_ntz").alias(
            "last_run"
        ),
    )
    return (
        files_df.select(table_name, "path")
        .unionByName(timestamps_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(F.count("path").alias("file_count"), F.max("last_run").alias("last_run"))
    )
