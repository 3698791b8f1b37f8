"""Publish silver transactions and their monthly totals to object storage without relying on directory renames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.plans.controls import compute_table_totals
from bankstrata.plans.silver.loads import SilverLoad
from bankstrata.plans.silver.merges import add_up_months, as_monthly_totals
from bankstrata.sources.tables import SnapshotTable


class TransactionPublisher:
    """Appends new transaction files to silver and overwrites gold with the totals per account and month.

    All directories may be object store URIs. Each write is committed atomically through one small commit file,
    so readers never see a partial write. All state is persisted: rerun to recover from a failure at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        silver_dir: str,
        gold_dir: str,
        checkpoint_dir: str,
        feed: Feed = TRANSACTIONS,
    ):
        self.load = SilverLoad(
            spark, feed, bronze_dir, silver_dir, checkpoint_dir, expose=False
        )
        self.gold = SnapshotTable(spark, f"{gold_dir}/monthly_totals")

    def run(self, started_at: datetime | None = None) -> None:
        """Load the files modified up to ``started_at`` (UTC, default: now), then rebuild gold from all of silver."""
        self.load.run(started_at)
        self.gold.overwrite(
            add_up_months(as_monthly_totals(self.load.read_silver(), F.col("run_no")))
        )

    def control_totals(self) -> DataFrame:
        """Return ``layer``, ``row_count`` and ``amount_total`` for both tables as currently published."""
        tables = {
            "silver": self.load.read_silver(),
            "gold": self.gold.read("amount_total double"),
        }
        totals = compute_table_totals(
            tables, {"silver": "amount", "gold": "amount_total"}, "amount_total"
        )
        return totals.withColumnRenamed("table_name", "layer")

    def leftover_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories of failed writes and superseded gold versions for a retention job to expire between runs."""
        return self.load.table.leftover_folders() + self.gold.superseded_folders(
            keep_versions
        )
