"""End-to-end pipeline under one root directory: six incremental loads followed by the KPIs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, Feed
from bankstrata.operators.frames import union_all
from bankstrata.plans.controls import CONTROL_TOTALS, MONEY_TOTALS, compute_table_totals
from bankstrata.plans.gold.kpis import compute_kpi, get_report_kpi_names
from bankstrata.plans.incremental import LoadReport
from bankstrata.plans.silver.loads import SilverLoad
from bankstrata.runtime import run_in_parallel
from bankstrata.sources.tables import SnapshotTable


class Lakehouse:
    """Runs the pipeline over the ``bronze``, ``silver``, ``gold`` and ``checkpoints`` directories under ``root``.

    ``strict`` selects the strict schemas, cleaning rules and KPIs. Keep it and ``silver_format`` the
    same for all runs on one root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        silver_format: str = "parquet",
        feeds: Iterable[Feed] = FEEDS.values(),
    ):
        self.spark = spark
        self.bronze_dir = f"{root}/bronze"
        directories = (self.bronze_dir, f"{root}/silver", f"{root}/checkpoints")
        self.loads = {
            feed.name: SilverLoad(spark, feed, *directories, strict, silver_format)
            for feed in feeds
        }
        self.gold = {
            name: SnapshotTable(spark, f"{root}/gold/{name}")
            for name in get_report_kpi_names(strict)
        }

    def run(self, started_at: datetime | None = None) -> list[LoadReport]:
        """Load all feeds up to a shared cutoff, then fully refresh every gold table from silver."""
        started_at = started_at or datetime.now(UTC)
        reports = run_in_parallel(
            self.spark, lambda load: load.run(started_at), self.loads.values()
        )
        silver = self.read_silver()

        def refresh_gold_table(name: str) -> None:
            self.gold[name].overwrite(compute_kpi(name, lambda feed: silver[feed.name]))

        run_in_parallel(self.spark, refresh_gold_table, self.gold)
        return reports

    def read_silver(self) -> dict[str, DataFrame]:
        """Read the silver tables, keyed by name."""
        return dict(
            zip(
                self.loads,
                run_in_parallel(
                    self.spark, SilverLoad.read_silver, self.loads.values()
                ),
            )
        )

    def read_gold(self) -> dict[str, DataFrame]:
        """Read the gold tables, keyed by name."""
        return dict(
            zip(
                self.gold,
                run_in_parallel(self.spark, SnapshotTable.read, self.gold.values()),
            )
        )

    def control_totals(self) -> DataFrame:
        """Return ``layer``, ``table_name``, ``row_count`` and ``control_total`` for every stored table."""
        return self._totals(CONTROL_TOTALS, "control_total")

    def money_totals(self) -> DataFrame:
        """Return ``layer``, ``table_name``, ``row_count`` and, where applicable, ``money_total`` for every table."""
        return self._totals(MONEY_TOTALS, "money_total")

    def _totals(self, measures: Mapping[str, str], total_name: str) -> DataFrame:
        return union_all(
            compute_table_totals(tables, measures, total_name).select(
                F.lit(layer).alias("layer"), "*"
            )
            for layer, tables in {
                "silver": self.read_silver(),
                "gold": self.read_gold(),
            }.items()
        )
