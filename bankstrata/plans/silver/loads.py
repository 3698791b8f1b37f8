"""Incremental load of a single feed from bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from bankstrata.feeds import Feed
from bankstrata.plans.incremental import IncrementalLoad
from bankstrata.plans.silver.cleaning import clean, silver_schema
from bankstrata.sources.bronze import Increment
from bankstrata.sources.tables import BatchTable


class SilverLoad(IncrementalLoad):
    """Cleans a feed's new bronze files and writes them to ``<silver_dir>/<feed>`` as Parquet or CSV with a header.

    ``strict`` selects the strict schema and cleaning rules. Keep it and ``silver_format`` the same for
    all runs on a table. ``expose`` is passed through to ``BatchTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        bronze_dir: str,
        silver_dir: str,
        checkpoint_dir: str,
        strict: bool = False,
        silver_format: str = "parquet",
        expose: bool = True,
    ):
        silver_table = BatchTable(
            spark, f"{silver_dir}/{feed.name}", file_format=silver_format, expose=expose
        )
        super().__init__(
            spark,
            feed.strict() if strict else feed,
            bronze_dir,
            silver_table,
            checkpoint_dir,
        )
        self.strict = strict

    def prepare(self, increment: Increment, null_observation: Observation) -> DataFrame:
        """Clean the increment as a single batch."""
        return clean(increment.rows, self.feed, self.strict, null_observation)

    def read_silver(self) -> DataFrame:
        """Read all rows loaded so far, including their ``run_no``."""
        return read_silver_table(self.table, self.feed, self.strict)


def read_silver_table(table: BatchTable, feed: Feed, strict: bool) -> DataFrame:
    """Read a feed's silver table, or return an empty DataFrame with the silver schema if it has no batches yet."""
    return (
        table.read()
        if table.last_number()
        else table.read(silver_schema(table.spark, feed, strict))
    )
