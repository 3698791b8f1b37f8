"""Streaming jobs that append to the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.functions.dates import month_start
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.plans.silver.cleaning import clean
from bankstrata.plans.silver.loads import read_silver_table
from bankstrata.sources.bronze import stream_feed
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.tables import BatchTable
from bankstrata.streaming.runner import store_batches


class SilverStream:
    """Cleans a feed's new bronze files and loads each exactly once into ``<silver_dir>/<feed>``.

    All files found at startup form one batch, numbered in ``arrival_no``, because deduplication and statistics
    are computed per batch. Files are tracked by path rather than modification time: unlike ``SilverLoad``, this
    picks up files copied in with an old timestamp and ignores re-uploaded files.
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
    ):
        self.spark = spark
        self.feed = feed.strict() if strict else feed
        self.bronze_dir = bronze_dir
        self.checkpoint_dir = checkpoint_dir
        self.strict = strict
        self.table = BatchTable(
            spark, f"{silver_dir}/{feed.name}", "arrival_no", silver_format
        )

    def run(self) -> None:
        """Resume from the checkpoint, load any new files, and stop."""
        if Folder(self.spark, f"{self.bronze_dir}/{self.feed.name}").exists():
            store_batches(
                stream_feed(self.spark, self.bronze_dir, self.feed),
                self._store,
                self.checkpoint_dir,
            )

    def read_silver(self) -> DataFrame:
        """Return all rows loaded so far, including their ``arrival_no``."""
        return read_silver_table(self.table, self.feed, self.strict)

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.append(clean(batch_df, self.feed, self.strict), batch_no)


def deduplicate_transactions(
    transactions: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append each distinct transaction record once, however late its duplicates arrive, and return the table.

    Without a watermark, a state store would grow as large as the table and receive all duplicates of a record in
    one task, so the target table serves as the state instead. Only the month partitions in the batch are scanned,
    and only existing rows that may match a batch row are shuffled. Duplicates are combined before the shuffle.
    """
    records_df = transactions.select(
        *TRANSACTIONS.columns, month_start("transaction_date").alias("month_start")
    )
    table = BatchTable(
        transactions.sparkSession, table_dir, "batch_no", partition_column="month_start"
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        existing_df, _ = split_by_keys(
            table.read(batch_df.schema, table.touched_by(batch_df)),
            batch_df,
            TRANSACTIONS.columns,
        )
        combined_df = batch_df.withColumn("batch_no", F.lit(batch_no)).unionByName(
            existing_df
        )
        first_seen_df = combined_df.groupBy(*batch_df.columns).agg(
            F.min("batch_no").alias("batch_no")
        )
        table.append(
            first_seen_df.filter(F.col("batch_no") == batch_no).drop("batch_no"),
            batch_no,
        )

    store_batches(records_df, write_batch, checkpoint_dir)
    return table.read(records_df.schema).select(*TRANSACTIONS.columns)
