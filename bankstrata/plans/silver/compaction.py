"""Compact the small files left by appends into a few large files per monthly partition."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_start
from bankstrata.functions.money import sum_finite
from bankstrata.runtime import get_shuffle_partitions
from bankstrata.sources.tables import SnapshotTable

# The maximum corresponds to a few hundred megabytes of Parquet. Smaller files are only written to keep all
# cores busy.
MAX_ROWS_PER_FILE = 10_000_000
MIN_ROWS_PER_FILE = 50_000


class RowCountMismatchError(RuntimeError):
    """The compacted table's row count differs from that of its input."""


def compact_by_month(transactions: DataFrame, table_dir: str) -> None:
    """Write transactions partitioned by month, committing only if the input and output row counts match.

    Rows are range-partitioned by date so that tasks get similar row counts. A low-volume month thus ends up in
    one file and a high-volume month in many. Files are sorted by time, which enables data skipping on date filters.
    """
    spark = transactions.sparkSession
    expected_count = transactions.count()

    def validate_row_count(written: DataFrame) -> None:
        if (actual_count := written.count()) != expected_count:
            raise RowCountMismatchError(
                f"read {expected_count} rows but wrote {actual_count}; {table_dir} stays as it was"
            )

    parallelism = min(
        get_shuffle_partitions(spark), expected_count // MIN_ROWS_PER_FILE
    )
    num_partitions = max(1, parallelism, math.ceil(expected_count / MAX_ROWS_PER_FILE))
    by_month = (
        # Salt by source file and partition so that rows with equal or null timestamps can span range partitions.
        transactions.withColumn(
            "_origin", F.hash(F.input_file_name(), F.spark_partition_id())
        )
        .repartitionByRange(num_partitions, "transaction_date", "_origin")
        .drop("_origin")
        .withColumn("month_start", month_start("transaction_date"))
        .sortWithinPartitions("month_start", "transaction_date")
    )
    SnapshotTable(spark, table_dir, "month_start").overwrite(
        by_month, check=validate_row_count
    )


def summarize_monthly_partitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the row, account and file counts and total amount per month. Undated rows have a null month."""
    transactions = SnapshotTable(spark, table_dir).read()
    account_totals = transactions.groupBy("month_start", "account_id").agg(
        F.count("*").alias("rows"), sum_finite("amount").alias("amount")
    )
    files = transactions.select(
        "month_start", F.input_file_name().alias("file")
    ).distinct()
    return (
        account_totals.unionByName(files, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("account_id").alias("account_count"),
            F.sum("amount").alias("amount_total"),
            F.count("file").alias("file_count"),
        )
    )
