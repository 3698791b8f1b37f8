"""Tables maintained by merging each increment rather than appending it as is.

Each ``merge_*`` function takes archive rows, including ``source_file`` and ``landed_at``, and a run
number, which must increase with every merge. Merges are idempotent and atomic, so they are safe to
retry: a committed run is not reapplied, and an interrupted run leaves the table unchanged.

The remaining jobs sync a table with the archive, running one merge per period between ``cutoffs``.
``bankstrata.streaming.merging`` is the streaming equivalent. Batch and streaming jobs number their
runs independently, so use only one of them per table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from bankstrata.functions.dates import epoch_micros, month_start
from bankstrata.functions.money import sum_finite
from bankstrata.operators.frames import count_by_keys
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.operators.ranking import first_per_key
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.plans.outputs import table_path
from bankstrata.plans.periods import for_each_period
from bankstrata.runtime import materialize
from bankstrata.sources.archive import MIDYEAR, read_archive
from bankstrata.sources.tables import BatchTable, SnapshotTable

_UPLOAD_KEY_COLUMNS = ["source_file", "landed_at"]


def merge_current_accounts(increment: DataFrame, table_dir: str, run_no: int) -> None:
    """Upsert the latest row for each account, tracking its first and last landing timestamps.

    Increments may arrive out of order and may overlap.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        # Struct ordering puts nulls first, so prefix each value with an is-null flag to sort them last.
        sort_keys = [
            expr
            for name in ACCOUNTS.columns[1:]
            for expr in (F.isnull(name), F.col(name))
        ]
        latest_record = F.min(
            F.struct(-epoch_micros("last_landed"), *sort_keys, "last_landed")
        )
        merged_df = df.groupBy("account_id").agg(
            latest_record.alias("newest"), F.min("first_landed").alias("first_landed")
        )
        return merged_df.select("account_id", "first_landed", "newest.*").select(
            *df.columns
        )

    updates_df = increment.filter(F.col("account_id").isNotNull()).selectExpr(
        *ACCOUNTS.columns, "landed_at AS first_landed", "landed_at AS last_landed"
    )
    SnapshotTable(increment.sparkSession, table_dir).merge(
        updates_df, ["account_id"], get_latest_records, run_no
    )


def merge_customer_history(increment: DataFrame, table_dir: str, run_no: int) -> None:
    """Apply an SCD Type 2 merge: when a customer's attributes change, open a new version and close the previous one.

    Increments must arrive in landing order, because unchanged rows are not stored.
    """
    attributes = F.struct(*CUSTOMERS.columns[1:])
    window = Window.partitionBy("customer_id").orderBy("valid_from")

    def build_versions(df: DataFrame) -> DataFrame:
        # Deduplicate to one row per upload first, so a customer's window partition is bounded by the upload count.
        deduped_df = first_per_key(df, ["customer_id", "valid_from"])
        changed_df = deduped_df.withColumn(
            "before", F.lag(attributes).over(window)
        ).filter(~attributes.eqNullSafe(F.col("before")))
        return changed_df.select(
            *CUSTOMERS.columns,
            F.row_number().over(window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )

    updates_df = increment.filter(F.col("customer_id").isNotNull()).selectExpr(
        *CUSTOMERS.columns, "landed_at AS valid_from"
    )
    SnapshotTable(increment.sparkSession, table_dir).merge(
        updates_df, ["customer_id"], build_versions, run_no
    )


def merge_new_transactions(increment: DataFrame, table_dir: str, run_no: int) -> None:
    """Insert the earliest row for each new transaction id. Existing rows are never updated."""
    table = BatchTable(increment.sparkSession, table_dir)
    keyed_df = increment.filter(F.col("transaction_id").isNotNull()).select(
        *TRANSACTIONS.columns, "landed_at"
    )
    earliest_df = first_per_key(keyed_df, ["transaction_id"], F.asc("landed_at"))
    existing_df, _ = split_by_keys(
        table.read(keyed_df.schema), keyed_df, ["transaction_id"]
    )
    table.append(earliest_df.join(existing_df, "transaction_id", "anti"), run_no)


def merge_monthly_totals(increment: DataFrame, table_dir: str, run_no: int) -> None:
    """Merge transactions into the totals per account and month, rewriting only the affected month partitions."""
    table = SnapshotTable(increment.sparkSession, table_dir, "month_start")
    table.merge(
        as_monthly_totals(increment, F.lit(run_no)),
        ["account_id", "month_start"],
        add_up_months,
        run_no,
    )


def as_monthly_totals(transactions_df: DataFrame, run_no: Column) -> DataFrame:
    """Convert each transaction with an account and a date to a partial aggregate for ``add_up_months``."""
    return transactions_df.dropna(subset=["account_id", "transaction_date"]).select(
        "account_id",
        month_start("transaction_date").alias("month_start"),
        F.lit(1).cast("bigint").alias("transaction_count"),
        F.col("amount").alias("amount_total"),
        run_no.alias("last_run_no"),
    )


def add_up_months(totals: DataFrame) -> DataFrame:
    """Aggregate totals by account and month, keeping the latest contributing run number."""
    return totals.groupBy("account_id", "month_start").agg(
        F.sum("transaction_count").alias("transaction_count"),
        sum_finite("amount_total").alias("amount_total"),
        F.max("last_run_no").alias("last_run_no"),
    )


def merge_latest_uploads(increment: DataFrame, table_dir: str, run_no: int) -> None:
    """Keep only each file's latest upload in ``<table_dir>/rows``. Increments must contain complete uploads.

    ``<table_dir>/uploads`` logs every upload seen. Rows are partitioned by landing date, so earlier
    partitions are rewritten only if they contain a replaced file.
    """
    spark = increment.sparkSession
    upload_log = BatchTable(spark, f"{table_dir}/uploads")
    table = SnapshotTable(spark, f"{table_dir}/rows", "landed_day")
    if table.has_version(run_no):
        return

    incoming_uploads_df = materialize(
        count_by_keys(increment, *_UPLOAD_KEY_COLUMNS, name="row_count"), "uploads"
    )

    def read_matching_uploads() -> DataFrame:
        prefiltered_df, _ = split_by_keys(
            upload_log.read(incoming_uploads_df.schema),
            incoming_uploads_df,
            ["source_file"],
        )
        return prefiltered_df.join(incoming_uploads_df, "source_file", "semi")

    upload_log.append(
        incoming_uploads_df.join(read_matching_uploads(), _UPLOAD_KEY_COLUMNS, "anti"),
        run_no,
    )
    uploads_df = materialize(read_matching_uploads().drop("row_count"), "rival-uploads")
    latest_df = first_per_key(uploads_df, ["source_file"], F.desc("landed_at"))
    previous_df = first_per_key(
        uploads_df.filter(F.col("run_no") < run_no),
        ["source_file"],
        F.desc("landed_at"),
    )
    changed_df = latest_df.exceptAll(previous_df).union(
        previous_df.exceptAll(latest_df)
    )
    affected_days = [
        row[0] for row in changed_df.select(F.to_date("landed_at")).distinct().collect()
    ]

    incoming_df = increment.withColumns(
        {"run_no": F.lit(run_no), "landed_day": F.to_date("landed_at")}
    )
    candidates_df = table.read(incoming_df.schema, affected_days).unionByName(
        incoming_df
    )
    join_keys = [*_UPLOAD_KEY_COLUMNS, "run_no"]
    superseded_df = uploads_df.unionByName(
        incoming_uploads_df.select(*_UPLOAD_KEY_COLUMNS, F.lit(run_no).alias("run_no"))
    ).subtract(latest_df)
    current_df = skew_join(
        candidates_df,
        superseded_df,
        join_keys,
        "anti",
        find_hot_keys(candidates_df, *join_keys),
    )
    table.overwrite(
        current_df.select(*incoming_df.columns).hint("rebalance", "landed_day"),
        run_no,
        affected_days,
    )


def upload_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarise the uploads, current rows and replaced rows of each file in a ``merge_latest_uploads`` table."""
    uploads_df = BatchTable(spark, f"{table_dir}/uploads").read()
    current_df = SnapshotTable(spark, f"{table_dir}/rows").read()
    upload_stats_df = uploads_df.groupBy("source_file").agg(
        F.count("*").alias("upload_count"),
        F.max("landed_at").alias("landed_at"),
        F.sum("row_count").alias("rows_delivered"),
    )
    current_stats_df = current_df.groupBy("source_file").agg(
        F.count("*").alias("row_count"), sum_finite("amount").alias("amount_total")
    )
    replaced_count = F.col("rows_delivered") - F.col("row_count")
    return (
        upload_stats_df.join(current_stats_df, "source_file")
        .withColumn("rows_replaced", replaced_count)
        .drop("rows_delivered")
    )


def _read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return SnapshotTable(spark, table_dir).read()


def _read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return BatchTable(spark, table_dir).read().drop("run_no")


@dataclass(frozen=True)
class MergedTable:
    """A table built from the archive rows of ``feed``, defined by its ``merge`` and ``read`` functions."""

    name: str
    feed: Feed
    merge: Callable[[DataFrame, str, int], None]
    read: Callable[[SparkSession, str], DataFrame]

    def catch_up(
        self,
        spark: SparkSession,
        archive_dir: str,
        output_dir: str | None,
        cutoffs: Sequence[datetime],
    ) -> DataFrame:
        """Merge the rows that landed since the last call, split at the ascending ``cutoffs``, and read the table."""
        table_dir = table_path(spark, output_dir, self.name)
        for_each_period(
            [read_archive(spark, archive_dir, self.feed)],
            table_dir,
            cutoffs,
            self.merge,
        )
        return self.read(spark, table_dir)


CURRENT_ACCOUNTS = MergedTable(
    "current_accounts", ACCOUNTS, merge_current_accounts, _read_snapshot
)
CUSTOMER_HISTORY = MergedTable(
    "customer_history", CUSTOMERS, merge_customer_history, _read_snapshot
)
UNIQUE_TRANSACTIONS = MergedTable(
    "unique_transactions", TRANSACTIONS, merge_new_transactions, _read_batches
)
MONTHLY_TOTALS = MergedTable(
    "monthly_account_totals", TRANSACTIONS, merge_monthly_totals, _read_snapshot
)
LATEST_UPLOADS = MergedTable(
    "latest_uploads", TRANSACTIONS, merge_latest_uploads, upload_report
)
MERGED_TABLES = (
    CURRENT_ACCOUNTS,
    CUSTOMER_HISTORY,
    UNIQUE_TRANSACTIONS,
    MONTHLY_TOTALS,
    LATEST_UPLOADS,
)


def accounts_upsert(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Upsert into the current accounts table, updating existing ids and inserting new ones."""
    return CURRENT_ACCOUNTS.catch_up(spark, archive_dir, output_dir, cutoffs)


def customers_history_merge(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Maintain the SCD Type 2 customer history, with a validity period for each version."""
    return CUSTOMER_HISTORY.catch_up(spark, archive_dir, output_dir, cutoffs)


def transactions_insert_new_merge(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Maintain a deduplicated transactions table, keeping the earliest row per id to avoid double counting."""
    return UNIQUE_TRANSACTIONS.catch_up(spark, archive_dir, output_dir, cutoffs)


def gold_totals_incremental_refresh(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Incrementally refresh monthly account totals, updating past months for late-arriving transactions."""
    return MONTHLY_TOTALS.catch_up(spark, archive_dir, output_dir, cutoffs)


def reuploaded_file_replace(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Load transactions, replacing the previous rows of re-uploaded files, and return a per-file report."""
    return LATEST_UPLOADS.catch_up(spark, archive_dir, output_dir, cutoffs)
