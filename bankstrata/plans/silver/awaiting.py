"""Buffer transactions for late-arriving accounts to preserve referential integrity in silver.

The job directory holds three tables: ``accounts`` (every id seen so far), ``released`` (the silver transactions)
and ``waiting`` (the pending transactions). ``waiting`` is written last and acts as the run's commit marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.plans.outputs import table_path
from bankstrata.plans.periods import for_each_period
from bankstrata.runtime import materialize
from bankstrata.sources.archive import MIDYEAR, read_archive
from bankstrata.sources.tables import BatchTable, SnapshotTable

QUARTER_CUTOFFS = (datetime(2024, 4, 1), MIDYEAR)


def release_transactions(
    transactions: DataFrame, accounts: DataFrame, table_dir: str, run_no: int
) -> None:
    """Process one run's increment, releasing new and pending transactions whose account is now known.

    Ids must match exactly, and a transaction with a null account id stays pending indefinitely. Runs are
    idempotent and can be retried after a failure at any point.
    """
    known_accounts, released, pending = _open_tables(
        transactions.sparkSession, table_dir
    )
    if pending.has_version(run_no):
        return
    keys = [ACCOUNTS.key]
    account_ids = accounts.select(*keys).dropna()
    existing_ids, _ = split_by_keys(
        known_accounts.read(account_ids.schema), account_ids, keys
    )
    known_accounts.append(
        account_ids.distinct().join(existing_ids, keys, "anti"), run_no
    )

    incoming = transactions.select(
        *TRANSACTIONS.columns, F.lit(run_no).alias("arrived_run")
    )
    candidates = pending.read(incoming.schema).union(incoming)
    lookup, _ = split_by_keys(known_accounts.read(account_ids.schema), candidates, keys)
    joined = materialize(
        skew_join(candidates, lookup, keys, "left", find_hot_keys(candidates, *keys)),
        "examined",
    )
    released.append(
        joined.filter("known_run IS NOT NULL").select(*incoming.columns), run_no
    )
    pending.overwrite(
        joined.filter("known_run IS NULL").select(*incoming.columns), run_no
    )


def read_released_and_pending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return all transactions from committed runs, with ``arrived_run`` and ``released_run`` (null while pending)."""
    _, released, pending = _open_tables(spark, table_dir)
    committed = released.read().filter(F.col("released_run") <= pending.version())
    return committed.unionByName(pending.read(), allowMissingColumns=True)


def transactions_await_account(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = QUARTER_CUTOFFS,
) -> DataFrame:
    """Release each transaction to silver in the first run where its account is known, keeping the rest pending."""
    table_dir = table_path(spark, output_dir, "transactions_with_account")
    tables = [
        read_archive(spark, archive_dir, feed) for feed in (TRANSACTIONS, ACCOUNTS)
    ]
    for_each_period(tables, table_dir, cutoffs, release_transactions)
    return read_released_and_pending(spark, table_dir)


def _open_tables(
    spark: SparkSession, table_dir: str
) -> tuple[BatchTable, BatchTable, SnapshotTable]:
    return (
        BatchTable(spark, f"{table_dir}/accounts", "known_run"),
        BatchTable(spark, f"{table_dir}/released", "released_run"),
        SnapshotTable(spark, f"{table_dir}/waiting"),
    )
