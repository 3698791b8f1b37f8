"""Incrementally update a merged table from the archive stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.plans.silver.merges import MergedTable
from bankstrata.streaming.runner import store_batches


def merge_stream(
    table: MergedTable, stream_df: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Merge each micro-batch of archive rows into ``table`` exactly once, and return the table's rows.

    Each micro-batch is one increment, so it must meet the merge's preconditions for increments. A stream
    that reads all new archive files in a single batch always does.
    """
    store_batches(
        stream_df,
        lambda batch_df, batch_no: table.merge(batch_df, table_dir, batch_no),
        checkpoint_dir,
    )
    return table.read(stream_df.sparkSession, table_dir)
