"""Incremental, exactly-once processing of the archive by period."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.frames import union_all
from bankstrata.sources.archive import landed_between
from bankstrata.sources.checkpoints import CheckpointStore


def for_each_period(
    tables: Sequence[DataFrame],
    table_dir: str,
    cutoffs: Sequence[datetime],
    process_batch: Callable[..., None],
) -> None:
    """Call ``process_batch(*increments, table_dir, run_no)`` for the archive rows that landed since the last call.

    Rows are split at the ascending ``cutoffs``. Each period is checkpointed in ``table_dir`` before it is processed,
    so a retry gets the same rows. ``process_batch`` must therefore be idempotent: a no-op for a completed run.
    """
    checkpoints = CheckpointStore(tables[0].sparkSession, f"{table_dir}/_periods")
    checkpoint_name = "archive"

    def process_latest_period() -> None:
        if run_no := checkpoints.read(checkpoint_name).run_count:
            after, until = (
                checkpoints.after_run(checkpoint_name, n).last_run
                for n in (run_no - 1, run_no)
            )
            process_batch(
                *[landed_between(df, after, until) for df in tables], table_dir, run_no
            )

    max_landed_at = (
        union_all(df.select("landed_at") for df in tables)
        .agg(F.max("landed_at"))
        .first()[0]
        or datetime.min
    )
    process_latest_period()
    for period_end in [
        *(cutoff for cutoff in cutoffs if cutoff < max_landed_at),
        max_landed_at,
    ]:
        if not checkpoints.read(checkpoint_name).covers(period_end):
            checkpoints.advance(checkpoint_name, period_end)
            process_latest_period()
    # Replay the last period, as the next call will. It has already been processed, so this is a no-op.
    process_latest_period()
