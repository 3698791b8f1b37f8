"""Plain CSV export of the silver tables, and the KPI report for downstream consumers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, TRANSACTIONS, Feed
from bankstrata.operators.ranking import first_rows
from bankstrata.plans.controls import CONTROL_TOTALS, compute_table_totals
from bankstrata.plans.gold.kpis import compute_kpi, get_report_kpi_names
from bankstrata.plans.outputs import table_path
from bankstrata.plans.periods import for_each_period
from bankstrata.plans.silver.cleaning import clean
from bankstrata.runtime import run_in_parallel, materialize
from bankstrata.sources.archive import MIDYEAR, read_archive
from bankstrata.sources.csv_files import (
    export_csv,
    read_export,
    with_declared_names,
    with_feed_names,
)
from bankstrata.sources.tables import BatchTable

PREVIEW_ROWS = 20


def export_silver_tables(
    spark: SparkSession, read_silver: Callable[[Feed], DataFrame], export_dir: str
) -> bool:
    """Append each feed's rows from ``read_silver`` to ``<export_dir>/<feed>``, using the declared column names.

    Return whether any value contains a line break, in which case the files must be read with ``multiline``.
    """

    def export_feed(feed: Feed) -> int:
        df = with_declared_names(read_silver(feed), feed)
        observation = Observation()
        text = F.concat_ws(
            "", *[name for name, dtype in df.dtypes if dtype == "string"]
        )
        line_breaks = F.count_if(text.contains("\n") | text.contains("\r")).alias(
            "line_breaks"
        )
        export_csv(df.observe(observation, line_breaks), f"{export_dir}/{feed.name}")
        return observation.get["line_breaks"]

    return any(run_in_parallel(spark, export_feed, FEEDS.values()))


class CsvKpiReport:
    """The five KPIs computed from silver tables stored as untyped CSV in ``<silver_dir>/<table>``.

    Each table is parsed once. ``multiline`` allows line breaks in values, but makes the files non-splittable.
    """

    def __init__(self, spark: SparkSession, silver_dir: str, multiline: bool = True):
        tables = run_in_parallel(
            spark,
            lambda feed: _read_silver_csv(spark, silver_dir, feed, multiline),
            FEEDS.values(),
        )
        silver = dict(zip(FEEDS, tables))
        self.kpis = {
            name: compute_kpi(name, lambda feed: silver[feed.name])
            for name in get_report_kpi_names()
        }

    def preview(self, name: str, count: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``count`` rows of a KPI, sorted by all columns with nulls last."""
        kpi = self.kpis[name]
        return first_rows(
            kpi, [F.asc_nulls_last(column) for column in kpi.columns], count
        )

    def summary(self) -> DataFrame:
        """Return ``kpi``, ``row_count`` and ``control_total`` for each KPI."""
        return compute_table_totals(
            self.kpis, CONTROL_TOTALS, "control_total"
        ).withColumnRenamed("table_name", "kpi")


def _read_silver_csv(
    spark: SparkSession, silver_dir: str, feed: Feed, multiline: bool
) -> DataFrame:
    """Read a table as strings and cast its measure columns to double. Non-numeric values become null."""
    df = with_feed_names(
        read_export(spark, f"{silver_dir}/{feed.name}", multiline=multiline), feed
    )
    measures = [
        field.name
        for field in feed.fields
        if field.type == "double" and field.name in df.columns
    ]
    return materialize(
        df.withColumns({name: F.col(name).try_cast("double") for name in measures}),
        feed.name,
    )


def kpi_report_from_csv(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned archive as CSV and summarise the KPI report that downstream consumers will see.

    Each call writes a full export to a new directory, ``silver_csv/<UTC time>``.
    """
    silver_dir = table_path(
        spark, output_dir, f"silver_csv/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
    )
    multiline = export_silver_tables(
        spark,
        lambda feed: clean(read_archive(spark, archive_dir, feed), feed),
        silver_dir,
    )
    return CsvKpiReport(spark, silver_dir, multiline).summary()


def silver_csv_export(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (MIDYEAR,),
) -> DataFrame:
    """Append transactions to a CSV directory one period at a time, then read back and return the exported rows.

    Exported periods are tracked in the directory, so a rerun appends only rows that have landed since.
    """
    table = BatchTable(
        spark, table_path(spark, output_dir, TRANSACTIONS.name), file_format="plain-csv"
    )

    def export_increment(increment: DataFrame, _: str, run_no: int) -> None:
        table.append(increment.select(*TRANSACTIONS.columns), run_no)

    for_each_period(
        [read_archive(spark, archive_dir, TRANSACTIONS)],
        table.root,
        cutoffs,
        export_increment,
    )
    return table.read().drop("run_no")
