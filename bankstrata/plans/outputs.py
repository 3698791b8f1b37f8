"""Output helpers for standalone jobs. Results go to shared scratch space if no directory is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.runtime import new_scratch_path
from bankstrata.sources.tables import BatchTable, SnapshotTable


def table_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the table ``name`` under ``output_dir``."""
    return f"{output_dir or new_scratch_path(spark, 'output')}/{name}"


def overwrite_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` with ``df`` and read it back."""
    spark = df.sparkSession
    table = SnapshotTable(spark, table_path(spark, output_dir, name), partition_column)
    table.overwrite(df)
    return table.read()


def append_table(
    df: DataFrame, output_dir: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Append ``df`` to the table ``<output_dir>/<name>`` and read back the full table."""
    spark = df.sparkSession
    table = BatchTable(
        spark, table_path(spark, output_dir, name), file_format=file_format
    )
    table.append(df)
    return table.read(df.schema).drop(table.number_column)
