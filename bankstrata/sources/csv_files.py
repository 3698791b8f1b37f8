"""Readers for CSV files with a header but no declared schema, and helpers for exchanging tables as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bankstrata.feeds import Feed
from bankstrata.functions.parsing import (
    split_non_blank_lines,
    split_csv_line,
    has_content,
    strip_bom,
)
from bankstrata.operators.frames import empty_frame
from bankstrata.operators.skew import skew_join
from bankstrata.runtime import materialize
from bankstrata.sources.bronze import data_files
from bankstrata.sources.filesystem import Folder
from bankstrata.sources.scans import parse_csv_records
from bankstrata.sources.tables import csv_writer, published_folders


def export_csv(df: DataFrame, folder: str) -> None:
    """Append ``df`` to a folder as CSV files with headers, leaving existing files unchanged.

    This uses the plain dialect that other tools expect, which is lossy: strings are trimmed,
    empty strings read back as null and timestamps are truncated to milliseconds.
    """
    csv_writer(df).csv(folder, mode="append", header=True)


def read_export(
    spark: SparkSession, folder: str, schema: str | None = None, multiline: bool = True
) -> DataFrame:
    """Read the output of ``export_csv``. Without a schema, names come from the header and all columns are strings.

    If no value contains a line break, disable ``multiline`` so that large files can be split across tasks.
    """
    folders = published_folders(spark, folder)
    return spark.read.csv(
        folders, schema, header=True, multiLine=multiline, recursiveFileLookup=True
    )


def read_inferred(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's CSV dump, taking column names from the header and inferring types.

    The feed's string columns stay strings even if they look numeric, so the id ``007`` does not become ``7``.
    """
    options = {"header": True, "multiLine": feed.multiline}
    inferred_df = spark.read.csv(path, inferSchema=True, **options)
    string_columns = {field.name for field in feed.fields if field.type == "string"}
    fields = [
        StructField(
            inferred_field.name,
            StringType() if name in string_columns else inferred_field.dataType,
        )
        for inferred_field, name in zip(
            inferred_df.schema, with_feed_names(inferred_df, feed).columns
        )
    ]
    return with_feed_names(spark.read.csv(path, StructType(fields), **options), feed)


def with_feed_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename columns to a feed's canonical names, matching declared or canonical names case-insensitively."""
    column_mapping = {
        alias.lower(): field.name
        for field in feed.fields
        for alias in (field.declared, field.name)
    }
    return df.toDF(
        *[column_mapping.get(column.lower(), column) for column in df.columns]
    )


def with_declared_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's business columns under the names used in source files, preserving the column order of ``df``."""
    column_mapping = {field.name: field.declared for field in feed.fields}
    return df.select(
        *[
            F.col(name).alias(column_mapping[name])
            for name in df.columns
            if name in column_mapping
        ]
    )


def read_by_header(
    spark: SparkSession, bronze_dir: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``path`` and ``columns`` as strings, resolving column positions from each file's own header.

    Spark's CSV reader applies one file's header to all files, which misaligns values in files with
    reordered columns. Here header names are lowercased, with spaces replaced by underscores, and
    columns missing from a file are null. Large files are still split across tasks.
    """
    if not Folder(spark, f"{bronze_dir}/{table_name}").exists():
        return empty_frame(
            spark, ", ".join(f"`{name}` string" for name in ["path", *columns])
        )
    files = data_files(spark, bronze_dir, table_name, "csv")

    positions_df = materialize(
        _column_positions(files.read(_first_lines, _packed_first_lines), columns),
        "csv-layouts",
    )
    num_fields = positions_df.agg(F.max(F.array_max("places"))).first()[0] or 1

    field_names = [f"field_{index}" for index in range(num_fields)]
    schema = ", ".join(f"{field_name} string" for field_name in field_names)
    raw_df = files.read(
        lambda reader, folders: reader.csv(folders, schema, header=True),
        lambda packed_df: parse_csv_records(packed_df, field_names),
    )
    records_df = raw_df.select("path", F.array(*field_names).alias("fields"))
    return skew_join(records_df, positions_df, ["path"]).select(
        "path",
        *[
            F.get("fields", F.col("places")[index] - 1).alias(name)
            for index, name in enumerate(columns)
        ],
    )


def _first_lines(reader: DataFrameReader, folders: list[str]) -> DataFrame:
    """Read the non-blank lines of each file's first split. Tasks read sequentially, so ``order`` follows line order."""
    lines_df = reader.text(folders).filter(
        (F.col("_metadata.file_block_start") == 0) & has_content(F.col("value"))
    )
    return lines_df.withColumn("order", F.monotonically_increasing_id())


def _packed_first_lines(files: DataFrame) -> DataFrame:
    """Return the first non-blank line of each packed file, skipping files that have none."""
    first_line = F.get(split_non_blank_lines(F.col("content")), 0)
    return files.withColumns({"value": first_line, "order": F.lit(0)}).filter(
        F.col("value").isNotNull()
    )


def _column_positions(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the 1-based position of each column in each file's header, or 0 if the column is missing."""

    def normalise_column_name(field: Column) -> Column:
        return F.translate(F.lower(field), " ", "_")

    headers_df = lines_df.groupBy("path").agg(
        F.min_by("value", "order").alias("header")
    )
    header_names = F.transform(
        split_csv_line(strip_bom(F.col("header"))), normalise_column_name
    )
    positions = F.array(*[F.array_position("names", name) for name in columns])
    return headers_df.withColumn("names", header_names).select(
        "path", positions.alias("places")
    )
