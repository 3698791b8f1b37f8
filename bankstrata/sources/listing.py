"""Distributed listing of a directory tree into a DataFrame of files.

Spark's ``binaryFile`` source skips empty files, but those still count as deliveries. The listing
therefore uses Arrow's file systems: local or mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.sources.filesystem import Folder

# Target bytes per task (files are never split), and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 32 << 20, 4 << 10


def list_files(
    spark: SparkSession,
    root: str,
    subfolders: Sequence[str] = ("",),
    spread_levels: int = 2,
) -> DataFrame:
    """List the files in the subfolders as ``path`` (relative to ``root``), ``modified_at`` (UTC) and ``size_bytes``.

    The top ``spread_levels`` levels are listed one at a time, repartitioning after each to distribute
    the directories across tasks. Each task then lists its own directories recursively.
    """
    root_folder = Folder(spark, root)
    root_folder.require()
    uri = root_folder.arrow_uri()
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(subfolders))).alias("path"),
        F.lit(True).alias("is_folder"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("bigint").alias("size_bytes"),
    )
    schema = entries_df.schema
    for _ in range(spread_levels):
        entries_df = entries_df.mapInArrow(
            _make_listing_task(uri, recursive=False), schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries_df.mapInArrow(_make_listing_task(uri, recursive=True), schema).drop(
        "is_folder"
    )


def copy_files(files_df: DataFrame, root: str, destination: str) -> DataFrame:
    """Lazily copy each ``path`` under ``root`` to its ``copy_name`` in ``destination``, passing the rows through."""
    spark = files_df.sparkSession
    Folder(spark, destination).create()
    uris = [Folder(spark, location).arrow_uri() for location in (root, destination)]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_dir), (dest_fs, dest_dir) = map(fs.FileSystem.from_uri, uris)
        for batch in batches:
            for path, name in zip(
                batch["path"].to_pylist(), batch["copy_name"].to_pylist()
            ):
                fs.copy_files(
                    f"{src_dir.rstrip('/')}/{path}",
                    f"{dest_dir.rstrip('/')}/{name}",
                    src_fs,
                    dest_fs,
                )
            yield batch

    return files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(copy_partition, files_df.schema)


def with_contents(files_df: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column to a materialized listing of small files under ``root``."""
    spark = files_df.sparkSession
    uri = Folder(spark, root).arrow_uri()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents = []
            for path in batch["path"].to_pylist():
                with filesystem.open_input_stream(
                    f"{base_path.rstrip('/')}/{path}", compression=None
                ) as file:
                    contents.append(file.read())
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    read_cost_bytes = files_df.agg(F.sum(F.col("size_bytes") + _OPEN_BYTES)).first()[0]
    template_df = files_df.withColumn("content", F.lit(None).cast("binary"))
    if read_cost_bytes is None:
        return template_df
    task_count = max(
        spark.sparkContext.defaultParallelism, read_cost_bytes // _TASK_BYTES + 1
    )
    return files_df.repartition(task_count, "path").mapInArrow(
        read_contents, template_df.schema
    )


def _make_listing_task(
    uri: str, recursive: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that passes files through and replaces each directory with its entries."""

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        base_path = base_path.rstrip("/") + "/"
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if not row["is_folder"]], batch.schema
            )
            for folder in (row["path"] for row in rows if row["is_folder"]):
                selector = fs.FileSelector(
                    base_path + folder, allow_not_found=True, recursive=recursive
                )
                entries = [
                    {
                        "path": entry.path.removeprefix(base_path),
                        "is_folder": not entry.is_file,
                        "modified_at": (
                            entry.mtime_ns // 1000 if entry.is_file else None
                        ),
                        "size_bytes": entry.size,
                    }
                    for entry in filesystem.get_file_info(selector)
                    if entry.is_file
                    or (entry.type == fs.FileType.Directory and not recursive)
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return expand_folders
