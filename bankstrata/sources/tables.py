"""Tables with atomic commits that are safe against interrupted or retried jobs, on file systems and object stores.

Spark stages each write in its own directory under ``_writes/``. A small commit file in ``_commits/`` then publishes
it under the run or micro-batch number, so readers see all of a write or none of it. Data files are never
modified or deleted, and each table has one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from bankstrata.operators.frames import empty_frame, union_all
from bankstrata.operators.prefilter import split_by_keys
from bankstrata.sources.filesystem import Folder

log = logging.getLogger(__name__)

# "csv" is lossless: it preserves surrounding whitespace, line breaks, microseconds, and empty strings versus nulls.
# Its reader needs a custom nullValue to distinguish the last two. "plain-csv" is the dialect that other tools
# expect: strings are trimmed, empty strings read back as null and timestamps have millisecond precision.
_EXACT_CSV = {
    "format": "csv",
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    "parquet": {"format": "parquet"},
    "csv": _EXACT_CSV
    | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    "plain-csv": {"format": "csv", "header": True},
}
_READ_OPTIONS = {
    "parquet": {"format": "parquet"},
    "csv": _EXACT_CSV | {"multiLine": True, "nullValue": "\uffff"},
    "plain-csv": {"format": "csv", "header": True, "multiLine": True},
}

# Tens of megabytes per file at the row width of the feeds.
_ROWS_PER_CSV_FILE = 250_000

_COMMITS, _WRITES = "_commits", "_writes"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedBatch:
    """A batch that has been written to ``folder`` under the table root but is not yet visible to readers."""

    number: int
    folder: str
    schema: StructType


class BatchTable:
    """A table built by appending numbered batches.

    On file systems with atomic directory renames, a batch is *exposed* after its commit: it moves to
    ``<root>/<number_column>=<n>``, so that file streams and any reader of partitioned Parquet or CSV can read the
    root directory. This class does not depend on that move, and ``expose=False`` disables it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number_column: str = "run_no",
        file_format: str = "parquet",
        partition_column: str | None = None,
        expose: bool = True,
    ):
        if file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(WRITE_OPTIONS)}, not {file_format!r}"
            )
        self.spark = spark
        self.root = root
        self.number_column = number_column
        self.file_format = file_format
        self.partition_column = partition_column
        self._folder = Folder(spark, root)
        self.is_exposed = expose and self._folder.renames_atomically()

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            int(name.partition("-")[0])
            for name in self._folder.matching(f"{_COMMITS}/*-1.json")
        )

    def last_number(self) -> int:
        """Return the highest committed batch number, or 0 if there are no batches."""
        return max(self.numbers(), default=0)

    def note(self, batch_no: int) -> dict[str, Any]:
        """Return the metadata of a batch's latest commit."""
        return json.loads(
            self._folder.read_text(
                f"{_COMMITS}/{batch_no}-{self._commit_count(batch_no)}.json"
            )
        )

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df`` as ``batch_no`` (default: the next number), unless that batch is already committed."""
        if batch_no not in self.numbers():
            self.require_fit(df)
            self.publish(self.stage(df, batch_no or self.last_number() + 1))
        else:
            self.expose()

    def require_fit(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if the file format or the schema of ``df`` differs from that of earlier batches."""
        if last_batch_no := self.last_number():
            commit = self.note(last_batch_no)
            expected = f"{commit['file_format']} of {StructType.fromJson(commit['schema']).simpleString()}"
            actual = f"{self.file_format} of {df.schema.simpleString()}"
            if actual != expected:
                raise ValueError(
                    f"{self.root} holds {expected} and cannot take {actual}"
                )

    def stage(self, df: DataFrame, batch_no: int) -> StagedBatch:
        """Write ``df`` to a staging directory that readers ignore. This is the first phase of ``append``."""
        staged = StagedBatch(
            batch_no,
            f"{_WRITES}/{self.number_column}={batch_no}/write=w{uuid.uuid4().hex}",
            df.schema,
        )
        options = WRITE_OPTIONS[self.file_format]
        writer = df.write if self.file_format == "parquet" else csv_writer(df)
        writer.save(
            f"{self.root}/{staged.folder}", partitionBy=self.partition_column, **options
        )
        return staged

    def publish(
        self, staged: StagedBatch, replace: bool = False, **metadata: Any
    ) -> None:
        """Atomically commit a staged batch and its ``metadata``. This is the second phase of ``append``.

        Raises ``FileExistsError`` if the batch number is already committed, unless ``replace`` is set.
        """
        layout = {
            "folder": staged.folder,
            "number_column": self.number_column,
            "file_format": self.file_format,
        }
        commit = {**layout, "schema": staged.schema.jsonValue(), **metadata}
        revision = self._commit_count(staged.number) + 1 if replace else 1
        self._folder.write_text(
            f"{_COMMITS}/{staged.number}-{revision}.json", json.dumps(commit)
        )
        log.info("published %s of %s", staged.number, self.root)
        self.expose()

    def expose(self) -> None:
        """Move committed batches out of staging, including any whose job stopped right after its commit."""
        if not self.is_exposed:
            return
        for folder in self._folder.paths(f"{_WRITES}/*/*"):
            _, batch_dir, _ = folder.split("/")
            batch_no = int(batch_dir.partition("=")[2])
            if self._commit_count(batch_no) and self.note(batch_no)["folder"] == folder:
                if self._folder.count(batch_dir):
                    self._folder.rename(batch_dir, f"{folder}-replaced")
                self._folder.rename(folder, batch_dir)

    def folders(self) -> dict[int, str]:
        """Map each committed batch number to its data directory, relative to the root."""
        batch_numbers = self.numbers()
        folders_by_batch = self._written_folders()

        def resolve_folder(batch_no: int) -> str:
            if len(folders_by_batch[batch_no]) == 1:
                return folders_by_batch[batch_no][0]
            committed = self.note(batch_no)["folder"]
            return (
                committed
                if committed in folders_by_batch[batch_no]
                else f"{self.number_column}={batch_no}"
            )

        return {batch_no: resolve_folder(batch_no) for batch_no in batch_numbers}

    def leftover_folders(self) -> list[str]:
        """Return directories of interrupted, rejected or replaced writes, for a retention job to expire between runs."""
        all_folders = {
            folder for folders in self._written_folders().values() for folder in folders
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(all_folders - set(self.folders().values()))
        ]

    def partitions_of(self, batch_no: int) -> list[str | None]:
        """Return the partition values of a committed batch as strings, with None for the null partition."""
        values = [
            name.partition("=")[2]
            for name in self._folder.matching(f"{self.folders()[batch_no]}/*=*")
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def touched_by(self, df: DataFrame) -> list[object] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned or has no batches."""
        if not (self.partition_column and self.last_number()):
            return None
        return [row[0] for row in df.select(self.partition_column).distinct().collect()]

    def read(
        self,
        schema: StructType | None = None,
        partitions: Sequence[object] | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally limited to ``partitions``, with the batch number as the last column.

        ``schema`` excludes that column. It is required only if the table may have no batches yet.
        """
        folders = self.folders()
        if not folders and schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.root}")
        data_schema = schema or StructType.fromJson(self.note(max(folders))["schema"])
        read_schema = StructType(
            [*data_schema, StructField(self.number_column, IntegerType())]
        )
        if not folders:
            return empty_frame(self.spark, read_schema)
        # List each batch path explicitly: Spark treats scans of the same paths as identical even if a batch was added.
        paths_by_base = defaultdict(list)
        for folder in folders.values():
            base = f"{self.root}/{_WRITES}" if folder.startswith(_WRITES) else self.root
            paths_by_base[base].append(f"{self.root}/{folder}")
        options = _READ_OPTIONS[self.file_format] | {"schema": read_schema}
        scans = (
            self.spark.read.load(paths, basePath=base, **options)
            for base, paths in paths_by_base.items()
        )
        df = union_all(scan_df.select(*read_schema.names) for scan_df in scans)
        if partitions is not None:
            partition_name = F.coalesce(
                F.col(self.partition_column).cast("string"), F.lit(_NULL_PARTITION)
            )
            df = df.filter(partition_name.isin(_partition_names(partitions)))
        return df

    def _commit_count(self, batch_no: int) -> int:
        return self._folder.count(f"{_COMMITS}/{batch_no}-*.json")

    def _written_folders(self) -> dict[int, list[str]]:
        """Return all data directories, committed or not, grouped by batch number."""
        folders_by_batch = defaultdict(list)
        for folder in self._folder.paths(f"{_WRITES}/*/*") + self._folder.paths(
            f"{self.number_column}=*"
        ):
            folders_by_batch[int(folder.partition("=")[2].partition("/")[0])].append(
                folder
            )
        return folders_by_batch


class SnapshotTable:
    """A versioned Parquet table that is overwritten in full or by partition.

    Every change writes the new rows and commits a manifest of the ``folders`` in the new snapshot. Readers of an
    earlier version are unaffected. All versions stay in hidden directories, so a direct read of the root cannot mix
    them. A partition column must have at most a few thousand values, all dates, numbers or plain words.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_column: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.partition_column = partition_column
        self._versions = BatchTable(
            spark, root, "version", partition_column=partition_column, expose=False
        )

    def version(self) -> int:
        """The current version, 0 if nothing has been stored."""
        return self._versions.last_number()

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is already committed, in which case a retry can skip it."""
        committed = self._versions.numbers()
        if committed and version < committed[-1] and version not in committed:
            raise ValueError(
                f"{self.root} is at version {committed[-1]}, past the missing version {version}"
            )
        return version in committed

    def read(
        self,
        schema: StructType | str | None = None,
        partitions: Sequence[object] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or only ``partitions``. ``schema`` is used if the table has no commits yet."""
        version = self.version()
        if not version:
            if schema is None:
                raise FileNotFoundError(f"nothing has been stored in {self.root}")
            return empty_frame(self.spark, schema)
        commit = self._versions.note(version)
        folders = (
            commit["folders"]
            if partitions is None
            else self._holding(commit["folders"], partitions)
        )
        return self._read_folders(folders, StructType.fromJson(commit["schema"]))

    def overwrite(
        self,
        df: DataFrame,
        version: int | None = None,
        partitions: Sequence[object] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df``, which may be derived from the table.

        ``check`` validates the staged rows and can abort the commit by raising.
        """
        current_version = self.version()
        version = version or current_version + 1
        unchanged_folders = []
        if partitions is not None and current_version:
            folders = self._versions.note(current_version)["folders"]
            unchanged_folders = sorted(
                set(folders) - set(self._holding(folders, partitions))
            )

        staged = self._versions.stage(df, version)
        pattern = f"{staged.folder}/*=*" if self.partition_column else staged.folder
        new_folders = sorted(Folder(self.spark, self.root).paths(pattern))
        if check is not None:
            check(self._read_folders(new_folders, staged.schema))
        self._versions.publish(staged, folders=unchanged_folders + new_folders)

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Upsert by applying ``combine`` to the union of the existing rows and ``changes_df``, once per version.

        ``combine`` must be idempotent and process each key independently. It receives the columns of
        ``changes_df``. Only affected partitions are rewritten, and their unchanged keys are not shuffled.
        """
        if self.has_version(version):
            return
        if not self.version():
            return self.overwrite(combine(changes_df), version)
        partitions = self._versions.touched_by(changes_df)
        affected_df, unchanged_df = split_by_keys(
            self.read(partitions=partitions), changes_df, keys
        )
        merged_df = combine(affected_df.select(*changes_df.columns).union(changes_df))
        self.overwrite(merged_df.unionByName(unchanged_df), version, partitions)

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """Return directories that the latest versions do not reference, for a retention job to expire between runs."""
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        versions = self._versions.numbers()
        old_folders, retained_folders = (
            {
                folder
                for version in version_group
                for folder in self._versions.note(version)["folders"]
            }
            for version_group in (versions[:-keep_versions], versions[-keep_versions:])
        )
        paths = (
            f"{self.root}/{folder}" for folder in sorted(old_folders - retained_folders)
        )
        return [
            path for path in paths if Folder(self.spark, path).exists()
        ] + self._versions.leftover_folders()

    def _holding(self, folders: list[str], partitions: Sequence[object]) -> list[str]:
        names = _partition_names(partitions)
        return [folder for folder in folders if folder.rpartition("=")[2] in names]

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{_WRITES}"
        )
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders]).select(
            *schema.names
        )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that caps the rows per file, since multiline CSV files are not splittable."""
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    limit = (
        session_limit if 0 < session_limit < _ROWS_PER_CSV_FILE else _ROWS_PER_CSV_FILE
    )
    return df.write.option("maxRecordsPerFile", limit)


def open_table(spark: SparkSession, root: str) -> BatchTable | SnapshotTable:
    """Open the table at ``root``, inferring its type and format from the latest commit."""
    table = BatchTable(spark, root)
    if not table.last_number():
        raise FileNotFoundError(f"nothing has been stored in {root}")
    commit = table.note(table.last_number())
    if "folders" in commit:
        return SnapshotTable(spark, root)
    return BatchTable(spark, root, commit["number_column"], commit["file_format"])


def published_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the paths a Spark reader should load for ``root``, which may be a ``BatchTable``, file or directory."""
    folder = Folder(spark, root)
    if not (folder.count(f"{_WRITES}/*/*") and folder.count(f"{_COMMITS}/*.json")):
        return [root]
    return [f"{root}/{name}" for name in open_table(spark, root).folders().values()]


def _partition_names(values: Sequence[object]) -> set[str]:
    """Format partition values as they appear in directory names."""
    return {_NULL_PARTITION if value is None else str(value) for value in values}
