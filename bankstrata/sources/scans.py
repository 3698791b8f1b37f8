"""Read all files in a directory tree that match an extension and a modification time window, including hidden files.

Spark's readers skip files and directories whose names begin with ``_`` or ``.``. These can still be valid input, so
the executors copy them to shared scratch storage under non-hidden names, where the same reader parses them. If that
fails, the read fails; no file is silently dropped.

Spark also plans a scan on the driver, using the status of every file in the scanned directories, and assigns at most
about thirty small files to a task. For trees with many files, the executors therefore compact the matching small
files into a few Parquet files, and only the large files are passed to the planner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import (
    timestamp_to_ntz,
    ntz_to_timestamp,
    timestamp_ntz_literal,
    epoch_micros,
)
from bankstrata.functions.parsing import split_non_blank_lines
from bankstrata.operators.skew import skew_join
from bankstrata.runtime import materialize, new_scratch_path
from bankstrata.sources.filesystem import Folder, escape_glob
from bankstrata.sources.listing import copy_files, list_files, with_contents

# If more directories than this contain matching files, Spark scans the whole tree instead of an explicit list.
_MAX_NAMED_FOLDERS = 1000
# Compaction thresholds: the entry count a tree must exceed, and the maximum size of a file to compact.
_MAX_PLANNED_FILES = 1000
_MAX_PACKED_BYTES = 4 << 20
_MODIFIED_AT = "_metadata.file_modification_time"

_Load = Callable[[DataFrameReader, list[str]], DataFrame]
# A staging directory with copies of hidden files, and a manifest of their ``path``, ``landed_at`` and ``copy_name``.
_Copies = tuple[str, DataFrame]


@dataclass(frozen=True)
class FileSet:
    """Files ending in ``extension`` under the given existing ``subfolders`` of ``root``, excluding ``skip``.

    Only files modified in the UTC interval ``(after, until]`` are included. None leaves that side unbounded.
    """

    spark: SparkSession
    root: str
    subfolders: Sequence[str] = ("",)
    extension: str = ""
    skip: str | None = None
    after: datetime | None = None
    until: datetime | None = None

    def read(
        self, load: _Load, parse: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the files with ``load(reader, paths)``, adding each row's source file ``path`` and ``landed_at``.

        The time filter is applied to file metadata, so files outside the window are never opened.

        ``parse`` must produce the same rows from the ``path``, ``landed_at`` and binary ``content`` of compacted
        files. If it is omitted, compaction is disabled.
        """
        if parse is None or not self._is_crowded:
            folders, has_hidden = self._whereabouts
            return self._scan(load, folders, self._copies if has_hidden else None)
        small_files_df, large_paths, copies = self._packed
        df = self._scan(load, large_paths, copies)
        return df.union(parse(small_files_df).select(*df.columns))

    def _scan(
        self, load: _Load, paths: Sequence[str], copies: _Copies | None
    ) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{self.extension}"
        )
        scan_df = load(reader, [f"{self.root}/{escape_glob(path)}" for path in paths])
        df = with_path(
            scan_df.filter(self._is_due(F.col(_MODIFIED_AT))), self.root, self.skip
        )
        df = df.withColumn("landed_at", timestamp_to_ntz(_MODIFIED_AT))
        if copies is None:
            return df
        staging_dir, manifest_df = copies
        staged_df = load(self.spark.read, [staging_dir]).withColumn(
            "copy_name", F.col("_metadata.file_name")
        )
        hidden_df = skew_join(staged_df, manifest_df, ["copy_name"]).select(*df.columns)
        return df.filter(~_is_hidden()).union(hidden_df)

    @cached_property
    def _is_crowded(self) -> bool:
        """Whether the tree has too many files for the planner and the executors can open them with Arrow."""
        root_dir = Folder(self.spark, self.root)
        return (
            root_dir.holds_more_than(_MAX_PLANNED_FILES, self.subfolders)
            and root_dir.opens_with_arrow()
        )

    @cached_property
    def _packed(self) -> tuple[DataFrame, list[str], _Copies | None]:
        """Compacted small files with their ``content``, large visible file paths, and copies of large hidden files."""
        # Skip in-progress Hadoop uploads, as Spark's readers do.
        files_df = materialize(
            self._listing().filter(~F.col("path").rlike(r"\._COPYING_(/|\z)")),
            "file-listing",
        )
        is_small = F.col("size_bytes") <= _MAX_PACKED_BYTES
        small_df = materialize(
            with_contents(files_df.filter(is_small), self.root), "files"
        )
        large_df = files_df.filter(~is_small)
        is_hidden_by_path = dict(large_df.select("path", _is_hidden()).collect())
        copies = (
            self._copy_hidden(large_df) if any(is_hidden_by_path.values()) else None
        )
        return (
            small_df,
            [path for path in is_hidden_by_path if not is_hidden_by_path[path]],
            copies,
        )

    @cached_property
    def _whereabouts(self) -> tuple[Sequence[str], bool]:
        """The directories Spark must scan, and whether any matching file may be hidden.

        Nested trees are listed on the executors when possible, to prune directories of old files before planning.
        """
        root_dir = Folder(self.spark, self.root)
        is_nested = any(
            root_dir.count(f"{escape_glob(folder) or '.'}/*/*")
            for folder in self.subfolders
        )
        if not (is_nested and root_dir.opens_with_arrow()):
            return self.subfolders, any(
                has_hidden_names(root_dir, folder, self.extension)
                for folder in self.subfolders
            )
        parent_dir = F.when(~_is_hidden(), F.regexp_extract("path", "(?s)(.*/)", 1))
        parent_dirs = {
            row[0]
            for row in self._listing()
            .select(parent_dir)
            .distinct()
            .take(_MAX_NAMED_FOLDERS + 1)
        }
        if len(parent_dirs) > _MAX_NAMED_FOLDERS:
            return self.subfolders, True
        scan_roots = []
        for folder in sorted(parent_dirs - {None}):
            if not (scan_roots and folder.startswith(scan_roots[-1])):
                scan_roots.append(folder)
        return scan_roots, None in parent_dirs

    @cached_property
    def _copies(self) -> _Copies:
        return self._copy_hidden(self._listing())

    def _copy_hidden(self, files_df: DataFrame) -> _Copies:
        staging_dir = new_scratch_path(self.spark, "hidden-files")
        hidden_df = files_df.filter(_is_hidden()).withColumn(
            "copy_name", F.sha2("path", 256)
        )
        return staging_dir, materialize(
            copy_files(hidden_df, self.root, staging_dir), "hidden-file-names"
        )

    def _listing(self) -> DataFrame:
        # Truncate modification times to milliseconds, as Spark does, so listing and scan assign a file to the same run.
        sub_millis = F.lit(timedelta(microseconds=1)) * F.pmod(
            epoch_micros("modified_at"), F.lit(1000)
        )
        files_df = list_files(self.spark, self.root, self.subfolders)
        files_df = files_df.select(
            "path", (F.col("modified_at") - sub_millis).alias("landed_at"), "size_bytes"
        )
        if self.skip is not None:
            files_df = files_df.filter(~F.col("path").startswith(f"{self.skip}/"))
        return files_df.filter(
            F.col("path").endswith(self.extension)
            & self._is_due(ntz_to_timestamp("landed_at"))
        )

    def _is_due(self, modified_at: Column) -> Column:
        in_window = (
            F.lit(True)
            if self.until is None
            else modified_at <= ntz_to_timestamp(timestamp_ntz_literal(self.until))
        )
        return (
            in_window
            if self.after is None
            else in_window
            & (modified_at > ntz_to_timestamp(timestamp_ntz_literal(self.after)))
        )


def parse_csv_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse compacted CSV files into string columns, skipping each header. The output matches Spark's CSV reader."""

    def replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
        for old, new in replacements:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    lines_df = files_df.select(
        "path",
        "landed_at",
        F.posexplode(split_non_blank_lines(F.col("content"))).alias("number", "line"),
    )
    # from_csv treats U+FFFF as a line terminator, so escape it before parsing and unescape it afterwards.
    escaped_line = replace_all(
        F.col("line"), ("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")
    )
    record = F.from_csv(escaped_line, ", ".join(f"`{name}` string" for name in names))
    records_df = lines_df.filter("number > 0").select(
        "path", "landed_at", F.inline(F.array(record))
    )
    unescaped_cols = {
        name: replace_all(F.col(name), ("\ufffe1", "\uffff"), ("\ufffe0", "\ufffe"))
        for name in names
    }
    return records_df.withColumns(unescaped_cols)


def with_path(df: DataFrame, root: str, exclude_dir: str | None = None) -> DataFrame:
    """Add each row's source file ``path``, relative to ``root``, and drop rows from subdirectory ``exclude_dir``."""
    prefix = Folder(df.sparkSession, root).uri_prefix()
    uri = F.col("_metadata.file_path")
    if exclude_dir is not None:
        df = df.filter(~uri.startswith(f"{prefix}{exclude_dir}/"))
    encoded = F.substr(uri, F.lit(len(prefix) + 1))
    # url_decode expects form encoding, where "+" is a space. Escape it to preserve literal plus signs in paths.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return df.withColumn(
        "path", F.when(encoded.contains("%"), decoded).otherwise(encoded)
    )


def has_hidden_names(root_dir: Folder, subfolder: str, extension: str) -> bool:
    """Check recursively for a hidden file with the given extension or a non-empty hidden directory."""
    pattern = escape_glob(subfolder) or "."
    while root_dir.count(f"{pattern}/*"):
        hidden_names = root_dir.matching(f"{pattern}/[_.]*")
        if hidden_names and (
            any(name.endswith(extension) for name in hidden_names)
            or root_dir.count(f"{pattern}/[_.]*/*")
        ):
            return True
        pattern += "/*"
    return False


def _is_hidden() -> Column:
    path = F.concat(F.lit("/"), "path")
    return path.contains("/_") | path.contains("/.")
