"""Directory operations missing from the DataFrame API, for any file system that Spark can read.

These only manage table metadata and layout. Rows are always read and written by Spark.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory that may not exist yet, identified by a path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    def uri_prefix(self) -> str:
        """Return the ``_metadata.file_path`` prefix of the files under this directory."""
        return (
            self._new_path(self._path.toString()).toUri().toString().rstrip("/") + "/"
        )

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible URI with a trailing slash, for use in tasks. The directory must exist."""
        resolved_uri = (
            self._new_path(self._fs.resolvePath(self._path).toString())
            .toUri()
            .toString()
        )
        return re.sub(r"^s3[an]:", "s3:", resolved_uri).rstrip("/") + "/"

    def opens_with_arrow(self) -> bool:
        """Return whether Arrow supports the file system and can access this directory, which must exist."""
        try:
            filesystem, path = fs.FileSystem.from_uri(self.arrow_uri())
            return filesystem.get_file_info(path).type == fs.FileType.Directory
        except (pa.ArrowException, OSError):
            return False

    def renames_atomically(self) -> bool:
        """Return whether directory renames are atomic. Object stores copy each file instead."""
        return self._path.toUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._path)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the directory does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self._path.toString()}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def holds_more_than(self, limit: int, subfolders: Sequence[str]) -> bool:
        """Return whether existing subfolders have over ``limit`` entries at any depth, stopping early if so."""
        pending_dirs = [self._child(name or ".") for name in subfolders]
        entry_count = 0
        while pending_dirs and entry_count <= limit:
            entries = self._fs.listStatusIterator(pending_dirs.pop())
            while entry_count <= limit and entries.hasNext():
                entry = entries.next()
                entry_count = entry_count + 1
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
        return entry_count > limit

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, in arbitrary order."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in arbitrary order."""
        matches = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or []
        )
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically, even on object stores. It must not exist yet."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_bytes(temp_path, text.encode())
        self.rename(temp_path, name)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not exist yet."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {target.toString()}")

    def _child(self, name: str):
        return self._new_path(self._path, name)
