"""Helpers for running vectorized text functions in Spark tasks on Arrow slices of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import bankstrata
from bankstrata.runtime import new_scratch_path
from bankstrata.sources.filesystem import Folder

# A task uses a few dozen bytes of memory per input byte in the current slice.
SLICE_BYTES = 2 << 20
# Fixed overhead added to each row's size, which also caps the number of rows per slice.
_ROW_BYTES = 256
# Per-worker word cache limits: entry count and word length in bytes. A full cache uses about 70 MB.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 2**19, 64
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES``. Texts are never split, so a long text makes its slice larger."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``function`` to slices of a text column and any additional columns."""
    ship_library(spark)
    limit_arrow_batch_size(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield function(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to the named columns returned by ``function``. Requires a ``text`` column."""
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    function(batch[row_slice]), output_schema
                )

    return df.mapInArrow(apply, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already configures a limit.

    The JVM and each Python worker hold several off-heap copies of a batch. The setting is not restored afterwards,
    because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, SLICE_BYTES)


def remembering(
    function: Callable[[bytes], Result],
) -> Callable[[list[bytes]], list[Result]]:
    """Wrap a per-word ``function`` to process a list of words, memoizing results in a bounded cache."""
    cache: dict[bytes, Result] = {}

    def compute_and_cache(word: bytes) -> Result:
        result = function(word)
        if len(word) <= _REMEMBERED_BYTES:
            cache[word] = result
        return result

    def get_or_compute(words: list[bytes]) -> list[Result]:
        # Frequent words are cached again within one slice, so clearing is cheaper than tracking usage for eviction.
        if len(cache) > _REMEMBERED_WORDS:
            cache.clear()
        return [
            compute_and_cache(word) if hit is None else hit
            for word, hit in zip(words, map(cache.get, words))
        ]

    return get_or_compute


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is only a source checkout on the driver."""
    package_dir = Path(bankstrata.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit already distributes to the executors.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder, _, name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
