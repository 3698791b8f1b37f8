"""NumPy and Arrow helpers for code that runs on executors.

Variable-length lists are stored as a flat array plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so hashes can be reproduced in SQL.
HASH_SEED = 42
# Two odd multipliers from the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def compute_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the count or total weight of the half-open ranges covering each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, weights, size + 1) - np.bincount(ends, weights, size + 1)
    )[:size]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Nulls are treated as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. Nulls are treated as empty values."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct values of an array and the dictionary index of each row."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def concat_entries(
    entries: Sequence[bytes], indices: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the ``entries`` selected by each list of ``indices``."""
    return pc.binary_join(
        to_list_array(pa.array(entries, pa.binary()).take(indices), offsets), b""
    )


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two unsigned 64-bit hashes into one order-sensitive hash."""
    mixed = first * _MULTIPLIERS[0] + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(29))


def rolling_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by doubling. The two halves of a window may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. Null texts produce no words."""
        data, text_offsets = from_binary_array(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def values(self) -> pa.LargeBinaryArray:
        """Return all words, in order."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in order."""
        vocabulary, indices = dictionary_encode(self.values())
        return hash_values(vocabulary)[indices]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the text index of each n-gram of ``window_size`` words within a text."""
        counts = np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), owners(
            lengths_to_offsets(counts)
        )
