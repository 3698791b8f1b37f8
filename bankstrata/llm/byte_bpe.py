"""Byte-level BPE tokenization from a rank file, using a segment tree to select the next merge.

Each leaf represents a byte position and stores the rank of the token pair that starts there. The root stores the
minimum rank, leftmost on ties. A merge updates three leaves, so encoding a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from bankstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    dictionary_encode,
    from_binary_array,
    from_list_array,
    concat_entries,
)
from bankstrata.llm.tasks import remembering, ship_library, text_or_empty, text_udf
from bankstrata.llm.token_ids import ID_BYTES, broadcast_file

# Pre-tokenization pattern published with the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_PAIR = sys.maxsize


def encode_documents(
    documents: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` into a ``token_ids`` column. Special token strings are treated as ordinary text.

    ``ranks_path`` points to a file with one base64 token and its rank per line. ``with_decoded`` also adds the
    round-tripped bytes as ``decoded`` in the same pass. Null or empty text produces no token IDs. Rows are processed
    independently, so duplicates and null document IDs pass through. Other columns are preserved unless their names
    collide with an output column.
    """
    ranks = broadcast_file(documents.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _load_codec(ranks.value)
        ids = codec.encode(texts)
        return (
            pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])
            if with_decoded
            else ids
        )

    result_type = "ids array<int>, decoded binary" if with_decoded else "array<int>"
    encoded = documents.withColumn(
        "token_ids",
        text_udf(documents.sparkSession, encode, result_type)(text_or_empty()),
    )
    if with_decoded:
        return encoded.withColumns(
            {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.decoded")}
        )
    return encoded


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null or empty list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    ship_library(encoded.sparkSession)
    ranks = broadcast_file(encoded.sparkSession, ranks_path)

    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(ranks.value).decode(ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece by direct vocabulary lookup, falling back to merging pairs by rank, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Node i has children 2i and 2i + 1. Position p maps to leaf size + p, which stores rank * size + p.
    tree = [_NO_PAIR] * (2 * size)
    for start in range(size - 1):
        if (rank := get_rank(piece[start : start + 2])) is not None:
            tree[size + start] = rank * size + start
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_rank(start: int, rank: int | None) -> None:
        node = size + start
        min_key = _NO_PAIR if rank is None else rank * size + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    while tree[1] != _NO_PAIR:
        start = tree[1] % size
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_rank(right_start, None)
        if start:
            update_rank(prev_start[start], get_rank(piece[prev_start[start] : end]))
        update_rank(
            start, get_rank(piece[start : next_start[end]]) if end < size else None
        )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class BpeCodec:
    """Per-worker BPE encoder and decoder for one vocabulary."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        # This regex engine uses the same Unicode tables as tiktoken's. Python's tables classify letters differently.
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self._encode_segments = remembering(self._encode_segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = from_binary_array(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        segments, indices = dictionary_encode(to_binary_array(data, split_points))
        ids, offsets = from_binary_array(
            concat_entries(
                self._encode_segments(segments),
                indices,
                np.searchsorted(split_points, text_offsets),
            )
        )
        return to_list_array(ids.view(np.int32), offsets // ID_BYTES)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids, offsets = from_list_array(ids)
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        return pc.binary_join(to_list_array(self._tokens.take(valid_ids), offsets), b"")

    def _encode_segment(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece, _ in self._split(segment.decode(errors="replace")):
            ids.extend(merge_pairs(piece.encode(), self._ranks))
        return ids.tobytes()


@lru_cache(maxsize=1)
def _load_codec(rank_file: bytes) -> BpeCodec:
    return BpeCodec(rank_file)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where a ``SPLIT_PATTERN`` match ends regardless of wider context, so segments can be cached.

    These fall between an ASCII letter and an ASCII non-letter, and before a space not followed by whitespace.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # In UTF-8, whitespace starts with a byte up to 0x20, with 0xC2, or with 0xE1 to 0xE3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split_point[:-2] |= (data[:-1] == 0x20) & is_non_whitespace[1:]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
