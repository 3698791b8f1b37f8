"""Pack documents into training sequences using best-fit decreasing bin packing on a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The algorithm can therefore
run on counts, and the plan scales with the sequence length rather than the corpus size. Chunks are then assigned to
the planned slots by their rank among chunks of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.llm.tasks import text_or_empty
from bankstrata.llm.token_ids import ID_BYTES, token_ids_udf
from bankstrata.operators.skew import find_hot_keys
from bankstrata.runtime import materialize

# Equal-length chunks are ranked in salt buckets (lanes), each sized to this fraction of all chunks within these limits.
_LANE_SHARE = 1 / 4096
_MIN_LANE_ROWS = 64
_MAX_LANE_ROWS = 1_000_000


class SlotAssignment(NamedTuple):
    """Maps ``piece_count`` equal-length chunks from ``first_rank`` to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    piece_count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its token offset ``start``, its ``length``, and its
    ``ids`` as little-endian uint32 values. Null or empty text produces one chunk containing only ``eos_token_id``.
    Duplicate rows and rows with null ids are chunked like any other. Other columns are ignored.
    """
    encode = token_ids_udf(documents.sparkSession, tokenizer_path)
    token_ids = F.concat(
        encode(text_or_empty()), F.lit(eos_token_id.to_bytes(ID_BYTES, "little"))
    )
    chunk_bytes = capacity * ID_BYTES
    return (
        documents.select("doc_id", token_ids.alias("ids"))
        .selectExpr(
            "*",
            f"explode(sequence(0, int((length(ids) - 1) DIV {chunk_bytes}))) AS piece",
        )
        .withColumn(
            "ids", F.expr(f"substring(ids, piece * {chunk_bytes} + 1, {chunk_bytes})")
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of ``doc_id``, ``piece`` and ``length`` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Equal-length chunks are
    distributed by a hash of their key, so the result is independent of input order. Duplicate rows each get their own
    slot. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``; ``chunk_documents`` never produces one.
    """
    chunks = chunks.drop("sequence_id", "offset").selectExpr(
        "doc_id", "piece", "length", "struct(*) AS row"
    )
    chunks = materialize(chunks.withColumn("origin", F.spark_partition_id()), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = plan_best_fit(histogram, capacity)
    columns = {
        name: pa.array([getattr(entry, name) for entry in plan], pa.int64())
        for name in SlotAssignment._fields
    }
    plan_df = F.broadcast(chunks.sparkSession.createDataFrame(pa.table(columns)))
    joined = _rank_within_length(chunks, histogram, capacity).join(plan_df, "length")
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + piece_count"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks per ``sequence_id``, and list their ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAssignment]:
    """Plan best-fit decreasing packing from chunk counts per length, grouping identically filled sequences into runs.

    Each length splits off at most two runs, and each use of a run more than halves its free space. The plan therefore
    has fewer than ``2 * capacity * (1 + log2(capacity))`` entries.
    """
    plan, sequence_count = [], 0
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence id, sequence count), least free space first.
    for length, chunk_count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while remaining := chunk_count - assigned:
            best_fit = bisect_left(runs, (length,))
            is_new_run = best_fit == len(runs)
            free_space, first_id, run_size = (
                (capacity, sequence_count, remaining)
                if is_new_run
                else runs.pop(best_fit)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotAssignment(
                    length,
                    assigned,
                    used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, used))
            if is_new_run:
                sequence_count += used
            elif used < run_size:
                insort(runs, (free_space, first_id + used, run_size - used))
    return plan


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each ``row`` a zero-based ``rank`` within its ``length``, salting frequent lengths across tasks."""
    bucket_size = min(
        max(sum(histogram.values()) * _LANE_SHARE, _MIN_LANE_ROWS), _MAX_LANE_ROWS
    )
    bucket_counts = ",".join(
        str(math.ceil(histogram.get(length, 1) / bucket_size))
        for length in range(capacity + 1)
    )
    # Null and hot ids are shared by many chunks, so also hash the materialized source partition id to spread them.
    is_skewed = F.isnull("doc_id") | F.col("doc_id").isin(
        find_hot_keys(chunks, "doc_id")
    )
    key_hash = F.xxhash64("doc_id", "piece", F.when(is_skewed, F.col("origin")))
    salted = chunks.select(
        "length",
        F.pmod(key_hash, F.expr(f"array({bucket_counts})[int(length)]")).alias("lane"),
        "row",
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = salted.withColumn("number", F.row_number().over(bucket_window)).join(
        bucket_offsets, ["length", "lane"]
    )
    return numbered.selectExpr("row", "length", "earlier + number - 1 AS rank")
