"""Test sequence packing against a best-fit decreasing reference that places one chunk at a time."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bankstrata.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_best_fit,
)
from bankstrata.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tests.compare import assert_rows_equal, table_rows
from tests.llm.corpus import edge_case_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def contiguous_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_best_fit_decreasing_reference(lengths):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), 24)
        for sequence_index, position in (
            divmod(rank, run.per_sequence) for rank in range(run.piece_count)
        )
    ]
    assert contiguous_loads(placements) == best_fit_loads(lengths, 24)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = {
        length: 10**12 // (length + 100) // 3 + length % 7 for length in range(1, 2049)
    }
    plan = plan_best_fit(histogram, 2048)
    assert len(plan) < 10_000
    assert sum(run.piece_count for run in plan) == sum(histogram.values())


def test_chunk_token_ids_match_reference_tokenizer(cluttered, library_ids, sample_rows):
    rows = [*edge_case_rows(), *sample_rows, (70, "a " * 127), (71, "a " * 128)]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        chunks = np.split(token_ids, range(128, len(token_ids), 128))
        expected += [
            (doc_id, index, 128 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    assert_rows_equal(
        chunk_documents(cluttered(rows), resolve_tokenizer_path(WORD_TOKENIZER), 128),
        expected,
    )


def test_skewed_lengths_and_duplicate_rows_are_packed_without_gaps(cluttered):
    rows = [
        (doc_id, 0, 7 if doc_id % 2 else doc_id % 30 + 1) for doc_id in range(900)
    ] + [(None, 0, 7)] * 3
    packed = table_rows(
        pack_chunks(cluttered(rows, PIECE_SCHEMA), 30)[
            "sequence_id", "offset", "length", "doc_id"
        ].toArrow()
    )
    assert Counter((doc_id, 0, length) for _, _, length, doc_id in packed) == Counter(
        rows
    )
    assert contiguous_loads([row[:3] for row in packed]) == best_fit_loads(
        [row[2] for row in rows], 30
    )


def test_assembles_sequences_with_whitespace_preserving_tokenizer(cluttered):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["Short.", "A  longer text,\n first."]
    short_ids, long_ids = (
        [*Tokenizer.from_file(path).encode(text).ids, 50256] for text in texts
    )
    sequences = assemble_sequences(
        pack_chunks(chunk_documents(cluttered(enumerate(texts)), path, 64, 50256), 64)
    )
    assert_rows_equal(
        sequences,
        [
            (
                0,
                np.array(long_ids + short_ids, "<u4").tobytes(),
                [1, 0],
                [0, len(long_ids)],
            )
        ],
    )


def test_rejects_invalid_chunk_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces have no length between 1 and 8"):
        pack_chunks(
            frame(PIECE_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]), 8
        )
