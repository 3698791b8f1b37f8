"""Test transducer token counts against the ``tokenizers`` library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm import token_counts, transducer
from bankstrata.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from bankstrata.llm.token_counts import count_tokens_per_text, count_tokens, prefix_scan
from bankstrata.llm.transducer import Transducer
from tests.compare import assert_rows_equal
from tests.llm.corpus import edge_case_rows, generate_prose

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*" \n\u00a0\x1c'stremvldAİΣé\u03019.!漢🙂", "<|endoftext|>", "'ll"]
    )
).map("".join)


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_bytes()


@pytest.fixture(scope="module")
def machine(definition) -> Transducer:
    return Transducer(definition)


@settings(deadline=None, max_examples=100, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=12))
def test_counts_match_reference_on_arbitrary_text(machine, library_ids, texts):
    assert count_tokens_per_text(machine, pa.array(texts)).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_match_reference_on_concatenated_tokens_and_multi_chunk_runs(
    machine, definition, library_ids
):
    tokens = [
        token.removesuffix("</w>") for token in json.loads(definition)["model"]["vocab"]
    ]
    rng = random.Random(1)
    alpha_tokens = [token for token in tokens if token.isascii() and token.isalpha()]
    texts = [
        "".join(rng.choices(alpha_tokens, k=rng.choice([2, 3, 60]))) for _ in range(300)
    ]
    texts += [
        pattern * count
        for pattern in ("a", "ha", "!", "lol", "😂")
        for count in (127, 128, 129, 1001)
    ]
    assert count_tokens_per_text(machine, pa.array(texts)).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_match_reference_across_scans_with_transition_cache_eviction(
    machine, library_ids, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 3)
    monkeypatch.setattr(transducer, "_MAX_MOVES", 100)
    text = generate_prose(1, 400).replace(" ", "")
    assert count_tokens_per_text(machine, pa.array([text, "end"])).to_pylist() == [
        len(library_ids(text)),
        1,
    ]


@pytest.mark.parametrize("steps", [1, 2, 7, 8, 9, 100])
def test_prefix_scan_matches_sequential_transitions(steps):
    rng = np.random.default_rng(steps)
    transitions = rng.integers(40, size=40)
    emitted_counts = rng.integers(9, size=40)
    states, prefix_sums = [0], [0]
    for _ in range(steps):
        prefix_sums.append(prefix_sums[-1] + emitted_counts[states[-1]])
        states.append(transitions[states[-1]])
    assert [
        output.tolist() for output in prefix_scan(transitions, emitted_counts, steps)
    ] == [states, prefix_sums]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="can be compiled"):
        Transducer(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes())


def test_counts_match_reference_on_sample_and_edge_case_rows(
    cluttered, library_ids, sample_rows
):
    rows = edge_case_rows() + sample_rows
    result = count_tokens(
        cluttered(rows), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select("doc_id", "n_bytes", "n_tokens")
    assert_rows_equal(
        result,
        [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in rows
        ],
    )
