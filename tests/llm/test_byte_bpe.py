"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_documents,
    encode_documents,
    merge_pairs,
)
from bankstrata.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import edge_case_rows

EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n\u00a0\u2003\u3000\x1c\x85'stremvldAé9.!漢🙂")


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return Path(resolve_tokenizer_path(BYTE_RANKS)).read_bytes()


@pytest.fixture(scope="module")
def codec(rank_file) -> BpeCodec:
    return BpeCodec(rank_file)


@pytest.fixture(scope="module")
def library(rank_file) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"aa": 4, b"ab": 5, b"abc": 6}
    assert merge_pairs(b"aaa", ranks) == [4, 0]
    assert merge_pairs(b"abcab", ranks) == [6, 5]
    assert merge_pairs(b"aabc", ranks) == [4, 3]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_codec_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encode_documents_matches_tiktoken_on_sample_and_edge_case_rows(
    cluttered, library, sample_rows
):
    rows = [
        *edge_case_rows(),
        *sample_rows,
        (77, "ha" * 40_000),
        (78, "newly assigned: \u088f's \u1c89's"),
    ]
    encoded_df = encode_documents(
        cluttered(rows), resolve_tokenizer_path(BYTE_RANKS), with_decoded=True
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded_df.select("doc_id", "token_ids", "decoded"), expected)


def test_decode_documents_handles_valid_empty_and_invalid_token_ids(cluttered, library):
    rows = [
        (1, library.encode_ordinary("grüß dich")),
        (2, []),
        (3, None),
        (4, [1, None]),
        (5, [-1]),
        (6, [10**6]),
    ]
    decoded_df = decode_documents(
        cluttered(rows, "doc_id long, token_ids array<int>"),
        resolve_tokenizer_path(BYTE_RANKS),
    )
    expected = [
        (1, "grüß dich".encode()),
        (2, b""),
        (3, b""),
        (4, None),
        (5, None),
        (6, None),
    ]
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), expected)
