"""Tokenizer file loading and token id encoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from bankstrata.llm.arrays import (
    WordBatch,
    to_binary_array,
    dictionary_encode,
    concat_entries,
)
from bankstrata.llm.tasks import remembering, text_udf

ID_BYTES = 4
_END_OF_LATIN = 0x250

# Pre-BPE pipeline of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so executors need no local copy. Its size does not grow with the data."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def is_word_tokenizer(definition: dict) -> bool:
    """Return whether a parsed ``tokenizers`` file splits text into only lowercase words and special tokens."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"[.,\s]|^\w+$", token["content"])
            for token in definition["added_tokens"]
        )
    )


def token_ids_udf(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[Column], Column]:
    """Build a UDF that encodes text as little-endian uint32 token ids, with no added tokens, padding or truncation."""
    definition = broadcast_file(spark, tokenizer_path)
    return text_udf(
        spark, lambda texts: _build_encoder(definition.value)(texts), "binary"
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return array(
            "I",
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()

    if not is_word_tokenizer(json.loads(definition)):
        return lambda texts: pa.array(
            map(encode, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )
    char_map = _build_latin_char_map(tokenizer)
    bpe_tokenize = tokenizer.model.tokenize
    is_latin = re.compile(f"[{''.join(map(chr, char_map))}]+").fullmatch

    @remembering
    def encode_words(word: bytes) -> bytes:
        # Fast path: Latin-only words can skip normalization and pre-tokenization, which dominate the library's runtime.
        if is_latin(decoded := word.decode(errors="replace")):
            return array(
                "I", [token.id for token in bpe_tokenize(decoded.translate(char_map))]
            ).tobytes()
        return encode(word)

    def encode_by_word(texts: pa.Array) -> pa.Array:
        parts, offsets = _split_trailing_punctuation(WordBatch.split(texts))
        vocabulary, codes = dictionary_encode(parts)
        return concat_entries(encode_words(vocabulary), codes, offsets)

    return encode_by_word


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that normalizes to a single letter to its normalized, pre-tokenized form."""
    normalized = {
        codepoint: tokenizer.normalizer.normalize_str(chr(codepoint))
        for codepoint in range(_END_OF_LATIN)
    }
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        codepoint: pre_tokenize(letter)[0][0]
        for codepoint, letter in normalized.items()
        if letter.isalpha()
    }


def _split_trailing_punctuation(words: WordBatch) -> tuple[pa.Array, np.ndarray]:
    """Split each word into a body and a suffix: a final period or comma after a letter (its own token), else empty."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)] | 0x20
    has_punctuation = (
        np.isin(last_byte, list(b".,"))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    offsets = np.append(
        np.column_stack([words.starts, words.ends - has_punctuation, words.ends]),
        len(words.data),
    )
    return (
        to_binary_array(words.data, offsets).filter(
            np.arange(len(offsets) - 1) % 3 < 2
        ),
        2 * words.bounds,
    )
