"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankstrata.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "anchor component_id count decoded digest document fingerprint given group ids kept key label lane length lines"
    " n_bytes n_links n_removed n_tokens n_words node offset outcome piece rank repeats row score secrets sequence_id"
    " spans start token_ids vector version window words _lane _share"
).split()


@pytest.fixture(scope="session")
def cluttered(frame):
    """Return a factory for three-partition DataFrames with extra ``CLASHING_NAMES`` columns to expose name collisions."""

    def create_df(rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
        df = frame(schema, rows).repartition(3)
        return df.withColumns(
            {name: F.lit("clash") for name in CLASHING_NAMES if name not in df.columns}
        )

    return create_df


@pytest.fixture(scope="session")
def sample_rows(small_archive) -> list[tuple[int, str]]:
    """Return (doc_id, text) rows from the smallest sample corpus, with ids offset to avoid colliding with test ids."""
    table = pq.read_table(f"{small_archive}/documents.parquet")
    return [
        (doc_id + 10_000, text)
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    ]


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
