"""Small test corpora. All texts, insults and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two  WORDS ",
    "no\u00a0break em\u2003space \x1c separators\x85 and \u3000 wide \u00a0 \u2028x",
    "I'm sure they'll've 'quoted' it's rock'n'roll, 'r 'l 'v ''s !'s O'REILLY '",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße ﬁn e\u0301 \u0301 한국어 \u1112\u1161\u11ab 漢字かな 🙂👩\u200d👩\u200d👧 ٣²Ⅳ",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|>. </w> a</w>",
    "\ufeffmarked \x00 nul \x7f 3.14159 1,000 x86_64 a.b, c., ...",
    "line\r\nline\r\nline\n\n\nline\n   \nline",
    "a" * 5000,
    "ab " * 3000,
]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: object, word_count: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    syllables = "ba ke li mo nu ra se ti vo wa an el ir on um".split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(word_count)
    ]
    return " ".join(word + rng.choice([".", ",", *[""] * 12]) for word in random_words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose("long", 30_000),
                generate_prose("twice", 70),
            ],
            start=-3,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_prose("other", 60)),
        (None, generate_prose("twice", 70)),
        (None, None),
    ]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus(
    folder: Path,
    documents: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
    vectors=(),
) -> str:
    """Write (doc_id, text), (doc_id, quality, toxic) and (vec_id, embedding) rows as a corpus of Parquet tables."""
    document_rows = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in documents
    ]
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": "i8",
                "text": "str",
                "lang": "str",
                "source": "str",
                "n_chars": "i8",
            },
        ),
        "labels": (labels, {"doc_id": "i8", "quality": "i4", "toxic": "i4"}),
        "embeddings": (vectors, {"vec_id": "i8", "embedding": pa.list_(pa.float32())}),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
