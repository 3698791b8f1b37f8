"""Test quality metrics against a pure-Python reference, and check per-group thresholds."""

import random
from collections import Counter

import pytest

from bankstrata.llm import quality_rules
from bankstrata.llm.quality_rules import apply_quality_rules
from tests.compare import assert_rows_equal
from tests.llm.corpus import edge_case_rows, generate_prose, words

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text: str) -> tuple:
    text_words = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(text_words, text_words[1:], text_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(text_words) < 50 or 2 * n_repeat_words > len(text_words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(text_words),
        sum(map(len, text_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_sample_random_and_edge_case_texts(
    cluttered, sample_rows
):
    rng = random.Random(1)
    random_rows = [
        (n, "".join(rng.choices(["a", "b ", "c ", "\n", " ", "#", "<é"], k=3 * n)))
        for n in range(100)
    ]
    half_repeated = " ".join(
        [*map(str, range(15)), *map(str, range(100, 130)), *map(str, range(15))]
    )
    rows = [
        *edge_case_rows(),
        *sample_rows,
        *random_rows,
        (1, half_repeated),
        (2, generate_prose(1, 49)),
        (3, generate_prose(1, 50)),
    ]
    result = apply_quality_rules(
        cluttered([(*row, None, None) for row in rows], SOURCED_DOCUMENT_SCHEMA)
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(doc_id, *counts(text or ""), False) for doc_id, text in rows]
    assert_rows_equal(result.selectExpr(*columns, "base_failed AND kept"), expected)


@pytest.mark.parametrize("broadcast_groups", [100, 0])
def test_thresholds_adapt_to_language_and_source(
    cluttered, monkeypatch, broadcast_groups
):
    def generate_tabular_text(seed: int) -> str:
        return generate_prose(seed, 80).replace(" ", "| ")

    monkeypatch.setattr(quality_rules, "_BROADCAST_GROUPS", broadcast_groups)
    rows = [(n, generate_prose(n, 80), "en", "news") for n in range(200)]
    rows += [(n, generate_tabular_text(n), "de", None) for n in range(200, 240)]
    group_by_doc_id = {
        900: ("en", "news"),
        901: ("de", None),
        902: ("de", "small"),
        903: (None, "de"),
        904: ("en", "small"),
    }
    rows += [
        (doc_id, generate_tabular_text(doc_id), *group)
        for doc_id, group in group_by_doc_id.items()
    ]
    rows += [
        (905, generate_prose(1, 80).upper(), "en", "news"),
        (906, "too short", "fr", "news"),
    ]
    rejected = (
        apply_quality_rules(cluttered(rows, SOURCED_DOCUMENT_SCHEMA))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert_rows_equal(
        rejected,
        [
            (900, ["symbols"]),
            (903, ["symbols"]),
            (904, ["symbols"]),
            (905, ["capitals"]),
            (906, []),
        ],
    )
