"""Test passage deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from bankstrata.llm.substrings import (
    _find_duplicate_spans,
    _Winnowing,
    remove_repeated_passages,
)
from tests.compare import assert_rows_equal, table_rows
from tests.llm.corpus import edge_case_rows, generate_prose, words


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def sliding_windows(text: str | None) -> list[tuple]:
        text_words = words(text)
        return [
            tuple(text_words[start : start + window_size])
            for start in range(len(text_words) - window_size + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(text):
            min_doc_id_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        doc_windows = [] if doc_id is None else sliding_windows(text)
        duplicate_starts = [
            start
            for start, window in enumerate(doc_windows)
            if min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words(text)), len(removed_positions), remaining_words)
        )
    return results


def assert_matches_brute_force(
    documents, rows: list[tuple], window_size: int, anchor_words: int
) -> None:
    result = remove_repeated_passages(documents, window_size, anchor_words).select(
        "doc_id", "n_words", "n_removed", "text"
    )
    actual = [(*counts, words(text)) for *counts, text in table_rows(result.toArrow())]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window_size), key=repr)


def test_matches_brute_force_on_samples_edge_cases_and_common_passage(
    cluttered, sample_rows
):
    shared_passage_rows = [
        (
            n,
            f"{generate_prose(n % 5, n % 40)} {generate_prose('all', 45 + n % 9)} {generate_prose(n % 3, 30)}",
        )
        for n in range(100, 250)
    ]
    rows = [
        *edge_case_rows(),
        *shared_passage_rows,
        *sample_rows,
        (500, "ab " * 49),
        (501, "x " + "ab\n" * 4000 + "y"),
    ]
    assert_matches_brute_force(cluttered(rows), rows, 50, 12)


@pytest.mark.parametrize(("size", "anchor_words"), [(9, 2), (6, 6)])
def test_finds_matches_beyond_first_anchor_document_with_small_vocabulary(
    cluttered, size, anchor_words
):
    rng = random.Random(size)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(120)
    ]
    assert_matches_brute_force(cluttered(rows), rows, size, anchor_words)


def test_duplicates_differing_from_first_document_avoid_per_window_comparison(
    cluttered,
):
    common_words = words(generate_prose("common", 200))
    edited_words = [
        f"edit{position}" if position % 40 == 20 else word
        for position, word in enumerate(common_words)
    ]
    rows = [
        (0, " ".join(edited_words)),
        *[(doc_id, " ".join(common_words)) for doc_id in range(1, 101)],
    ]
    texts = cluttered(rows).selectExpr("doc_id", "0L AS version", "text")
    window_count = 100 * (len(common_words) - 49)
    assert _find_duplicate_spans(texts, _Winnowing(50, 12)).count() < window_count / 8
    assert_matches_brute_force(cluttered(rows), rows, 50, 12)


@pytest.mark.parametrize("first_turns", [24, 300])
def test_span_count_is_bounded_for_periodic_text(cluttered, first_turns):
    # Synthetic data: with 24 repetitions, the first documents contain the pattern's anchor but none of its full windows.
    rows = [
        (doc_id, "tick tock " * first_turns + f"end {doc_id}") for doc_id in range(5)
    ]
    rows += [
        (doc_id, f"start{doc_id} " + "tick tock " * 300) for doc_id in range(5, 25)
    ]
    texts = cluttered(rows).selectExpr("doc_id", "0L AS version", "text")
    assert _find_duplicate_spans(texts, _Winnowing(50, 12)).count() <= 4 * len(rows)
    assert_matches_brute_force(cluttered(rows), rows, 50, 12)


def test_preserves_unique_words_between_repeated_phrases(cluttered):
    rng = random.Random(1)
    phrases = [rng.choices("abcd", k=rng.randint(1, 9)) for _ in range(12)]

    def generate_periodic_text(doc_id: int) -> str:
        pattern = rng.choice(phrases) + [f"own{doc_id}"] * rng.randrange(3)
        return " ".join(pattern * rng.randint(1, 8))

    rows = [
        (doc_id, f"{generate_periodic_text(doc_id)} {generate_periodic_text(doc_id)}")
        for doc_id in range(200)
    ]
    assert_matches_brute_force(cluttered(rows), rows, 6, 2)


def test_duplicate_spans_are_maximal_and_other_whitespace_is_preserved(cluttered):
    rows = [
        (1, "a b c d e"),
        (2, " x\n\na b\tc d  y b c d e "),
        (3, "a b  c"),
        (4, None),
        (5, "p q r p q r"),
    ]
    result = remove_repeated_passages(cluttered(rows), min_words=3)
    assert_rows_equal(
        result.select("doc_id", "text", "repeats.start", "repeats.end", "version"),
        [
            (1, "a b c d e", [], [], "clash"),
            (2, " x\n\ny ", [1, 6], [5, 10], "clash"),
            (3, "", [0], [3], "clash"),
            (4, None, [], [], "clash"),
            (5, "p q r p q r", [], [], "clash"),
        ],
    )
