"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from bankstrata.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import connected_components, edge_case_rows, generate_prose, words


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    lowercase_words = words(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        lowercase_words[start : start + 3]
        for start in range(max(len(lowercase_words) - 2, bool(lowercase_words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_fingerprints_and_clusters_match_reference(cluttered):
    variants = [
        (100 + i, f"{generate_prose('base', 400)} {generate_prose(i, i % 7)}".title())
        for i in range(60)
    ]
    rows = edge_case_rows() + variants
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    edges = [
        (left_id, right_id)
        for (left_id, left_hash), (right_id, right_hash) in combinations(
            rows_with_id, 2
        )
        if distance(left_hash, right_hash) <= 2
    ]
    component_by_id = connected_components(
        [doc_id for doc_id, _ in rows_with_id], edges
    )
    component_by_hash = {
        value: component_by_id[doc_id] for doc_id, value in rows_with_id
    }
    assert len(component_by_hash) > len(set(component_by_hash.values())) + 10
    assert_rows_equal(
        cluster_by_simhash(cluttered(rows)),
        [(doc_id, value, component_by_hash[value]) for doc_id, value in fingerprints],
    )


@pytest.mark.parametrize(
    ("parity_bits", "max_distance"), [(5, 2), (6, 2), (4, 3), (5, 1)]
)
def test_finds_each_pair_within_hamming_distance_once(frame, parity_bits, max_distance):
    rng, values = random.Random(1), [0, -1, -(2**63)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 30]))
        )
        values.append(to_signed_int64(rng.choice(values) ^ flip_mask))
    values = sorted(set(values))
    expected = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    fingerprints = frame("fingerprint long, node long", zip(values, values))
    assert_rows_equal(
        find_similar_fingerprints(fingerprints, max_distance, parity_bits), expected
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(cluttered):
    text = generate_prose(1, 80)
    documents = cluttered(
        [
            (5, text),
            (3, text.upper()),
            (3, text.upper()),
            (8, None),
            (9, " "),
            (None, text),
        ]
    )
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    expected = [(3, text.upper(), "clash"), (8, None, "clash"), (None, text, "clash")]
    assert_rows_equal(deduped.select("doc_id", "text", "document"), expected)
