"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from bankstrata.llm.cover_tree import (
    TOP_RADIUS,
    CoverTree,
    find_similar_ranges,
    build_tree_layout,
)
from bankstrata.llm.embeddings import find_near_duplicate_vectors, find_similar_pairs
from tests.compare import assert_rows_equal
from tests.llm.corpus import connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate vectors around a few centroids, at distances from well below to well above the threshold."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, dimensions))[
        rng.integers(6, size=count)
    ]
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0.001, 0.05, 0.2, 0.3, 2], size=(count, 1)
    )
    return (centroids + noise) * rng.uniform(0.1, 10, size=(count, 1))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def build_cover_tree(vectors: np.ndarray, threshold: float) -> CoverTree:
    order, depths = build_tree_layout(vectors, threshold)
    return CoverTree(vectors[order], depths)


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree = build_cover_tree(generate_clustered_vectors(1, 700, 8), 0.95)
    for level in range(1, len(tree.bounds)):
        assert set(tree.bounds[level - 1]) <= set(tree.bounds[level])
        assert tree.radii[level].max() <= TOP_RADIUS / 2 ** (level - 1) + 1e-9
    assert len(tree.bounds[-1]) == 701


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (3, 0.95), (8, 0.3), (64, 0.95)]
)
def test_traversal_finds_each_similar_pair_once(dimensions, threshold):
    left, right = (
        build_cover_tree(generate_clustered_vectors(seed, 400, dimensions), threshold)
        for seed in (1, 2)
    )
    match_counts = np.zeros((400, 400), int)
    n_range_pairs = 0
    for ranges in find_similar_ranges(left, right, threshold):
        for left_start, left_end, right_start, right_end in zip(*ranges):
            match_counts[left_start:left_end, right_start:right_end] += 1
            n_range_pairs += 1
    assert (
        match_counts == (cosine_similarities(left.vectors, right.vectors) >= threshold)
    ).all()
    assert n_range_pairs < match_counts.sum() / 2


@pytest.mark.parametrize("dimensions", [64, 3072])
def test_distinguishes_similarities_within_float32_epsilon_of_threshold(dimensions):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, 60)))[0].T
    target_cosines = 0.95 + np.tile([1e-12, -1e-12], 15)[:, None]
    rotated = target_cosines * basis[:30] + np.sqrt(1 - target_cosines**2) * basis[30:]
    ranges = find_similar_ranges(
        build_cover_tree(basis[:30], 0.95), build_cover_tree(rotated, 0.95), 0.95
    )
    assert sum(len(starts) for starts, *_ in ranges) == 15


def test_link_counts_and_components_across_subtrees_with_many_duplicates(cluttered):
    vectors = generate_clustered_vectors(3, 300, 6)
    vectors = np.vstack([vectors, np.repeat(vectors[7:8], 150, axis=0)])
    ids = np.random.default_rng(4).permutation(len(vectors)).tolist()
    adjacency = (cosine_similarities(vectors, vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_by_id = connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    expected = [
        (vec_id, n_links, component_by_id[vec_id], vec_id == component_by_id[vec_id])
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            cluttered(zip(ids, vectors.tolist()), VECTOR_SCHEMA), subtree_points=32
        ),
        expected,
    )


def test_similar_pairs_are_listed_once(frame):
    vectors = generate_clustered_vectors(5, 120, 4)
    expected = np.argwhere(
        np.triu(cosine_similarities(vectors, vectors) >= 0.9, 1)
    ).tolist()
    assert_rows_equal(
        find_similar_pairs(
            frame(VECTOR_SCHEMA, enumerate(vectors.tolist())), 0.9, subtree_points=25
        ),
        expected,
    )


def test_edge_case_vectors_and_inclusive_threshold(cluttered):
    axis = [1.0, 0, 0, 0, 0]
    on_threshold = [19.0, 5, 3, 2, 1]
    just_below = [19.0, -5, -3, -2, -1.000001]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None, 0, 0, 0],
        [math.nan, 0, 0, 0, 0],
        [math.inf, 0, 0, 0, 0],
    ]
    linked_rows = [
        (1, axis),
        (2, on_threshold),
        (4, [1e300, 0.0]),
        (4, [1e300, -0.0]),
        (5, [1e-300, 0.0]),
    ]
    rows = [
        *linked_rows,
        (3, just_below),
        (None, axis),
        *enumerate(invalid_vectors, start=10),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows[len(linked_rows) :]]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (5, 2, 4, False),
        *singletons,
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(cluttered(rows, VECTOR_SCHEMA)), expected
    )
