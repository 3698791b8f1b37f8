"""Cover tree over a bounded set of vectors using angular distance, with a dual-tree range search.

Points are ordered so that each node covers a contiguous range whose first point is its centre. A node's first child
shares that centre (the nesting invariant), so the tree is fully described by each point's *depth*: the first level
at which it is a centre. Level 0 is the root, and at the last level every point is a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from bankstrata.llm.arrays import owners, concat_ranges

# Radius of the root's children. Pairs of wider nodes could rarely be pruned.
TOP_RADIUS = math.pi / 4
# Angular tolerance for rounding error in bounds. Borderline point pairs are resolved by their cosine similarity.
MARGIN = 1e-6

_MAX_LEVELS = 12
_BLOCK_ROWS = 256


def build_tree_layout(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's point order and depths. Radii halve until at most a quarter of the threshold angle."""
    unit_vectors = normalize_vectors(vectors)
    radii = [TOP_RADIUS]
    while 4 * radii[-1] > math.acos(threshold) and len(radii) < _MAX_LEVELS:
        radii.append(radii[-1] / 2)

    order = np.argsort(-(unit_vectors @ unit_vectors.sum(axis=0)), kind="stable")
    depths = np.full(len(unit_vectors), len(radii) + 1, np.int8)
    depths[0] = 0
    for level, radius in enumerate(radii, start=1):
        for start, end in pairwise(
            [*np.flatnonzero(depths < level).tolist(), len(unit_vectors)]
        ):
            if end - start > 1:
                centres = _build_greedy_net(unit_vectors[order[start:end]], radius)
                order[start:end] = order[start:end][np.argsort(centres, kind="stable")]
                depths[start + 1 + np.flatnonzero(np.diff(np.sort(centres)))] = level
    return order, depths


class CoverTree:
    """Per-level node ``bounds`` (point offsets) and covering ``radii`` for a layout from ``build_tree_layout``."""

    def __init__(self, vectors: np.ndarray, depths: np.ndarray):
        self.vectors = vectors
        self.unit = normalize_vectors(vectors)
        levels = range(depths.max() + 1)
        self.bounds = [
            np.append(np.flatnonzero(depths <= level), len(depths)) for level in levels
        ]
        self.radii = [self._covering_radii(bounds) for bounds in self.bounds]

    def nodes(
        self, level: int, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and radius of nodes in the given point ranges, capping ``level`` at the leaves."""
        level = min(level, len(self.bounds) - 1)
        first = np.searchsorted(self.bounds[level], start)
        last = np.searchsorted(self.bounds[level], end)
        node_indices = concat_ranges(first, last - first)
        return (
            self.bounds[level][node_indices],
            self.bounds[level][node_indices + 1],
            self.radii[level][node_indices],
        )

    def _covering_radii(self, bounds: np.ndarray) -> np.ndarray:
        cosines = np.einsum("ij,ij->i", self.unit, self.unit[bounds[owners(bounds)]])
        return np.where(
            np.diff(bounds) > 1,
            _cosines_to_angles(np.minimum.reduceat(cosines, bounds[:-1])),
            0.0,
        )


def find_similar_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield starts and ends of ``left`` and ``right`` ranges whose pairwise cosines are all at least ``threshold``.

    Each matching point pair appears in exactly one range pair. A node pair is pruned if the angle between its centres
    exceeds the threshold angle plus both radii, and emitted whole if it is below the threshold angle minus both radii.
    Otherwise both nodes are expanded.
    """
    max_angle = math.acos(threshold)
    stack = [(0, np.array([[0], [len(left.unit)]]), np.array([[0], [len(right.unit)]]))]
    while stack:
        level, left_ranges, right_ranges = stack.pop()
        left_starts, left_ends, left_radii = left.nodes(level, *left_ranges)
        right_starts, right_ends, right_radii = right.nodes(level, *right_ranges)
        right_centres = right.unit[right_starts].T
        min_cosines = (
            np.cos(
                np.minimum(max_angle + MARGIN + left_radii + right_radii.max(), math.pi)
            )
            - MARGIN
        )
        for block in _find_candidate_centres(
            left.unit[left_starts], right_centres, min_cosines
        ):
            cosines = left.unit[left_starts[block]] @ right_centres
            hits = np.flatnonzero(cosines >= min_cosines[block, None])
            left_idx = block[hits // len(right_starts)]
            right_idx = hits % len(right_starts)
            angles = _cosines_to_angles(cosines.ravel()[hits])
            slack = left_radii[left_idx] + right_radii[right_idx] + MARGIN
            pairs = np.array(
                [
                    left_starts[left_idx],
                    left_ends[left_idx],
                    right_starts[right_idx],
                    right_ends[right_idx],
                ]
            )

            is_match = angles + slack <= max_angle
            should_expand = ~is_match & (angles - slack <= max_angle)
            leaves = np.flatnonzero(
                should_expand & (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            )
            is_match[leaves] = (
                _cosine_similarities(
                    left.vectors[pairs[0, leaves]], right.vectors[pairs[2, leaves]]
                )
                >= threshold
            )
            should_expand[leaves] = False
            if is_match.any():
                yield tuple(pairs[:, is_match])
            if should_expand.any():
                by_node = np.split(
                    pairs[:, should_expand],
                    np.flatnonzero(np.diff(left_idx[should_expand])) + 1,
                    axis=1,
                )
                stack += [
                    (level + 1, node_pairs[:2, :1], node_pairs[2:])
                    for node_pairs in by_node
                ]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_candidate_centres(
    centres: np.ndarray, other_centres: np.ndarray, min_cosines: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, in blocks, indices of centres whose cosine with a column of ``other_centres`` may meet their minimum.

    A float32 prefilter rejects most centres at less than half the cost, allowing twice its worst-case rounding error.
    """
    centres_f32 = centres.astype(np.float32)
    other_centres_f32 = other_centres.astype(np.float32)
    tolerance = (len(other_centres) + 2) * float(np.finfo(np.float32).eps)
    for start in range(0, len(centres), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        is_candidate = (centres_f32[block] @ other_centres_f32).max(
            axis=1
        ) >= min_cosines[block] - tolerance
        if is_candidate.any():
            yield start + np.flatnonzero(is_candidate)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and avoids overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _build_greedy_net(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre: the first point within ``radius`` that no earlier centre covers."""
    centres = np.empty(len(unit_vectors), np.int64)
    unassigned = np.arange(len(unit_vectors))
    while len(unassigned):
        is_unassigned = np.ones(len(unassigned), bool)
        for row, is_near in enumerate(
            unit_vectors[unassigned[:_BLOCK_ROWS]] @ unit_vectors[unassigned].T
            >= math.cos(radius)
        ):
            if is_unassigned[row]:
                covered = np.flatnonzero(is_near & is_unassigned)
                centres[unassigned[covered]], is_unassigned[covered] = (
                    unassigned[row],
                    False,
                )
        unassigned = unassigned[is_unassigned]
    return centres
