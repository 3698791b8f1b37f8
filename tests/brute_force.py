"""Brute-force reference implementations for testing the operators."""

from collections.abc import Sequence


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def lowest_connected(edges: Sequence[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
