"""Exact near-duplicate detection for embeddings using dual-tree traversal of a distributed cover tree.

The root splits into *regions*, each holding the vectors nearest to one pivot. Regions split into *subtrees* of bounded
size, whose radius halves at each level. The upper levels are DataFrame rows: node pairs are expanded with joins and
pruned by their covering radii. Each remaining subtree pair is traversed in a task.

Pruning works well on clustered vectors. For vectors spread uniformly over many dimensions no exact bound prunes
much, and the cost approaches one dot product per pair, computed in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.arrays import (
    lengths_to_offsets,
    compute_coverage,
    from_list_array,
    owners,
    concat_ranges,
)
from bankstrata.llm.cover_tree import (
    MARGIN,
    CoverTree,
    find_similar_ranges,
    build_tree_layout,
    normalize_vectors,
)
from bankstrata.llm.tasks import arrow_schema, limit_arrow_batch_size, ship_library
from bankstrata.operators.components import connected_components
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.runtime import materialize

SUBTREE_POINTS = 4096
# Each subtree is shuffled as a single row, so higher-dimensional subtrees hold fewer points.
_MAX_SUBTREE_ELEMENTS = 2**19
# Pivots are collected and broadcast. They affect the shape of the tree, but not the result.
_MAX_PIVOTS = 1024

_SUBTREE_SCHEMA = (
    "root int, region long, centre array<double>, radius double,"
    " points struct<vectors binary, dtype string, depths binary, members binary>"
)
_MEMBER_DTYPE = np.dtype([("key", "<i8"), ("node", "<i8"), ("copies", "<i8")])


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, subtree_points: int = SUBTREE_POINTS
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. Identical vectors are compared only once.

    A vector that is null, empty or zero, has a null or non-finite element, or lacks an id has no links and is kept.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and are all returned.
    Other columns are ignored.
    """
    vectors = _prepare_vectors(embeddings)
    points = _deduplicate_vectors(vectors)
    links = _traverse(
        points,
        threshold,
        subtree_points,
        _summarize_links,
        "key long, links long, node long, other long",
    )
    links = materialize(links, "links")
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "other"))
    assignments = points.join(link_counts, "key", "left").join(
        components, "node", "left"
    )
    assignments = assignments.selectExpr(
        "digest", "vector", "links", "nvl(lowest, node) AS lowest"
    )
    result = skew_join(
        vectors,
        assignments,
        ["digest", "vector"],
        "left",
        find_hot_keys(vectors, "digest", "vector"),
    )
    result = result.selectExpr(
        "vec_id", "nvl(links, 0) AS n_links", "nvl(lowest, vec_id) AS component_id"
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.95, subtree_points: int = SUBTREE_POINTS
) -> DataFrame:
    """Return ``vec_id`` and a larger ``other_id`` for each linked pair of distinct vectors.

    Links are defined as in ``find_near_duplicate_vectors``. Identical vectors are represented by their smallest id.
    """
    points = _deduplicate_vectors(_prepare_vectors(embeddings))
    return _traverse(
        points, threshold, subtree_points, _list_pairs, "vec_id long, other_id long"
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``digest``. The last two are null for invalid rows."""
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .selectExpr("vec_id", f"if({is_valid}, vector, NULL) AS vector")
        .withColumn("digest", F.expr("nvl2(vector, xxhash64(vector), NULL)"))
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct vector with a unique ``key``, its smallest id as ``node`` and row count as ``copies``."""
    points = (
        df.dropna()
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    return materialize(
        points.withColumn("key", F.monotonically_increasing_id()), "points"
    )


def _traverse(
    points: DataFrame,
    threshold: float,
    subtree_points: int,
    emit_rows: Callable,
    schema: str,
) -> DataFrame:
    """Traverse the tree against itself and return the output of ``emit_rows`` for each candidate subtree pair."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ship_library(points.sparkSession)
    limit_arrow_batch_size(points.sparkSession)
    subtrees = _build_subtrees(points, threshold, subtree_points).withColumn(
        "id", F.monotonically_increasing_id()
    )
    subtrees = materialize(subtrees, "subtrees")
    subtree_nodes = subtrees.selectExpr("id", "region AS parent", "centre", "radius")

    centres = subtrees.groupBy("root", "region").agg(
        F.min_by("centre", "id").alias("hub")
    )
    radius = F.max(_angular_distance("hub", "centre") + F.col("radius") + MARGIN)
    regions = (
        subtrees.join(centres, ["root", "region"])
        .groupBy("region", "root", "hub")
        .agg(radius)
        .toDF(*subtree_nodes.columns)
    )
    pairs = regions.selectExpr("parent AS one", "parent AS two").distinct()
    for level in (regions, subtree_nodes):
        pairs = _expand_candidate_pairs(pairs, level, math.acos(threshold))

    # Swap about half of the pairs so that each subtree appears roughly equally often on each side.
    swap_expr = "if(hash(one, two) % 2 = 0, struct(one, two), struct(two AS one, one AS two)) AS pair"
    pairs = pairs.selectExpr(swap_expr).select("pair.*")
    for side in ("one", "two"):
        pairs = pairs.join(
            subtrees.selectExpr(f"id AS {side}", f"points AS {side}_points").hint(
                "merge"
            ),
            side,
        )
    output_schema = arrow_schema(schema)

    def compare_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            (left, left_members), (right, right_members) = _deserialize_subtree(
                **pair["one_points"]
            ), _deserialize_subtree(**pair["two_points"])
            for columns in emit_rows(
                find_similar_ranges(left, right, threshold),
                left_members,
                right_members,
                pair["one"] == pair["two"],
            ):
                yield pa.RecordBatch.from_pydict(columns, output_schema)

    return pairs.mapInArrow(compare_subtrees, schema)


def _expand_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, max_angle: float
) -> DataFrame:
    """Expand parent pairs into unique pairs of child ids (``one``, ``two``), pruning by covering radius."""
    for side in ("one", "two"):
        pairs = pairs.join(
            nodes.selectExpr(f"parent AS {side}", f"struct(*) AS {side}_child"), side
        )
    min_distance = (
        _angular_distance("one_child.centre", "two_child.centre")
        - F.col("one_child.radius")
        - F.col("two_child.radius")
    )
    unique_pairs = pairs.filter("one != two OR one_child.id <= two_child.id")
    return unique_pairs.filter(min_distance <= max_angle + MARGIN).selectExpr(
        "one_child.id AS one", "two_child.id AS two"
    )


def _angular_distance(left_col: str, right_col: str) -> Column:
    cosine = f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> x * y), 0D, (total, product) -> total + product)"
    return F.expr(f"acos(greatest(-1D, least(1D, {cosine})))")


def _build_subtrees(
    points: DataFrame, threshold: float, subtree_points: int
) -> DataFrame:
    """Build one row per subtree. Points are sorted by their two nearest pivots and chunked to split dense regions."""
    point_count = max(1, points.count())
    partition_count = math.ceil(point_count / subtree_points / 2)
    pivot_count = min(partition_count, _MAX_PIVOTS)
    candidates = points.sample(min(1.0, (2 * pivot_count + 20) / point_count), seed=0)
    pivot_rows = (
        candidates.orderBy("digest").limit(pivot_count).select("vector").collect()
    )
    pivots = points.sparkSession.sparkContext.broadcast(
        [np.array(row.vector) for row in pivot_rows]
    )

    def compute_partition_keys(vectors: pa.Array) -> pa.Array:
        dims = np.diff(from_list_array(vectors)[1])
        partition_keys = np.zeros(len(vectors), np.int64)
        for dim in {len(pivot) for pivot in pivots.value}:
            rows = np.flatnonzero(dims == dim)
            centres = normalize_vectors(
                np.array([pivot for pivot in pivots.value if len(pivot) == dim])
            )
            cosines = (
                normalize_vectors(
                    vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
                )
                @ centres.T
            )
            nearest = cosines.argmax(axis=1)
            cosines[np.arange(len(rows)), nearest] = -2
            partition_keys[rows] = nearest * _MAX_PIVOTS + cosines.argmax(axis=1)
        return pa.array(partition_keys + dims * _MAX_PIVOTS**2)

    keyed_points = points.withColumn(
        "place", F.arrow_udf(compute_partition_keys, "long")("vector")
    )
    partitioned = keyed_points.repartitionByRange(partition_count, "place", "digest")
    output_schema = arrow_schema(_SUBTREE_SCHEMA)

    def build_partition_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for region, chunk in _iter_subtree_chunks(batches, subtree_points):
            yield pa.RecordBatch.from_pylist(
                [{"region": region, **_build_subtree_row(chunk, threshold)}],
                output_schema,
            )

    return partitioned.sortWithinPartitions("place", "digest").mapInArrow(
        build_partition_subtrees, _SUBTREE_SCHEMA
    )


def _build_subtree_row(chunk: pa.Table, threshold: float) -> dict:
    """Build the subtree row for a chunk of points. Each vector dimension has its own ``root``."""
    vectors = (
        chunk["vector"].combine_chunks().flatten().to_numpy().reshape(len(chunk), -1)
    )
    order, depths = build_tree_layout(vectors, threshold)
    tree = CoverTree(vectors[order], depths)
    members = np.rec.fromarrays(
        [chunk[name].to_numpy()[order] for name in _MEMBER_DTYPE.names], _MEMBER_DTYPE
    )
    points = _serialize_subtree(tree.vectors, depths, members)
    return {
        "root": vectors.shape[1],
        "centre": tree.unit[0],
        "radius": tree.radii[0][0],
        "points": points,
    }


def _iter_subtree_chunks(
    batches: Iterator[pa.RecordBatch], subtree_points: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(region, chunk)`` from sorted points, splitting when the region changes or a subtree is full."""
    current_region, buffer, remaining = None, [], 0
    for batch in batches:
        regions = batch["place"].to_numpy() // _MAX_PIVOTS
        start = 0
        while start < len(batch):
            if regions[start] != current_region or not remaining:
                if buffer:
                    yield current_region, pa.Table.from_batches(buffer)
                current_region, buffer = int(regions[start]), []
                remaining = min(
                    subtree_points,
                    math.ceil(_MAX_SUBTREE_ELEMENTS / (current_region // _MAX_PIVOTS)),
                )
            end = min(
                start + remaining, np.searchsorted(regions, current_region, "right")
            )
            buffer.append(batch[start:end])
            start, remaining = end, remaining - (end - start)
    if buffer:
        yield current_region, pa.Table.from_batches(buffer)


def _serialize_subtree(
    vectors: np.ndarray, depths: np.ndarray, members: np.ndarray
) -> dict:
    """Serialize a subtree for the shuffle, downcasting its vectors to float32 when that is lossless."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    arrays = {
        "vectors": downcast if (downcast == vectors).all() else vectors,
        "depths": depths,
        "members": members,
    }
    return {"dtype": arrays["vectors"].dtype.str} | {
        name: values.tobytes() for name, values in arrays.items()
    }


def _deserialize_subtree(
    vectors: bytes, dtype: str, depths: bytes, members: bytes
) -> tuple[CoverTree, np.ndarray]:
    points = np.frombuffer(vectors, dtype).astype(np.float64).reshape(len(depths), -1)
    return CoverTree(points, np.frombuffer(depths, np.int8)), np.frombuffer(
        members, _MEMBER_DTYPE
    )


def _summarize_links(
    found: Iterator[tuple], ours: np.ndarray, theirs: np.ndarray, is_same: bool
) -> Iterator[dict]:
    """Yield each linked point's ``links`` row count and component representative (``other``) within a subtree pair."""
    members, right_offset = (
        (ours, 0) if is_same else (np.concatenate([ours, theirs]), len(ours))
    )
    point_count = len(members)
    row_offsets = lengths_to_offsets(members["copies"])
    # Comparing a subtree with itself finds each pair in both directions and matches each point with itself.
    link_counts = np.full(point_count, -1.0 if is_same else 0.0)
    roots = np.arange(point_count)
    for left_start, left_end, right_start, right_end in found:
        sides = [
            (left_start, left_end),
            (right_start + right_offset, right_end + right_offset),
        ]
        for (src_start, src_end), (dst_start, dst_end) in (
            [sides] if is_same else [sides, sides[::-1]]
        ):
            link_counts += compute_coverage(
                src_start,
                src_end,
                point_count,
                row_offsets[dst_end] - row_offsets[dst_start],
            )
            in_range = np.flatnonzero(
                compute_coverage(src_start, src_end - 1, point_count)
            )
            roots = _merge_components(
                roots,
                np.append(src_start, in_range),
                np.append(dst_start, in_range + 1),
            )
    linked = np.flatnonzero(link_counts)
    points = members[linked]
    root_points = members[roots[linked]]
    yield {
        "key": points["key"],
        "links": link_counts[linked].astype(np.int64),
        "node": points["node"],
        "other": root_points["node"],
    }


def _list_pairs(
    found: Iterator[tuple], ours: np.ndarray, theirs: np.ndarray, is_same: bool
) -> Iterator[dict]:
    for left_start, left_end, right_start, right_end in found:
        pair_indices = owners(lengths_to_offsets(left_end - left_start))
        right_lengths = (right_end - right_start)[pair_indices]
        left_ids = ours["node"][
            np.repeat(concat_ranges(left_start, left_end - left_start), right_lengths)
        ]
        right_ids = theirs["node"][
            concat_ranges(right_start[pair_indices], right_lengths)
        ]
        mask = left_ids < right_ids if is_same else left_ids != right_ids
        yield {
            "vec_id": np.minimum(left_ids, right_ids)[mask],
            "other_id": np.maximum(left_ids, right_ids)[mask],
        }


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges with vectorized union-find and return the smallest index in each point's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
