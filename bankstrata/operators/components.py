"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.runtime import materialize

EDGES_PER_BUCKET = 250_000


def connected_components(
    edges: DataFrame, edges_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Return each ``node`` linked to another, with its component's minimum node ID (``lowest``) and ``size``.

    ``edges`` has two columns of node IDs. Each iteration partitions the nodes and their edges into buckets of
    bounded size and contracts each component within a bucket to one root. Roots that share a node form the
    edges of the next, smaller graph. Roots are chosen by a reseeded hash, so each iteration removes a constant
    fraction of the nodes on average and even a long chain needs only O(log n) iterations.
    """
    graph = edges.toDF("node", "other").where("node != other")
    graph = materialize(graph.distinct(), "edges")
    root_maps = []
    while edge_count := graph.count():
        bucket_count = math.ceil(2 * edge_count / edges_per_bucket)
        roots = materialize(
            _find_local_roots(
                graph, bucket_count, edges_per_bucket, seed=len(root_maps)
            ),
            "roots",
        )
        if bucket_count == 1:
            root_maps.append(roots)
            break
        min_roots = roots.groupBy("node").agg(F.min("root").alias("root"))
        root_maps.append(min_roots)
        # A node has at most one root per bucket, so this join has no hot keys.
        root_edges = roots.join(
            min_roots.withColumnRenamed("root", "other"), "node"
        ).where("root != other")
        graph = materialize(
            root_edges.selectExpr("root AS node", "other").distinct(), "edges"
        )

    members = root_maps.pop() if root_maps else graph.toDF("node", "root")
    for root_map in reversed(root_maps):
        resolved = skew_join(
            root_map,
            members.toDF("root", "final"),
            ["root"],
            "left",
            find_hot_keys(root_map, "root"),
        )
        members = materialize(
            resolved.selectExpr("node", "nvl(final, root) AS root"), "members"
        )

    components = members.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return skew_join(
        members, components, ["root"], hot=find_hot_keys(members, "root")
    ).drop("root")


def _find_local_roots(
    graph: DataFrame, bucket_count: int, edges_per_bucket: int, seed: int
) -> DataFrame:
    """Return each ``node`` and its ``root`` per bucket. High-degree nodes are salted across all buckets."""
    symmetric_edges = graph.union(graph.select("other", "node"))
    bucket_hash = F.xxhash64("node", F.lit(seed))
    if bucket_count > 1:
        is_high_degree = F.col("node").isin(
            find_hot_keys(symmetric_edges, "node", min_rows=edges_per_bucket // 2)
        )
        bucket_hash = F.xxhash64(bucket_hash, F.when(is_high_degree, F.col("other")))

    node_type = graph.schema["node"].dataType.simpleString()
    return (
        symmetric_edges.withColumns(
            {
                f"{name}_rank": F.xxhash64(name, F.lit(seed))
                for name in ("node", "other")
            }
        )
        .withColumn("bucket", F.pmod(bucket_hash, F.lit(bucket_count)))
        .repartition(2 * bucket_count - 1, "bucket")
        .groupBy("bucket")
        .applyInPandas(_make_bucket_contractor(), f"node {node_type}, root {node_type}")
    )


def _make_bucket_contractor() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a pandas function that maps each node to the lowest-ranked node of its component within a bucket."""

    def contract(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints, node_ids = pd.factorize(
            np.concatenate([edges["node"], edges["other"]])
        )
        rank = np.empty(len(node_ids), dtype=np.int64)
        rank[endpoints] = np.concatenate([edges["node_rank"], edges["other_rank"]])
        # Reindex nodes by rank so that the lowest index in a component is its root.
        rank_order = np.argsort(rank)
        node_ids, (src, dst) = node_ids[rank_order], np.split(
            np.argsort(rank_order)[endpoints], 2
        )

        root = np.arange(len(node_ids))
        while (root[src] != root[dst]).any():
            src_root, dst_root = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame({"node": node_ids, "root": node_ids[root]})

    return contract
