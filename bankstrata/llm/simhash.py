"""Detect near-duplicate documents with SimHash, using a covering code to bucket fingerprints.

The join keys (``anchor``) are the codewords of a Hamming code, whose covering radius is 1. Each fingerprint is
indexed under its nearest codeword and probes every codeword within the covering radius plus the maximum distance.
By the triangle inequality it probes the bucket of every matching fingerprint, so an equi-join of the probes with
the index finds each pair exactly once.
"""

from __future__ import annotations

import json
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.arrays import (
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    hash_values,
    owners,
    concat_ranges,
)
from bankstrata.llm.tasks import text_or_empty, text_udf
from bankstrata.operators.components import connected_components
from bankstrata.operators.skew import find_hot_keys, preaggregate_hot_keys, skew_join
from bankstrata.runtime import materialize, get_shuffle_partitions

COVERING_RADIUS = 1
# With 5 parity bits there are 2 ** 26 codewords, and a fingerprint probes 156 of them at distance 2. Above this
# many fingerprints the buckets grow large enough that 6 parity bits, with 652 probes, are cheaper.
_SHORT_CODE_FINGERPRINTS = 2**32


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    parity_bits: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are connected components of documents whose fingerprints are within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before comparison. ``parity_bits`` selects the code and affects only performance.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with the
    same id share a cluster if that id is the smallest for each of their fingerprints. A row with a null id adds no
    edges; it gets its fingerprint's cluster, or null if there is none. Other columns are ignored.
    """
    hashed = materialize(fingerprints(documents, shingle_words), "fingerprints")
    nodes = hashed.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes, "distinct-fingerprints")
    parity_bits = parity_bits or (5 if nodes.count() <= _SHORT_CODE_FINGERPRINTS else 6)

    components = connected_components(
        find_similar_fingerprints(nodes, max_distance, parity_bits)
    )
    clusters = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "nvl(lowest, node) AS component_id"
    )
    clustered = skew_join(
        hashed, clusters, ["fingerprint"], "left", find_hot_keys(hashed, "fingerprint")
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_simhash`` cluster, with all its columns.

    If several rows share that id, only one is kept. Rows with a null id cannot be ranked, so all are kept.
    """

    def deduplicate_by_id(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(
            F.min_by("document", F.xxhash64("document.text")).alias("document")
        )

    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id").distinct()
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    rows = preaggregate_hot_keys(
        rows, "doc_id", find_hot_keys(documents, "doc_id"), deduplicate_by_id
    )
    # The semi-join on canonical ids already partitions the rows by doc_id, as the deduplication requires.
    deduplicated = deduplicate_by_id(rows.join(canonical_ids, "doc_id", "semi"))
    return deduplicated.select("document.*").union(documents.filter("doc_id IS NULL"))


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, the bitwise strict majority of the shingles' XXH64 hashes.

    Shingles are space-joined n-grams of ``shingle_words`` words, with ASCII letters lowercased and duplicates
    included. A text with fewer words forms a single shingle.
    """
    simhash_udf = text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    return documents.select("doc_id", simhash_udf(text_or_empty()).alias("fingerprint"))


def find_similar_fingerprints(
    nodes: DataFrame, max_distance: int, parity_bits: int
) -> DataFrame:
    """Return (``node``, ``other``) pairs within ``max_distance``, given one ``node`` per distinct ``fingerprint``."""
    folded = nodes.withColumn(
        "word", _fold_fingerprint(F.col("fingerprint"), 2**parity_bits - 1)
    )
    folded = folded.withColumn("syndrome", _syndrome(F.col("word"), parity_bits))

    def explode_codewords(rows: DataFrame, radius: int) -> DataFrame:
        flip_masks = F.from_json(
            F.lit(json.dumps(_flips_by_syndrome(parity_bits, radius))),
            "array<array<long>>",
        )
        exploded = rows.withColumn("flips", F.explode(flip_masks[F.col("syndrome")]))
        return exploded.selectExpr("word ^ flips AS anchor", "fingerprint", "node")

    index = explode_codewords(folded, COVERING_RADIUS).toDF(
        "anchor", "resident", "other"
    )
    repartitioned = folded.repartition(
        get_shuffle_partitions(nodes.sparkSession), "fingerprint"
    )
    probes = explode_codewords(repartitioned, COVERING_RADIUS + max_distance)
    # Each partition has 100 or more probe rows per index row, so a hash join built on the index avoids a large sort.
    pairs = probes.join(index.hint("shuffle_hash"), "anchor")
    return pairs.filter(
        f"fingerprint < resident AND bit_count(fingerprint ^ resident) <= {max_distance}"
    )["node", "other"]


def _fold_fingerprint(fingerprint: Column, length: int) -> Column:
    """XOR-fold a fingerprint to ``length`` bits, which never increases the Hamming distance between fingerprints."""
    chunks = [
        F.shiftrightunsigned(fingerprint, shift) for shift in range(0, 64, length)
    ]
    return reduce(Column.bitwiseXOR, chunks).bitwiseAND(2**length - 1)


def _syndrome(word: Column, parity_bits: int) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of the set bits. It is 0 for a codeword."""
    positions = range(1, 2**parity_bits)
    masks = [
        sum(1 << (position - 1) for position in positions if position >> bit & 1)
        for bit in range(parity_bits)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(masks)
    )


def _flips_by_syndrome(parity_bits: int, radius: int) -> list[list[int]]:
    """Build a lookup table from syndrome to the XOR masks of at most ``radius`` set bits that yield a codeword."""
    table = [[] for _ in range(2**parity_bits)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, 2**parity_bits), weight):
            table[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return table


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch.split(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = owners(lengths_to_offsets(shingle_counts))
    lengths = np.minimum(word_counts, shingle_words)[text_indices]
    tokens = words.values().take(
        concat_ranges(concat_ranges(words.bounds[:-1], shingle_counts), lengths)
    )
    shingles = pc.binary_join(
        to_list_array(tokens, lengths_to_offsets(lengths)), pa.scalar(b" ", tokens.type)
    )
    hash_bytes = (
        hash_values(shingles.to_numpy(zero_copy_only=False))
        .view(np.uint8)
        .reshape(-1, 8)
    )

    # A histogram of each hash byte gives the set-bit counts for all eight of its bit positions at once.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
    )
