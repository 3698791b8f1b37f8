"""Find all pairs of texts within edit distance two without an all-pairs comparison.

The shorter text is split into equal segments. Two edits affect at most two segments, so the rest appear
unchanged in the longer text, shifted by at most the number of edits. Each text is therefore indexed by
the signatures formed by removing each pair of segments, and only texts that share a signature are
compared. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.frames import count_by_keys
from bankstrata.operators.skew import skew_join
from bankstrata.runtime import get_shuffle_partitions

MAX_EDITS = 2

# Possible (length difference, shift of the substring between the two removed segments) pairs.
_GROWTHS_AND_SHIFTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))
_FEWEST_PIECES, _MOST_PIECES = 3, 12


def find_similar_pairs(
    df: DataFrame, key: str, blocking_key: str, text_column: str
) -> DataFrame:
    """Return ``key_a < key_b``, ``block`` and ``distance`` for pairs of rows in the same block with similar texts.

    ``key`` must be unique and all three input columns non-null. Texts are deduplicated before the search.
    """
    records = df.select(key, blocking_key, text_column).toDF("key", "block", "text")
    text_counts = count_by_keys(records, "block", "text", name="holders")
    exact_matches = text_counts.filter("holders > 1").selectExpr(
        "block", "text", "text AS similar", "0 AS distance"
    )
    matches = _find_similar_texts(text_counts.drop("holders")).unionByName(
        exact_matches
    )

    matched_records = skew_join(records, matches, ["block", "text"])
    pairs = skew_join(
        matched_records,
        records.toDF("partner", "block", "similar"),
        ["block", "similar"],
    )
    return pairs.filter("distance > 0 OR key < partner").selectExpr(
        "least(key, partner) AS key_a",
        "greatest(key, partner) AS key_b",
        "block",
        "distance",
    )


def build_similarity_edges(
    df: DataFrame, key: str, blocking_key: str, text_column: str
) -> DataFrame:
    """Return (``key``, ``partner``) edges with the same connected components as ``find_similar_pairs``.

    A key may appear in many rows. Keys that share a text are linked to their minimum key instead of to
    each other, so the edge count is linear in the number of keys per text.
    """
    records = df.select(key, blocking_key, text_column).toDF("key", "block", "text")
    min_keys = records.groupBy("block", "text").agg(F.min("key").alias("partner"))
    matches = skew_join(
        _find_similar_texts(min_keys.drop("partner")), min_keys, ["block", "text"]
    )
    key_text_pairs = records.union(matches.select("partner", "block", "similar"))
    return (
        skew_join(key_text_pairs, min_keys, ["block", "text"])
        .select("key", "partner")
        .filter("key != partner")
    )


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return one row of ``block``, ``text``, ``similar`` and ``distance`` per pair of distinct, similar texts."""
    # More segments produce more signatures, but each is more selective, which limits candidates in large blocks.
    segment_count = F.greatest(
        F.lit(_FEWEST_PIECES), F.least(F.lit(_MOST_PIECES), F.ceil(F.log2("texts") / 3))
    )
    blocks = (
        count_by_keys(texts, "block", name="texts")
        .filter("texts > 1")
        .select("block", segment_count.cast("int").alias("pieces"))
    )
    block_texts = skew_join(texts, blocks, ["block"]).repartition(
        get_shuffle_partitions(texts.sparkSession), "block", "text"
    )

    index = _generate_signatures(block_texts, [(0, 0)]).select(
        "block", "signature", "text"
    )
    probes = _generate_signatures(block_texts, _GROWTHS_AND_SHIFTS).selectExpr(
        "block", "signature", "growth", "text AS similar"
    )
    # Force a sort-merge join: the planner's size estimate ignores the signature fan-out, so a broadcast is unsafe.
    return (
        index.join(probes.hint("merge"), ["signature", "block"])
        .filter("growth > 0 OR text < similar")
        .select(
            "block",
            "text",
            "similar",
            F.levenshtein("text", "similar", MAX_EDITS).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures that match each text to any similar text that is ``growth`` characters shorter."""
    alignments_sql = ", ".join(
        f"struct({length_diff} AS growth, {shift} AS shift)"
        for length_diff, shift in alignments
    )
    segment_pairs = (
        texts.withColumn("length", F.length("text"))
        .withColumn("first", F.explode(F.expr("sequence(0, pieces - 2)")))
        .withColumn("second", F.explode(F.expr("sequence(first + 1, pieces - 1)")))
        .selectExpr("*", f"inline(array({alignments_sql}))")
        # Adjacent segments have no text between them, so one shift per length difference is enough.
        .filter("length >= growth AND (second > first + 1 OR shift = growth div 2)")
        .withColumn("length", F.expr("length - growth"))
    )

    def segment_start(index_sql: str) -> Column:
        return F.expr(f"int(bigint({index_sql}) * length div pieces)")

    text = F.col("text")
    middle_start = segment_start("first + 1")
    prefix = F.left(text, segment_start("first"))
    middle = F.substr(
        text, middle_start + F.col("shift") + 1, segment_start("second") - middle_start
    )
    suffix = F.substr(text, segment_start("second + 1") + F.col("growth") + 1)
    return segment_pairs.withColumn(
        "signature", F.xxhash64("length", "first", "second", prefix, middle, suffix)
    )
