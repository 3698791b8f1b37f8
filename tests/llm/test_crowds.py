"""Skew tests for the LLM operators: a third of the rows are duplicates, enough to trigger salting."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.embeddings import find_near_duplicate_vectors
from bankstrata.llm.packing import pack_chunks
from bankstrata.llm.simhash import drop_near_duplicates, cluster_by_simhash
from bankstrata.llm.substrings import remove_repeated_passages
from tests.compare import assert_rows_equal

ROWS, COPIES = 36_000, 12_000


@pytest.fixture
def crowded(spark, set_conf) -> DataFrame:
    """Return skewed ``(doc_id, kind)`` rows: a third have kind 0, the rest are spread evenly over 400 kinds."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    return spark.range(0, ROWS, 1, 6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id % 600) AS kind"
    )


def largest_share(df: DataFrame) -> float:
    return (
        max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        / ROWS
    )


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "text",
        F.expr("array_join(transform(sequence(1, 12), n -> hash(kind, n)), ' ')"),
    )


def test_simhash_clustering_spreads_duplicate_texts_across_partitions(crowded):
    clusters = cluster_by_simhash(with_text(crowded))
    assert clusters.filter("component_id = 0").count() == COPIES
    assert (
        largest_share(clusters.filter("component_id IS NULL OR component_id >= 0"))
        < 0.25
    )


def test_embedding_dedup_spreads_duplicate_vectors_across_partitions(crowded):
    vectors = crowded.selectExpr(
        "doc_id AS vec_id",
        "transform(sequence(1, 32), n -> hash(kind, n)) AS embedding",
    )
    result = find_near_duplicate_vectors(vectors)
    assert (
        result.filter(f"component_id = 0 AND n_links = {COPIES - 1}").count() == COPIES
    )
    assert largest_share(result.filter("n_links >= 0")) < 0.25


def test_passage_dedup_handles_skewed_passage_in_distinct_documents(crowded):
    documents = with_text(crowded).withColumn(
        "text", F.concat_ws(" ", F.expr("'a' || doc_id"), "text", "doc_id")
    )
    removal_counts = (
        remove_repeated_passages(documents, min_words=10, anchor_words=3)
        .groupBy("n_removed")
        .count()
    )
    assert_rows_equal(removal_counts, [(0, 401), (12, ROWS - 401)])


def test_packing_spreads_equal_length_chunks_across_partitions(crowded):
    packed = pack_chunks(
        crowded.selectExpr("doc_id", "0 AS piece", "kind + 1 AS length")
    )
    assert packed.select("sequence_id", "offset").distinct().count() == ROWS
    assert largest_share(packed) < 0.25


def with_skewed_id(df: DataFrame, doc_id: int | None) -> DataFrame:
    """Assign the given ``doc_id`` to all rows of kind 0."""
    return df.withColumn(
        "doc_id", F.when(F.col("kind") == 0, doc_id).otherwise(F.col("doc_id"))
    )


@pytest.mark.parametrize(
    "own_word", ["'same'", "doc_id"], ids=["repeated_row", "different_texts"]
)
@pytest.mark.parametrize(
    ("doc_id", "spared"), [(-2, COPIES), (ROWS, 1)], ids=["first", "last"]
)
def test_passage_dedup_handles_skewed_doc_id(crowded, own_word, doc_id, spared):
    documents = with_text(crowded).withColumn(
        "text", F.expr(f"text || if(kind = 0, ' ' || {own_word}, '')")
    )
    duplicate_doc = with_text(crowded.filter("doc_id = 0")).withColumn(
        "doc_id", F.lit(-1)
    )
    deduped = remove_repeated_passages(
        with_skewed_id(documents, doc_id).union(duplicate_doc),
        min_words=10,
        anchor_words=3,
    )
    assert_rows_equal(
        deduped.groupBy("n_removed").count(),
        [(0, 400 + spared), (12, ROWS + 1 - 400 - spared)],
    )
    assert largest_share(deduped.filter("n_removed >= 0")) < 0.3


def test_passage_dedup_handles_duplicate_rows_below_salting_threshold(crowded):
    documents = with_text(
        crowded.filter("doc_id < 6000").selectExpr("doc_id % 2 AS doc_id", "0 AS kind")
    )
    deduped = remove_repeated_passages(documents, min_words=10, anchor_words=3)
    assert_rows_equal(
        deduped.groupBy("doc_id", "n_removed").count(), [(0, 0, 3000), (1, 12, 3000)]
    )


def test_heavily_duplicated_row_is_kept_once(crowded):
    deduped = drop_near_duplicates(with_skewed_id(with_text(crowded), 0))
    assert_rows_equal(
        deduped.select("doc_id"),
        [(kind,) for kind in range(600) if kind % 3 or not kind],
    )


@pytest.mark.parametrize("doc_id", [0, None])
def test_packing_spreads_chunks_with_same_length_and_id_across_partitions(
    crowded, doc_id
):
    chunks = with_skewed_id(crowded.repartition(48), doc_id).selectExpr(
        "doc_id", "0 AS piece", "kind + 1 AS length"
    )
    packed = pack_chunks(chunks)
    assert packed.select("sequence_id", "offset").distinct().count() == ROWS
    assert largest_share(packed) < 0.25
