"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized before the next one starts, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.queries import (
    MIN_QUALITY,
    build_packing_manifest,
    train_quality_model,
    read_documents,
)
from bankstrata.llm.secret_scan import redact_secrets
from bankstrata.llm.simhash import drop_near_duplicates
from bankstrata.llm.substrings import remove_repeated_passages
from bankstrata.runtime import materialize, session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return train_quality_model(docs, sf_dir).keep_good(docs, MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document. All rows are kept; null text stays null."""
    input_row = F.struct("*").withField("text", F.lit("")).alias("given")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", input_row), min_words=50
    )
    return _update_char_count(
        deduped_df.select(
            F.col("given").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. All rows are kept; null text stays null."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2048-token sequences. A null or empty text takes one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column is present."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        session_builder("corpus-pipeline").getOrCreate(), arguments.corpus
    ).write.parquet(arguments.output)
