"""Queries that run each operator with its production settings on a full table in a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Large outputs, such as
texts and token ids, are returned as hashes. Vocabulary files are read from ``tokenizer_dir``, which defaults to
the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.byte_bpe import encode_documents
from bankstrata.llm.columns import split_words
from bankstrata.llm.embeddings import find_near_duplicate_vectors
from bankstrata.llm.examples import is_held_out, sample_training_examples
from bankstrata.llm.packing import chunk_documents, pack_chunks
from bankstrata.llm.quality_classifier import FtrlConfig, QualityModel
from bankstrata.llm.quality_rules import apply_quality_rules
from bankstrata.llm.secret_scan import PATTERN_KINDS, scan_secrets
from bankstrata.llm.simhash import cluster_by_simhash
from bankstrata.llm.substrings import remove_repeated_passages
from bankstrata.llm.tasks import text_or_empty
from bankstrata.llm.token_counts import count_tokens
from bankstrata.llm.toxicity import train_toxicity

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.3
# The classifiers train on at most this many labelled documents, but score every document.
QUALITY_EXAMPLES = 20_000
TOXICITY_EXAMPLES = 40_000


def embedding_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.95
    )


def quality_classifier(
    spark: SparkSession, corpus_dir: str, max_examples: int = QUALITY_EXAMPLES
) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_documents(spark, corpus_dir)
    return _verdicts(
        train_quality_model(documents, corpus_dir, max_examples).score(documents),
        MIN_QUALITY,
    )


def toxicity(
    spark: SparkSession, corpus_dir: str, max_examples: int = TOXICITY_EXAMPLES
) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    documents = read_documents(spark, corpus_dir)
    examples = sample_training_examples(
        documents, read_table(spark, corpus_dir, "labels"), "toxic", max_examples
    )
    return _verdicts(train_toxicity(examples).score(documents), MIN_TOXICITY)


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = [
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    ]
    return apply_quality_rules(read_documents(spark, corpus_dir)).select(
        "doc_id", *count_cols, *result_cols
    )


def byte_bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return encode_documents(
        read_documents(spark, corpus_dir), ranks_path, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def best_fit_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a training sequence."""
    return build_packing_manifest(read_documents(spark, corpus_dir), tokenizer_dir)


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the training sequence length."""
    counts = count_tokens(
        read_documents(spark, corpus_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return total and removed word counts and a hash of the remainder."""
    kept_hash = F.sha2(F.array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_passages(
        read_documents(spark, corpus_dir).select("doc_id", "text"), min_words=50
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_hash)


def simhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and connected component at Hamming distance <= 2."""
    clusters = cluster_by_simhash(
        read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_quality_model(
    documents: DataFrame, corpus_dir: str, max_examples: int = QUALITY_EXAMPLES
) -> QualityModel:
    """Train the quality classifier on the labelled ``documents``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, corpus_dir, "labels")
    return FtrlConfig().train(
        sample_training_examples(documents, labels, "quality", max_examples)
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk and pack ``documents``, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table. A single file may have only one row group, so repartition it to use all cores."""
    documents = read_table(spark, corpus_dir, "documents")
    if len(documents.inputFiles()) == 1:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _verdicts(scored: DataFrame, min_score: float) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
