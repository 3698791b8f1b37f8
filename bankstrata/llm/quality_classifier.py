"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Texts are represented by relative unigram and bigram frequencies. Each word contributes both its surface form and
its *word shape*, such as "uppercase, ends in !" or "repeats the previous word", which generalises to unseen words.
Training runs FTRL-Proximal (McMahan et al., 2013) on shards of the examples in parallel and averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.arrays import WordBatch, mix, rolling_reduce
from bankstrata.llm.examples import sigmoid
from bankstrata.llm.tasks import ship_library, text_or_empty, iter_text_slices, text_udf

# The weights take 8 MB regardless of corpus size.
FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)
# Approximate amount of text whose features one training task holds in memory.
SHARD_BYTES = 8 << 20

# Byte class bit flags: lowercase or non-ASCII, uppercase, digit, prose punctuation, other symbol.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_MARK = 8
_SYMBOL = 16
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[128:] = _SMALL
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_KINDS[list(b".,;:?'\"()-")] = _MARK


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression with one weight per hashed feature. If trained on no examples, it scores every text 0.5."""

    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1 for the full ``text``.

        Null text is treated as empty and scored on length alone. Rows are scored independently, so duplicates and
        null ids pass through. Other columns are preserved, but an existing ``score`` column is replaced.
        """
        return documents.withColumn("score", self._scores(documents.sparkSession))

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged. If all weights are zero, return every row."""
        return (
            documents.filter(self._scores(documents.sparkSession) >= min_score)
            if self.weights.any()
            else documents
        )

    def _scores(self, spark: SparkSession) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)

        def score(texts: pa.Array) -> pa.Array:
            log_odds = np.zeros(len(texts))
            for text_indices, features, values in _extract_features(texts):
                log_odds += np.bincount(
                    text_indices, weights.value[features] * values, len(texts)
                )
            return pa.array(sigmoid(log_odds))

        return text_udf(spark, score, "double")(text_or_empty())


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. A feature's learning rate is ``alpha / (beta + L2 norm of its gradients)``."""

    alpha: float = 3.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 8

    def train(self, examples: DataFrame) -> QualityModel:
        """Fit a model on ``text`` and ``label`` (0 or 1). The result is independent of row order and partitioning."""
        ship_library(examples.sparkSession)
        valid_examples = examples.filter("label IN (0, 1)").select(
            text_or_empty().alias("text"), "label"
        )
        # Deduplicate before sharding: duplicates add no information, and a large group would skew its shard.
        shard_count = math.ceil(
            (valid_examples.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 1)
            / SHARD_BYTES
        )
        sharded = valid_examples.distinct().withColumn(
            "turn", F.xxhash64("text", "label")
        )
        sharded = sharded.withColumn(
            "shard", F.pmod("turn", F.lit(shard_count))
        ).repartition(4 * shard_count, "shard")
        shard_weights = sharded.groupBy("shard").applyInArrow(
            lambda shard: self._fit(shard), "feature long, weight double"
        )
        weight_sums = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )

        totals = np.zeros(2**FEATURE_BITS + 1)
        totals[weight_sums["feature"].to_numpy()] = weight_sums["weight"].to_numpy()
        return QualityModel(totals[:-1] / max(totals[-1], 1))

    def _fit(self, shard: pa.Table) -> pa.Table:
        """Fit one shard and return its weights scaled by its example count, with the count as an extra last feature."""
        shard = shard.sort_by("turn")
        texts = shard["text"].combine_chunks()
        vectors = [
            vector
            for rows in iter_text_slices(texts)
            for vector in _iter_sparse_vectors(texts[rows])
        ]
        linear_acc = np.zeros(2**FEATURE_BITS)
        grad_sq_sum = np.zeros(2**FEATURE_BITS)
        for (features, values), label in (
            list(zip(vectors, shard["label"].to_pylist())) * self.epochs
        ):
            old_sq_sum = grad_sq_sum[features]
            weights = self._leader(linear_acc[features], old_sq_sum)
            gradient = (sigmoid(weights @ values) - label) * values
            new_sq_sum = grad_sq_sum[features] = old_sq_sum + gradient**2
            linear_acc[features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        weights = np.append(self._leader(linear_acc, grad_sq_sum), 1) * len(shard)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    def _leader(self, linear_acc: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimise the cumulative linearised loss plus regularisation."""
        return (np.clip(linear_acc, -self.l1, self.l1) - linear_acc) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, feature indices and values in sparse COO format. Duplicate entries are additive."""
    words = WordBatch.split(texts)
    word_counts = np.diff(words.bounds)
    all_text_indices = np.arange(len(texts))

    def hash_features(values: np.ndarray, namespace: int) -> np.ndarray:
        return (
            mix(values.astype(np.uint64), np.uint64(namespace)) >> (64 - FEATURE_BITS)
        ).astype(np.int64)

    yield all_text_indices, hash_features(np.zeros(len(texts)), 1), np.full(
        len(texts), 0.25
    )
    yield all_text_indices, hash_features(2 * np.log2(word_counts + 1), 2), 1 / np.sqrt(
        word_counts + 1
    )
    word_hashes = words.hashes()
    representations = word_hashes, _compute_word_shapes(words, word_hashes)
    for ngram_size in NGRAM_SIZES:
        starts, text_indices = words.windows(ngram_size)
        frequencies = 1 / word_counts[text_indices]
        for namespace, tokens in enumerate(representations, start=3):
            yield text_indices, hash_features(
                rolling_reduce(mix, tokens, ngram_size)[starts], namespace
            ), frequencies


def _compute_word_shapes(words: WordBatch, word_hashes: np.ndarray) -> np.ndarray:
    """Encode each word's byte classes, its last byte if not alphanumeric, and whether it repeats the previous word."""
    byte_classes = _BYTE_KINDS[words.data]
    byte_classes[words.data <= ord(" ")] = 0
    last_indices = words.ends - 1
    trailing_symbols = np.where(
        byte_classes[last_indices] >= _MARK, words.data[last_indices], 0
    ).astype(np.uint64)
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.bounds] = 0
    return (
        np.bitwise_or.reduceat(byte_classes, words.starts)
        | trailing_symbols << 8
        | is_repeat[:-1] << 16
    )


def _iter_sparse_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over each text's distinct feature indices and their summed values."""
    text_indices, raw_features, raw_values = map(
        np.concatenate, zip(*_extract_features(texts))
    )
    keys, inverse = np.unique(
        text_indices << FEATURE_BITS | raw_features, return_inverse=True
    )
    split_indices = np.searchsorted(keys >> FEATURE_BITS, np.arange(1, len(texts)))
    features = (keys % 2**FEATURE_BITS).astype(np.int32)
    values = np.bincount(inverse, raw_values).astype(np.float32)
    return zip(np.split(features, split_indices), np.split(values, split_indices))
