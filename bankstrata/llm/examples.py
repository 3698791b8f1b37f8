"""Training example sampling for the classifiers, with a 25% holdout split for evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.tasks import text_or_empty
from bankstrata.runtime import materialize

_SAMPLING_HASH_RANGE = 2**40


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split excluded from training. False for null ids."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a hash-based sample of up to ``max_documents`` labelled, non-holdout ids.

    Labels other than 0 and 1 are ignored, and an id with several labels takes the maximum. Null text becomes empty.
    """
    train_labels = (
        labels.filter(F.col(label_col).isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    train_labels = materialize(train_labels, "labels")
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    # Prefilter to about twice the required fraction so that the sort size is independent of the label count.
    fraction = min(1.0, (2 * max_documents + 100) / max(train_labels.count(), 1))
    sampled = (
        train_labels.filter(id_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled), "doc_id").select("text", "label"), "examples"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
