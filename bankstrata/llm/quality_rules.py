"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Metrics are computed once per document. Quantile sketches of the metrics are built per language and source, then
merged to the language and corpus levels. A document fails a rule if its metric is outside the interquartile range
(IQR) bounds of its group, so a clean group loses no documents and values typical of a source are not penalised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.columns import WORD_PATTERN, bind, split_words
from bankstrata.llm.tasks import text_or_empty
from bankstrata.operators.sketches import group_by_keys_and_partition
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# A KLL sketch of this size is exact up to this many values, and has a rank error of about 0.3% beyond that.
_SKETCH_SIZE = 1024
# Rows of the bounds table are fixed-width, so broadcasting this many takes about 10 MB.
_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class QualityRule:
    """A rule on a SQL metric expression. ``min_spread`` is the minimum IQR, since the quartiles may be equal."""

    name: str
    measure: str
    min_spread: float
    has_floor: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.5, has_floor=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("capitals", "n_capitals / word_chars", 0.05),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.1),
)


def apply_quality_rules(
    documents: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return each row's ``compute_document_metrics`` columns, its ``failed_rules`` names and a ``kept`` flag.

    A document is kept unless it is ``base_failed`` or falls outside the inclusive bounds from ``compute_iqr_bounds``.
    Null and empty texts fail the base rule, and documents that fail it skip the other rules. A null language or
    source forms its own group. Duplicate rows are counted and preserved, null ids pass through, and other columns
    are ignored.
    """
    metrics = materialize(compute_document_metrics(documents), "measures")
    bounds = compute_iqr_bounds(metrics, iqr_multiplier, min_documents)
    bounds = materialize(
        bounds.select(_group_key().alias("group"), *[rule.name for rule in RULES]),
        "fences",
    )

    keyed = metrics.withColumn("group", _group_key())
    if bounds.count() <= _BROADCAST_GROUPS:
        joined = keyed.join(F.broadcast(bounds), "group", "left")
    else:
        joined = skew_join(
            keyed, bounds, ["group"], "left", find_hot_keys(keyed, "group")
        )
    failures = [
        F.expr(
            f"if(base_failed OR {rule.measure} BETWEEN {rule.name}.low AND {rule.name}.high, NULL, '{rule.name}')"
        )
        for rule in RULES
    ]
    failed_rules = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*failures))
    )
    evaluated = joined.select(*metrics.columns, failed_rules.alias("failed_rules"))
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by the rules, computed over the full text.

    ``word_chars`` counts the code points in words, ``n_capitals`` those from A to Z and ``n_symbols`` those in
    ``SYMBOLS``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once. ``base_failed`` flags
    texts that are too short or too repetitive regardless of source.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    tokenized = documents.select(
        "doc_id", *group_cols, text_or_empty().alias("text")
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(text, SYMBOLS),
        "n_dup_lines": bind(F.sort_array(lines), _count_equal_to_previous),
        "n_repeat_words": bind(words, _count_repeated_words),
        "n_capitals": _count_characters(text, "A-Z"),
        "n_lines": F.size(lines),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    failure_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return tokenized.select("doc_id", "lang", "source", *count_cols).withColumn(
        "base_failed", F.expr(failure_sql)
    )


def compute_iqr_bounds(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Compute each rule's ``low`` and ``high`` bounds per ``lang`` and ``source``, excluding base rule failures.

    The bounds extend ``iqr_multiplier`` times the IQR beyond the quartiles. A group smaller than ``min_documents``
    falls back to the quartiles of its language, then of the corpus. The sketches are randomised, so the bounds of
    large groups can differ slightly between runs.
    """
    values = metrics.filter("NOT base_failed").withColumns(
        {rule.name: F.expr(rule.measure) for rule in RULES}
    )
    sketches = [
        F.kll_sketch_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
        for rule in RULES
    ]
    partials = group_by_keys_and_partition(values, "lang", "source").agg(
        F.count("*").alias("documents"), *sketches
    )
    by_source = materialize(_merge_sketches(partials, "lang", "source"), "sketches")
    by_language = _merge_sketches(by_source, "lang")

    bounds = F.struct(
        *[_rule_bounds(rule, iqr_multiplier).alias(rule.name) for rule in RULES]
    )
    bounds_or_null = F.when(F.col("documents") >= min_documents, bounds)
    corpus_bounds = (
        _merge_sketches(by_language)
        .select(F.when(F.col("documents") > 0, bounds))
        .scalar()
    )
    lang_key = F.struct("lang").alias("language")
    lang_bounds = by_language.select(
        lang_key, F.coalesce(bounds_or_null, corpus_bounds).alias("wider")
    )
    src_bounds = by_source.select(
        "lang", "source", lang_key, bounds_or_null.alias("own")
    )
    joined = skew_join(src_bounds, lang_bounds, ["language"]).selectExpr(
        "lang", "source", "nvl(own, wider) AS fences"
    )
    return joined.select("lang", "source", "fences.*")


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    merged = [
        F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
        for rule in RULES
    ]
    return sketches.groupBy(*keys).agg(F.sum("documents").alias("documents"), *merged)


def _rule_bounds(rule: QualityRule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))
        for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.min_spread))
    return F.struct(
        (q1 - margin if rule.has_floor else F.lit(0.0)).alias("low"),
        (q3 + margin).alias("high"),
    )


def _group_key() -> Column:
    """Hash language and source into a fixed-width join key that distinguishes null from any string."""
    return F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source"))


def _count_characters(text: Column, char_class: str) -> Column:
    """Count characters in ``char_class``, avoiding ``regexp_count``, whose match list can hold millions of entries."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _count_equal_to_previous(items: Column) -> Column:
    return F.size(F.filter(items, lambda item, i: item == F.get(items, i - 1)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Sorting within each row finds duplicates without a shuffle."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("run"),
            pos.alias("place"),
        )

    def find_duplicates(ordered: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (item["run"] == F.get(ordered, i - 1)["run"]) | (
                item["run"] == F.get(ordered, i + 1)["run"]
            )

        return F.filter(ordered, is_duplicate)

    trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
    )
    covered = F.transform(
        bind(F.sort_array(trigrams), find_duplicates)["place"],
        lambda pos: F.sequence(pos, pos + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered)))
