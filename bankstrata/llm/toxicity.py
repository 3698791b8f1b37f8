"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

A hit is downweighted inside quotation marks or near a reported-speech word in the same sentence, and upweighted near a
second-person word. A small logistic regression converts the maximum window score and the hit density into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.arrays import WordBatch, to_list_array, dictionary_encode
from bankstrata.llm.examples import sigmoid
from bankstrata.llm.lexicon import FuzzyLexicon, build_non_toxic_vocabulary, learn_terms
from bankstrata.llm.tasks import remembering, text_or_empty, text_udf
from bankstrata.runtime import materialize

# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called shouted quoted quote reported word words term insult slur "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)
QUOTATION_MARKS = "\"'“”„‘’«»"
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans(
    {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
)
# Per context cue: (maximum distance in words on either side, hit weight multiplier).
QUOTED = (30, 0.15)
REPORTED = (6, 0.5)
ADDRESSED = (3, 1.5)
# Hit scores are summed over a sliding window of this many words.
WINDOW_WORDS = 100

# Prior coefficients for the intercept, maximum window score and hit density.
_PRIOR = (-4.0, 3.0, 3.0)
_OPENS = 1
_CLOSES = 2
_REPORTS = 4
_ADDRESSES = 8
_ENDS_SENTENCE = 16
_LETTERS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted lexicon ``terms``, an allowlist of similar but ``harmless`` words, and regression coefficients."""

    terms: tuple[tuple[str, float], ...]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full ``text`` is toxic.

        Null and empty texts get the same low score as a text with no hits. Rows are processed independently, so
        duplicates and null ids pass through. An existing ``score`` column is overwritten and all others are preserved.
        """
        products = F.zip_with(
            self.signals(documents.sparkSession),
            F.lit(list(self.coefficients)),
            lambda x, y: x * y,
        )
        log_odds = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return documents.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def signals(self, spark: SparkSession) -> Column:
        """Return a column with the regression feature vector for each row's ``text``."""
        model = spark.sparkContext.broadcast(replace(self, coefficients=()))
        return text_udf(
            spark,
            lambda texts: _load_scorer(model.value).signals(texts),
            "array<double>",
        )(text_or_empty())


def train_toxicity(
    examples: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``label`` (1 for toxic, 0 for non-toxic).

    The lexicon contains the lowercase ``known_terms`` plus up to ``max_terms`` learned terms, and the allowlist up to
    ``20 * max_terms`` words. Unless both labels are present, no terms are learned and only known terms match.
    """
    spark = examples.sparkSession
    examples = examples.filter("label IN (0, 1)").select(
        text_or_empty().alias("text"), "label"
    )
    vocabulary = materialize(build_non_toxic_vocabulary(examples), "vocabulary")
    terms = learn_terms(examples, vocabulary, max_terms) | dict(known_terms or {})
    base_model = ToxicityModel(tuple(sorted(terms.items())))

    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        lexicon = _load_scorer(base_model).lexicon
        return pa.array(
            [lexicon.match(word)[1] > 0 for word in words.to_pylist()], pa.bool_()
        )

    # Words found in only one non-toxic text are not allowlisted, so the regression sees how often unseen
    # non-toxic words cause false positives.
    false_positives = vocabulary.filter("clean > 1").filter(
        text_udf(spark, is_fuzzy_match, "boolean")("word")
    )
    allowlist_rows = (
        false_positives.orderBy(F.desc("clean"), "word").limit(20 * max_terms).collect()
    )
    model = replace(base_model, harmless=frozenset(row.word for row in allowlist_rows))

    rounded = F.transform("signals", lambda feature: F.round(feature * 20) / 20)
    bins = (
        examples.select("label", model.signals(spark).alias("signals"))
        .groupBy(rounded, "label")
        .count()
        .collect()
    )
    return (
        replace(model, coefficients=_fit(*map(np.array, zip(*bins)))) if bins else model
    )


def _fit(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression to a feature histogram using damped Newton steps, regularized towards the prior."""
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + coefficients - _PRIOR
        )
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(_PRIOR))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())


class _ToxicityScorer:
    """Per-worker feature extractor for a ``ToxicityModel``."""

    def __init__(self, model: ToxicityModel):
        self.lexicon = FuzzyLexicon(dict(model.terms))
        self._harmless = model.harmless
        self._read_words = remembering(self._read_word)

    def signals(self, texts: pa.Array) -> pa.ListArray:
        words = WordBatch.split(texts)
        vocabulary, codes = dictionary_encode(words.values())
        weights, cues = np.array(self._read_words(vocabulary)).reshape(-1, 2).T
        hits = np.flatnonzero((weights > 0)[codes])
        # Skip consecutive repeats of the same word, which add no new evidence.
        hits = hits[(codes[hits] != codes[hits - 1]) | np.isin(hits, words.bounds)]
        text_idx = np.searchsorted(words.bounds, hits, "right") - 1
        starts = words.bounds[text_idx]
        ends = words.bounds[text_idx + 1]
        hit_scores = weights[codes[hits]] * _compute_context_factors(
            hits, starts, ends, cues.astype(np.uint8)[codes]
        )

        # Fixed-point sums are exact, so a score does not depend on the other texts in the slice.
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(hit_scores * 1e6))])
        window_sums = (
            prefix_sums[np.searchsorted(hits, np.minimum(hits + WINDOW_WORDS, ends))]
            - prefix_sums[:-1]
        ) / 1e6
        max_window_sums = np.zeros(len(texts))
        np.maximum.at(max_window_sums, text_idx, window_sums)
        density = np.bincount(text_idx, hit_scores, len(texts)) / (
            1 + np.diff(words.bounds) / WINDOW_WORDS
        )
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(max_window_sums), np.log1p(density)]
        )
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    def _read_word(self, raw_word: bytes) -> tuple[float, int]:
        """Return a word's lexicon weight and its bitmask of context cues."""
        word = raw_word.decode(errors="replace").lower()
        parts = _LETTERS.findall(word)
        weight = 0.0
        # Also match the concatenated parts to catch obfuscations such as "i.d.i.o.t" and "id!ot".
        for part in [*parts, "".join(parts)] if len(parts) > 1 else parts:
            if part not in self._harmless:
                weight = max(weight, self.lexicon.match(part)[0])
        stripped = word.strip("()[].,;:!?") or word
        weight = max(
            weight, self._disguised_weight(stripped.strip(QUOTATION_MARKS + ".,;:!?"))
        )
        cues = _OPENS * (stripped[0] in QUOTATION_MARKS) + _CLOSES * (
            stripped[-1] in QUOTATION_MARKS
        )
        cues += _REPORTS * (not REPORTED_SPEECH_WORDS.isdisjoint(parts))
        cues += _ADDRESSES * (not SECOND_PERSON_WORDS.isdisjoint(parts))
        cues += _ENDS_SENTENCE * word.rstrip(QUOTATION_MARKS).endswith((".", "!", "?"))
        return (weight, cues) if weight or cues else (0.0, 0)

    def _disguised_weight(self, word: str) -> float:
        """Return the lexicon weight of a leetspeak word such as "1d10t".

        Requires at least one letter and a match with no edits, to avoid false positives on numbers.
        """
        decoded = word.translate(LEETSPEAK_MAP)
        if (
            decoded == word
            or decoded in self._harmless
            or not (decoded.isalpha() and any(map(str.isalpha, word)))
        ):
            return 0.0
        weight, edits = self.lexicon.match(decoded)
        return 0.0 if edits else weight


@lru_cache(maxsize=1)
def _load_scorer(model: ToxicityModel) -> _ToxicityScorer:
    return _ToxicityScorer(model)


def _compute_context_factors(
    hits: np.ndarray, starts: np.ndarray, ends: np.ndarray, cues: np.ndarray
) -> np.ndarray:
    """Return each hit's weight multiplier from nearby cues within its text's word range ``[starts, ends)``."""

    def find_nearest(cue: int, side: str = "left") -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's previous and next cue position. With ``side="right"``, a cue on the hit is the previous."""
        positions = np.concatenate([[-1], np.flatnonzero(cues & cue), [len(cues)]])
        next_idx = np.searchsorted(positions, hits, side)
        return positions[next_idx - 1], positions[next_idx]

    prev_open, (prev_close, next_close) = find_nearest(_OPENS, "right")[
        0
    ], find_nearest(_CLOSES)
    has_open_quote = prev_open >= np.maximum.reduce(
        [starts, prev_close + 1, hits - QUOTED[0]]
    )
    is_quoted = has_open_quote & (next_close < np.minimum(ends, hits + QUOTED[0] + 1))
    prev_sentence_end, next_sentence_end = find_nearest(_ENDS_SENTENCE)

    def is_near(cue: int, radius: int) -> np.ndarray:
        prev_cue, next_cue = find_nearest(cue)
        earliest = np.maximum.reduce([starts, prev_sentence_end + 1, hits - radius])
        return (prev_cue >= earliest) | (
            next_cue <= np.minimum.reduce([ends - 1, next_sentence_end, hits + radius])
        )

    is_addressed = is_near(_ADDRESSES, ADDRESSED[0]) & ~is_quoted
    return (
        QUOTED[1] ** is_quoted
        * REPORTED[1] ** is_near(_REPORTS, REPORTED[0])
        * ADDRESSED[1] ** is_addressed
    )
