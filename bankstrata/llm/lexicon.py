"""Learn a lexicon of toxic terms from labelled examples and fuzzy-match words against it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.columns import bind

# A term ending in this wildcard is a stem: it matches any longer word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = (4, 5)
# Minimum term lengths that allow an edit distance of one and two, respectively.
FUZZY_MATCH_LENGTHS = (5, 9)
# A term's weight is multiplied by this factor for each edit.
EDIT_FACTOR = 0.6

_MIN_SUPPORT = 3
_MIN_PRECISION = 0.7
_MIN_WEIGHT = 0.5
_DEAD, _START = 0, 1


class FuzzyLexicon:
    """Fuzzy matcher that lazily builds a DFA from the product of a weighted term trie and a Levenshtein automaton.

    A state holds every trie node reachable from the input so far, with its minimum edit distance. Transitions are
    cached, so matching on a warm cache costs one lookup per character regardless of the number of terms.

    Transposing two adjacent characters counts as one edit. To support this, a state also tracks the *pending
    transpositions* started by its last character, each with the character that completes it.
    """

    def __init__(self, terms: Mapping[str, float], max_states: int = 20_000):
        self._children: list[dict[str, int]] = [{}]
        self._tolerance = [
            0
        ]  # Maximum edit distance allowed by any term in each node's subtree.
        self._ends: dict[int, tuple[float, int]] = {}
        self._stems: dict[int, float] = {}
        for term, weight in terms.items():
            self._insert(term, weight)
        self._alphabet = set("".join(terms))
        self._max_states = max_states
        self._forget()

    def match(self, word: str) -> tuple[float, int]:
        """Return the highest edit-discounted weight among terms matching ``word``, and that match's edit distance."""
        if len(self._reached) > self._max_states:
            self._forget()
        state = _START
        for char in word:
            next_state = self._moves[state].get(char)
            state = self._move(state, char) if next_state is None else next_state
            if state == _DEAD:
                break
        return self._verdicts[state]

    def _insert(self, term: str, weight: float) -> None:
        chars = term.removesuffix(STEM_WILDCARD)
        max_edits = (
            sum(len(term) >= length for length in FUZZY_MATCH_LENGTHS)
            if chars == term
            else 0
        )
        path = [0]
        for char in chars:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._tolerance.append(0)
        for node in path:
            self._tolerance[node] = max(self._tolerance[node], max_edits)
        if chars == term:
            self._ends[path[-1]] = weight, max_edits
        else:
            self._stems[path[-1]] = weight

    def _forget(self) -> None:
        self._numbers, self._reached, self._moves, self._verdicts = {}, [], [], []
        self._state([], 0.0)
        self._state([(0, 0)], 0.0)

    def _move(self, state: int, char: str) -> int:
        # Characters outside the lexicon's alphabet share one transition.
        char = char if char in self._alphabet else ""
        if char not in self._moves[state]:
            nodes, transpositions, stem_weight = self._reached[state]
            frontier = [(node, edits + 1) for node, edits in nodes]
            frontier += [
                (node, edits)
                for expected_char, node, edits in transpositions
                if expected_char == char
            ]
            for node, edits in nodes:
                frontier += [
                    (child, edits + (edge_char != char))
                    for edge_char, child in self._children[node].items()
                ]
            matched_stem_weights = [
                self._stems.get(node, 0.0) for node, edits in nodes if not edits
            ]
            next_transpositions = self._begun_swaps(nodes, char)
            self._moves[state][char] = self._state(
                frontier, max([stem_weight, *matched_stem_weights]), next_transpositions
            )
        return self._moves[state][char]

    def _begun_swaps(
        self, nodes: tuple[tuple[int, int], ...], char: str
    ) -> tuple[tuple[str, int, int], ...]:
        """Return the skipped character, target node and edit distance of each transposition that ``char`` starts."""
        return tuple(
            (skipped_char, target, edits + 1)
            for node, edits in nodes
            for skipped_char, child in self._children[node].items()
            if skipped_char != char
            and (target := self._children[child].get(char))
            and edits < self._tolerance[target]
        )

    def _state(
        self,
        frontier: list[tuple[int, int]],
        stem_weight: float,
        transpositions: tuple = (),
    ) -> int:
        """Get or create the state id for these ``(node, edits)`` pairs and all nodes reachable by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._tolerance[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state_key = tuple(sorted(min_edits.items())), transpositions, stem_weight
        if state_key not in self._numbers:
            terminals = [
                (*self._ends[node], edits)
                for node, edits in min_edits.items()
                if node in self._ends
            ]
            matches = [
                (weight * EDIT_FACTOR**edits, edits)
                for weight, max_edits, edits in terminals
                if edits <= max_edits
            ]
            self._numbers[state_key] = len(self._reached)
            self._reached.append(state_key)
            self._moves.append({})
            self._verdicts.append(max([(stem_weight, 0), *matches]))
        return self._numbers[state_key]


def build_non_toxic_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each ``word`` in the non-toxic (label 0) examples, with its document frequency there as ``clean``."""
    words = examples.filter("label = 0").select(
        F.explode(F.array_distinct(_extract_lowercase_words())).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("clean"))


def learn_terms(
    examples: DataFrame, vocabulary: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return words and stems that are significantly overrepresented in toxic examples, with weights up to 1.

    ``vocabulary`` comes from ``build_non_toxic_vocabulary``. So that duplicates of a toxic text do not make all its
    rare words toxic, texts with the same MinHash count once, as do all occurrences in a term's most frequent shingle.
    """

    def add_shingles(words: Column) -> Column:
        def build_occurrence(word: Column, index: Column) -> Column:
            shingle = F.xxhash64(F.get(words, index - 1), word, F.get(words, index + 1))
            return F.struct(word.alias("word"), shingle.alias("shingle"))

        return F.transform(words, build_occurrence)

    toxic_examples = examples.filter("label = 1").select(
        bind(_extract_lowercase_words(), add_shingles).alias("uses")
    )
    occurrences = toxic_examples.withColumn(
        "family", F.array_min("uses.shingle")
    ).select("family", F.inline("uses"))
    occurrences = occurrences.groupBy("word", "family").agg(
        F.min("shingle").alias("shingle")
    )
    candidate_terms = (
        occurrences.select(_explode_word_terms(), "shingle")
        .groupBy("term", "shingle")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("toxic"),
            (F.sum("count") - F.max("count") + 1).alias("support"),
        )
        .filter(f"support >= {_MIN_SUPPORT} AND 5 * support >= toxic")
    )
    non_toxic_counts = (
        vocabulary.select(_explode_word_terms(), "clean")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"))
    )

    vocab_size, non_toxic_total = vocabulary.agg(F.count("*"), F.sum("clean")).first()
    toxic_total = toxic_examples.agg(
        F.sum(F.size(F.array_distinct("uses.word")))
    ).first()[0]
    if not non_toxic_total or not toxic_total:
        return {}
    base_rate = toxic_total / (toxic_total + non_toxic_total)
    weighted_terms = (
        candidate_terms.join(non_toxic_counts, "term", "left")
        .selectExpr(
            "term",
            "support",
            "support + nvl(clean, 0) AS seen",
            "support / seen AS precision",
        )
        .filter(F.col("precision") >= max(_MIN_PRECISION, base_rate))
        .selectExpr(
            "*",
            f"support * ln(precision / {base_rate}D)"
            f" + nvl((seen - support) * ln((1 - precision) / {1 - base_rate}D), 0) AS surprise",
            # Multiple testing: by Zipf's law this many words share this frequency, and any could look toxic by chance.
            f"{vocab_size} / seen / (seen + 1) AS rivals",
        )
        .withColumn("weight", F.expr("precision / (1 + rivals * exp(-surprise))"))
        .filter(F.col("weight") >= _MIN_WEIGHT)
    )
    return dict(
        weighted_terms.orderBy(F.desc("support"), "term")
        .limit(max_terms)
        .select("term", "weight")
        .collect()
    )


def _extract_lowercase_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _explode_word_terms() -> Column:
    stems = [
        f"if(length(word) > {length}, left(word, {length}) || '{STEM_WILDCARD}', NULL)"
        for length in STEM_LENGTHS
    ]
    return F.expr(f"explode(array_compact(array(word, {', '.join(stems)})))").alias(
        "term"
    )
