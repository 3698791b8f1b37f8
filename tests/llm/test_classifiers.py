"""Tests for the quality and toxicity classifiers. All insults and low-quality texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm import quality_classifier, queries
from bankstrata.llm.examples import sample_training_examples
from bankstrata.llm.lexicon import EDIT_FACTOR, FUZZY_MATCH_LENGTHS, FuzzyLexicon
from bankstrata.llm.quality_classifier import FtrlConfig
from bankstrata.llm.toxicity import ToxicityModel, train_toxicity
from tests.compare import table_rows
from tests.llm.corpus import edge_case_rows, generate_prose

EXAMPLE_SCHEMA = "text string, label int"


def scores_by_text(scored_df) -> dict:
    return dict(table_rows(scored_df.select("text", "score").toArrow()))


def edit_distance(source: str, target: str) -> int:
    """Return the optimal string alignment (restricted Damerau-Levenshtein) distance between two strings."""
    prev_row, row = [], list(range(len(target) + 1))
    for i, source_char in enumerate(source):
        prev_prev_row = prev_row
        prev_row = row
        row = [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if i and j and (source[i - 1], source_char) == (target_char, target[j - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_classifier, "quality"), (queries.toxicity, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, medium_archive, query, label):
    predictions = query(spark, medium_archive).toArrow().to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_archive}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.9


def test_training_sample_is_capped_and_excludes_held_out_documents(frame, cluttered):
    docs_df = cluttered([(doc_id, str(doc_id)) for doc_id in range(400)])
    labels_df = frame(
        "doc_id long, quality int",
        [(doc_id, [0, 1, None, 7][doc_id % 4]) for doc_id in range(-400, 400)],
    )
    examples = table_rows(
        sample_training_examples(docs_df, labels_df, "quality", 60).toArrow()
    )
    assert len(examples) == 60
    assert all(
        zlib.crc32(text.encode()) % 4 != 2 and label == int(text) % 4
        for text, label in examples
    )


def test_sharded_quality_model_generalizes_to_unseen_and_edge_case_texts(
    frame, cluttered, monkeypatch
):
    def generate_junk(seed: int) -> str:
        return generate_prose(seed, 60).replace(" ", "$$$ ")

    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 20_000)
    rows = (
        [(generate_prose(seed, 60), 1) for seed in range(90)]
        + [(generate_junk(seed), 0) for seed in range(40)]
        + [(None, 0)]
    )
    model = FtrlConfig().train(frame(EXAMPLE_SCHEMA, rows))
    assert np.allclose(
        FtrlConfig().train(frame(EXAMPLE_SCHEMA, rows[::-1]).repartition(5)).weights,
        model.weights,
    )

    docs_df = cluttered(
        [*edge_case_rows(), (1, generate_prose(500, 70)), (2, generate_junk(500))]
    )
    scored_rows = table_rows(model.score(docs_df).select("text", "score").toArrow())
    assert len(scored_rows) == len(edge_case_rows()) + 2 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert (
        scores[generate_junk(500)] < 0.1
        and scores[generate_prose(500, 70)] > 0.9
        and scores[None] == scores[""]
    )


def test_empty_training_set_keeps_all_documents(frame, cluttered):
    model = FtrlConfig().train(frame(EXAMPLE_SCHEMA, []))
    docs_df = cluttered([(1, "some text"), (2, None)])
    assert set(scores_by_text(model.score(docs_df)).values()) == {0.5}
    assert model.keep_good(docs_df, 0.7).count() == 2


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("abc", max_size=12), max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, probes):
    lexicon = FuzzyLexicon(dict.fromkeys(terms, 1.0), max_states=50)
    transposed = [
        term[:i] + term[i : i + 2][::-1] + term[i + 2 :]
        for term in terms
        for i in range(len(term))
    ]
    for word in probes + transposed + [term[1:] + "c" for term in terms + transposed]:
        distances = {term: edit_distance(term, word) for term in terms}
        match_distances = [
            edits
            for term, edits in distances.items()
            if edits <= sum(len(term) >= n for n in FUZZY_MATCH_LENGTHS)
        ]
        assert lexicon.match(word) == (
            (EDIT_FACTOR ** min(match_distances), min(match_distances))
            if match_distances
            else (0.0, 0)
        )


def test_stem_matches_only_as_proper_prefix():
    lexicon = FuzzyLexicon({"dolt*": 0.8})
    assert [
        lexicon.match(word)[0]
        for word in ("dolt", "doltish", "dol", "adolt", "boltish")
    ] == [0, 0.8, 0, 0, 0]


def test_misspelled_abuse_scores_high_and_quoted_abuse_scores_low(cluttered):
    toxic_texts = [
        "you idiot, you worthless cretin",
        "you id1ot, you worthles c.r.e.t.i.n",
        'He said "fine" and left. What an idiot and what a cretin. She said "bye".',
        f"{generate_prose(1, 20_000)} you idiot, you worthless cretin",
    ]
    benign_texts = [
        'She wrote that he had shouted "you idiot, you worthless cretin" at her.',
        "an idiom about a curtain",
    ]
    model = ToxicityModel(
        (("idiot", 1.0), ("cretin", 1.0), ("worthless", 1.0)),
        harmless=frozenset(["idiom"]),
    )
    scores = scores_by_text(
        model.score(
            cluttered([*enumerate(toxic_texts + benign_texts), *edge_case_rows()])
        )
    )
    assert {
        text for text, score in scores.items() if score >= queries.MIN_TOXICITY
    } == set(toxic_texts)
    assert (
        scores[None] == scores[""] == scores[benign_texts[1]] < scores[benign_texts[0]]
    )


def test_flags_transpositions_and_leetspeak_but_not_numbers(cluttered):
    toxic_texts = ["you idoit, you lsoer", "you 1d10t!", "what a l0$3r, such an 1d107."]
    benign_texts = ["you 1d10m", "you owe 1057 or 1057", 'He wrote "1d10t" there.']
    model = ToxicityModel((("idiot", 1.0), ("loser", 1.0), ("iost", 1.0)))
    scores = scores_by_text(
        model.score(cluttered(enumerate(toxic_texts + benign_texts)))
    )
    assert {
        text for text, score in scores.items() if score >= queries.MIN_TOXICITY
    } == set(toxic_texts)


def test_duplicated_toxic_text_does_not_add_benign_words_to_lexicon(frame):
    rows = [(generate_prose(seed, 50), 0) for seed in range(300)]
    rows += [
        (f"{generate_prose(seed, 20)} Numbskull! {generate_prose(-seed, 20)}", 1)
        for seed in range(300, 320)
    ]
    rows += [
        (
            f"{generate_prose(7, 40)} quince jelly recipe numbskull {generate_prose(8, 40)} {i}",
            1,
        )
        for i in range(40)
    ]
    assert dict(train_toxicity(frame(EXAMPLE_SCHEMA, rows)).terms).keys() == {
        "numbskull",
        "numb*",
        "numbs*",
    }
