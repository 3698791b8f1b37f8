"""End-to-end tests for the corpus queries and pipeline. All credentials are fake."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from bankstrata.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_rows_equal, table_rows
from tests.llm.corpus import edge_case_rows, generate_prose, words, write_corpus

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PACKED_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    queries.embedding_near_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.quality_classifier: PREDICTION_SCHEMA,
    queries.toxicity: PREDICTION_SCHEMA,
    queries.quality_rules: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean,failed_rules:string"
    ),
    queries.byte_bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.best_fit_packing: PACKED_SCHEMA,
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: PACKED_SCHEMA,
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


def test_embedding_near_dedup_matches_reference_sql(spark, tmp_path):
    invalid_vectors = [
        None,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [float("nan"), 1, 1, 1],
        [float("inf"), 1, 1, 1],
    ]
    vectors = np.random.default_rng(0).normal(size=(300, 4)).tolist()
    corpus = write_corpus(
        tmp_path, vectors=list(enumerate([*invalid_vectors, *vectors, *vectors[:9]]))
    )
    result = queries.embedding_near_dedup(spark, corpus).toArrow()
    assert any(result["n_links"].to_pylist())
    assert_matches_sql(result, corpus, queries_sql.EMBEDDING_NEAR_DEDUP)


def test_substring_dedup_matches_reference_sql(spark, tmp_path, sample_rows):
    corpus = write_corpus(tmp_path, [*sample_rows, *edge_case_rows()])
    result = queries.substring_dedup(spark, corpus).toArrow()
    assert any(result["n_removed"].to_pylist())
    assert_matches_sql(result, corpus, queries_sql.SUBSTRING_DEDUP)


def test_output_digests_and_string_formats(spark, tmp_path):
    text = f"é  token={'9f' * 16}\n"
    corpus = write_corpus(tmp_path, [(1, text), (2, None)])
    spans = "assign:3:41,hex:9:41"
    assert_rows_equal(
        queries.secret_scan(spark, corpus),
        [(1, 1, 0, 1, sha256(spans), spans), (2, 0, 0, 0, sha256(""), "")],
    )
    normalized_text = " ".join(words(text))
    assert_rows_equal(
        queries.substring_dedup(spark, corpus),
        [(1, 2, 0, sha256(normalized_text)), (2, 0, 0, sha256(""))],
    )
    assert_rows_equal(
        queries.simhash_near_dedup(spark, corpus).filter("doc_id = 2"),
        [(2, "0" * 16, 2)],
    )
    round_trip = queries.byte_bpe_round_trip(
        spark, write_corpus(tmp_path, [(1, "!\n"), (2, None)])
    )
    assert_rows_equal(
        round_trip,
        [(1, 2, sha256("0,198"), sha256("!\n")), (2, 0, sha256(""), sha256(""))],
    )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.secret_scan])
def test_quality_rules_and_secret_scan_run_without_python_workers(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert len(query(spark, write_corpus(tmp_path, edge_case_rows())).collect()) == len(
        edge_case_rows()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library_ids):
    clean_docs = {doc_id: generate_prose(doc_id, 80) for doc_id in range(100, 160)}
    low_quality_docs = {
        doc_id: generate_prose(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(40)
    }
    passage = generate_prose("passage", 60)
    # The first document containing the passage is filtered out as low quality, so the second one keeps it.
    low_quality_docs[-1] = f"{passage} {' '.join(low_quality_docs.values())}"
    scenario_docs = {
        200: f"{generate_prose(200, 70)} {passage}",
        201: f"{passage} {generate_prose(201, 90)}",
        202: clean_docs[100].title(),
        203: f"{generate_prose(203, 150)} password=hunter2hunter2",
    }
    labels = [
        (doc_id, int(doc_id in clean_docs), 0)
        for doc_id in clean_docs | low_quality_docs
    ]
    corpus = write_corpus(
        tmp_path, list((clean_docs | low_quality_docs | scenario_docs).items()), labels
    )

    expected_docs = clean_docs | {
        200: scenario_docs[200],
        201: generate_prose(201, 90),
        203: f"{generate_prose(203, 150)} [SECRET]",
    }
    expected = [
        (doc_id, zlib.crc32(np.array([*library_ids(text), 0], "<u4")))
        for doc_id, text in expected_docs.items()
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus).select("doc_id", "ids_crc32"), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_with_edge_case_rows_and_name_collisions(
    spark, cluttered, tmp_path, name, stage
):
    rows = [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    documents = cluttered(rows, "doc_id long, text string, n_chars long")
    corpus = write_corpus(tmp_path, labels=[(doc_id, 1, None) for doc_id, _, _ in rows])
    result = stage(spark, documents, corpus)
    assert result.dtypes == documents.dtypes
    output_rows = table_rows(result.toArrow())
    assert {value for row in output_rows for value in row[3:]} == {"clash"}
    assert len(output_rows) == len(rows) - (4 if name == "simhash_near_dedup" else 0)


def test_final_stage_packs_all_tokens_with_edge_case_rows_and_name_collisions(
    spark, cluttered, library_ids, tmp_path
):
    packed = corpus_pipeline.pack_sequences(
        spark, cluttered(edge_case_rows()), str(tmp_path)
    )
    n_tokens = sum(len(library_ids(text)) + 1 for _, text in edge_case_rows())
    assert packed.selectExpr("count_if(piece = 0)", "sum(length)").first() == (
        len(edge_case_rows()),
        n_tokens,
    )
