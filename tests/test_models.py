"""Tests for the models on holdout data, edge-case rows and minimal training data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from bankstrata.plans.models import predictions, segments
from bankstrata.plans.models.anomalies import transaction_anomaly_scores
from bankstrata.plans.models.dormancy import dormancy_risk_scores
from tests.archives import AUTUMN, MIDYEAR, write_archive
from tests.compare import assert_matches_sql, assert_rows_equal

# One case per supervised job: (job, source table, target column, sample target value, prediction column).
SUPERVISED_CASES = [
    (
        predictions.learned_income_fill,
        "credits",
        "annual_income",
        500.0,
        "predicted_income",
    ),
    (
        predictions.learned_loan_term_fill,
        "loans",
        "term",
        "Long Term",
        "predicted_term",
    ),
    (
        predictions.credit_problem_scoring,
        "credits",
        "number_of_credit_problems",
        1.0,
        "problem_probability",
    ),
]
parametrize_supervised = pytest.mark.parametrize(
    ("job", "table", "target", "value", "prediction"), SUPERVISED_CASES
)


def test_income_model_beats_median_baseline_on_holdout(spark, medium_archive):
    pdf = predictions.learned_income_fill(spark, medium_archive).toPandas()
    holdout = pdf[~pdf.is_training & (pdf.annual_income > 0)]
    baseline = pdf[pdf.is_training].annual_income.median()
    error = (holdout.predicted_income - holdout.annual_income).abs().median()
    assert error < 0.6 * (baseline - holdout.annual_income).abs().median()
    assert pdf.filled_income.equals(pdf.annual_income.fillna(pdf.predicted_income))


def test_loan_term_model_beats_majority_class_baseline_on_holdout(
    spark, medium_archive
):
    pdf = predictions.learned_loan_term_fill(spark, medium_archive).toPandas()
    holdout = pdf[
        ~pdf.is_training
        & pdf.term.isin([predictions.SHORT_TERM, predictions.LONG_TERM])
    ]
    baseline = pdf[pdf.is_training].term.mode()[0]
    assert (holdout.predicted_term == holdout.term).mean() > (
        holdout.term == baseline
    ).mean() + 0.2
    assert pdf.filled_term.equals(pdf.term.fillna(pdf.predicted_term))


def test_credit_problem_auc_exceeds_threshold_on_holdout(spark, medium_archive):
    holdout = predictions.credit_problem_scoring(spark, medium_archive).where(
        "NOT is_training"
    )
    pdf = holdout.dropna(subset="has_problem").toPandas()
    positives, negatives = (
        pdf.problem_probability[pdf.has_problem == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.75


@parametrize_supervised
def test_holdout_labels_do_not_leak(
    spark, small_archive, tmp_path, job, table, target, value, prediction
):
    rows = pq.read_table(f"{small_archive}/bank_{table}.parquet").to_pylist()
    altered = [
        row | {target: value} if row["landed_at"] > MIDYEAR else row for row in rows
    ]
    expected = job(spark, small_archive).select("landed_at", prediction).collect()
    assert_rows_equal(
        job(spark, write_archive(tmp_path, **{table: altered})).select(
            "landed_at", prediction
        ),
        expected,
    )


@parametrize_supervised
def test_every_edge_case_row_gets_prediction(
    spark, awkward_archive, job, table, target, value, prediction
):
    predicted = job(spark, awkward_archive).toPandas()[prediction]
    assert (
        len(predicted)
        == pq.read_metadata(f"{awkward_archive}/bank_{table}.parquet").num_rows
    )
    assert predicted.notna().all() and not predicted.isin([np.inf, -np.inf]).any()


@parametrize_supervised
def test_non_null_predictions_require_one_training_row(
    spark, tmp_path, job, table, target, value, prediction
):
    holdout_row = {target: value, "landed_at": AUTUMN}
    untrained_df = job(
        spark, write_archive(tmp_path / "none", **{table: [holdout_row, {}]})
    )
    assert_rows_equal(
        untrained_df.select("is_training", prediction), [(False, None)] * 2
    )
    trained_df = job(
        spark, write_archive(tmp_path / "one", **{table: [{target: value}, {}]})
    )
    expected = value if isinstance(value, str) else pytest.approx(value, rel=1e-3)
    assert [row[prediction] for row in trained_df.collect()] == [expected] * 2


def test_dormancy_risk_auc_exceeds_threshold(spark, medium_archive):
    pdf = dormancy_risk_scores(spark, medium_archive).toPandas()
    dormant, active = (
        pdf.silence_probability[pdf.fell_silent == label].to_numpy()
        for label in (True, False)
    )
    assert (dormant[:, None] > active).mean() > 0.7


def test_dormancy_risk_ignores_rows_ingested_after_cutoff(spark, any_archive, tmp_path):
    rows = pq.read_table(f"{any_archive}/bank_transactions.parquet").to_pylist()
    as_of_archive = write_archive(
        tmp_path, transactions=[row for row in rows if row["landed_at"] < AUTUMN]
    )
    expected = dormancy_risk_scores(spark, as_of_archive).drop("fell_silent").collect()
    assert_rows_equal(
        dormancy_risk_scores(spark, any_archive).drop("fell_silent"), expected
    )


def test_inactive_account_label_is_null_until_ninety_day_window_ends(spark, tmp_path):
    offsets = {"quiet": [-5], "active": [-5, 89]}
    events = [
        (account, AUTUMN + timedelta(days=offset))
        for account in offsets
        for offset in offsets[account]
    ]
    rows = [
        {"account_id": account, "transaction_date": time, "landed_at": time}
        for account, time in events
    ]
    scores = dormancy_risk_scores(spark, write_archive(tmp_path, transactions=rows))
    assert_rows_equal(
        scores.select("account_id", "fell_silent"), [("quiet", None), ("active", False)]
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_archive):
    pdf = segments.customer_segments(spark, medium_archive).toPandas()
    features = np.log1p(
        pdf[["account_count", "transaction_count", "turnover"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum() < 0.12 * (features**2).sum()
    )
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_segment_features_count_each_account_once(spark, any_archive):
    reference_sql = """
        SELECT customer_id, count(DISTINCT account_id) AS account_count, count(landed_at) AS transaction_count,
            coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS turnover
        FROM (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
        LEFT JOIN (SELECT DISTINCT customer_id, account_id FROM bank_accounts) USING (customer_id)
        LEFT JOIN bank_transactions USING (account_id)
        GROUP BY customer_id
    """
    assert_matches_sql(
        segments.customer_segments(spark, any_archive).drop("segment"),
        any_archive,
        reference_sql,
    )


def test_customers_with_identical_features_share_one_segment(spark, tmp_path):
    archive = write_archive(
        tmp_path, customers=[{"customer_id": "C1"}, {"customer_id": "C2"}]
    )
    assert_rows_equal(
        segments.customer_segments(spark, archive).select("segment"), [(0,), (0,)]
    )


def test_anomalies_are_scored_against_per_account_baseline(spark, tmp_path):
    rng = random.Random(4)
    profiles = {"shop": ("Deposit", 3, 5000.0), "home": ("Card Payment", 13, 20.0)}

    def make_transaction(transaction_id, account, operation, hour, amount):
        time = datetime(2024, 1, 1, hour) + timedelta(days=rng.randrange(300))
        ids = {"transaction_id": transaction_id, "account_id": account}
        return ids | {
            "transaction_operation": operation,
            "transaction_date": time,
            "amount": amount,
        }

    def randomize_format(operation):
        return rng.choice([operation, f" {operation.lower()}\t"])

    rows = [
        make_transaction(
            "usual",
            account,
            randomize_format(operation),
            hour,
            amount * rng.uniform(0.7, 1.3),
        )
        for account, (operation, hour, amount) in profiles.items()
        for _ in range(300)
    ]
    # Synthetic outliers: each copies one behavior from the other account's profile.
    rows += [
        make_transaction("amount", "home", "Card Payment", 13, 5000.0),
        make_transaction("hour", "home", "Card Payment", 3, 20.0),
        make_transaction("operation", "home", "Deposit", 13, 5000.0),
    ]
    scored = transaction_anomaly_scores(
        spark, write_archive(tmp_path, transactions=rows)
    )
    top_anomalies = scored.orderBy("anomaly_score", ascending=False).take(3)
    reasons = {row.transaction_id: row.main_reason for row in top_anomalies}
    assert reasons == {"amount": "amount", "hour": "hour", "operation": "operation"}
    assert_rows_equal(
        scored.where("is_flagged").select("transaction_id"), [("amount",)]
    )
    assert top_anomalies[0].usual_amount == pytest.approx(20, rel=0.1)


def test_every_transaction_gets_one_finite_score(spark, any_archive):
    scored = transaction_anomaly_scores(spark, any_archive).toArrow()
    reference_sql = "SELECT * EXCLUDE (source_file, landed_at) FROM bank_transactions"
    assert_matches_sql(scored.select(range(6)), any_archive, reference_sql)
    scores = scored["anomaly_score"].to_numpy()
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_one_off_operation_scores_high_when_usual_operation_is_also_globally_rare(
    spark, tmp_path
):
    events = [(f"A{i}", f"common {i}") for i in range(38)] * 60
    events += [("odd", "usual")] * 50 + [("odd", "once")]
    rows = [
        {"account_id": account, "transaction_operation": operation}
        for account, operation in events
    ]
    scored = transaction_anomaly_scores(
        spark, write_archive(tmp_path, transactions=rows)
    ).where("account_id = 'odd'")
    scores = dict(scored.select("transaction_operation", "operation_score").collect())
    assert scores["once"] > 9 and scores["usual"] < 0.2
