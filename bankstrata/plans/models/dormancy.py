"""Dormancy risk prediction, so the bank can act before an account becomes inactive."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.operators.learning import fit_logistic_regression
from bankstrata.runtime import materialize
from bankstrata.sources.archive import read_archive

LAST_QUARTER_START = date(2024, 10, 1)
# An account is dormant if it has no transactions for this many days.
DORMANCY_DAYS = 90
# Lookback windows for transaction counts. An account is active if it has a transaction in the longest window.
LOOKBACK_DAYS = (30, 90, 180)


def dormancy_risk_scores(
    spark: SparkSession, archive_dir: str, as_of: date = LAST_QUARTER_START
) -> DataFrame:
    """Give each account in use the probability that it has no transaction in the next ninety days.

    A logistic regression learns from the situation ninety days before ``as_of``, whose outcome is known.
    Only rows that landed before ``as_of`` reach the model. ``fell_silent`` tells what the archive has
    seen since, so a run for a past day is a held-out test. It is null for an account without a transaction so far
    while deliveries do not reach the end of the ninety days yet.
    """
    landed_before_cutoff = F.to_date("landed_at") < as_of
    training_date = as_of - timedelta(days=DORMANCY_DAYS)
    transactions = read_archive(spark, archive_dir, TRANSACTIONS)
    snapshots = materialize(
        transactions.dropna(subset=["account_id", "transaction_date"])
        .groupBy("account_id")
        .agg(
            _activity_snapshot(training_date, landed_before_cutoff).alias("earlier"),
            _activity_snapshot(as_of, F.lit(True)).alias("present"),
        ),
        "account-activity",
    )
    training_df, scoring_df = (
        snapshots.select("account_id", f"{snapshot_name}.*").filter(
            F.col("idle_days") <= max(LOOKBACK_DAYS)
        )
        for snapshot_name in ("earlier", "present")
    )
    features = [
        F.log1p("idle_days"),
        *[F.log1p(f"last_{days}_days") for days in LOOKBACK_DAYS],
    ]
    observed_days = F.datediff(
        transactions.agg(F.max(F.to_date("landed_at"))).scalar(), F.lit(as_of)
    )
    outcome = F.when(
        ~F.col("fell_silent") | (observed_days >= DORMANCY_DAYS), F.col("fell_silent")
    )
    predictions_df = scoring_df.withColumn(
        "silence_probability",
        fit_logistic_regression(training_df, features, F.col("fell_silent")),
    )
    return predictions_df.withColumn("fell_silent", outcome)


def _activity_snapshot(snapshot_date: date, label_filter: Column) -> Column:
    """Aggregate an account's activity features as of the start of ``snapshot_date``, plus its dormancy label."""
    age_days = F.datediff(F.lit(snapshot_date), F.to_date("transaction_date"))
    known_age_days = F.when(
        (F.to_date("landed_at") < snapshot_date) & (age_days > 0), age_days
    )
    return F.struct(
        F.min(known_age_days).alias("idle_days"),
        *[
            F.count_if(known_age_days <= days).alias(f"last_{days}_days")
            for days in LOOKBACK_DAYS
        ],
        (F.count_if(label_filter & age_days.between(1 - DORMANCY_DAYS, 0)) == 0).alias(
            "fell_silent"
        ),
    )
