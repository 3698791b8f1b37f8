"""Imputation models that improve on a single mean or mode, and a credit scoring model.

The models train only on rows that landed up to ``train_until`` and then predict for all
rows, so the later rows form a held-out test set. Without training rows every prediction is null.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import CREDITS, LOANS
from bankstrata.functions.dates import timestamp_ntz_literal
from bankstrata.functions.money import is_finite
from bankstrata.operators.learning import fit_least_squares, fit_logistic_regression
from bankstrata.operators.missing import nan_to_null
from bankstrata.plans.gold.loan_reports import HIGHEST_SCORE
from bankstrata.sources.archive import MIDYEAR, read_archive

SHORT_TERM, LONG_TERM = "Short Term", "Long Term"
# These columns record credit problems, so using them as features would cause target leakage.
CREDIT_PROBLEM_COLUMNS = ("number_of_credit_problems", "bankruptcies", "tax_liens")
# The largest integer x for which exp(x) does not overflow a double.
_MAX_LOG_VALUE = 709


def learned_income_fill(
    spark: SparkSession, archive_dir: str, train_until: datetime = MIDYEAR
) -> DataFrame:
    """Impute missing incomes from the rest of the credit record using log-log regression."""
    income = F.col("annual_income")
    records = _mark_training(
        _read_corrected_credits(spark, archive_dir),
        is_finite(income) & (income > 0),
        train_until,
    )
    features = _log_features(
        name for name in CREDITS.columns[1:] if name != "annual_income"
    )
    log_income = F.col("log_income")
    predicted = F.exp(
        F.when(log_income > _MAX_LOG_VALUE, _MAX_LOG_VALUE).otherwise(log_income)
    )
    return (
        records.withColumn(
            "log_income",
            fit_least_squares(records.filter("is_training"), features, F.log(income)),
        )
        .select(
            "customer_id",
            "landed_at",
            "annual_income",
            "is_training",
            predicted.alias("predicted_income"),
        )
        .withColumn(
            "filled_income",
            F.coalesce(nan_to_null("annual_income"), "predicted_income"),
        )
    )


def learned_loan_term_fill(
    spark: SparkSession, archive_dir: str, train_until: datetime = MIDYEAR
) -> DataFrame:
    """Impute missing loan terms from amount, monthly debt and income using logistic regression."""
    term = F.col("term")
    amount = F.translate("current_loan_amount", "$,", "").try_cast("double")
    loans = read_archive(spark, archive_dir, LOANS).withColumn("amount", amount)
    loans = _mark_training(loans, term.isin(SHORT_TERM, LONG_TERM), train_until)
    loans = loans.withColumn("instalments", F.try_divide("amount", "monthly_debt"))
    features = _log_features(["amount", "monthly_debt", "instalments", "annual_income"])
    predicted = F.when(F.col("is_long"), LONG_TERM).when(~F.col("is_long"), SHORT_TERM)
    return (
        loans.withColumn(
            "is_long",
            fit_logistic_regression(
                loans.filter("is_training"), features, term == LONG_TERM
            )
            > 0.5,
        )
        .select(
            "loan_id",
            "landed_at",
            "term",
            "is_training",
            predicted.alias("predicted_term"),
        )
        .withColumn("filled_term", F.coalesce("term", "predicted_term"))
    )


def credit_problem_scoring(
    spark: SparkSession, archive_dir: str, train_until: datetime = MIDYEAR
) -> DataFrame:
    """Predict the probability that each credit record has a credit problem using logistic regression."""
    records = _read_corrected_credits(spark, archive_dir).withColumn(
        "has_problem", nan_to_null(CREDIT_PROBLEM_COLUMNS[0]) > 0
    )
    records = _mark_training(records, F.col("has_problem").isNotNull(), train_until)
    features = _log_features(
        name for name in CREDITS.columns[1:] if name not in CREDIT_PROBLEM_COLUMNS
    )
    probability = fit_logistic_regression(
        records.filter("is_training"), features, F.col("has_problem")
    )
    return records.select(
        "customer_id",
        "landed_at",
        "has_problem",
        "is_training",
        probability.alias("problem_probability"),
    )


def _read_corrected_credits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read credit records, correcting scores that were entered with an extra digit."""
    score = F.col("credit_score")
    corrected_score = F.when(score > HIGHEST_SCORE, score / 10).otherwise(score)
    return read_archive(spark, archive_dir, CREDITS).withColumn(
        "credit_score", corrected_score
    )


def _mark_training(
    df: DataFrame, has_label: Column, train_until: datetime
) -> DataFrame:
    in_training_period = F.col("landed_at") <= timestamp_ntz_literal(train_until)
    return df.withColumn(
        "is_training", F.coalesce(has_label, F.lit(False)) & in_training_period
    )


def _log_features(columns: Iterable[str]) -> list[Column]:
    """Build two features per column: a log transform, which dampens data entry errors, and a validity indicator."""
    features = []
    for name in columns:
        is_valid = f"{name} > 0 AND {name} < double('Infinity')"
        features += [
            F.expr(f"if({is_valid}, log1p({name}), 0d)"),
            F.expr(f"if({is_valid}, 1d, 0d)"),
        ]
    return features
