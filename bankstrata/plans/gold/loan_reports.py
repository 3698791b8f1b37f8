"""Reports on the loan portfolio and its borrowers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstrata.feeds import CREDITS, LOANS
from bankstrata.functions.money import debt_income_ratio, sum_finite, is_finite, total
from bankstrata.functions.text import full_match_or_null, normalize_label
from bankstrata.operators.as_of import as_of_join
from bankstrata.operators.clipping import sigma_clipped_means
from bankstrata.operators.ranking import exact_median, first_per_key
from bankstrata.operators.skew import find_hot_keys
from bankstrata.plans.silver.cleaning import (
    UNKNOWN_LABEL,
    drop_null_keys_and_duplicates,
)
from bankstrata.runtime import materialize
from bankstrata.sources.archive import (
    MIDYEAR,
    get_latest_rows,
    read_archive,
    read_business_rows,
    read_current,
    split_by_landing,
)

# The range of valid credit scores, and the width of a reporting band.
LOWEST_SCORE = 300
HIGHEST_SCORE = 850
SCORE_BAND = 50


def loan_portfolio_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Roll up the current loans by term and purpose (``detail_level`` 2), by term (1) and overall (0).

    Amounts that are not plain numbers, such as ``12,500`` or ``$900``, are counted as unreadable, not coerced.
    """
    amount = full_match_or_null(
        F.trim("current_loan_amount"), r"[+-]?\d++(?:\.\d++)?"
    ).cast("double")
    loans = read_current(
        spark,
        archive_dir,
        LOANS,
        "current_loan_amount",
        "term",
        "purpose",
        "monthly_debt",
    )
    dimensions = {
        name: normalize_label(name, UNKNOWN_LABEL) for name in ("term", "purpose")
    }
    metrics = {
        "loan_count": F.count("*"),
        "amount_total": total("amount"),
        "unreadable_amounts": F.count_if(F.isnull("amount")),
        "monthly_debt_total": sum_finite("monthly_debt"),
    }
    return (
        loans.withColumns(dimensions | {"amount": amount})
        .rollup("term", "purpose")
        .agg(
            (2 - F.grouping("term") - F.grouping("purpose")).alias("detail_level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("detail_level", "term", "purpose", *metrics)
    )


def debt_to_income_by_score_band(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the mean and exact median debt-to-income ratio per credit score band.

    Only reported incomes are used, never imputed ones. Missing and out-of-range scores form a null band.
    """
    income = F.col("annual_income")
    borrowers = materialize(
        read_current(spark, archive_dir, CREDITS, "credit_score", "annual_income")
        .filter(is_finite(income) & (income > 0))
        .join(_sum_monthly_debts(spark, archive_dir), "customer_id")
        .select(
            _score_band().alias("score_band"),
            debt_income_ratio(F.col("debt"), income).alias("ratio"),
        ),
        "borrowers",
    )
    band_stats = borrowers.groupBy("score_band").agg(
        F.count("*").alias("borrower_count"), F.avg("ratio").alias("mean_ratio")
    )
    medians = exact_median(borrowers, "score_band", "ratio").toDF(
        "band", "median_ratio"
    )
    return band_stats.join(
        medians, F.col("score_band").eqNullSafe(F.col("band")), "left"
    ).drop("band")


def credit_score_migration(
    spark: SparkSession, archive_dir: str, since: datetime = MIDYEAR
) -> DataFrame:
    """Count customers and sum their current monthly debt for each score band transition.

    Only customers with a credit record as of ``since`` are included. ``from_share`` is the fraction of
    ``from_band`` that ended in ``to_band``. Missing and out-of-range scores form a null band.
    """
    credit_history = read_archive(spark, archive_dir, CREDITS)
    baseline_records, _ = split_by_landing(credit_history, [since])

    def get_latest_bands(df: DataFrame, band_col: str) -> DataFrame:
        return get_latest_rows(df, CREDITS, "credit_score").select(
            "customer_id", _score_band().alias(band_col)
        )

    customer_count = F.col("customer_count")
    return (
        get_latest_bands(baseline_records, "from_band")
        .join(get_latest_bands(credit_history, "to_band"), "customer_id")
        .join(_sum_monthly_debts(spark, archive_dir), "customer_id", "left")
        .groupBy("from_band", "to_band")
        .agg(F.count("*").alias("customer_count"), total("debt").alias("monthly_debt"))
        .withColumn(
            "from_share",
            customer_count
            / F.sum(customer_count).over(Window.partitionBy("from_band")),
        )
    )


def loan_credit_as_of(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join each loan to the borrower's credit record as of the time the loan first landed."""
    loans = read_archive(spark, archive_dir, LOANS).filter(F.col("loan_id").isNotNull())
    first_versions = first_per_key(
        loans.selectExpr("loan_id", "landed_at AS loan_landed", "customer_id"),
        ["loan_id"],
    )
    credit_history = read_archive(spark, archive_dir, CREDITS).selectExpr(
        "customer_id", "landed_at AS credit_landed", "credit_score", "annual_income"
    )
    hot_keys = find_hot_keys(loans, "customer_id", "landed_at")
    joined = as_of_join(
        first_versions,
        credit_history,
        "customer_id",
        "loan_landed",
        "credit_landed",
        hot_keys,
    )
    return joined.select(
        "loan_id",
        "customer_id",
        "loan_landed",
        "credit_landed",
        "credit_score",
        "annual_income",
    )


def clipped_mean_income(
    spark: SparkSession, archive_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean income per home ownership type to exclude outliers from data entry errors."""
    incomes = (
        drop_null_keys_and_duplicates(
            read_business_rows(spark, archive_dir, LOANS), LOANS
        )
        .filter(is_finite("annual_income"))
        .select(
            normalize_label("home_ownership").alias("home_ownership"), "annual_income"
        )
    )
    return sigma_clipped_means(incomes, "home_ownership", "annual_income", deviations)


def _score_band() -> Column:
    score = F.col("credit_score")
    return F.when(
        score.between(LOWEST_SCORE, HIGHEST_SCORE),
        (score - score % SCORE_BAND).cast("int"),
    )


def _sum_monthly_debts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sum monthly debt across each customer's current loans, returning ``customer_id`` and ``debt``."""
    loans = read_current(spark, archive_dir, LOANS, "customer_id", "monthly_debt")
    return loans.groupBy("customer_id").agg(sum_finite("monthly_debt").alias("debt"))
