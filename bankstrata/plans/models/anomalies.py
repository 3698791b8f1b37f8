"""Per-account transaction anomaly detection.

A transaction's amount, operation and time of day are scored against the account's *other* transactions
(leave-one-out), so an outlier cannot bias its own baseline. The profile of all accounts of the same type
acts as a prior worth a few transactions. It dominates for a new account and loses weight as history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, TRANSACTIONS
from bankstrata.functions.money import finite_or_null, total
from bankstrata.operators.skew import find_hot_keys, skew_join
from bankstrata.runtime import materialize
from bankstrata.sources.archive import read_business_rows, read_current

# Weight of the peer group prior, as a number of transactions.
PEER_WEIGHT = 8
DAY_PERIODS = 8
# Standard deviation floor, so even a standing order can vary by about 10% without looking anomalous.
MIN_LOG_STDDEV = 0.1
# Amounts have heavier tails than a normal distribution; these are the Student's t degrees of freedom.
TAIL_DEGREES_OF_FREEDOM = 12

_PERIOD_COLUMNS = [f"period_{period}" for period in range(DAY_PERIODS)]
_NULL_KEY = ""


def transaction_anomaly_scores(
    spark: SparkSession, archive_dir: str, threshold: float = 11.0
) -> DataFrame:
    """Compute an anomaly score for every transaction and flag those at or above ``threshold`` for review.

    ``anomaly_score`` is the sum of ``amount_score``, ``operation_score`` and ``hour_score``. Each is a negative
    log-likelihood: one extra point means e times less likely. A component is 0 if its input is missing.
    ``main_reason`` names the largest component, and ``usual_amount`` is the expected amount for the account.
    """
    transactions = read_business_rows(spark, archive_dir, TRANSACTIONS)
    accounts = read_current(spark, archive_dir, ACCOUNTS, "account_type")
    features_df = transactions.withColumns(
        {
            "account": _key(F.col("account_id")),
            "operation": _label_key("transaction_operation"),
            "period": F.expr(f"int(hour(transaction_date) * {DAY_PERIODS} div 24)"),
            "size": F.log1p(F.abs(finite_or_null("amount"))),
        }
    )
    peer_groups = accounts.select(
        _key(F.col("account_id")), _label_key("account_type")
    ).toDF("account", "peer_group")

    join_keys = ["account", "operation"]
    enriched_df = skew_join(
        features_df,
        _build_account_profiles(features_df, peer_groups),
        join_keys,
        hot=find_hot_keys(features_df, *join_keys),
    )
    return _with_scores(enriched_df).withColumn(
        "is_flagged", F.col("anomaly_score") >= threshold
    )


def _build_account_profiles(
    features_df: DataFrame, peer_groups: DataFrame
) -> DataFrame:
    """Build account and peer statistics per account and operation. Null accounts get only peer statistics."""
    aggregations = {
        "rows": F.count("*"),
        "sizes": F.count("size"),
        "size_sum": total("size"),
        "size_squares": total(F.col("size") * F.col("size")),
        **{
            name: F.count_if(F.col("period") == period)
            for period, name in enumerate(_PERIOD_COLUMNS)
        },
    }
    account_stats = materialize(
        features_df.groupBy("account", "operation")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .transform(skew_join, peer_groups, ["account"], "left")
        .fillna({"peer_group": _NULL_KEY}),
        "account-habits",
    )
    peer_keys = ["peer_group", "operation"]
    peer_stats = account_stats.groupBy(*peer_keys).agg(
        *[F.sum(name).alias(name) for name in aggregations]
    )
    peer_profiles = _with_owner_totals(peer_stats, "peer_group").select(
        *peer_keys, *_profile_columns("peer", F.lit(True))
    )
    account_columns = _profile_columns("own", F.col("account") != _NULL_KEY)
    account_profiles = _with_owner_totals(account_stats, "account").select(
        "account", *peer_keys, *account_columns
    )
    return skew_join(
        account_profiles,
        materialize(peer_profiles, "peer-habits"),
        peer_keys,
        hot=find_hot_keys(account_stats, *peer_keys),
    )


def _key(value: Column) -> Column:
    """Encode a string as a null-safe join key, where null matches only null."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(_NULL_KEY))


def _label_key(column: str) -> Column:
    """Build a null-safe join key from a label, ignoring case and surrounding whitespace."""
    return _key(F.upper(F.btrim(column, F.lit(" \t\xa0"))))


def _with_owner_totals(stats_df: DataFrame, owner_key: str) -> DataFrame:
    """Add row counts per ``owner_key`` across all operations, both overall and per period."""
    period_counts = [F.sum(name) for name in _PERIOD_COLUMNS]
    totals_df = stats_df.groupBy(owner_key).agg(
        F.sum("rows").alias("all_rows"),
        sum(period_counts).alias("dated_rows"),
        F.array(*period_counts).alias("periods"),
    )
    return skew_join(stats_df, totals_df, [owner_key])


def _profile_columns(prefix: str, condition: Column) -> list[Column]:
    stat_names = (
        "rows",
        "all_rows",
        "periods",
        "dated_rows",
        "sizes",
        "size_sum",
        "size_squares",
    )
    return [
        F.when(condition, F.col(name)).alias(f"{prefix}_{name}") for name in stat_names
    ]


def _smoothed_mean(
    sum_stat: str,
    count_stat: str,
    excluded_value: Column | int = 1,
    excluded_count: Column | int = 1,
) -> Column:
    """Return the account's leave-one-out mean, smoothed towards the peer group mean."""
    others_total = F.coalesce(F.expr(f"own_{sum_stat}") - excluded_value, F.lit(0))
    others_count = F.coalesce(F.col(f"own_{count_stat}") - excluded_count, F.lit(0))
    peer_mean = F.try_divide(F.expr(f"peer_{sum_stat}"), f"peer_{count_stat}")
    return (others_total + PEER_WEIGHT * peer_mean) / (others_count + PEER_WEIGHT)


def _with_scores(enriched_df: DataFrame) -> DataFrame:
    """Score transactions that have been joined to their account and peer profiles."""
    log_amount, mean = F.col("size"), F.col("mean")
    filled_log_amount = F.coalesce(log_amount, F.lit(0))
    has_amount = log_amount.isNotNull().cast("int")
    moments = {
        "mean": _smoothed_mean("size_sum", "sizes", filled_log_amount, has_amount),
        "mean_square": _smoothed_mean(
            "size_squares", "sizes", filled_log_amount * filled_log_amount, has_amount
        ),
    }
    variance = F.greatest(F.col("mean_square") - mean * mean, F.lit(MIN_LOG_STDDEV**2))
    raw_scores = {
        "amount": (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((log_amount - mean) ** 2 / variance / TAIL_DEGREES_OF_FREEDOM),
        "operation": F.when(
            F.isnotnull("transaction_operation"),
            -F.log(_smoothed_mean("rows", "all_rows")),
        ),
        "hour": -F.log(_smoothed_mean("periods[period]", "dated_rows")),
    }
    scores = [
        F.greatest(raw_score, F.lit(0.0)).alias(f"{name}_score")
        for name, raw_score in raw_scores.items()
    ]
    reasons = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in raw_scores
    ]
    return (
        enriched_df.withColumns(moments)
        .select(*TRANSACTIONS.columns, F.expm1(mean).alias("usual_amount"), *scores)
        .withColumn(
            "anomaly_score", F.expr("amount_score + operation_score + hour_score")
        )
        .withColumn("main_reason", F.greatest(*reasons)["name"])
    )
