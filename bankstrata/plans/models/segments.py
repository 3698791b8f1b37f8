"""Customer segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from bankstrata.functions.money import finite_or_null
from bankstrata.operators.learning import fit_kmeans
from bankstrata.operators.skew import skew_join
from bankstrata.runtime import materialize
from bankstrata.sources.archive import read_archive


def customer_segments(
    spark: SparkSession, archive_dir: str, count: int = 5
) -> DataFrame:
    """Cluster customers by account count, transaction count and turnover, from least (0) to most active."""
    account_activity = (
        read_archive(spark, archive_dir, TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.abs(finite_or_null("amount"))).alias("turnover"),
        )
    )
    customer_accounts = (
        read_archive(spark, archive_dir, ACCOUNTS)
        .select("account_id", "customer_id")
        .dropna()
        .distinct()
    )
    aggregations = {
        "account_count": F.count("*"),
        "transaction_count": F.sum("transactions"),
        "turnover": F.sum("turnover"),
    }
    customer_metrics = (
        skew_join(customer_accounts, account_activity, ["account_id"], "left")
        .groupBy("customer_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    customers = (
        read_archive(spark, archive_dir, CUSTOMERS)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    engagement = materialize(
        customers.join(customer_metrics, "customer_id", "left").fillna(0), "engagement"
    )
    return engagement.withColumn(
        "segment",
        fit_kmeans(engagement, [F.log1p(name) for name in aggregations], count),
    )
