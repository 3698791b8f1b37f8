"""Linear models and k-means, fitted with Spark ML and returned as column expressions.

Predictions run as ordinary generated code and can be applied to any batch or streaming DataFrame with
the feature columns. Features must be finite and non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.runtime import get_shuffle_partitions

# Minimal L2 regularization to keep the fit stable when features are collinear or perfectly separate the classes.
_RIDGE_PENALTY = 1e-4


def fit_least_squares(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return the predicted ``label``, or null if there are no training rows."""
    return _fit_glm(train_df, features, label, "gaussian")


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the fitted probability that ``label`` is true, or null if there are no training rows."""
    return 1 / (
        1 + F.exp(-_fit_glm(train_df, features, label.cast("double"), "binomial"))
    )


def fit_kmeans(
    df: DataFrame, features: Sequence[Column], k: int, seed: int = 0
) -> Column:
    """Fit up to ``k`` clusters on standardized features and return the index of the nearest centroid."""
    means, stddevs = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return F.lit(0)
    vectors = df.select(array_to_vector(F.array(*scaled_features)).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(vectors).clusterCenters()
    )

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(scaled_features, centroid)
        )

    distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(sorted(centroids, key=sum))
    ]
    return F.array_min(F.array(*distances))["number"]


def _fit_glm(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )
    if family == "binomial":
        # Persist because logistic regression makes several passes over the data. Lost blocks are recomputed.
        examples = examples.repartition(
            get_shuffle_partitions(train_df.sparkSession)
        ).persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=0.01
        ).fit(examples)
    finally:
        examples.unpersist()
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
