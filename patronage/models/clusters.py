"""Cluster customers by recency, frequency and monetary value (RFM) with k-means.

k-means needs many restarts to escape poor local optima, and each would cost many scans of the
customer table. The restarts therefore run on a fixed-size grid of customers pre-aggregated by
Spark, and only the best result is refined with Lloyd's algorithm on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from patronage.functions.exact import total
from patronage.models.history import non_negative_revenue
from patronage.operators.activity import filter_valid_purchases
from patronage.operators.customers import with_anchor_date
from patronage.schema import money_type
from patronage.sources.scratch import materialize

_GRID_STEPS = 40
_NUM_RESTARTS = 30
_MAX_ITERATIONS = 200
# Refinement stops once at most this fraction of customers would still change cluster.
_CONVERGENCE_TOLERANCE = 0.005


def behavior_clusters(
    lines: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's idle days, purchase days, revenue and `cluster_id`.

    Distances are computed on the three features after log transformation and standardisation.
    """
    customers = _build_customer_features(lines)
    log_features = [
        log1p("idle_days"),
        log1p("purchase_days"),
        log1p(non_negative_revenue()),
    ]
    feature_stats = customers.agg(
        *[
            array(F.min(col), F.max(col), avg(col), stddev_pop(col))
            for col in log_features
        ]
    ).first()
    features, bins = [], []
    for col, (min_value, max_value, mean, stddev) in zip(log_features, feature_stats):
        if min_value != max_value:
            features.append((col - mean) / stddev)
            bins.append(
                floor((col - min_value) / (max_value - min_value) * _GRID_STEPS)
            )
    if not features:
        return customers.withColumn("cluster_id", lit(0))

    grid = sorted(
        customers.groupBy(array(*bins)).agg(count("*"), _centroid(features)).collect()
    )
    _, weights, points = (np.array(column) for column in zip(*grid))
    centroids = _refine_centroids(
        customers,
        features,
        _init_centroids(points, weights, num_clusters, seed),
        num_clusters,
    )
    return customers.withColumn("cluster_id", _nearest_centroid(features, centroids))


def _build_customer_features(lines: DataFrame) -> DataFrame:
    totals = materialize(
        filter_valid_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_date").alias("purchase_days"),
            total("sales", money_type(20)).alias("revenue"),
        )
    )
    idle_days = datediff("anchor", "last_order_date").alias("idle_days")
    return with_anchor_date(totals).select(
        "customer_id", idle_days, "purchase_days", "revenue"
    )


def _centroid(features: list[Column]) -> Column:
    return array(*[avg(feature) for feature in features])


def _squared_distances(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = [
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    ]
    return array(*distances)


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centroids(
    customers: DataFrame,
    features: list[Column],
    centroids: list[list[float]],
    num_clusters: int,
) -> list[list[float]]:
    """Run Lloyd's algorithm on Spark, reseeding empty clusters at the farthest point."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        cluster = _nearest_centroid(features, centroids)
        cluster_stats = customers.groupBy(cluster.alias("cluster")).agg(
            _centroid(features).alias("mean"),
            count("*").alias("members"),
            count_if(
                cluster != _nearest_centroid(features, previous or centroids)
            ).alias("moved"),
        )
        rows = sorted(cluster_stats.collect())
        reassigned_fraction = sum(row.moved for row in rows) / sum(
            row.members for row in rows
        )
        if previous and reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return previous
        means = [row.mean for row in rows]
        if len(rows) < num_clusters and (
            outlier := _find_farthest_point(customers, features, centroids)
        ):
            previous, centroids = None, [*means, outlier]
        else:
            previous, centroids = centroids, means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _find_farthest_point(
    customers: DataFrame, features: list[Column], centroids: list[list[float]]
) -> list[float] | None:
    """Return the point farthest from its centroid, among clusters with multiple distinct points."""
    point = array(*features)
    farthest = F.max(
        struct(array_min(_squared_distances(features, centroids)), point.alias("place"))
    )
    return (
        customers.groupBy(_nearest_centroid(features, centroids))
        .agg(when(F.min(point) < F.max(point), farthest).alias("farthest"))
        .agg(F.max("farthest")["place"])
        .first()[0]
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    k = min(num_clusters, len(points))
    fits = [_weighted_k_means(points, weights, k, rng) for _ in range(_NUM_RESTARTS)]
    return sorted(min(fits)[1])


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ once on the grid and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    seed_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=0)
    centroids, labels = points[seed_indices], None
    for _ in range(_MAX_ITERATIONS):
        labels, previous_labels = squared_distances(centroids).argmin(axis=0), labels
        if np.array_equal(labels, previous_labels):
            break
        for cluster in np.unique(labels):
            members = labels == cluster
            centroids[cluster] = np.average(
                points[members], axis=0, weights=weights[members]
            )
    return float(weights @ squared_distances(centroids).min(axis=0)), centroids.tolist()
