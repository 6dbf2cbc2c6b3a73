"""K-means clustering on multiple features.

Customers with identical features are aggregated into one weighted point. The points are reduced in
parallel to good initial centers, then Lloyd iterations run on all points as Spark aggregations.
MLlib's KMeans does not accept initial centers, and its own initialization ignores weights: when a
few tariffs dominate, it converges to an error several times higher.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
)

from ebbwatch.functions import churn, kmeans
from ebbwatch.functions.columns import alias_columns
from ebbwatch.operators.tenure_clusters import CLUSTERS_PER_SEGMENT, MAX_ITERATIONS
from ebbwatch.sources.storage import checkpoint

FEATURES = ("months_subscribed", "monthly_cost", "amount_services")
SEED = 1

# Approximate number of points in a block before and after reduction, per requested cluster.
_BLOCK_POINTS = 320
_CONDENSED_POINTS = 10

# Fitting stops at the first iteration that reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.005


def label_by_features(
    customers: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = CLUSTERS_PER_SEGMENT,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers and add their `cluster_no`, with the cluster's churn rate and risk label.

    Rows with missing features are dropped. Features are standardized; constant ones are ignored.
    """
    complete = customers.dropna(subset=list(features))
    scaled_features = _scale_features(complete, features)
    scaled = complete.withColumns(scaled_features)
    feature_cols = list(scaled_features)
    points = checkpoint(scaled.groupBy(feature_cols).agg(*churn.count_aggregates()))
    centers, clusters = _run_lloyd_iterations(
        points, feature_cols, _start(points, feature_cols, k, seed)
    )
    labels = clusters.select("cluster_no", *alias_columns(churn.churn_risk_columns()))
    # The label table has at most k rows, so it is safe to broadcast.
    labelled = _with_nearest_center(scaled, feature_cols, centers).join(
        broadcast(labels), "cluster_no", "left"
    )
    return labelled.select(*customers.columns, *labels.columns)


def _scale_features(customers: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return z-score expressions for the features.

    Each is first divided by a power of two near its largest magnitude, so squaring cannot overflow.
    """

    def standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
        if not stddev:
            return lit(0.0)
        # With non-nullable columns, Spark generates distance code that the JIT can still compile.
        return coalesce(
            (value - _round_float_noise(mean)) / _round_float_noise(stddev), lit(0.0)
        )

    max_magnitudes = customers.agg(
        *(F.max(F.abs(col(name) * 1.0)) for name in features)
    ).first()
    scales = [
        math.ldexp(0.5, math.frexp(magnitude or 1)[1]) for magnitude in max_magnitudes
    ]
    values = [col(name) / scale for name, scale in zip(features, scales)]
    stats = customers.agg(
        *(array(avg(value), F.stddev(value)) for value in values)
    ).first()
    return {
        f"scaled_{name}": standardize(value, *mean_and_stddev)
        for name, value, mean_and_stddev in zip(features, values, stats)
    }


def _start(points: DataFrame, feature_cols: list[str], k: int, seed: int) -> np.ndarray:
    """Compute initial centers: reduce blocks of points until one remains, then merge it to k."""

    def reduce_block(block: pd.DataFrame) -> pd.DataFrame:
        vectors, weights = to_arrays(block)
        init_centers = kmeans.init_kmeans_plus_plus(
            vectors, weights, _CONDENSED_POINTS * k, seed
        )
        return to_block(*kmeans.lloyd_step(vectors, weights, init_centers))

    def fit_centers(block: pd.DataFrame) -> pd.DataFrame:
        merged = kmeans.merge_centers_ward(*to_arrays(reduce_block(block)), k)
        refined, _ = kmeans.run_lloyd(
            *to_arrays(block), merged, MAX_ITERATIONS, tolerance=0
        )
        return to_block(*kmeans.lloyd_step(*to_arrays(block), refined))

    def to_arrays(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        block = block.sort_values([*feature_cols, "customers"])
        return block[feature_cols].to_numpy(), block["customers"].to_numpy()

    def to_block(vectors: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(vectors, columns=feature_cols).assign(customers=weights)[
            weights > 0
        ]

    points = points.select(*feature_cols, col("customers").cast("double"))
    max_points = points.count()
    if not max_points:
        return np.zeros((1, len(feature_cols)))
    while (num_blocks := math.ceil(max_points / (_BLOCK_POINTS * k))) > 1:
        # Assign blocks by hash so that the initial centers depend only on the points and the seed.
        block_no = pmod(F.hash(*feature_cols), lit(num_blocks))
        partitioned = points.withColumn("block_no", block_no).repartition(
            num_blocks, "block_no"
        )
        points = partitioned.groupBy("block_no").applyInPandas(
            reduce_block, points.schema
        )
        max_points = num_blocks * _CONDENSED_POINTS * k
    centers = points.groupBy().applyInPandas(fit_centers, points.schema)
    return np.array(sorted(centers.select(feature_cols).collect()))


def _run_lloyd_iterations(
    points: DataFrame, feature_cols: Sequence[str], start: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Run Lloyd iterations, one aggregation each, until the squared error converges.

    Returns the centers and counts of the last iteration to improve by more than `_MIN_IMPROVEMENT`.
    """
    weight = col("customers")
    aggregates = {
        name: F.sum(col(name) * weight) / F.sum(weight) for name in feature_cols
    }
    aggregates["error"] = F.sum(col("squared_distance") * weight)
    centers = start
    best_fit = None
    best_error = math.inf
    while best_error > 0:
        grouped = _with_nearest_center(points, feature_cols, centers).groupBy(
            "cluster_no"
        )
        clusters = checkpoint(
            grouped.agg(*churn.sum_count_columns(), *alias_columns(aggregates))
        )
        cluster_rows = sorted(clusters.collect())
        error = sum(cluster.error for cluster in cluster_rows)
        if error >= (1 - _MIN_IMPROVEMENT) * best_error:
            break
        best_fit, best_error = (centers, clusters), error
        centers = np.array(
            [[cluster[name] for name in feature_cols] for cluster in cluster_rows]
        )
    return best_fit


def _with_nearest_center(
    rows: DataFrame, feature_cols: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add the nearest center's index as `cluster_no`, and the `squared_distance` to it."""

    def squared_distance_sql(center: np.ndarray) -> str:
        diffs = [
            f"{name} - {_round_float_noise(coord)}D"
            for name, coord in zip(feature_cols, center)
        ]
        return " + ".join(f"pow({diff}, 2)" for diff in diffs)

    distances = expr(f"array({', '.join(map(squared_distance_sql, centers))})")
    nearest_index = array_position("to_each", col("squared_distance")).cast("int") - 1
    return (
        rows.withColumn("to_each", distances)
        .withColumn("squared_distance", array_min("to_each"))
        .withColumn("cluster_no", nearest_index)
    )


def _round_float_noise(value: float) -> float:
    """Round to 10 significant digits to remove floating-point noise caused by summation order."""
    return float(f"{value:.10g}")
