"""Quality metrics for tenure clusters: squared error by k, silhouette score and label stability."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    getbit,
    greatest,
    lag,
    lead,
    least,
    lit,
    nvl2,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from ebbwatch.functions import churn, kmeans, kmeans_1d
from ebbwatch.functions.columns import flag, alias_columns, total
from ebbwatch.functions.segments import FAMILIES, SEGMENT_KEY, segment_no_from_names
from ebbwatch.operators import placement, segments, tenure_clusters, wide_segments
from ebbwatch.operators.placement import TENURE_BOUND, ClusterIndex
from ebbwatch.operators.tenure_clusters import (
    CLUSTERS_PER_SEGMENT,
    MAX_ITERATIONS,
    TOLERANCE,
)
from ebbwatch.sources.storage import checkpoint

SEEDS = (1, 2, 3, 4, 5)


def compute_min_squared_errors(
    customers: DataFrame, max_k: int = CLUSTERS_PER_SEGMENT
) -> DataFrame:
    """Compute each segment's minimum squared error for every cluster count `k` up to `max_k`."""
    histogram = checkpoint(segments.tenure_histogram(customers))
    if not tenure_clusters.segments_fit_in_tasks(histogram):
        return wide_segments.least_errors(
            histogram, max_k, tenure_clusters.TENURES_PER_TASK
        )

    def compute_elbow_curve(key: tuple, tenures: pd.DataFrame) -> pd.DataFrame:
        tenures = tenures.sort_values("months_subscribed")
        months = tenures["months_subscribed"].to_numpy()
        weights = tenures["customers"].to_numpy()
        _, errors = kmeans_1d.find_optimal_clusters(months, weights, max_k)
        curve = {
            "k": np.arange(max_k) + 1,
            "customers": weights.sum(),
            "least_error": errors,
        }
        return pd.DataFrame({**dict(zip(SEGMENT_KEY, key)), **curve})

    schema = (
        "family string, segment string, k int, customers bigint, least_error double"
    )
    return tenure_clusters.by_segment(histogram).applyInPandas(
        compute_elbow_curve, schema
    )


def compute_silhouette_scores(customers: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute each segment's squared error and mean silhouette score for the given centers.

    The score uses squared distances and needs no pairwise comparisons. The mean squared distance to
    a cluster is derived from its mean and variance, and in one dimension the nearest other cluster
    is one of the two adjacent ones.
    """
    histogram = segments.tenure_histogram(customers)
    assignments = checkpoint(
        placement.assign(histogram, placement.with_tenure_bounds(centers))
    )
    months = col("months_subscribed")
    weight = col("customers")
    size = col("size")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * weight) / F.sum(weight)

    def mean_squared_distance(cluster_col: str) -> Column:
        return (months - col(cluster_col)["mean"]) ** 2 + col(cluster_col)["variance"]

    means = assignments.groupBy("center_id").agg(weighted_mean(months).alias("mean"))
    variance = weighted_mean((months - col("mean")) ** 2).alias("variance")
    window = Window.partitionBy(SEGMENT_KEY).orderBy("mean")
    neighbours = {"below": lag("own").over(window), "above": lead("own").over(window)}
    cluster_stats = (
        assignments.join(means, "center_id")
        .groupBy(*SEGMENT_KEY, "center_id", "mean")
        .agg(F.sum(weight).alias("size"), struct("mean", variance).alias("own"))
        .select("center_id", "size", "own", *alias_columns(neighbours))
    )
    intra_dist = try_divide(mean_squared_distance("own") * size, size - 1)
    inter_dist = least(mean_squared_distance("below"), mean_squared_distance("above"))
    score = when(
        size > 1, try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    )
    used_clusters = count_distinct("center_id").cast("int")
    return (
        assignments.join(cluster_stats, "center_id")
        .groupBy(SEGMENT_KEY)
        .agg(
            F.sum(weight).alias("customers"),
            used_clusters.alias("used_clusters"),
            F.sum((months - col("center")) ** 2 * weight).alias("squared_error"),
            when(used_clusters > 1, weighted_mean(score.otherwise(0))).alias(
                "silhouette"
            ),
        )
    )


def find_unstable_labels(
    customers: DataFrame, seeds: Sequence[int] = SEEDS, k: int = CLUSTERS_PER_SEGMENT
) -> DataFrame:
    """Find active customers whose risk label in any family depends on the k-means seed.

    Each row lists the unstable families, the minimum and maximum risk points across seeds, the
    corresponding tiers, and whether the tiers differ. All seeds are fitted in one scan and scored
    in a second.
    """
    histogram = checkpoint(segments.tenure_histogram(customers))
    refit = (
        _count_clusters_by_seed
        if tenure_clusters.segments_fit_in_tasks(histogram)
        else _count_wide_clusters_by_seed
    )
    risk_flags = zip_with(
        "churned",
        "active",
        lambda churned, active: flag(churn.is_at_risk(churned, active)),
    )
    # One bit per seed, set if that seed's cluster is at risk.
    risk_bitmask = aggregate(
        risk_flags, lit(0).cast("bigint"), lambda acc, bit: acc * 2 + bit
    )
    index = ClusterIndex(refit(histogram, seeds, k), "risks", risk_bitmask)
    assigned = index.place(customers.where(churn.is_active()))
    risks = assigned.withColumns(
        {family: zeroifnull(index.column(family)) for family in FAMILIES}
    )

    is_unstable = {
        family: ~col(family).isin(0, 2 ** len(seeds) - 1) for family in FAMILIES
    }
    points_by_seed = transform(
        lit(list(range(len(seeds)))),
        lambda bit_index: total(getbit(family, bit_index) for family in FAMILIES).cast(
            "int"
        ),
    )
    unstable_families = [when(is_unstable[family], family) for family in FAMILIES]
    unstable_customers = risks.where(greatest(*is_unstable.values())).select(
        "customer_id",
        "months_subscribed",
        concat_ws(",", *unstable_families).alias("unstable_families"),
        array_min(points_by_seed).alias("min_points"),
        array_max(points_by_seed).alias("max_points"),
    )
    min_tier, max_tier = (
        churn.risk_tier(col(name)) for name in ("min_points", "max_points")
    )
    return unstable_customers.withColumns(
        {
            "lowest_tier": min_tier,
            "highest_tier": max_tier,
            "tier_changes": min_tier != max_tier,
        }
    )


def _count_clusters_by_seed(
    histogram: DataFrame, seeds: Sequence[int], k: int
) -> DataFrame:
    """Return each tenure's lookup range with its cluster's churned and active counts per seed."""

    def fit_segment(tenures: pd.DataFrame) -> pd.DataFrame:
        tenures = tenures.sort_values("months_subscribed")
        months = tenures["months_subscribed"].to_numpy(float)
        weights = tenures["customers"].values
        assignments = []
        for seed in seeds:
            init_centers = kmeans.init_kmeans_plus_plus(months, weights, k, seed)
            centers, _ = kmeans.run_lloyd(
                months, weights, init_centers, MAX_ITERATIONS, TOLERANCE
            )
            assignments.append(kmeans.find_nearest_centers(months, centers))

        def sum_by_cluster(counts: pd.Series) -> list[np.ndarray]:
            sums = [
                np.bincount(cluster_ids, counts)[cluster_ids]
                for cluster_ids in assignments
            ]
            return list(np.column_stack(sums).astype(np.int64))

        boundaries = months.astype(np.int64)[:-1]
        return tenures[SEGMENT_KEY].assign(
            reach_from=np.append(-TENURE_BOUND, boundaries + 1),
            reach_to=np.append(boundaries, TENURE_BOUND),
            churned=sum_by_cluster(tenures["churned"]),
            active=sum_by_cluster(tenures["active"]),
        )

    schema = """
        family string, segment string, reach_from bigint, reach_to bigint,
        churned array<bigint>, active array<bigint>
    """
    return tenure_clusters.by_segment(histogram).applyInPandas(fit_segment, schema)


def _count_wide_clusters_by_seed(
    histogram: DataFrame, seeds: Sequence[int], k: int
) -> DataFrame:
    """Like `_count_clusters_by_seed`, for wide segments. Fits one renamed segment copy per seed."""
    months = col("months_subscribed").cast("bigint")
    seed_no = col("seed_no")
    replicated = histogram.select(
        "*",
        col("segment").alias("original"),
        explode(sequence(lit(0), lit(len(seeds) - 1))).alias("seed_no"),
    ).withColumns(
        {
            "tenure_id": (segment_no_from_names() * len(seeds) + seed_no) * TENURE_BOUND
            + months,
            "segment": concat_ws("#", "segment", seed_no),
        }
    )
    init_centers = wide_segments.sample_initial_centers(replicated, k, seeds).select(
        col("tenure_id").alias("center_id"),
        *SEGMENT_KEY,
        months.cast("double").alias("center"),
    )
    centers = wide_segments.refine(replicated, init_centers, MAX_ITERATIONS, TOLERANCE)
    cluster_window = Window.partitionBy("center_id")
    tenure_window = Window.partitionBy(SEGMENT_KEY).orderBy(months)
    counts = [
        F.sum(name).over(cluster_window).alias(name) for name in ("churned", "active")
    ]
    return (
        placement.assign(replicated, placement.with_tenure_bounds(centers))
        .withColumn("fit", struct(seed_no, *counts))
        .groupBy("family", col("original").alias("segment"), "months_subscribed")
        .agg(sort_array(collect_list("fit")).alias("fits"))
        .select(
            *SEGMENT_KEY,
            lag(months + 1, 1, -TENURE_BOUND).over(tenure_window).alias("reach_from"),
            nvl2(lead(months).over(tenure_window), months, lit(TENURE_BOUND)).alias(
                "reach_to"
            ),
            "fits.churned",
            "fits.active",
        )
    )
