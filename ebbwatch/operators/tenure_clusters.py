"""K-means on tenure within each segment.

Spark aggregates customers into a tenure histogram, which has the same k-means optimum as the raw
rows. All segments are then fitted in parallel in one stage. No task receives more than
`TENURES_PER_TASK` distinct tenures: each fit checks this limit and, if it is exceeded, falls back
to `wide_segments`, which gives the same result.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbwatch.functions import churn, kmeans, kmeans_1d
from ebbwatch.functions.churn import COUNT_COLUMNS
from ebbwatch.functions.segments import (
    FAMILIES,
    SEGMENT_KEY,
    SEGMENTS,
    segment_no_from_names,
)
from ebbwatch.operators import segments, wide_segments
from ebbwatch.operators.placement import TENURE_BOUND
from ebbwatch.sources import schemas
from ebbwatch.sources.storage import checkpoint

CLUSTERS_PER_SEGMENT = 30
TENURES_PER_TASK = 16_384

# An iterative fit stops after `MAX_ITERATIONS`, or once no center moves over `TOLERANCE` months.
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_CLUSTER_SCHEMA = """
    family string, segment string, cluster_no int, center double, reach_from bigint,
    reach_to bigint, cluster_from int, cluster_to int, customers bigint, churned bigint,
    active bigint
"""


def fit(
    customers: DataFrame,
    families: Sequence[str] = FAMILIES,
    k: int = CLUSTERS_PER_SEGMENT,
    threshold_percent: int = churn.RISK_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the cluster table that minimizes squared error for `k` clusters per non-empty segment.

    There is no random initialization, so the result is independent of seeds and partitioning.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    histogram = checkpoint(segments.tenure_histogram(customers, families))
    months = col("months_subscribed")
    total_months = months.cast("double") * col("customers")
    if segments_fit_in_tasks(histogram):
        single_month_cols = {
            "cluster_from": months,
            "cluster_to": months,
            "all_months": total_months,
        }
        ranges = histogram.withColumns(single_month_cols)
    else:
        assignments = wide_segments.optimal_clusters(histogram, k, TENURES_PER_TASK)
        ranges = assignments.groupBy(*SEGMENT_KEY, "start").agg(
            F.min(months).alias("cluster_from"),
            F.max(months).alias("cluster_to"),
            F.sum(total_months).alias("all_months"),
            *churn.sum_count_columns(),
        )
    clusters = _merge_ranges(by_segment(ranges), k)
    center_id = segment_no_from_names().cast("bigint") * k + col("cluster_no")
    return clusters.withColumns(
        {"center_id": center_id, **churn.churn_risk_columns(threshold_percent)}
    )


def segments_fit_in_tasks(rows: DataFrame) -> bool:
    """Check whether every segment fits in one task. Usually the entire input does."""
    if rows.offset(TENURES_PER_TASK).isEmpty():
        return True
    return (
        rows.groupBy(SEGMENT_KEY)
        .count()
        .where(col("count") > TENURES_PER_TASK)
        .isEmpty()
    )


def by_segment(rows: DataFrame) -> GroupedData:
    """Group by segment, repartitioning so Spark does not coalesce the small input into one task."""
    num_partitions = min(
        len(SEGMENTS), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *SEGMENT_KEY).groupBy(SEGMENT_KEY)


def _merge_ranges(groups: GroupedData, k: int) -> DataFrame:
    """Build the cluster table from single months, or from up to `k` ranges, one per cluster."""

    def build_clusters(key: tuple, ranges: pd.DataFrame) -> pd.DataFrame:
        ranges = ranges.sort_values("cluster_from")
        months = ranges["cluster_from"].to_numpy()
        weights = ranges["customers"].to_numpy()
        starts, _ = kmeans_1d.find_optimal_clusters(months, weights, k)
        counts = {
            name: np.add.reduceat(ranges[name].to_numpy(), starts)
            for name in COUNT_COLUMNS
        }
        means = (
            np.add.reduceat(ranges["all_months"].to_numpy(), starts)
            / counts["customers"]
        )
        min_months = months[starts]
        max_months = np.maximum.reduceat(ranges["cluster_to"].to_numpy(), starts)
        boundaries = np.clip(
            (means[:-1] + means[1:]) // 2, max_months[:-1], min_months[1:] - 1
        )
        return pd.DataFrame(
            {
                **dict(zip(SEGMENT_KEY, key)),
                "cluster_no": np.arange(len(starts)),
                "center": means,
                "reach_from": np.append(-TENURE_BOUND, boundaries + 1).astype(np.int64),
                "reach_to": np.append(boundaries, TENURE_BOUND).astype(np.int64),
                "cluster_from": min_months,
                "cluster_to": max_months,
                **counts,
            }
        )

    return groups.applyInPandas(build_clusters, _CLUSTER_SCHEMA)


def refine_centers(
    customers: DataFrame,
    centers: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run Lloyd's algorithm from `centers`, so refits are reproducible and cluster IDs are stable.

    Returns each updated center with its `customers` and its segment's iteration count in `rounds`.
    Ties go to the lower `center_id`, and the center of an empty cluster is left unchanged.
    """
    histogram = checkpoint(segments.tenure_histogram(customers))
    centers = centers.select(schemas.TENURE_CENTERS.names)
    if not segments_fit_in_tasks(histogram):
        return wide_segments.refine(histogram, centers, max_iterations, tolerance)

    def refine_segment(
        initial_centers: pd.DataFrame, tenures: pd.DataFrame
    ) -> pd.DataFrame:
        if initial_centers.empty:
            return initial_centers.assign(customers=0, rounds=0)
        initial_centers = initial_centers.sort_values("center_id")
        months = tenures["months_subscribed"].to_numpy(float)
        weights = tenures["customers"].values
        positions = initial_centers["center"].to_numpy()
        new_centers, iterations = kmeans.run_lloyd(
            months, weights, positions, max_iterations, tolerance
        )
        _, sizes = kmeans.lloyd_step(months, weights, new_centers)
        return initial_centers.assign(
            center=new_centers, customers=sizes.astype(np.int64), rounds=iterations
        )

    cogrouped = centers.groupBy(SEGMENT_KEY).cogroup(histogram.groupBy(SEGMENT_KEY))
    return cogrouped.applyInPandas(
        refine_segment, f"{centers.schema.toDDL()}, customers bigint, rounds int"
    )
