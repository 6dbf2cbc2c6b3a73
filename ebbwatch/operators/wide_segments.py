"""Distributed k-means for segments with too many distinct tenures to fit in one task.

Each function runs a series of Spark jobs and gives the same result as its single-task counterpart.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from ebbwatch.functions import kmeans_1d
from ebbwatch.functions.columns import alias_columns
from ebbwatch.functions.segments import SEGMENT_KEY
from ebbwatch.operators import placement
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources.storage import checkpoint

_TENURE_KEY = [*SEGMENT_KEY, "position"]
_BEFORE, _THROUGH = (
    [f"{side}_{power}" for power in range(3)] for side in ("before", "through")
)


def least_errors(histogram: DataFrame, max_k: int, block_size: int) -> DataFrame:
    """Return each segment's customer count and minimum squared error (`least_error`) per `k`."""
    tenures = checkpoint(_with_running_moments(histogram))
    dp_tables = _build_dp_tables(tenures, max_k, block_size)
    errors_by_k = union_all(
        dp_table.withColumn("k", lit(k)) for k, dp_table in enumerate(dp_tables, 1)
    )
    customer_count = col(_THROUGH[0]).cast("bigint").alias("customers")
    segment_errors = errors_by_k.join(
        tenures.where(col("position") == col("last")), _TENURE_KEY
    )
    return segment_errors.select(*SEGMENT_KEY, "k", customer_count, "least_error")


def optimal_clusters(histogram: DataFrame, k: int, block_size: int) -> DataFrame:
    """Add `start` to the histogram: the first position of each tenure's optimal cluster."""
    tenures = checkpoint(_with_running_moments(histogram))
    ends = tenures.where(col("position") == col("last")).select(_TENURE_KEY)
    clusters = []
    for dp_table in reversed(_build_dp_tables(tenures, k, block_size)):
        clusters.append(checkpoint(ends.join(dp_table, _TENURE_KEY)))
        ends = clusters[-1].select(*SEGMENT_KEY, (col("start") - 1).alias("position"))
    bounds = union_all(clusters).select(
        *SEGMENT_KEY, "start", col("position").alias("end")
    )
    in_cluster = col("position").between(col("start"), col("end"))
    return (
        tenures.join(bounds, SEGMENT_KEY)
        .where(in_cluster)
        .select(*histogram.columns, "start")
    )


def sample_initial_centers(
    histogram: DataFrame, k: int, seeds: Sequence[int]
) -> DataFrame:
    """Return the rows k-means++ samples as centers per segment. `seed_no` indexes into `seeds`."""
    segment_window = Window.partitionBy(SEGMENT_KEY)
    months = col("months_subscribed").cast("double")
    distance = col("distance")
    weight = col("customers") * coalesce(distance**2, lit(1))
    cdf = try_divide(
        F.sum(weight).over(segment_window.orderBy(months)),
        F.sum(weight).over(segment_window),
    )
    state = histogram.withColumn("distance", lit(None).cast("double"))
    for draws in zip(
        *(np.random.default_rng(seed).random(k).tolist() for seed in seeds)
    ):
        sampled_center = F.min(
            when(col("share") > get(lit(list(draws)), "seed_no"), months)
        )
        min_distance = least(
            distance, F.abs(months - sampled_center.over(segment_window))
        )
        state = checkpoint(
            state.withColumn("share", cdf).withColumn("distance", min_distance)
        )
    return state.where(distance == 0).select(histogram.columns)


def refine(
    histogram: DataFrame, centers: DataFrame, max_iterations: int, tolerance: float
) -> DataFrame:
    """Refine centers with Lloyd's algorithm, adding `customers` and `rounds` (iteration count)."""

    def with_cluster_stats(state: DataFrame) -> DataFrame:
        total_months = F.sum(col("months_subscribed").cast("double") * col("customers"))
        cluster_stats = (
            placement.assign(histogram, placement.with_tenure_bounds(state))
            .groupBy("center_id")
            .agg(
                F.sum("customers").alias("customers"),
                (total_months / F.sum("customers")).alias("mean"),
            )
        )
        return state.join(cluster_stats, "center_id", "left").fillna({"customers": 0})

    not_converged = col("moving")
    new_center = coalesce(when(not_converged, col("mean")), "center")
    max_shift = F.max(F.abs(new_center - col("center"))).over(
        Window.partitionBy(SEGMENT_KEY)
    )
    updated_cols = {
        "center": new_center,
        "rounds": col("rounds") + not_converged.cast("int"),
        "moving": max_shift > tolerance,
    }
    state = centers.withColumns({"rounds": lit(0), "moving": lit(True)})
    for _ in range(max_iterations):
        state = checkpoint(
            with_cluster_stats(state).withColumns(updated_cols).select(state.columns)
        )
        if state.where(not_converged).isEmpty():
            break
    return with_cluster_stats(state).select(*centers.columns, "customers", "rounds")


def _build_dp_tables(
    tenures: DataFrame, max_k: int, block_size: int
) -> list[DataFrame]:
    """Build one dynamic programming table for each cluster count from 1 to `max_k`.

    Each row holds the `least_error` up to its position and the `start` of the last cluster.
    A task finds the best last cluster for one (start block, end block) pair of tenures.
    """

    def solve_block_pair(starts: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        starts = starts.sort_values("position")
        ends = ends.sort_values("position")
        to_integers = np.frompyfunc(int, 1, 1)
        errors, best_starts = kmeans_1d.add_cluster(
            starts["error_before"].to_numpy(),
            to_integers(starts[_BEFORE].to_numpy().T),
            to_integers(ends[_THROUGH].to_numpy().T),
        )
        return ends[_TENURE_KEY].assign(
            least_error=errors, start=starts["position"].values[best_starts]
        )

    block, last_block = (floor(col(name) / block_size) for name in ("position", "last"))
    start_cols = alias_columns(
        {"from_block": block, "to_block": explode(sequence(block, last_block))}
    )
    end_cols = alias_columns(
        {"from_block": explode(sequence(lit(0), block)), "to_block": block}
    )
    block_pair_key = [*SEGMENT_KEY, "from_block", "to_block"]
    # `toDF` creates new column references, which Spark needs to disambiguate the cogroup's sides.
    ends = (
        tenures.toDF(*tenures.columns)
        .select(*_TENURE_KEY, *_THROUGH, *end_cols)
        .groupBy(block_pair_key)
    )
    starts = tenures.withColumn("error_before", when(col("position") > 0, float("inf")))
    schema = "family string, segment string, position bigint, least_error double, start bigint"
    tie_threshold = (
        F.min("least_error").over(Window.partitionBy(_TENURE_KEY))
        * kmeans_1d.TIE_FACTOR
    )
    tie_break_aggs = min_by("least_error", "start").alias("least_error"), F.min(
        "start"
    ).alias("start")
    dp_tables = []
    for _ in range(max_k):
        grouped_starts = (
            starts.fillna({"error_before": 0})
            .select("*", *start_cols)
            .groupBy(block_pair_key)
        )
        candidates = (
            grouped_starts.cogroup(ends)
            .applyInPandas(solve_block_pair, schema)
            .withColumn("limit", tie_threshold)
        )
        best_candidates = candidates.where(col("least_error") <= col("limit"))
        dp_tables.append(
            checkpoint(best_candidates.groupBy(_TENURE_KEY).agg(*tie_break_aggs))
        )
        shifted_cols = {
            "position": col("position") + 1,
            "error_before": col("least_error"),
        }
        starts = tenures.join(
            dp_tables[-1].select(*SEGMENT_KEY, *alias_columns(shifted_cols)),
            _TENURE_KEY,
            "left",
        )
    return dp_tables


def _with_running_moments(histogram: DataFrame) -> DataFrame:
    """Add tenure positions and exclusive and inclusive running counts, sums and sums of squares."""
    segment_window = Window.partitionBy(SEGMENT_KEY)
    running_window = segment_window.orderBy("months_subscribed")
    months = col("months_subscribed").cast("bigint")
    columns = {
        "position": count("*").over(running_window) - 1,
        "last": count("*").over(segment_window) - 1,
    }
    for power, factor in enumerate((1, months, months * months)):
        term = col("customers").cast("decimal(17,0)") * factor
        columns[_THROUGH[power]] = F.sum(term).over(running_window)
        columns[_BEFORE[power]] = F.sum(term).over(running_window) - term
    return histogram.withColumns(columns)
