"""Online k-means with exponential decay over timestamped observations.

Time is divided into fixed periods. In each period, observations are assigned to the nearest center
in their segment, and each center that receives any moves to the weighted mean of its previous and
new observations. The previous weight decays with the time since the last update, which is tracked
per center. Decay is capped at two half-lives per update, so that a single bad timestamp cannot
erase a center's history.

Observations are pre-aggregated into counts by period, segment and tenure. Counts can be summed in
any order, so the centers do not depend on arrival order or batch boundaries.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, when

from ebbwatch.functions import churn, kmeans
from ebbwatch.functions.churn import COUNT_COLUMNS
from ebbwatch.functions.segments import SEGMENT_KEY, SEGMENTS
from ebbwatch.operators.stacking import union_all
from ebbwatch.vocabulary import NOT_RISK, RISK

_MAX_IDLE_PERIODS = 2

# Periods are numbered from a Monday. Initial centers use a sentinel period that sorts first.
_ORIGIN = "TIMESTAMP_NTZ '1970-01-05'"
_START = -(2**62)

_CENTER_SCHEMA = """
    center_id bigint, family string, segment string, center double, customers double,
    churned double, active double, churn_rate double, period double
"""


def period_no(timestamp: Column, period: timedelta) -> Column:
    return floor((timestamp - expr(_ORIGIN)).cast("bigint") / period.total_seconds())


def update_clusters_with_decay(
    clusters: DataFrame, histogram: DataFrame, period: timedelta, half_life: timedelta
) -> DataFrame:
    """Update a cluster table from a tenure histogram, in order of the histogram's `period` column.

    `customers`, `churned` and `active` become decayed counts, valid at `as_of`. That is the start of
    the last period in which the center was updated, or null if it never was.
    """
    half_lives_per_period = period / half_life

    def compute_deltas(positions: np.ndarray, tenures: pd.DataFrame) -> np.ndarray:
        months, *counts = (
            tenures[["months_subscribed", *COUNT_COLUMNS]].to_numpy(float).T
        )
        cluster_ids = kmeans.find_nearest_centers(months, positions)
        residuals = (months - positions[cluster_ids]) * counts[0]
        return np.array(
            [
                np.bincount(cluster_ids, column, len(positions))
                for column in (residuals, *counts)
            ]
        )

    def update_segment(
        centers: pd.DataFrame, periods: Iterable[tuple[int, Iterable]]
    ) -> pd.DataFrame:
        state = (
            centers[["center", "churn_rate", *COUNT_COLUMNS]]
            .to_numpy(float, copy=True)
            .T
        )
        positions, rates, counts, updated_at = (
            *state[:2],
            state[2:],
            np.full(len(centers), np.nan),
        )
        for current_period, chunks in periods:
            deltas = sum(compute_deltas(positions, tenures) for _, tenures in chunks)
            is_updated = deltas[1] > 0
            has_status = deltas[2:].any(axis=0)
            half_lives = (
                np.nan_to_num(current_period - updated_at)
                * is_updated
                * half_lives_per_period
            )
            counts = (
                counts * 0.5 ** np.minimum(half_lives, _MAX_IDLE_PERIODS) + deltas[1:]
            )
            positions[is_updated] += deltas[0, is_updated] / counts[0, is_updated]
            rates[has_status] = counts[1, has_status] / counts[1:, has_status].sum(
                axis=0
            )
            updated_at[is_updated] = current_period
        stats = {
            "center": positions,
            **dict(zip(COUNT_COLUMNS, counts)),
            "churn_rate": rates,
        }
        return centers[["center_id", *SEGMENT_KEY]].assign(**stats, period=updated_at)

    def update_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_period = (
            batch.groupby([*SEGMENT_KEY, "period"], sort=False) for batch in batches
        )
        for _, segment in groupby(
            chain.from_iterable(by_period), lambda chunk: chunk[0][:2]
        ):
            periods = groupby(segment, lambda chunk: chunk[0][2])
            first_period, chunks = next(periods)
            if first_period == _START:
                yield update_segment(
                    pd.concat(centers for _, centers in chunks), periods
                )

    init_centers = clusters.select(
        "center_id", *SEGMENT_KEY, "center", "churn_rate", *COUNT_COLUMNS
    )
    df = union_all([init_centers.withColumn("period", lit(_START)), histogram]).fillna(
        {"center_id": 0}
    )
    num_partitions = min(len(SEGMENTS), df.sparkSession.sparkContext.defaultParallelism)
    sorted_df = df.repartition(num_partitions, *SEGMENT_KEY).sortWithinPartitions(
        *SEGMENT_KEY, "period", "center_id", "months_subscribed"
    )
    is_at_risk = col("churn_rate") * 100 >= churn.RISK_THRESHOLD_PERCENT
    derived_cols = {
        "risk_label": when(is_at_risk, RISK).otherwise(NOT_RISK),
        "as_of": expr(_ORIGIN) + lit(period) * col("period").cast("bigint"),
    }
    return (
        sorted_df.mapInPandas(update_partition, _CENTER_SCHEMA)
        .withColumns(derived_cols)
        .drop("period")
    )
