"""Brute-force reference implementations of clustering, using exact arithmetic where it matters."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

import numpy as np

from ebbwatch.plans.segments_sql import MEMBERSHIPS
from ebbwatch.plans.shared_sql import segment_members_sql, cluster_assignment_ctes
from ebbwatch.streaming.results_sql import OBSERVED_MESSAGES
from tests.comparing import table_to_rows, run_sql


def group_customers_by_segment(
    data_dir: str,
) -> dict[tuple[str, str], list[tuple[int, int | None]]]:
    """Return (tenure, churn) pairs by segment, skipping customers with a null tenure."""
    by_segment = defaultdict(list)
    for _, family, segment, months, churn in table_to_rows(
        run_sql(MEMBERSHIPS, data_dir)
    ):
        if months is not None:
            by_segment[family, segment].append((months, churn))
    return by_segment


def squared_error(values: list[int]) -> Fraction:
    mean = Fraction(sum(values), len(values))
    return sum((value - mean) ** 2 for value in values)


def min_squared_errors(values: list[int], max_k: int) -> list[float]:
    """Return the minimum squared error for 1 to `max_k` clusters, using dynamic programming."""
    counts = sorted(Counter(values).items())
    cum_count, cum_sum, cum_sum_sq = (
        [0, *accumulate(count * value**power for value, count in counts)]
        for power in range(3)
    )

    def cluster_error(start: int, end: int) -> float:
        size = cum_count[end] - cum_count[start]
        sum_sq = cum_sum_sq[end] - cum_sum_sq[start]
        total = cum_sum[end] - cum_sum[start]
        return (size * sum_sq - total**2) / size

    errors = [
        [cluster_error(start, end) for start in range(end)]
        for end in range(len(cum_count))
    ]
    best, curve = [0.0] + [float("inf")] * len(counts), []
    for _ in range(max_k):
        best = [
            min(map(sum, zip(best, last_errors)), default=0.0) for last_errors in errors
        ]
        curve.append(best[-1])
    return curve


def churn_rate(churn_flags: list[int | None]) -> float | None:
    known = [churn for churn in churn_flags if churn is not None]
    return sum(known) / len(known) if known else None


def risk_label(churn_flags: list[int | None]) -> str:
    return "Risk" if (churn_rate(churn_flags) or 0) >= 0.5 else "Not Risk"


def run_lloyd(values: list[int], centers: dict[int, float]) -> tuple[dict, dict, int]:
    """Run Lloyd's algorithm. Return centers by ID, their assigned values and the iteration count."""

    def assign_clusters() -> dict[int, list[int]]:
        groups = {center_id: [] for center_id in centers}
        for value, count in Counter(values).items():
            nearest = min(centers, key=lambda key: (abs(value - centers[key]), key))
            groups[nearest] += [value] * count
        return groups

    for iteration in range(1, 21):
        means = {
            key: sum(group) / len(group)
            for key, group in assign_clusters().items()
            if group
        }
        moved = any(abs(mean - centers[key]) > 1e-4 for key, mean in means.items())
        centers = centers | means
        if not moved:
            break
    return centers, assign_clusters(), iteration


def multistart_kmeans_error(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest k-means squared error over `n_init` greedy k-means++ initializations."""
    rng = np.random.default_rng(0)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    def run_kmeans() -> float:
        centers = points[rng.integers(len(points), size=1)]
        while (
            len(centers) < k
            and (min_sq_dist := squared_distances(centers).min(axis=1)).any()
        ):
            candidates = points[
                rng.choice(len(points), 8, p=min_sq_dist / min_sq_dist.sum())
            ]
            costs = np.minimum(squared_distances(candidates), min_sq_dist[:, None]).sum(
                axis=0
            )
            centers = np.vstack([centers, candidates[costs.argmin()]])
        for _ in range(30):
            labels = squared_distances(centers).argmin(axis=1)
            centers = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        return squared_distances(centers).min(axis=1).sum()

    return min(run_kmeans() for _ in range(n_init))


def compute_decayed_centers(data_dir: str) -> list[tuple]:
    """Return the stored centers after replaying the feed week by week with a 90-day half-life."""
    initial_sql = f"""
        WITH {cluster_assignment_ctes("base", "subscribers")}
        SELECT center_id, c.family, c.segment, c.center,
            [count(row_id), count(*) FILTER (churn = 1), count(*) FILTER (churn = 0)]
        FROM tenure_centers c LEFT JOIN base_placed USING (center_id) GROUP BY ALL ORDER BY 1"""
    weekly_sql = f"""
        SELECT date_trunc('week', received_at)::TIMESTAMP, family, segment,
            list([months_subscribed, churn])
        FROM {segment_members_sql(OBSERVED_MESSAGES)} WHERE months_subscribed IS NOT NULL
        GROUP BY ALL ORDER BY 1"""
    center_ids = defaultdict(list)
    centers = {}
    counts = {}
    as_of = {}
    for key, family, segment, centers[key], totals in table_to_rows(
        run_sql(initial_sql, data_dir)
    ):
        center_ids[family, segment].append(key)
        counts[key] = np.array(totals, float)
    for week, family, segment, messages in table_to_rows(run_sql(weekly_sql, data_dir)):
        updates_by_center = defaultdict(list)
        for months, churn in messages if center_ids[family, segment] else ():
            nearest = min(
                center_ids[family, segment], key=lambda key: abs(months - centers[key])
            )
            updates_by_center[nearest].append(
                (months - centers[nearest], 1, churn == 1, churn == 0)
            )
        for key, updates in updates_by_center.items():
            residual_sum, *new_counts = np.sum(updates, axis=0)
            half_lives = min((week - as_of.get(key, week)) / timedelta(days=90), 2)
            counts[key], as_of[key] = counts[key] * 0.5**half_lives + new_counts, week
            centers[key] += residual_sum / counts[key][0]

    def build_row(key: int, segment: tuple) -> tuple:
        customers, churned, active = counts[key].tolist()
        rate = churned / (churned + active) if churned + active else None
        metrics = (
            customers,
            churned,
            active,
            rate,
            "Risk" if (rate or 0) >= 0.5 else "Not Risk",
        )
        return key, *segment, float(centers[key]), *metrics, as_of.get(key)

    return [
        build_row(key, segment) for segment, keys in center_ids.items() for key in keys
    ]
