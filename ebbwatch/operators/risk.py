"""Risk points and tiers, and the analyses that build on them.

A customer scores one point for each family in which their cluster is at risk. Labels are looked up
by each row's segment and tenure, never by id, so scoring does not shuffle customer rows and
duplicate ids cause no join fan-out.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ebbwatch.functions import churn, exact, profiles
from ebbwatch.functions.churn import TIERS
from ebbwatch.functions.columns import (
    explode_rows,
    case_when,
    flag,
    alias_columns,
    total,
)
from ebbwatch.functions.segments import FAMILIES, segment_name, segment_no
from ebbwatch.operators.placement import ClusterIndex
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import NOT_RISK, RISK, UNKNOWN

THRESHOLD_PERCENTS = tuple(range(10, 100, 10))
CALLS_PER_PAYMENT_METHOD = 100


class RiskScorer:
    """Scores any number of customer tables against one cluster table."""

    def __init__(self, clusters: DataFrame):
        self._index = _build_point_index(clusters)

    def explain(self, customers: DataFrame) -> DataFrame:
        """Add each `<family>_label` (active customers only), `risk_points` and `risk_tier`."""
        points = [when(churn.is_active(), point) for point in self._index.columns()]
        labels = {
            f"{family}_label": get(lit([NOT_RISK, RISK]), point)
            for family, point in zip(FAMILIES, points)
        }
        scored = _with_points_and_tier(self._index.place(customers), points)
        return scored.select(
            *customers.columns, *alias_columns(labels), "risk_points", "risk_tier"
        )

    def score_active(self, customers: DataFrame) -> DataFrame:
        """Return the active customers with their `risk_points` and `risk_tier`."""
        scored = self._as_if_active(customers.filter(churn.is_active()))
        return scored.select(*customers.columns, "risk_points", "risk_tier")

    def score_messages(self, messages: DataFrame) -> DataFrame:
        """Add `risk_points` and `risk_tier` to each message, using the riskiest of its `profiles`."""

        def get_risk_point(segment: Column | int) -> Column:
            return zeroifnull(self._index.value_in(segment))

        message_points = [
            get_risk_point(segment_no(name))
            for name in FAMILIES
            if name not in profiles.FAMILIES
        ]
        profile_points = profiles.max_risk_points(col("profiles"), get_risk_point)
        scored = _with_points_and_tier(
            self._index.look_up(messages), [*message_points, profile_points]
        )
        return scored.select(*messages.columns, "risk_points", "risk_tier")

    def with_state(self, customers: DataFrame, output_column: str) -> DataFrame:
        """Add a column with the risk tier for active customers, otherwise "Churned" or "Unknown"."""
        cases = [(churn.is_active(), col("risk_tier")), (churn.is_churned(), "Churned")]
        state = case_when(cases, UNKNOWN).alias(output_column)
        return self._as_if_active(customers).select(*customers.columns, state)

    def _as_if_active(self, customers: DataFrame) -> DataFrame:
        return _with_points_and_tier(
            self._index.place(customers), self._index.columns()
        )


def _build_point_index(clusters: DataFrame) -> ClusterIndex:
    return ClusterIndex(clusters, "point", flag(col("risk_label") == RISK))


def _with_points_and_tier(customers: DataFrame, points: Sequence[Column]) -> DataFrame:
    """Add `risk_points` and `risk_tier` from per-family `points`: 1, 0 or null (no cluster)."""
    scored = customers.withColumn("risk_points", total(map(zeroifnull, points)))
    return scored.withColumn("risk_tier", churn.risk_tier(col("risk_points")))


def _sum_if(condition: Column, count_column: str) -> Column:
    return coalesce(F.sum(when(condition, col(count_column))), lit(0))


def summarize_tiers(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each tier's scored row count and share of active customers, including empty tiers."""
    tier_counts = explode_rows(
        {
            "risk_tier": tier,
            "customer_count": _sum_if(col("risk_tier") == tier, "count"),
        }
        for tier in TIERS
    )
    active_count = customers.agg(count_if(churn.is_active())).scalar()
    summary = (
        scored.groupBy("risk_tier")
        .count()
        .agg(tier_counts)
        .withColumn("active", active_count)
    )
    share = exact.percentage(col("customer_count"), col("active"))
    return summary.withColumn("percentage", share).drop("active")


def explain_tiers(scored: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return five rows per scored customer: their segment, cluster and label in each family."""
    cluster_fields = ("cluster_from", "cluster_to", "risk_label")
    index = ClusterIndex(clusters, "cluster", struct(*cluster_fields))
    family_rows = explode_rows(
        {
            "family": family,
            "segment": segment_name(segment_no(family)),
            **{name: index.column(family)[name] for name in cluster_fields},
        }
        for family in FAMILIES
    )
    return index.place(scored).select(
        "customer_id", "months_subscribed", family_rows, "risk_points", "risk_tier"
    )


def count_family_overlaps(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each pair of families, count active customers flagged at risk by both, one or neither."""
    index = _build_point_index(clusters)
    flags = {family: index.column(family).eqNullSafe(1) for family in FAMILIES}
    flag_counts = (
        index.place(customers.filter(churn.is_active()))
        .groupBy(alias_columns(flags))
        .count()
    )

    def build_overlap_metrics(family_a: str, family_b: str) -> dict[str, object]:
        a, b = col(family_a), col(family_b)
        return {
            "family_a": family_a,
            "family_b": family_b,
            "flagged_both": _sum_if(a & b, "count"),
            "only_a": _sum_if(a & ~b, "count"),
            "only_b": _sum_if(~a & b, "count"),
            "flagged_neither": _sum_if(~a & ~b, "count"),
        }

    counts = flag_counts.agg(
        explode_rows(
            build_overlap_metrics(*pair) for pair in combinations(sorted(FAMILIES), 2)
        )
    )
    flagged_either = col("flagged_both") + col("only_a") + col("only_b")
    return counts.withColumn("overlap", try_divide("flagged_both", flagged_either))


def sweep_thresholds(
    customers: DataFrame,
    clusters: DataFrame,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count active customers per tier at each churn threshold for labelling a cluster at risk."""
    threshold_percents = sorted(threshold_percents)
    churn_percent = churn.truncated_churn_percent(col("churned"), col("active"))
    thresholds_met = size(
        F.filter(lit(threshold_percents), lambda threshold: churn_percent >= threshold)
    )
    index = ClusterIndex(clusters, "thresholds", thresholds_met)
    levels = index.columns()
    level_counts = (
        index.place(customers.filter(churn.is_active())).groupBy(levels).count()
    )

    thresholds = posexplode(lit(threshold_percents)).alias(
        "position", "threshold_percent"
    )
    tier = churn.risk_tier(total(flag(level > col("position")) for level in levels))
    tier_counts = level_counts.select("*", thresholds).withColumn("risk_tier", tier)
    zero_counts = customers.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(TIERS))).alias("risk_tier"), thresholds, lit(0).alias("count")
    )
    groups = union_all([tier_counts, zero_counts]).groupBy(
        "threshold_percent", "risk_tier"
    )
    return groups.agg(F.sum("count").alias("customer_count"))


def backtest(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute churn per tier using leave-one-out scoring.

    The counts in `clusters` must come from these customers, because each customer's own outcome is
    left out by subtracting it from those counts.
    """
    churned = col("churned")
    active = col("active")
    leave_one_out_points = {
        "if_churned": flag(churn.is_at_risk(churned - 1, active)),
        "if_active": flag(churn.is_at_risk(churned, active - 1)),
    }
    index = ClusterIndex(clusters, "point", struct(alias_columns(leave_one_out_points)))
    points = [
        when(churn.is_churned(), point["if_churned"]).otherwise(point["if_active"])
        for point in index.columns()
    ]
    scored = _with_points_and_tier(
        index.place(customers.filter(isnotnull("churn"))), points
    )

    def build_tier_metrics(tier: str) -> dict[str, object]:
        in_tier = col("risk_tier") == tier
        customer_count = _sum_if(in_tier, "customers")
        churned_count = _sum_if(in_tier, "churned")
        return {
            "risk_tier": tier,
            "customers": customer_count,
            "churned": churned_count,
            "churn_rate": try_divide(churned_count, customer_count),
            "churn_captured": try_divide(churned_count, F.sum(churned)),
        }

    return (
        scored.groupBy("risk_tier")
        .agg(*churn.count_aggregates())
        .agg(explode_rows(map(build_tier_metrics, TIERS)))
    )


def compute_revenue_by_tier(scored: DataFrame) -> DataFrame:
    """Compute monthly revenue and its share of the total by risk tier and contract type."""
    group_totals = checkpoint(
        scored.groupBy("risk_tier", "contract_type").agg(
            count("*").alias("customer_count"),
            exact.exact_sum("monthly_cost").alias("revenue"),
        )
    )
    revenue = col("revenue")
    total_revenue = group_totals.agg(
        exact.sum_to_double(exact.merge_sums("revenue"))
    ).scalar()
    metrics = {
        "monthly_revenue": zeroifnull(exact.rounded_sum(revenue)),
        "revenue_share": try_divide(
            zeroifnull(exact.sum_to_double(revenue)), total_revenue
        ),
    }
    return group_totals.withColumns(metrics).drop("revenue")


def build_call_list(
    scored: DataFrame, max_calls: int = CALLS_PER_PAYMENT_METHOD
) -> DataFrame:
    """Rank the top-paying high-risk customers to call per payment method, deduplicated by id.

    Spark limits each task to the top `max_calls` rows per payment method before the window shuffle.
    """
    deduplicated = (
        scored.filter(col("risk_tier") == "High risk")
        .groupBy("payment_method", "customer_id")
        .agg(F.max(struct("monthly_cost", "risk_points")).alias("best"))
        .select("payment_method", "customer_id", "best.*")
    )
    rank_window = Window.partitionBy("payment_method").orderBy(
        desc_nulls_last("monthly_cost"), desc("risk_points"), "customer_id"
    )
    ranked = deduplicated.withColumn("call_order", row_number().over(rank_window))
    return ranked.filter(col("call_order") <= max_calls).select(
        "payment_method", "call_order", "customer_id", "monthly_cost", "risk_points"
    )
