"""Column expressions for churn counts, cluster risk labels and customer risk tiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    try_divide,
    when,
)

from ebbwatch.vocabulary import ACTIVE, CHURNED, NOT_RISK, RISK, UNKNOWN

# A cluster is at risk if at least this percentage of its customers with a known status churned.
RISK_THRESHOLD_PERCENT = 50

# Risk tiers indexed by a customer's risk points (0 to 5).
TIER_BY_POINTS = (
    "No risk",
    "Low risk",
    "Low risk",
    "Medium risk",
    "High risk",
    "High risk",
)
TIERS = tuple(dict.fromkeys(TIER_BY_POINTS))

COUNT_COLUMNS = ("customers", "churned", "active")


def is_active() -> Column:
    return col("churn") == ACTIVE


def is_churned() -> Column:
    return col("churn") == CHURNED


def count_aggregates() -> list[Column]:
    """Aggregate customers into `COUNT_COLUMNS`. Unknown statuses count only toward `customers`."""
    return [
        count("*").alias("customers"),
        count_if(is_churned()).alias("churned"),
        count_if(is_active()).alias("active"),
    ]


def sum_count_columns() -> list[Column]:
    """Sum pre-aggregated `COUNT_COLUMNS`, returning 0 for empty or all-null input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS]


def churn_rate(churned: Column, active: Column) -> Column:
    """Return the churn rate among customers with a known status, or null if there are none."""
    return try_divide(churned, churned + active)


def truncated_churn_percent(churned: Column, active: Column) -> Column:
    """Return the churn percentage, truncated to an integer for exact threshold comparisons."""
    known_count = churned + active
    return when(known_count > 0, call_function("div", churned * 100, known_count))


def is_at_risk(
    churned: Column, active: Column, threshold_percent: int = RISK_THRESHOLD_PERCENT
) -> Column:
    """Check whether a cluster's churn rate meets the threshold. Null if no status is known."""
    return truncated_churn_percent(churned, active) >= threshold_percent


def churn_risk_columns(
    threshold_percent: int = RISK_THRESHOLD_PERCENT,
) -> dict[str, Column]:
    """Derive the `churn_rate` and `risk_label` columns from a cluster's counts."""
    churned = col("churned")
    active = col("active")
    return {
        "churn_rate": churn_rate(churned, active),
        "risk_label": when(
            is_at_risk(churned, active, threshold_percent), RISK
        ).otherwise(NOT_RISK),
    }


def risk_tier(points: Column) -> Column:
    return coalesce(get(lit(list(TIER_BY_POINTS)), points), lit(UNKNOWN))
