"""Customer survival curves, and retention and revenue forecasts.

Window functions run over counts per contract type and month of tenure, never over customer rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    product,
    sequence,
    when,
)

from ebbwatch.functions import churn, exact
from ebbwatch.sources.storage import checkpoint

FORECAST_MONTHS = 12

_TENURE_KEY = ["contract_type", "months_subscribed"]


def compute_survival_curves(customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per contract type. Active customers are right-censored."""
    valid_customers = customers.dropna(subset=["churn", "months_subscribed"])
    tenure_stats = _with_retention_rate(
        valid_customers.groupBy(_TENURE_KEY).agg(*churn.count_aggregates())
    )
    cumulative_window = Window.partitionBy("contract_type").orderBy("months_subscribed")
    retention = product("stay_rate").over(cumulative_window).alias("retention")
    return tenure_stats.select(*_TENURE_KEY, "at_risk", "churned", retention)


def forecast_retention(
    customers: DataFrame, horizon_months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast active customers and revenue per contract type for each month of the horizon.

    Each additional month applies the retention rate observed at that tenure. The rate defaults to 1
    when the tenure has no observations or is null.
    """
    billed = customers.withColumn(
        "billed", when(churn.is_active(), col("monthly_cost"))
    )
    tenure_stats = checkpoint(
        billed.filter(isnotnull("churn"))
        .groupBy(_TENURE_KEY)
        .agg(
            *churn.count_aggregates(),
            exact.sum_to_double(exact.exact_sum("billed")).alias("revenue")
        )
    )
    rates = _with_retention_rate(tenure_stats.filter(isnotnull("months_subscribed")))
    future_tenure = col("months_subscribed").cast("bigint") + col("months_ahead")
    forecast_steps = (
        tenure_stats.filter(col("active") > 0)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon_months))))
        .withColumns(
            {"tenure_now": col("months_subscribed"), "months_subscribed": future_tenure}
        )
        .join(rates.select(*_TENURE_KEY, "stay_rate"), _TENURE_KEY, "left")
        .fillna({"stay_rate": 1, "revenue": 0})
    )
    cumulative_window = Window.partitionBy("contract_type", "tenure_now").orderBy(
        "months_ahead"
    )
    return (
        forecast_steps.withColumn("stays", product("stay_rate").over(cumulative_window))
        .groupBy("contract_type", "months_ahead")
        .agg(
            F.sum(col("stays") * col("active")).alias("expected_customers"),
            F.sum(col("stays") * col("revenue")).alias("expected_revenue"),
        )
    )


def _with_retention_rate(tenure_stats: DataFrame) -> DataFrame:
    """Add the number of customers who reached each tenure and the fraction retained beyond it."""
    at_risk_window = Window.partitionBy("contract_type").orderBy(
        desc("months_subscribed")
    )
    at_risk_counts = tenure_stats.withColumn(
        "at_risk", F.sum("customers").over(at_risk_window)
    )
    return at_risk_counts.withColumn("stay_rate", 1 - col("churned") / col("at_risk"))
