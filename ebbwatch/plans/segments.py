"""Queries that describe the 25 customer segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.functions import churn
from ebbwatch.operators import cleaning, segments
from ebbwatch.sources.delivery import read_delivery
from ebbwatch.sources.tables import read_table


def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscriber and assigned segment."""
    members = segments.assign_segments(read_table(spark, data_dir, "subscribers"))
    return members.select(
        "customer_id", "family", "segment", "months_subscribed", "churn"
    )


def segment_tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and churn rates by segment and month of tenure."""
    histogram = segments.tenure_histogram(read_table(spark, data_dir, "subscribers"))
    return histogram.withColumn(
        "churn_rate", churn.churn_rate(col("churned"), col("active"))
    )


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's churn rate, lift over the overall rate and lost monthly revenue."""
    return segments.compute_churn_rates(read_table(spark, data_dir, "subscribers"))


def delivery_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segment distribution drift between a delivery and the existing customer base.

    Use this to check whether the existing cluster labels are suitable for scoring the delivery.
    """
    incoming_customers = cleaning.clean_delivery(read_delivery(spark, data_dir))
    return segments.drift(
        read_table(spark, data_dir, "subscribers"), incoming_customers
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly cost and total charges by segment and status."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return segments.estimate_quantiles(subscribers, ["monthly_cost", "total_charges"])


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer attributes by information gain on churn to find candidate segment families."""
    return segments.rank_churn_drivers(read_table(spark, data_dir, "subscribers"))
