"""Risk tier and summary jobs, and risk queries based on the stored cluster centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import initcap

from ebbwatch.functions.churn import TIERS
from ebbwatch.operators import cleaning, risk
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.labels import read_labelled_base, write_cluster_labels
from ebbwatch.sources import storage
from ebbwatch.sources.delivery import read_delivery
from ebbwatch.sources.tables import run_concurrently, write_partitioned, write_table


def write_tiers(
    customers: DataFrame, clusters: DataFrame, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Score active customers and write them in one pass, partitioned by risk tier.

    Every tier gets a partition directory at `tier_path`, even if it is empty.
    """
    scored = RiskScorer(clusters).score_active(customers)
    return write_partitioned(scored, path, "risk_tier", TIERS, overwrite=overwrite)


def tier_path(path: str, tier: str) -> str:
    return f"{path}/risk_tier={tier}"


def write_summary(
    tiers: DataFrame, customers: DataFrame, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write each tier's count and share of active customers, using title case ("High Risk")."""
    summary = risk.summarize_tiers(tiers, customers).withColumn(
        "risk_tier", initcap("risk_tier")
    )
    return write_table(summary, path, overwrite=overwrite)


def _write_labels_and_tiers(
    customers: DataFrame, clusters: DataFrame, out_dir: str
) -> DataFrame:
    stored_labels = write_cluster_labels(clusters, f"{out_dir}/labels")
    return write_tiers(customers, stored_labels, f"{out_dir}/tiers")


def _score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    subscribers, clusters = read_labelled_base(spark, data_dir)
    return RiskScorer(clusters).score_active(subscribers)


def risk_tier_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return active customers with their risk points, partitioned by risk tier."""
    out_dir = storage.make_scratch_path(spark, "risk")
    return _write_labels_and_tiers(*read_labelled_base(spark, data_dir), out_dir)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the count and percentage of active customers in each risk tier."""
    out_dir = storage.make_scratch_path(spark, "risk")
    subscribers, clusters = read_labelled_base(spark, data_dir)
    tiers = _write_labels_and_tiers(subscribers, clusters, out_dir)
    return write_summary(tiers, subscribers, f"{out_dir}/summary")


def risk_points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five risk labels with the resulting risk points and tier."""
    subscribers, clusters = read_labelled_base(spark, data_dir)
    attribute_columns = subscribers.drop("customer_id", "churn").columns
    return RiskScorer(clusters).explain(subscribers).drop(*attribute_columns)


def family_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap in flagged customers to identify redundant segment families."""
    return risk.count_family_overlaps(*read_labelled_base(spark, data_dir))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier sizes for cluster churn rate thresholds of 10, 20, ..., 90 percent."""
    return risk.sweep_thresholds(*read_labelled_base(spark, data_dir))


def risk_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed churn per tier, using leave-one-out scoring to avoid target leakage."""
    return risk.backtest(*read_labelled_base(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next month's revenue by risk tier and contract type."""
    return risk.compute_revenue_by_tier(_score_subscribers(spark, data_dir))


def high_risk_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-risk customers within each payment method for a retention campaign."""
    return risk.build_call_list(_score_subscribers(spark, data_dir))


def score_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a delivery's active customers using cluster labels from the existing customer base."""
    tasks = [
        lambda: RiskScorer(read_labelled_base(spark, data_dir).clusters),
        lambda: cleaning.clean_delivery(read_delivery(spark, data_dir)),
    ]
    scorer, incoming_customers = run_concurrently(spark, tasks)
    return scorer.score_active(incoming_customers).select(
        "customer_id", "months_subscribed", "monthly_cost", "risk_points", "risk_tier"
    )
