"""Jobs and queries for fitting and evaluating clusters."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.churn import RISK_THRESHOLD_PERCENT
from ebbwatch.operators import (
    cluster_quality,
    feature_clusters,
    labels,
    tenure_clusters,
)
from ebbwatch.sources.storage import checkpoint, make_scratch_path
from ebbwatch.sources.tables import (
    read_table,
    read_tables,
    check_output_paths,
    write_table,
    write_tables,
)


def label_family(
    customers: DataFrame,
    family: str,
    folder: str,
    *,
    k: int = tenure_clusters.CLUSTERS_PER_SEGMENT,
    threshold_percent: int = RISK_THRESHOLD_PERCENT,
    overwrite: bool = False,
) -> DataFrame:
    """Fit one segment family, write its label partitions, and return its customer labels.

    Other families' partitions are unchanged. Tier scoring uses all partitions present in `folder`.
    """
    partitions = [
        f"{table}/family={family}" for table in ("customers", "clusters", "shares")
    ]
    check_output_paths(
        customers.sparkSession,
        *(f"{folder}/{p}" for p in partitions),
        overwrite=overwrite,
    )
    clusters = checkpoint(
        tenure_clusters.fit(customers, [family], k, threshold_percent)
    )
    labelled = labels.assign_family_labels(customers, clusters, family)
    tables = labelled, clusters.coalesce(1), labels.compute_label_shares(clusters)
    outputs = {
        partition: table.drop("family") for partition, table in zip(partitions, tables)
    }
    return write_tables(outputs, folder, overwrite=overwrite)[partitions[0]]


def _label_subscribers(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    subscribers = read_table(spark, data_dir, "subscribers")
    labelled = label_family(subscribers, family, make_scratch_path(spark, "labels"))
    return labelled.drop("segment", "center_id")


def cluster_risk_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label active customers by tenure cluster, segmented by gender and age group."""
    return _label_subscribers(spark, data_dir, "demographic")


def cluster_risk_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label active customers by tenure cluster, segmented by monthly charge."""
    return _label_subscribers(spark, data_dir, "charge")


def cluster_risk_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label active customers by tenure cluster, segmented by contract type."""
    return _label_subscribers(spark, data_dir, "contract")


def cluster_risk_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label active customers by tenure cluster, segmented by payment method."""
    return _label_subscribers(spark, data_dir, "payment")


def cluster_risk_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label active customers by tenure cluster, segmented by service count."""
    return _label_subscribers(spark, data_dir, "services")


def fit_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tenure clusters for all segments and write them to a table for scoring."""
    clusters = tenure_clusters.fit(read_table(spark, data_dir, "subscribers"))
    stored_clusters = write_table(clusters, make_scratch_path(spark, "clusters"))
    return stored_clusters.select(
        "family",
        "segment",
        "cluster_no",
        "cluster_from",
        "cluster_to",
        "center",
        "customers",
        "churn_rate",
        "risk_label",
    )


def refine_stored_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each segment with a warm start from its stored centers, preserving center IDs."""
    subscribers, centers = read_tables(spark, data_dir, "subscribers", "tenure_centers")
    return tenure_clusters.refine_centers(subscribers, centers)


def cluster_count_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's minimum squared error for k = 1 to 30, for the elbow method."""
    return cluster_quality.compute_min_squared_errors(
        read_table(spark, data_dir, "subscribers")
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's silhouette score using the stored centers."""
    subscribers, centers = read_tables(spark, data_dir, "subscribers", "tenure_centers")
    return cluster_quality.compute_silhouette_scores(subscribers, centers)


def label_stability_across_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active customers whose labels, and possibly tier, vary with k-means initialization."""
    return cluster_quality.find_unstable_labels(
        read_table(spark, data_dir, "subscribers")
    )


def cluster_multi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on tenure, cost and number of services together, and label each customer."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return feature_clusters.label_by_features(
        subscribers.select("customer_id", "churn", *feature_clusters.FEATURES)
    )
