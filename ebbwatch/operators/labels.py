"""Assign risk labels to clusters and to the active customers in them.

A cluster table has one row per cluster: its segment, `center_id` and `center`, tenure bounds,
minimum and maximum observed tenure (`cluster_from`, `cluster_to`), counts, `churn_rate` and
`risk_label`. `label_centers` builds one from given centers, `tenure_clusters.fit` from fitted ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, struct

from ebbwatch.functions import churn, exact
from ebbwatch.functions.segments import FAMILY_COLUMNS
from ebbwatch.operators import placement, segments
from ebbwatch.operators.placement import ClusterIndex
from ebbwatch.operators.stacking import union_all


def label_centers(
    customers: DataFrame,
    centers: DataFrame,
    threshold_percent: int = churn.RISK_THRESHOLD_PERCENT,
) -> DataFrame:
    """Build the cluster table for the given centers. Empty clusters are kept as not at risk."""
    bounded_centers = placement.with_tenure_bounds(centers)
    assignments = placement.assign(
        segments.tenure_histogram(customers), bounded_centers
    )
    clusters = (
        union_all([bounded_centers, assignments])
        .groupBy(bounded_centers.columns)
        .agg(
            F.min("months_subscribed").alias("cluster_from"),
            F.max("months_subscribed").alias("cluster_to"),
            *churn.sum_count_columns(),
        )
    )
    return clusters.withColumns(churn.churn_risk_columns(threshold_percent))


def assign_family_labels(
    customers: DataFrame, clusters: DataFrame, family: str
) -> DataFrame:
    """Return active customers that have a cluster in the family, with its range, rate and label."""
    cluster_fields = (
        "segment",
        "center_id",
        "cluster_from",
        "cluster_to",
        "churn_rate",
        "risk_label",
    )
    index = ClusterIndex(clusters, "cluster", struct(*cluster_fields))
    assigned = index.place(customers.filter(churn.is_active()))
    return assigned.filter(index.column(family).isNotNull()).select(
        "customer_id",
        *FAMILY_COLUMNS[family],
        "months_subscribed",
        f"{family}_cluster.*",
    )


def assign_all_labels(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each active customer's center and label for every family where they have a cluster."""
    cluster_struct = struct("family", "segment", "center_id", "risk_label")
    index = ClusterIndex(clusters, "cluster", cluster_struct)
    assigned = index.place(customers.filter(churn.is_active()))
    return (
        assigned.select(
            "customer_id", "months_subscribed", inline(array(index.columns()))
        )
        .filter(isnotnull("center_id"))
        .select(
            "customer_id",
            "family",
            "segment",
            "months_subscribed",
            "center_id",
            "risk_label",
        )
    )


def compute_label_shares(clusters: DataFrame) -> DataFrame:
    """Compute each family's active customer count and percentage per label from cluster counts."""
    counts = (
        clusters.filter(col("active") > 0)
        .groupBy("family", "risk_label")
        .agg(F.sum("active").alias("customer_count"))
    )
    family_total = F.sum("customer_count").over(Window.partitionBy("family"))
    share = exact.percentage(col("customer_count"), col("labelled"))
    return (
        counts.withColumn("labelled", family_total)
        .withColumn("percentage", share)
        .drop("labelled")
    )
