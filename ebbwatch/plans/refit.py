"""Refit one segment family and rebuild the risk tiers, leaving other families' labels unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ebbwatch.functions.columns import alias_columns
from ebbwatch.functions.segments import FAMILY_COLUMNS
from ebbwatch.operators.placement import ClusterIndex
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.clustering import label_family
from ebbwatch.plans.labels import (
    read_cluster_labels,
    read_labelled_base,
    write_cluster_labels,
)
from ebbwatch.plans.risk import write_summary, write_tiers
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import check_output_paths


def refit_family(
    customers: DataFrame,
    family: str,
    folder: str,
    *,
    overwrite: bool = False,
    **fit_options: int,
) -> DataFrame:
    """Replace the family's `labels` partitions, then rebuild `tiers` and `summary`, under `folder`.

    Returns the new tiers. `fit_options` are passed to `label_family`.
    """
    spark = customers.sparkSession
    labels_dir = f"{folder}/labels"
    check_output_paths(
        spark, f"{folder}/tiers", f"{folder}/summary", overwrite=overwrite
    )
    label_family(customers, family, labels_dir, overwrite=overwrite, **fit_options)
    clusters = read_cluster_labels(spark, labels_dir)
    tiers = write_tiers(customers, clusters, f"{folder}/tiers", overwrite=overwrite)
    write_summary(tiers, customers, f"{folder}/summary", overwrite=overwrite)
    return tiers


def refit_family_rebuild_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active customer's label, points and tier before and after a demographic refit."""
    family = "demographic"
    folder = make_scratch_path(spark, "refit")
    subscribers, clusters = read_labelled_base(spark, data_dir)
    baseline_scorer = RiskScorer(write_cluster_labels(clusters, f"{folder}/labels"))
    tiers = refit_family(subscribers, family, folder, overwrite=True)

    details = struct(
        "cluster_from", "cluster_to", col("risk_label").alias("label_after")
    )
    refit_index = ClusterIndex(
        read_cluster_labels(spark, f"{folder}/labels"), "cluster", details
    )
    after_cols = {"risk_points": "points_after", "risk_tier": "tier_after"}
    before_cols = {
        "label": f"{family}_label",
        "points": "risk_points",
        "tier": "risk_tier",
    }
    return refit_index.place(
        baseline_scorer.explain(tiers.withColumnsRenamed(after_cols))
    ).select(
        "customer_id",
        *FAMILY_COLUMNS[family],
        "months_subscribed",
        *alias_columns(
            {f"{name}_before": col(column) for name, column in before_cols.items()}
        ),
        f"{family}_cluster.*",
        *after_cols.values(),
    )
