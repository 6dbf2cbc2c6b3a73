"""Labelling job and queries on labels derived from the stored centers without refitting."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.segments import FAMILIES
from ebbwatch.operators import labels
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import (
    read_parquet,
    read_tables,
    check_output_paths,
    run_concurrently,
    write_partitioned,
)


class LabelledBase(NamedTuple):
    customers: DataFrame
    clusters: DataFrame


def read_labelled_base(spark: SparkSession, data_dir: str) -> LabelledBase:
    """Return the subscribers and the cluster table built by assigning them to the stored centers."""
    subscribers, centers = read_tables(spark, data_dir, "subscribers", "tenure_centers")
    return LabelledBase(subscribers, labels.label_centers(subscribers, centers))


def write_labels(
    customers: DataFrame, clusters: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the label tables for all five families and return the active customers' labels.

    The `clusters` table holds each cluster's label and is used for downstream scoring. `customers`
    holds each active customer's labels, and `shares` holds the label percentages. All three are
    partitioned by family, so `label_family` can overwrite a single family's partitions.
    """
    spark = customers.sparkSession
    check_output_paths(spark, folder, overwrite=overwrite)
    clusters = write_cluster_labels(clusters, folder, overwrite=overwrite)
    steps = [
        lambda: _write_by_family(
            labels.compute_label_shares(clusters), f"{folder}/shares", overwrite
        ),
        lambda: _write_by_family(
            labels.assign_all_labels(customers, clusters),
            f"{folder}/customers",
            overwrite,
        ),
    ]
    return run_concurrently(spark, steps)[-1]


def write_cluster_labels(
    clusters: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    return _write_by_family(clusters, f"{folder}/clusters", overwrite)


def _write_by_family(df: DataFrame, path: str, overwrite: bool) -> DataFrame:
    return write_partitioned(df, path, "family", FAMILIES, overwrite=overwrite)


def read_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/clusters")


def stored_cluster_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored center with its cluster's current size, churn rate and risk label."""
    clusters = read_labelled_base(spark, data_dir).clusters
    return clusters.drop(
        "reach_from", "reach_to", "cluster_from", "cluster_to", "active"
    )


def stored_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's nearest stored center and its risk label, per family."""
    return write_labels(
        *read_labelled_base(spark, data_dir), make_scratch_path(spark, "labels")
    )


def label_share_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of active customers per family and risk label."""
    return labels.compute_label_shares(read_labelled_base(spark, data_dir).clusters)
