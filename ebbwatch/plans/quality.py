"""Data quality audits for a delivery, and the job that quarantines invalid customers."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import quality
from ebbwatch.sources.delivery import TABLE_NAMES, Delivery, read_delivery
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import (
    read_table,
    read_tables,
    check_output_paths,
    write_partitioned,
    write_table,
)
from ebbwatch.vocabulary import ACCEPTED


def validate_delivery(
    delivery: Delivery, folder: str, *, overwrite: bool = False
) -> DataFrame:
    """Split a delivery into valid and quarantined customers, and return each ID's status.

    `customers` has one row per ID, partitioned by status. Its `status=accepted` partition includes
    the raw fields and is the validated delivery. `quarantine` holds every raw row of all other IDs.
    """
    spark = delivery.customers.sparkSession
    customers_path = f"{folder}/customers"
    quarantine_path = f"{folder}/quarantine"
    check_output_paths(spark, customers_path, quarantine_path, overwrite=overwrite)
    results = quality.validate_customers(delivery)
    validated = write_partitioned(
        results, customers_path, "status", [ACCEPTED], overwrite=overwrite
    )
    write_table(
        quality.get_quarantined_rows(delivery, validated),
        quarantine_path,
        overwrite=overwrite,
    )
    return validated.select("customer_id", "status", "raw_rows")


def quarantine_bad_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivery and return each ID's status: accepted or a rejection reason."""
    return validate_delivery(
        read_delivery(spark, data_dir), make_scratch_path(spark, "screening")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate IDs in tables that should have one row per customer."""
    names = (*TABLE_NAMES, "subscribers")
    return quality.find_id_violations(
        dict(zip(names, read_tables(spark, data_dir, *names)))
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IDs and rows by source file presence to show join loss and fan-out during cleaning."""
    return quality.count_join_losses(read_delivery(spark, data_dir))


def parse_fallback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field would silently fall back to its default on unparseable text."""
    return quality.profile_parse_fallbacks(read_delivery(spark, data_dir))


def billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers with inconsistent tenure, cost and total charges, which skew averages."""
    return quality.find_implausible_amounts(read_table(spark, data_dir, "subscribers"))
