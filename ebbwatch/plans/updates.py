"""Idempotent jobs that update the customer table. Each run writes a new snapshot version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cleaning, updates
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.labels import read_labelled_base
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import Delivery, read_delivery
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import read_table, check_output_paths, run_concurrently
from ebbwatch.sources.versions import SnapshotTable


def create_base(customers: DataFrame, path: str) -> SnapshotTable:
    """Create a new snapshot table with `customers` as its first version."""
    spark = customers.sparkSession
    target = SnapshotTable(spark, path)
    is_incomplete = target.exists() and not target.finished()
    if not is_incomplete:
        check_output_paths(spark, path, overwrite=False)
    target.replace(customers)
    return target


def merge_delivery(target: SnapshotTable, delivery: Delivery) -> DataFrame:
    """Clean a delivery, upsert it and return the new snapshot with a `change` column."""
    incoming_customers = cleaning.clean_delivery(delivery, distinct=True)
    return target.replace(updates.merge_customers(target.read(), incoming_customers))


def apply_feed(
    target: SnapshotTable, messages: DataFrame, unmatched: SnapshotTable
) -> DataFrame:
    """Apply each customer's latest message from the full feed and return the new snapshot.

    Messages with no matching customer are written to `unmatched`.
    """
    customers = target.read().select(schemas.SUBSCRIBERS.names)

    def update_customers() -> DataFrame:
        return target.replace(
            updates.apply_updates(customers, updates.latest_updates(messages))
        )

    def write_unmatched() -> DataFrame:
        return unmatched.replace(updates.unmatched_messages(customers, messages))

    updated, _ = run_concurrently(target.spark, [update_customers, write_unmatched])
    return updated


def _copy_subscribers(spark: SparkSession, data_dir: str) -> SnapshotTable:
    return create_base(
        read_table(spark, data_dir, "subscribers"),
        make_scratch_path(spark, "subscribers"),
    )


def merge_delivery_into_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into a scratch copy of the subscribers table."""
    return merge_delivery(
        _copy_subscribers(spark, data_dir), read_delivery(spark, data_dir)
    )


def apply_contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each customer's latest contract message to a scratch copy of the subscribers table."""
    messages = read_table(spark, data_dir, "contract_feed")
    unmatched = SnapshotTable(spark, make_scratch_path(spark, "unmatched-messages"))
    return apply_feed(_copy_subscribers(spark, data_dir), messages, unmatched)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who change tier, churn or reactivate when the contract feed is applied."""
    subscribers, clusters = read_labelled_base(spark, data_dir)
    messages = read_table(spark, data_dir, "contract_feed")
    tasks = [partial(updates.latest_updates, messages), partial(RiskScorer, clusters)]
    latest_updates, scorer = run_concurrently(spark, tasks)
    return updates.count_tier_transitions(subscribers, latest_updates, scorer)
