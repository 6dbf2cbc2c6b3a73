"""Maintain typed tables from the contract feed: history, latest states and status changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from ebbwatch.operators import cleaning, feed, skew
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.sinks import HistoryTable, UpsertTable

_STATE_SCHEMA = """
    changed_at timestamp_ntz, churn int, months_subscribed int, monthly_cost double,
    total_charges double, contract_type string, payment_method string
"""
_MESSAGE_SCHEMA = "feed_id bigint, customer_id string, changed_at timestamp_ntz"


class ContractHistory(StreamJob):
    """Parses and appends each message exactly once, however late it or its duplicates arrive."""

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        schema = f"feed_id bigint, customer_id string, {_STATE_SCHEMA}"
        self._history = HistoryTable(spark, f"{job_dir}/history", schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return cleaning.parse_contracts(messages).drop("received_at", "paperless")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._history.write(batch_id, self._history.unseen(batch.distinct(), batch_id))

    def result(self) -> DataFrame:
        return self._history.read()


class LatestContracts(StreamJob):
    """Upserts each customer's latest state, ordered by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        schema = f"customer_id string, feed_id bigint, {_STATE_SCHEMA}"
        merge_fn = partial(feed.newest, keys=["customer_id"])
        self._states = UpsertTable(spark, f"{job_dir}/states", schema, merge_fn)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._states.write(batch_id, feed.latest_contracts(batch))

    def result(self) -> DataFrame:
        return self._states.read()


class StatusChanges(StreamJob):
    """Tracks the messages that mark a customer's cancellation or reactivation.

    A late message is inserted into the customer's history in event-time order. This can affect only
    its own row and the next message's, so only those two are written, the latter possibly as a
    retraction.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        self._statuses = HistoryTable(
            spark, f"{job_dir}/statuses", f"{_MESSAGE_SCHEMA}, churn int", "customer_id"
        )
        self._changes = UpsertTable(
            spark,
            f"{job_dir}/changes",
            f"{_MESSAGE_SCHEMA}, change string, previous_feed_id bigint, revision bigint",
            partial(feed.newest, keys=["feed_id"], order=["revision"]),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return feed.extract_statuses(messages)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_statuses = self._statuses.write(
            batch_id, self._statuses.unseen(batch.distinct(), batch_id)
        )
        history = new_statuses.withColumn("is_new", lit(True))
        if self._statuses.existed_before(batch_id):
            history = union_all(
                [history, self._possible_neighbours(new_statuses, batch_id)]
            )
        needs_upsert = when(col("is_new"), isnotnull("change")).otherwise(
            col("previous.is_new")
        )
        revision_columns = {
            "previous_feed_id": col("previous.feed_id"),
            "revision": lit(batch_id).cast("bigint"),
        }
        changes = (
            feed.with_status_change(history)
            .filter(needs_upsert)
            .withColumns(revision_columns)
        )
        self._changes.write(batch_id, changes)

    def result(self) -> DataFrame:
        return self._changes.read().filter(isnotnull("change")).drop("revision")

    def _possible_neighbours(self, new_statuses: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored statuses that may be adjacent to a new one.

        For each customer, these are all statuses at or after their earliest new status, plus the
        last one before it.
        """
        earliest_changes = new_statuses.groupBy("customer_id").agg(
            F.min("changed_at").alias("earliest")
        )
        stored_statuses = skew.SkewAwareLookup(earliest_changes, "customer_id").seek(
            self._statuses.read(batch_id), "inner"
        )
        dedup_key = when(col("changed_at") >= col("earliest"), col("feed_id"))
        candidates = feed.newest(
            stored_statuses.withColumn("place", dedup_key), ["customer_id", "place"]
        )
        return candidates.select(new_statuses.columns)


def stream_parse_contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contract feed and return its typed, deduplicated history."""
    return ContractHistory(
        spark, data_dir, make_scratch_path(spark, "contract-history")
    ).catch_up()


def stream_latest_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contract feed and return each customer's latest contract state."""
    return LatestContracts(
        spark, data_dir, make_scratch_path(spark, "latest-contracts")
    ).catch_up()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contract feed and return its cancellations and reactivations."""
    return StatusChanges(
        spark, data_dir, make_scratch_path(spark, "status-changes")
    ).catch_up()
