"""Streaming churn risk scoring and cluster center updates over the contract feed."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ebbwatch.functions import churn, profiles
from ebbwatch.functions.columns import alias_columns
from ebbwatch.functions.segments import FAMILY_COLUMNS, segment_no
from ebbwatch.operators import cleaning, fading_clusters, feed, segments, skew
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.labels import read_labelled_base
from ebbwatch.sources.storage import checkpoint, make_scratch_path
from ebbwatch.sources.tables import run_concurrently, write_sorted_copy
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.sinks import SnapshotTable, HistoryTable, UpsertTable

# Time for a message's weight in a cluster's center and churn rate to decay by half.
HALF_LIFE = timedelta(days=90)

# Messages are bucketed into periods of this length, with one center update per period.
PERIOD = timedelta(days=7)

_SCORE_SCHEMA = "feed_id bigint, customer_id string, risk_points int, risk_tier string"
_OBSERVATION_SCHEMA = """
    feed_id bigint, customer_id string, received_at timestamp_ntz, churn int,
    months_subscribed int, monthly_cost double, contract_type string, payment_method string
"""
_COUNTS_SCHEMA = """
    period bigint, family string, segment string, months_subscribed int, customers bigint,
    churned bigint, active bigint
"""
_CENTER_SCHEMA = """
    center_id bigint, family string, segment string, center double, customers double,
    churned double, active double, churn_rate double, risk_label string, as_of timestamp_ntz
"""


class MessageScores(StreamJob):
    """Appends risk points and a tier for each message from an active customer, partitioned by tier.

    The stored centers are labelled from the subscribers table, and messages never change those
    labels. If a customer has multiple subscriber rows, the highest-scoring one is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        self._base, self._clusters = read_labelled_base(spark, data_dir)
        self._scores = HistoryTable(
            spark, f"{job_dir}/scores", _SCORE_SCHEMA, partition_by=["risk_tier"]
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _observations(messages).filter(churn.is_active()).drop("received_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        steps = [
            lambda: checkpoint(batch),
            lambda: self._profiles,
            lambda: self._scorer,
        ]
        messages, sorted_profiles, scorer = run_concurrently(self.spark, steps)
        scored_messages = scorer.score_messages(
            _join_profiles(messages, sorted_profiles)
        )
        scores = scored_messages.select(
            "feed_id", "customer_id", "risk_points", "risk_tier"
        ).distinct()
        self._scores.write(batch_id, self._scores.unseen(scores, batch_id))

    def result(self) -> DataFrame:
        return self._scores.read()

    @cached_property
    def _scorer(self) -> RiskScorer:
        """Built lazily on the first micro-batch, so reading the result avoids a base table scan."""
        return RiskScorer(self._clusters)

    @cached_property
    def _profiles(self) -> DataFrame:
        profile_sets = self._base.groupBy("customer_id").agg(
            profiles.collect_profile_set().alias("profiles")
        )
        return write_sorted_copy(profile_sets, "customer_id")


class AdaptiveCenters(StreamJob):
    """Streaming k-means with exponential decay, so centers and labels adapt to recent messages.

    Each message is counted once, in the `period` in which it was received, and each stored center
    is initially weighted by its subscriber count. The job persists these counts and replays them to
    update the centers (see `fading_clusters`), so results do not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_dir: str,
        half_life: timedelta = HALF_LIFE,
        period: timedelta = PERIOD,
    ):
        super().__init__(spark, data_dir, job_dir)
        self._base, self._clusters = read_labelled_base(spark, data_dir)
        self._half_life, self._period = half_life, period
        self._observations = HistoryTable(
            spark, f"{job_dir}/observations", _OBSERVATION_SCHEMA
        )
        self._counts = UpsertTable(
            spark, f"{job_dir}/counts", _COUNTS_SCHEMA, _sum_counts
        )
        self._centers = SnapshotTable(spark, f"{job_dir}/centers", _CENTER_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _observations(messages)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def update_counts() -> None:
            new_messages = self._observations.unseen(batch.distinct(), batch_id)
            steps = [
                lambda: self._observations.write(batch_id, new_messages),
                lambda: self._profiles,
            ]
            enriched_messages = _join_profiles(*run_concurrently(self.spark, steps))
            period = fading_clusters.period_no(col("received_at"), self._period).alias(
                "period"
            )
            self._counts.write(
                batch_id, segments.tenure_histogram(enriched_messages, also_by=[period])
            )

        run_concurrently(self.spark, [update_counts, lambda: self._start])
        self._centers.write(
            batch_id, self._follow(self._counts.read(before=batch_id + 1))
        )

    def result(self) -> DataFrame:
        centers = self._centers.read()
        return (
            centers
            if centers.inputFiles()
            else self._follow(self._counts.read(before=0))
        )

    def _follow(self, counts: DataFrame) -> DataFrame:
        return fading_clusters.update_clusters_with_decay(
            self._start, counts, self._period, self._half_life
        )

    @cached_property
    def _start(self) -> DataFrame:
        return checkpoint(self._clusters)

    @cached_property
    def _profiles(self) -> DataFrame:
        return write_sorted_copy(_deduplicate_profiles(self._base), "customer_id")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop(*churn.COUNT_COLUMNS).columns).agg(
        *churn.sum_count_columns()
    )


def _observations(messages: DataFrame) -> DataFrame:
    return cleaning.parse_contracts(messages).drop(
        "changed_at", "total_charges", "paperless"
    )


def _join_profiles(messages: DataFrame, sorted_profiles: DataFrame) -> DataFrame:
    """Left join messages to a profile table that is sorted and unique on `customer_id`."""
    lookup = skew.SkewAwareLookup(
        messages.select("customer_id").distinct(), "customer_id"
    )
    return skew.SkewAwareLookup(
        lookup.seek(sorted_profiles, "semi"), "customer_id"
    ).join(messages, "left")


def _deduplicate_profiles(customers: DataFrame) -> DataFrame:
    """Return one row per customer with the segmentation columns that messages do not carry.

    Values that map to no segment are set to null. If a customer has multiple rows, the one that
    sorts highest on these columns is kept.
    """
    segment_columns = {
        column: when(segment_no(family).isNotNull(), col(column))
        for family in profiles.FAMILIES
        for column in FAMILY_COLUMNS[family]
    }
    customer_profiles = customers.select("customer_id", *alias_columns(segment_columns))
    return feed.newest(customer_profiles, ["customer_id"], order=list(segment_columns))


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contract feed and return the risk tier of each message from an active customer."""
    return MessageScores(
        spark, data_dir, make_scratch_path(spark, "message-scores")
    ).catch_up()


def stream_center_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contract feed and return the updated cluster centers and their risk labels."""
    return AdaptiveCenters(
        spark, data_dir, make_scratch_path(spark, "adaptive-centers")
    ).catch_up()
