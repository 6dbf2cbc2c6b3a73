"""Streaming reports over the contract feed: dashboard KPIs and daily churn notices."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from ebbwatch.functions import churn, exact
from ebbwatch.operators import cleaning, feed, reports, skew
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources import schemas
from ebbwatch.sources.storage import checkpoint, make_scratch_path
from ebbwatch.sources.tables import read_table, run_concurrently, write_sorted_copy
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.sinks import SnapshotTable, HistoryTable, UpsertTable

# A message is late if it is received more than this long after its event time.
ALLOWED_LATENESS = timedelta(days=7)

_ACCOUNT_SCHEMA = """
    customer_id string, feed_id bigint, changed_at timestamp_ntz, churn int, monthly_cost double
"""
_CUSTOMER_COUNTS_SCHEMA = "churn int, monthly_cost double, customers bigint"
_KPI_SCHEMA = "active_customers bigint, total_customers bigint, expected_revenue double"
_NOTICE_SCHEMA = (
    "feed_id bigint, change_date date, contract_type string, months_subscribed int"
)
_DAILY_TOTALS_SCHEMA = f"""
    change_date date, contract_type string, notices bigint, avg_months double,
    months {exact.SUM_TYPE}
"""
_DAILY_TOTALS_KEY = ["change_date", "contract_type"]

_latest_per_customer = partial(feed.newest, keys=["customer_id"])


class LiveDashboard(StreamJob):
    """Maintains the dashboard KPIs. A customer's latest message supersedes all their base rows.

    The job stores customer counts by churn status and monthly cost. Each micro-batch subtracts the
    affected customers' previous state and adds their current state, so the base table is aggregated
    only once. The subscribers table must not change for the lifetime of `job_dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job_dir: str):
        super().__init__(spark, data_dir, job_dir)
        subscribers = read_table(spark, data_dir, "subscribers")
        self._base = subscribers.select("customer_id", "churn", "monthly_cost")
        self._accounts = UpsertTable(
            spark, f"{job_dir}/accounts", _ACCOUNT_SCHEMA, _latest_per_customer
        )
        self._tally = SnapshotTable(spark, f"{job_dir}/tally", _CUSTOMER_COUNTS_SCHEMA)
        self._summary = SnapshotTable(spark, f"{job_dir}/summary", _KPI_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_df = self._accounts.read(batch_id)
        current_df = checkpoint(
            feed.latest_contracts(batch).select(previous_df.columns)
        )
        if self._accounts.existed_before(batch_id):
            affected_keys = skew.SkewAwareLookup(
                current_df.select("customer_id"), "customer_id"
            )
            previous_df = checkpoint(self._accounts.read(batch_id, keys=affected_keys))
            current_df = checkpoint(
                _latest_per_customer(previous_df.unionByName(current_df))
            )
        steps = [
            partial(self._accounts.write, batch_id, current_df),
            partial(self._refresh, previous_df, current_df, batch_id),
        ]
        run_concurrently(self.spark, steps)

    def result(self) -> DataFrame:
        summary = self._summary.read()
        return summary if summary.inputFiles() else reports.compute_kpis(self._base)

    @cached_property
    def _by_id(self) -> DataFrame:
        """Sorted base table for key lookups after the first micro-batch, which scans it anyway."""
        return write_sorted_copy(self._base, "customer_id")

    def _refresh(
        self, previous_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        first_seen_ids = current_df.select("customer_id").join(
            previous_df, "customer_id", "anti"
        )
        has_counts = self._tally.existed_before(batch_id)
        lookup = skew.SkewAwareLookup(first_seen_ids, "customer_id")
        superseded_df = (
            lookup.seek(self._by_id, "semi")
            if has_counts
            else lookup.join(self._base, "semi")
        )
        previous_counts = (
            self._tally.read(batch_id)
            if has_counts
            else _to_count_deltas(self._base, 1)
        )
        partial_counts = [
            previous_counts,
            _to_count_deltas(superseded_df, -1),
            _to_count_deltas(previous_df, -1),
            _to_count_deltas(current_df, 1),
        ]
        customer_count = F.sum("customers").alias("customers")
        counts = (
            union_all(partial_counts)
            .groupBy("churn", "monthly_cost")
            .agg(customer_count)
        )
        stored_counts = self._tally.write(
            batch_id, counts.filter(col("customers") != 0)
        )
        self._summary.write(batch_id, _compute_kpis(stored_counts))


def _to_count_deltas(accounts: DataFrame, delta: int) -> DataFrame:
    active_cost = when(churn.is_active(), col("monthly_cost")).alias("monthly_cost")
    return accounts.select("churn", active_cost, lit(delta).alias("customers"))


def _compute_kpis(counts: DataFrame) -> DataFrame:
    active_count = when(churn.is_active(), col("customers"))
    revenue = exact.exact_sum("monthly_cost", copies="customers")
    return counts.agg(
        zeroifnull(F.sum(active_count)).alias("active_customers"),
        zeroifnull(F.sum("customers")).alias("total_customers"),
        exact.rounded_sum(revenue).alias("expected_revenue"),
    )


class DailyChurnNotices(StreamJob):
    """Maintains the count and mean tenure of churn notices by day and contract type.

    Late messages are routed to the `late` table. Lateness is based on each message's own event and
    arrival times, so unlike with a watermark the result does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_dir: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, data_dir, job_dir)
        self.late = HistoryTable(spark, f"{job_dir}/late", schemas.CONTRACT_FEED)
        self._is_late = feed.delay() > lit(allowed_lateness)
        self._notices = HistoryTable(spark, f"{job_dir}/notices", _NOTICE_SCHEMA)
        self._days = UpsertTable(
            spark,
            f"{job_dir}/days",
            _DAILY_TOTALS_SCHEMA,
            _merge_daily_totals,
            fold_every=1,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        steps = [
            partial(self._set_aside, batch.filter(self._is_late), batch_id),
            partial(self._count_notices, batch.filter(~self._is_late), batch_id),
        ]
        run_concurrently(self.spark, steps)

    def result(self) -> DataFrame:
        return self._days.read().drop("months")

    def _set_aside(self, messages: DataFrame, batch_id: int) -> None:
        self.late.write(batch_id, self.late.unseen(messages.distinct(), batch_id))

    def _count_notices(self, messages: DataFrame, batch_id: int) -> None:
        change_date = col("changed_at").cast("date").alias("change_date")
        notices = (
            cleaning.parse_contracts(messages)
            .filter(churn.is_churned())
            .select("feed_id", change_date, "contract_type", "months_subscribed")
        )
        new_notices = self._notices.write(
            batch_id, self._notices.unseen(notices.distinct(), batch_id)
        )
        daily_totals = new_notices.groupBy(_DAILY_TOTALS_KEY).agg(
            count("*").alias("notices"),
            exact.exact_sum("months_subscribed").alias("months"),
        )
        self._days.write(batch_id, _with_mean_tenure(daily_totals))


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    sums = [
        F.sum("notices").alias("notices"),
        exact.merge_sums("months").alias("months"),
    ]
    return _with_mean_tenure(days.groupBy(_DAILY_TOTALS_KEY).agg(*sums))


def _with_mean_tenure(days: DataFrame) -> DataFrame:
    return days.withColumn("avg_months", exact.rounded_mean(col("months")))


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streamed contract feed to the subscriber base and return the dashboard KPIs."""
    return LiveDashboard(
        spark, data_dir, make_scratch_path(spark, "live-dashboard")
    ).catch_up()


def stream_daily_churned_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn notices by day and contract type, excluding messages over a week late."""
    return DailyChurnNotices(
        spark, data_dir, make_scratch_path(spark, "daily-churn-notices")
    ).catch_up()
