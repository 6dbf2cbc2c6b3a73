"""Reports on the contract feed history: monthly revenue, win-backs and feed profiling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.functions import churn, exact
from ebbwatch.functions.columns import explode_rows, case_when, flag, alias_columns
from ebbwatch.operators import cleaning, feed, reports, skew
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import ACTIVE, ALL, CHURNED

# A reactivation within this many days of cancelling counts toward `returned_soon`.
WIN_BACK_WINDOW_DAYS = 90

# Candidate watermark delays, from one hour to one month.
WATERMARK_DELAY_HOURS = (1, 6, 24, 72, 168, 336, 720)

# A sketch retains 2^14 hashes. It is exact up to that many ids, with about 0.8% error beyond that.
_SKETCH_LOG_SIZE = 14


def compute_month_end_kpis(messages: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs at the end of each month in which a customer's state changed.

    A state is valid from its month until the customer's next state. States are first aggregated by
    validity interval, so only the totals are exploded to one row per month of the interval.
    """
    until = lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    states = feed.get_monthly_states(messages).withColumns(
        {"since": col("month"), "until": until}
    )
    totals = checkpoint(reports.aggregate_kpi_totals(states, ["since", "until"]))

    def is_in_interval(month: Column) -> Column:
        return (month >= col("since")) & (isnull("until") | (month < col("until")))

    with_months = totals.withColumn("months", totals.agg(collect_set("since")).scalar())
    return (
        with_months.withColumn("month", explode(F.filter("months", is_in_interval)))
        .groupBy(_report_month())
        .agg(
            F.sum("active_customers").alias("active_customers"),
            F.sum("total_customers").alias("total_customers"),
            exact.rounded_sum(exact.merge_sums("revenue")).alias("expected_revenue"),
        )
    )


def compute_revenue_movements(messages: DataFrame) -> DataFrame:
    """Break down the month-over-month changes in `compute_month_end_kpis` by movement type.

    A customer is "new", "returned" or "cancelled", or had their cost "raised" or "lowered". Changes
    caused by an unparseable status or cost are classified as "unreadable", so the cumulative
    changes reconcile with each month's active customers and revenue.
    """
    state = struct(
        "churn", when(churn.is_active(), col("monthly_cost")).alias("billed")
    )
    previous_state = lag(state).over(Window.partitionBy("customer_id").orderBy("month"))
    transitions = feed.get_monthly_states(messages).select(
        "month", *alias_columns({"now": state, "before": previous_state})
    )

    is_active = col("now.churn") == ACTIVE
    was_active = col("before.churn") == ACTIVE
    current_cost = col("now.billed")
    previous_cost = col("before.billed")
    movement = case_when(
        [
            (is_active & isnull("before"), "new"),
            (is_active & (col("before.churn") == CHURNED), "returned"),
            (was_active & (col("now.churn") == CHURNED), "cancelled"),
            (current_cost > previous_cost, "raised"),
            (current_cost < previous_cost, "lowered"),
        ],
        default="unreadable",
    )
    active_change = flag(is_active) - flag(was_active)
    revenue_change = exact.rounded_sum(exact.subtract_sums("gained", "lost"))
    return (
        transitions.filter(
            (active_change != 0) | ~current_cost.eqNullSafe(previous_cost)
        )
        .groupBy(_report_month(), movement.alias("movement"))
        .agg(
            count("*").alias("customers"),
            F.sum(active_change).alias("active_change"),
            exact.exact_sum("now.billed").alias("gained"),
            exact.exact_sum("before.billed").alias("lost"),
        )
        .withColumn("revenue_change", zeroifnull(revenue_change))
        .drop("gained", "lost")
    )


def compute_win_backs(
    messages: DataFrame, window_days: int = WIN_BACK_WINDOW_DAYS
) -> DataFrame:
    """Compute cancellations, win-backs and average days to reactivation by cancellation month."""
    history = feed.with_status_change(feed.extract_statuses(messages).distinct())
    changes = checkpoint(history.filter(isnotnull("change")).drop("change", "previous"))
    # A customer's status changes alternate, so the row before a reactivation is its cancellation.
    with_previous = skew.with_previous_row(changes, "customer_id", feed.MESSAGE_ORDER)
    date, previous_date = (
        col(name).cast("date") for name in ("changed_at", "previous.changed_at")
    )
    win_back_cols = {
        "month": feed.truncate_to_month(
            when(churn.is_churned(), date).otherwise(previous_date)
        ),
        "days_away": when(churn.is_active(), datediff(date, previous_date)),
    }
    cancellations = count_if(churn.is_churned())
    win_backs = count("days_away")
    return (
        with_previous.withColumns(win_back_cols)
        .filter(isnotnull("month"))
        .groupBy(_report_month())
        .agg(
            cancellations.alias("cancellations"),
            win_backs.alias("returned"),
            count_if(col("days_away") <= window_days).alias("returned_soon"),
            (win_backs / cancellations).alias("win_back_rate"),
            avg("days_away").alias("avg_days_away"),
        )
    )


def missed_messages(
    messages: DataFrame, delay_hours: Sequence[int] = WATERMARK_DELAY_HOURS
) -> DataFrame:
    """Count late messages and churn notices for each watermark delay. Duplicates count once."""
    parsed = cleaning.parse_contracts(messages)
    arrivals = parsed.select("feed_id", "churn", feed.delay().alias("delay")).distinct()

    def build_lateness_metrics(hours: int) -> dict[str, object]:
        is_late = col("delay") > lit(timedelta(hours=hours))
        late_messages = count_if(is_late)
        late_notices = count_if(is_late & churn.is_churned())
        return {
            "wait_hours": hours,
            "missed_messages": late_messages,
            "missed_share": try_divide(late_messages, count("*")),
            "missed_notices": late_notices,
            "missed_notice_share": try_divide(
                late_notices, count_if(churn.is_churned())
            ),
        }

    return arrivals.agg(explode_rows(map(build_lateness_metrics, delay_hours)))


def estimate_distinct_customers(messages: DataFrame) -> DataFrame:
    """Estimate distinct counts of customers and churned customers, per month and overall.

    Only theta sketches are shuffled, and the monthly sketches are unioned for the total. A sketch
    depends only on the set of ids, so row order and duplicates do not affect it.
    """
    # Sketches ignore empty strings, so hash the id first.
    id_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    id_cols = {
        "customers": id_hash,
        "churned_customers": when(churn.is_churned(), id_hash),
    }
    sketches = {
        name: theta_sketch_agg(ids, _SKETCH_LOG_SIZE) for name, ids in id_cols.items()
    }
    partials = checkpoint(
        cleaning.parse_contracts(messages)
        .groupBy(
            feed.truncate_to_month(col("changed_at")).alias("month"),
            skew.partition_group(),
        )
        .agg(count("*").alias("feed_rows"), *alias_columns(sketches))
    )
    metrics = [zeroifnull(F.sum("feed_rows")).alias("feed_rows")] + [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(name)
        for name in id_cols
    ]
    return (
        partials.groupBy(_report_month())
        .agg(*metrics)
        .union(partials.agg(lit(ALL), *metrics))
    )


def find_frequent_customers(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return exact counts for ids that account for at least `min_percent` of messages with an id.

    The first pass finds heavy-hitter candidates using a fixed number of counters per task, with no
    false negatives. The second pass counts only those candidates, so other ids are never shuffled.
    """
    ids = feed.drop_null_customer_ids(messages).select("customer_id")
    frequent_items = ids.freqItems(["customer_id"], support=min_percent / 200)
    candidates = frequent_items.select(
        explode("customer_id_freqItems").alias("customer_id")
    )
    lookup = skew.SkewAwareLookup(
        candidates.withColumn("candidate", col("customer_id")), "customer_id"
    )
    counts = checkpoint(lookup.join(ids, "left").groupBy("candidate").count())
    candidate_counts = counts.filter(isnotnull("candidate")).select(
        col("candidate").alias("customer_id"),
        col("count").alias("estimated_rows"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
    )
    return candidate_counts.filter(
        col("estimated_rows") * 100 >= col("total_rows") * min_percent
    )


def _report_month() -> Column:
    return date_format("month", "yyyy-MM").alias("report_month")
