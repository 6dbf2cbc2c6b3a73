"""Operators for the contract feed, where each message is a point-in-time snapshot of an account.

Messages can be late or duplicated, and are heavily skewed toward a few reseller ids. Each operator
therefore reduces messages map-side before any shuffle, or spreads an id across many partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from ebbwatch.functions import churn
from ebbwatch.operators import cleaning, skew
from ebbwatch.operators.stacking import union_all

# Sort key for a customer's messages. Greater values indicate a later state.
MESSAGE_ORDER = ("changed_at", "feed_id")

# A change in any of these columns closes the customer's current validity period.
TRACKED_COLUMNS = ("churn", "monthly_cost", "contract_type", "payment_method")


def drop_null_customer_ids(messages: DataFrame) -> DataFrame:
    return messages.filter(isnotnull("customer_id"))


def delay() -> Column:
    """Return the interval between a message's event time and its arrival time."""
    return col("received_at") - col("changed_at")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month, regardless of the session time zone."""
    return trunc(timestamp.cast("date"), "month")


def newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest row for each key, ranked by the `order` columns.

    Spark pushes the rank limit below the shuffle, so each task emits only one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order)))
    return rows.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def latest_contracts(messages: DataFrame) -> DataFrame:
    """Return each customer's current typed state, parsing only their latest message."""
    latest = newest(drop_null_customer_ids(messages), ["customer_id"])
    return cleaning.parse_contracts(latest).select(
        "customer_id", "feed_id", "changed_at", *cleaning.CONTRACT_COLUMNS
    )


def get_monthly_states(messages: DataFrame) -> DataFrame:
    """Return each customer's typed state at the end of each `month` in which they have a message.

    Windowing the result by customer is safe from skew: even a reseller has only one row per month.
    """
    with_month = drop_null_customer_ids(messages).withColumn(
        "month", truncate_to_month(col("changed_at"))
    )
    return newest(cleaning.parse_contracts(with_month), ["customer_id", "month"])


def extract_statuses(messages: DataFrame) -> DataFrame:
    """Extract the churn status from messages that have a customer id and a parseable status."""
    parsed = cleaning.parse_contracts(drop_null_customer_ids(messages)).filter(
        isnotnull("churn")
    )
    return parsed.select("feed_id", "customer_id", "changed_at", "churn")


def with_status_change(history: DataFrame) -> DataFrame:
    """Add the customer's `previous` status and the `change` from it, if any.

    Expects deduplicated output of `extract_statuses`.
    """
    has_changed = col("churn") != col("previous.churn")
    change = when(has_changed & churn.is_churned(), "cancelled").when(
        has_changed, "returned"
    )
    return skew.with_previous_row(history, "customer_id", MESSAGE_ORDER).withColumn(
        "change", change
    )


def build_validity_periods(messages: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history of `TRACKED_COLUMNS`.

    Periods are contiguous and the last one is open-ended. Among messages with the same timestamp,
    the highest `feed_id` supersedes the others. Most customers have few messages, so one shuffle
    serves all steps. Only messages with hot keys are first merged into periods within each hour.

    Pass a materialized table: ids are scanned to detect hot keys, and messages are scanned twice.
    """
    messages = drop_null_customer_ids(messages)
    hot_keys = skew.find_hot_window_keys(messages, "customer_id")
    regular_rows = cleaning.parse_contracts(
        messages.join(hot_keys, "customer_id", "anti")
    )
    hot_rows = cleaning.parse_contracts(messages.join(hot_keys, "customer_id", "semi"))
    partial_periods = union_all(
        [_to_open_periods(regular_rows), _build_hourly_periods(hot_rows)]
    )
    partitioned = partial_periods.repartition("customer_id", "part")
    deduplicated = newest(
        partitioned, ["customer_id", "part", "valid_from"], order=["feed_id"]
    )
    periods = _merge_equal_periods(deduplicated)
    return periods.select(
        "customer_id", "valid_from", "valid_to", "feed_id", "terms.*", "messages"
    )


def _to_open_periods(parsed: DataFrame) -> DataFrame:
    """Convert each parsed message to its own open-ended period."""
    return parsed.select(
        "customer_id",
        struct(*TRACKED_COLUMNS).alias("terms"),
        col("changed_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        "feed_id",
        lit(1).alias("messages"),
    )


def _build_hourly_periods(parsed: DataFrame) -> DataFrame:
    """Build periods within each hour, setting `part` to that hour for periods that are final.

    Only the first and last periods of an hour can merge across hours. Even for a reseller, few rows
    are therefore left with a null `part` and must be shuffled to the same partition.
    """
    open_periods = _to_open_periods(newest(parsed, ["customer_id", "changed_at"]))
    valid_from = col("valid_from")
    hour = unix_date(valid_from.cast("date")).cast("bigint") * 24 + F.hour(valid_from)
    periods = _merge_equal_periods(open_periods.withColumn("part", hour))
    is_interior = (col("period_no") > 1) & isnotnull("valid_to")
    return periods.withColumn("part", when(is_interior, col("part")))


def _merge_equal_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with equal `terms` per customer and `part` (gaps and islands).

    An open period merges with the next if their terms match, and otherwise ends where it starts.
    The first row of each run is kept, and its end and message count are derived from the next run's
    first row. This needs only one sort per task, whereas grouping by run would also hold nearly as
    many rows in a hash table.
    """
    window = Window.partitionBy("customer_id", "part").orderBy("valid_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Lag only plain columns: Spark would shuffle an expression as an extra column.
    previous_valid_to = lag("valid_to").over(window)
    previous_open_terms = when(isnull(previous_valid_to), lag("terms").over(window))
    helper_cols = {
        "is_new": ~col("terms").eqNullSafe(previous_open_terms),
        "previous_end": coalesce(previous_valid_to, "valid_from"),
        "messages_before": F.sum("messages").over(running_window) - col("messages"),
        "part_end": last("valid_to").over(full_window),
        "part_messages": F.sum("messages").over(full_window),
    }
    cumulative_messages = coalesce(
        lead("messages_before").over(window), "part_messages"
    )
    run_cols = {
        "period_no": row_number().over(window),
        "valid_to": coalesce(lead("previous_end").over(window), "part_end"),
        "messages": cumulative_messages - col("messages_before"),
    }
    return (
        periods.withColumns(helper_cols)
        .filter("is_new")
        .withColumns(run_cols)
        .drop(*helper_cols)
    )
