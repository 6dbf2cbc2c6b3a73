"""Update the existing customer table from a new delivery or from the contract feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from ebbwatch.operators import feed, skew
from ebbwatch.operators.cleaning import CONTRACT_COLUMNS
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.operators.stacking import count_keys, row_counts
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import UNKNOWN


def merge_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by `customer_id`, replacing all existing rows for each incoming ID.

    `change` marks each row as "updated", "inserted" or "kept". Existing rows are joined to the
    incoming IDs, and are shuffled only if there are too many IDs to broadcast.
    """
    incoming = checkpoint(incoming)
    incoming_ids = skew.SkewAwareLookup(
        incoming.select("customer_id").distinct(), "customer_id"
    )
    unchanged = incoming_ids.join(existing.select(incoming.columns), "anti").withColumn(
        "change", lit("kept")
    )
    matched_ids = incoming_ids.join(existing.select("customer_id"), "semi").distinct()
    change_type = when(col("replaced"), "updated").otherwise("inserted").alias("change")
    flagged = _flag_matching_ids(incoming, matched_ids, "replaced")
    return unchanged.unionByName(flagged.select(*incoming.columns, change_type))


def latest_updates(messages: DataFrame) -> skew.SkewAwareLookup:
    """Build a lookup of the values in each customer's latest message. Unknown values are null."""
    latest = feed.latest_contracts(messages)
    updates = latest.replace(UNKNOWN, None, ["contract_type", "payment_method"]).select(
        "customer_id", "feed_id", struct(*CONTRACT_COLUMNS).alias("told")
    )
    return skew.SkewAwareLookup(updates, "customer_id")


def apply_updates(customers: DataFrame, updates: skew.SkewAwareLookup) -> DataFrame:
    """Apply the non-null values from `latest_updates` and add the source message's `feed_id`."""
    updated_cols = {name: coalesce(f"told.{name}", name) for name in CONTRACT_COLUMNS}
    return updates.join(customers, "left").withColumns(updated_cols).drop("told")


def unmatched_messages(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the messages whose `customer_id` is null or matches no customer."""
    customer_count, _ = row_counts([customers, messages])
    id_dfs = [df.select("customer_id") for df in (customers, messages)]
    unmatched_ids = count_keys(id_dfs, "customer_id").filter(customer_count == 0)
    flagged = _flag_matching_ids(messages, unmatched_ids, "unknown")
    return flagged.filter(isnull("customer_id") | col("unknown")).select(
        messages.columns
    )


def count_tier_transitions(
    customers: DataFrame, updates: skew.SkewAwareLookup, scorer: RiskScorer
) -> DataFrame:
    """Count customers by their state before and after the updates, with risk labels held fixed."""
    updated = apply_updates(scorer.with_state(customers, "state_before"), updates)
    transitions = scorer.with_state(updated, "state_after").groupBy(
        "state_before", "state_after"
    )
    return transitions.agg(count("*").alias("customer_count"))


def _flag_matching_ids(df: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`: true if the row's ID is in `ids`, else null. `ids` must be distinct."""
    flags = ids.select("customer_id", lit(True).alias(flag_col))
    return skew.SkewAwareLookup(flags, "customer_id").join(df, "left")
