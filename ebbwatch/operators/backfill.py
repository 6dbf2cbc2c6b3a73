"""Backfill multiple deliveries at once. Results are computed independently for each `delivery`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    regexp_extract,
    struct,
    zeroifnull,
)

from ebbwatch.functions import exact
from ebbwatch.functions.churn import TIERS
from ebbwatch.operators import cleaning, landing, reports, skew
from ebbwatch.operators.stacking import count_keys, is_in_all_frames, union_all
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import Delivery


def delivery_from_path(file_path: Column) -> Column:
    """Extract the parent directory of a path, or an empty string if it contains no slash."""
    return regexp_extract(file_path, r"(?s)\A(.*)/", 1)


def clean_deliveries(lines: DataFrame) -> DataFrame:
    """Build typed customer rows from classified lines, joining and imputing means per delivery."""
    records = (
        landing.records(lines, record_type, "delivery")
        for record_type in Delivery._fields
    )
    join_key = struct("delivery", "customer_id")
    tables = [
        table.withColumn("key", join_key).drop("delivery", "customer_id")
        for table in cleaning.materialize_parsed_tables(Delivery(*records))
    ]
    # The truncated mean of a 0/1 column equals its minimum.
    joined_ids = count_keys(tables, "key", F.min("dependents").alias("flag")).filter(
        is_in_all_frames(tables)
    )
    means = joined_ids.groupBy("key.delivery").agg(F.min("flag").alias("mean"))
    joined = skew.join_all(tables, "key").select("key.*", "*")
    customers = skew.SkewAwareLookup(means, "delivery").join(joined, "left")
    imputed = customers.withColumn("dependents", coalesce("dependents", "mean"))
    return imputed.select("delivery", *schemas.SUBSCRIBERS.names)


def summarize_deliveries(
    lines: DataFrame, customers: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Aggregate line counts, KPIs and risk tier counts for each delivery."""
    status = col("status")
    tier_conditions = {
        tier.lower().replace(" ", "_"): col("risk_tier") == tier for tier in TIERS
    }
    totals = [
        lines.groupBy("delivery").agg(
            count_if(status == landing.LOADED).alias("loaded_lines"),
            count_if(status.isin(*landing.REJECTED_STATUSES)).alias("rejected_lines"),
        ),
        reports.aggregate_kpi_totals(customers, ["delivery"]),
        tiers.groupBy("delivery").agg(
            *(
                count_if(condition).alias(name)
                for name, condition in tier_conditions.items()
            )
        ),
    ]

    def sum_columns(*names: str) -> list[Column]:
        return [zeroifnull(F.sum(name)).alias(name) for name in names]

    by_delivery = union_all(totals).groupBy("delivery")
    return by_delivery.agg(
        *sum_columns(
            "loaded_lines", "rejected_lines", "total_customers", "active_customers"
        ),
        exact.rounded_sum(exact.merge_sums("revenue")).alias("expected_revenue"),
        *sum_columns(*tier_conditions),
    )
