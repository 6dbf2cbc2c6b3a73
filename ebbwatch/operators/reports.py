"""Cohort reports on churned customers' tenure and lifetime value, and KPIs for active customers.

Each report scans the customers once. Subtotals are rolled up from its finest-grained aggregates
rather than from individual rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    grouping,
    lit,
    struct,
    when,
    zeroifnull,
)

from ebbwatch.functions import churn, exact, parsing, segments
from ebbwatch.functions.columns import explode_rows, case_when
from ebbwatch.functions.text import contains_any
from ebbwatch.operators.cleaning import has_id
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import ADD_ONS, ALL, NO_SEGMENT

HOUSEHOLD_KEYS = ("gender", "senior", "partner", "dependents")
BILLING_KEYS = ("contract_type", "payment_method")

BILLING_REPORTS = {
    "contract": ("contract_type",),
    "payment": ("payment_method",),
    "contract_payment": BILLING_KEYS,
}

# Inclusive charge ranges for the report. Any other cost falls into the top range, even if it is
# negative, null or between two ranges. The charge segments have no such gaps.
CHARGE_RANGES = ((0, 24), (25, 48), (49, 72), (73, 96))
TOP_CHARGE_RANGE = "97+"

# Maps each service feature to the description column that is searched for it.
SERVICE_FEATURES = {
    **dict.fromkeys(("phone service", "multiple lines"), "phone_description"),
    **dict.fromkeys(("dsl", "fiber optic", *ADD_ONS), "internet_description"),
}


def summarize_churned_cohorts(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return mean tenure, mean lifetime value and size of each churned cohort, largest first."""
    return _format_cohort_report(_aggregate_churned_totals(customers, keys), keys)


def build_all_reports(customers: DataFrame) -> dict[str, DataFrame]:
    """Build the five cohort reports and the dashboard from a single scan, keyed by report name."""
    binned = customers.withColumn("charge_range", charge_range(col("monthly_cost")))
    groups = _with_billed(binned).groupBy(
        "churn", "charge_range", *HOUSEHOLD_KEYS, *BILLING_KEYS
    )
    count = F.count("*").alias("customer_count")
    revenue = exact.exact_sum("billed").alias("revenue")
    base_aggregates = checkpoint(groups.agg(*_sum_exprs(), count, revenue))

    def build_cohort_report(keys: Sequence[str]) -> DataFrame:
        churned = base_aggregates.filter(churn.is_churned()).groupBy(*keys)
        totals = churned.agg(
            *_merge_sum_exprs(), F.sum("customer_count").alias("customer_count")
        )
        return _format_cohort_report(totals, keys)

    active_count = when(churn.is_active(), col("customer_count"))
    dashboard = base_aggregates.agg(
        zeroifnull(F.sum(active_count)).alias("active_customers"),
        zeroifnull(F.sum("customer_count")).alias("total_customers"),
        exact.rounded_sum(exact.merge_sums("revenue")).alias("expected_revenue"),
    )
    return {
        **{name: build_cohort_report(keys) for name, keys in BILLING_REPORTS.items()},
        "demographic": build_cohort_report(HOUSEHOLD_KEYS),
        "charge": _format_charge_range_report(build_cohort_report(["charge_range"])),
        "dashboard": dashboard,
    }


def sort_by_count_desc(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    return report.orderBy(desc("customer_count"), *keys)


def billing_cohorts(customers: DataFrame) -> DataFrame:
    """Summarize churned cohorts for all three `BILLING_REPORTS` in one table, tagged by `report`."""
    report_name = case_when(
        [
            (_is_rolled_up("payment_method"), "contract"),
            (_is_rolled_up("contract_type"), "payment"),
        ],
        default="contract_payment",
    )
    subtotals = (
        _aggregate_churned_totals(customers, BILLING_KEYS)
        .groupingSets(list(BILLING_REPORTS.values()), *BILLING_KEYS)
        .agg(
            report_name.alias("report"),
            _display_keys(BILLING_KEYS),
            *_merge_sum_exprs(),
            F.sum("customer_count").alias("customer_count"),
        )
    )
    return subtotals.select("report", "shown.*", *_mean_exprs(), "customer_count")


def cohort_subtotals(
    customers: DataFrame, keys: Sequence[str] = HOUSEHOLD_KEYS + BILLING_KEYS
) -> DataFrame:
    """Compute churn and churned-customer averages for every group in the cube of `keys`."""
    churned_metrics = {
        name: when(churn.is_churned(), col(name))
        for name in ("months_subscribed", "total_charges")
    }
    totals = (
        customers.withColumns(churned_metrics)
        .groupBy(*keys)
        .agg(*churn.count_aggregates(), *_sum_exprs())
    )
    grouped_by = concat_ws(",", *(when(~_is_rolled_up(key), key) for key in keys))
    subtotals = totals.cube(*keys).agg(
        grouped_by.alias("grouped_by"),
        _display_keys(keys),
        *churn.sum_count_columns(),
        *_merge_sum_exprs(),
    )
    return subtotals.replace("", "total", "grouped_by").select(
        "grouped_by",
        "shown.*",
        "customers",
        "churned",
        churn.churn_rate(col("churned"), col("active")).alias("churn_rate"),
        *_mean_exprs(),
    )


def charge_range(cost: Column) -> Column:
    cases = [(cost.between(low, high), f"{low}-{high}") for low, high in CHARGE_RANGES]
    return case_when(cases, TOP_CHARGE_RANGE)


def summarize_charge_range_cohorts(customers: DataFrame) -> DataFrame:
    """Return the mean tenure and count of churned customers by charge range, highest range first."""
    binned = customers.withColumn("charge_range", charge_range(col("monthly_cost")))
    return _format_charge_range_report(
        summarize_churned_cohorts(binned, ["charge_range"])
    )


def compare_charge_ranges_to_segments(customers: DataFrame) -> DataFrame:
    """Cross-tabulate the report's charge ranges against the charge segments used for clustering."""
    segment = coalesce(
        segments.segment_name(segments.segment_no("charge")), lit(NO_SEGMENT)
    )
    return customers.groupBy(
        charge_range(col("monthly_cost")).alias("charge_range"),
        segment.alias("charge_segment"),
    ).agg(
        F.count("*").alias("customers"),
        count_if(churn.is_churned()).alias("churned"),
        F.min("monthly_cost").alias("min_cost"),
        F.max("monthly_cost").alias("max_cost"),
    )


def aggregate_kpi_totals(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the dashboard KPIs, leaving `revenue` unrounded so that groups can be rolled up."""
    groups = _with_billed(customers).groupBy(*keys)
    return groups.agg(
        count_if(churn.is_active()).alias("active_customers"),
        F.count("*").alias("total_customers"),
        exact.exact_sum("billed").alias("revenue"),
    )


def compute_kpis(customers: DataFrame) -> DataFrame:
    """Return one row with active and total customer counts and next month's expected revenue."""
    revenue = exact.rounded_sum(col("revenue"))
    return (
        aggregate_kpi_totals(customers)
        .withColumn("expected_revenue", revenue)
        .drop("revenue")
    )


def compute_churn_by_service_feature(
    services: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compare churn with and without each feature, over raw service and contract rows matched by id.

    The row-level join is never materialized: each side is counted per id and the counts multiplied.
    """
    feature_counts = [
        count_if(contains_any(col(description), feature)).alias(feature)
        for feature, description in SERVICE_FEATURES.items()
    ]
    service_counts = services.groupBy("customer_id").agg(
        F.count("*").alias("service_rows"), *feature_counts
    )
    parsed_contracts = contracts.withColumn(
        "churn", parsing.churn(col("subscription_description"))
    )
    churn_counts = parsed_contracts.groupBy("customer_id").agg(
        *churn.count_aggregates()
    )

    def compute_count_and_rate(service_rows: Column) -> tuple[Column, Column]:
        churned, active = (
            F.sum(service_rows * col(name)) for name in ("churned", "active")
        )
        return coalesce(churned + active, lit(0)), churn.churn_rate(churned, active)

    def build_feature_metrics(feature: str) -> dict[str, object]:
        with_count, with_rate = compute_count_and_rate(col(feature))
        without_count, without_rate = compute_count_and_rate(
            col("service_rows") - col(feature)
        )
        return {
            "feature": feature,
            "with_count": with_count,
            "without_count": without_count,
            "with_rate": with_rate,
            "without_rate": without_rate,
        }

    matched = service_counts.join(churn_counts, "customer_id").filter(has_id())
    return matched.agg(explode_rows(map(build_feature_metrics, SERVICE_FEATURES)))


def _with_billed(customers: DataFrame) -> DataFrame:
    return customers.withColumn("billed", when(churn.is_active(), col("monthly_cost")))


def _format_cohort_report(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sort_by_count_desc(
        totals.select(*keys, *_mean_exprs(), "customer_count"), keys
    )


def _format_charge_range_report(cohorts: DataFrame) -> DataFrame:
    return cohorts.drop("avg_total_charges").orderBy(desc("charge_range"))


def _aggregate_churned_totals(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    churned = customers.filter(churn.is_churned())
    return churned.groupBy(*keys).agg(
        *_sum_exprs(), F.count("*").alias("customer_count")
    )


def _sum_exprs() -> list[Column]:
    return [
        exact.exact_sum("months_subscribed").alias("months"),
        exact.exact_sum("total_charges").alias("charges"),
    ]


def _merge_sum_exprs() -> list[Column]:
    return [exact.merge_sums(name).alias(name) for name in ("months", "charges")]


def _mean_exprs() -> list[Column]:
    return [
        exact.rounded_mean(col("months")).alias("avg_months"),
        exact.rounded_mean(col("charges")).alias("avg_total_charges"),
    ]


def _is_rolled_up(key: str) -> Column:
    return grouping(key) == 1


def _display_keys(keys: Sequence[str]) -> Column:
    display_columns = [
        when(_is_rolled_up(key), ALL).otherwise(col(key).cast("string")).alias(key)
        for key in keys
    ]
    return struct(display_columns).alias("shown")
