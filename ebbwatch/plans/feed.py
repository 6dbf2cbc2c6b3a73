"""Queries on the contract feed's change history."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import feed, feed_reports
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import read_table, write_table


def contract_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table for point-in-time lookups of customer status, price and terms."""
    periods = feed.build_validity_periods(read_table(spark, data_dir, "contract_feed"))
    return write_table(periods, make_scratch_path(spark, "contract-periods"))


def month_end_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs as of each month end."""
    return feed_reports.compute_month_end_kpis(
        read_table(spark, data_dir, "contract_feed")
    )


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes by new, returned, cancelled and repriced accounts."""
    return feed_reports.compute_revenue_movements(
        read_table(spark, data_dir, "contract_feed")
    )


def win_back_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win-backs and time to reactivation by cancellation month."""
    return feed_reports.compute_win_backs(read_table(spark, data_dir, "contract_feed"))


def late_message_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages missed at cutoffs from an hour to a month, to tune allowed lateness."""
    return feed_reports.missed_messages(read_table(spark, data_dir, "contract_feed"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all and churned customers in the feed, per month and overall."""
    return feed_reports.estimate_distinct_customers(
        read_table(spark, data_dir, "contract_feed")
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IDs that account for at least 1% of the feed and skew per-ID counts."""
    return feed_reports.find_frequent_customers(
        read_table(spark, data_dir, "contract_feed")
    )
