"""Report jobs. Each writes its tables to `<folder>/<report name>`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.operators import reports
from ebbwatch.operators.reports import BILLING_KEYS, BILLING_REPORTS, HOUSEHOLD_KEYS
from ebbwatch.sources.storage import checkpoint, make_scratch_path
from ebbwatch.sources.tables import (
    read_table,
    read_tables,
    check_output_paths,
    write_table,
    write_tables,
)


def write_billing_reports(
    customers: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    """Write `contract`, `payment` and `contract_payment` from one scan and return their union."""
    paths = [f"{folder}/{name}" for name in BILLING_REPORTS]
    check_output_paths(customers.sparkSession, *paths, overwrite=overwrite)
    cohorts = checkpoint(reports.billing_cohorts(customers))
    metric_cols = cohorts.drop("report", *BILLING_KEYS).columns
    outputs = {
        name: reports.sort_by_count_desc(
            cohorts.filter(col("report") == name).select(*keys, *metric_cols), keys
        )
        for name, keys in BILLING_REPORTS.items()
    }
    write_tables(outputs, folder, overwrite=overwrite)
    return cohorts


def write_demographic_report(
    customers: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    report = reports.summarize_churned_cohorts(customers, HOUSEHOLD_KEYS)
    return write_table(report, f"{folder}/demographic", overwrite=overwrite)


def write_charge_report(
    customers: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    report = reports.summarize_charge_range_cohorts(customers)
    return write_table(report, f"{folder}/charge", overwrite=overwrite)


def write_dashboard(
    customers: DataFrame, folder: str, *, overwrite: bool = False
) -> DataFrame:
    kpis = reports.compute_kpis(customers)
    return write_table(kpis, f"{folder}/dashboard", overwrite=overwrite)


def write_all_reports(
    customers: DataFrame, folder: str, *, overwrite: bool = False
) -> None:
    """Write the tables for all four report jobs from a single scan."""
    write_tables(reports.build_all_reports(customers), folder, overwrite=overwrite)


def contract_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churned customer tenure, charges and count by contract, payment method and both."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return write_billing_reports(subscribers, make_scratch_path(spark, "reports"))


def demographic_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churned customer tenure, charges and count by gender and household."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return write_demographic_report(subscribers, make_scratch_path(spark, "reports"))


def charge_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churned customer tenure and count by monthly charge range."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return write_charge_report(subscribers, make_scratch_path(spark, "reports"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and total customer counts and next month's expected revenue."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return write_dashboard(subscribers, make_scratch_path(spark, "reports"))


def churn_cohort_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of churn and charge metrics over the six report dimensions for drill-down."""
    return reports.cohort_subtotals(read_table(spark, data_dir, "subscribers"))


def charge_bin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by charge range and charge segment to show where the bins differ."""
    return reports.compare_charge_ranges_to_segments(
        read_table(spark, data_dir, "subscribers")
    )


def service_feature_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates with and without each phone option, internet type and add-on."""
    services, contracts = read_tables(spark, data_dir, "raw_services", "raw_contracts")
    return reports.compute_churn_by_service_feature(services, contracts)
