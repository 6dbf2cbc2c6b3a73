"""The cleaning job, plus a standalone query for each of its parsers."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cleaning
from ebbwatch.sources.delivery import RawPaths, read_delivery
from ebbwatch.sources.tables import read_table, check_output_paths, write_table

NUMERIC_COLUMNS = ("months_subscribed", "monthly_cost", "total_charges")


def write_clean_table(
    spark: SparkSession,
    raw_paths: RawPaths,
    output_path: str,
    *,
    raw_format: str = "csv",
    overwrite: bool = False,
) -> DataFrame:
    """Clean a raw delivery, write the typed customers to `output_path`, and return them."""
    check_output_paths(spark, output_path, overwrite=overwrite)
    customers = cleaning.clean_delivery(read_delivery(spark, raw_paths, raw_format))
    return write_table(customers, output_path, overwrite=overwrite)


def parse_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and household flags of every raw customer row, with uncertain dependents left null."""
    return cleaning.parse_customers(read_table(spark, data_dir, "raw_customers"))


def parse_service_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse phone line, internet service and total service counts from raw service rows."""
    return cleaning.parse_services(read_table(spark, data_dir, "raw_services"))


def parse_contract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status, tenure, charges and billing terms from raw contract rows."""
    return cleaning.parse_contracts(read_table(spark, data_dir, "raw_contracts"))


def impute_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's tenure and charges, imputing missing values with the column mean."""
    subscribers = read_table(spark, data_dir, "subscribers").select(
        "customer_id", *NUMERIC_COLUMNS
    )
    return cleaning.fill_with_means(subscribers, NUMERIC_COLUMNS)
