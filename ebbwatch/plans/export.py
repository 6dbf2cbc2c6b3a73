"""Export job that converts the structured billing export into a delivery of description files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import descriptions
from ebbwatch.sources import csv_files, storage
from ebbwatch.sources.delivery import csv_paths, write_csv_delivery
from ebbwatch.sources.tables import read_table, check_output_paths, write_table


def export_descriptions(
    spark: SparkSession,
    export_path: str,
    raw_dir: str,
    *,
    uncertain_rows: Sequence[int] = descriptions.UNCERTAIN_ROWS,
    overwrite: bool = False,
) -> DataFrame:
    """Read the billing export CSV, write the three raw CSV tables, and return the descriptions."""
    check_output_paths(spark, *csv_paths(raw_dir), overwrite=overwrite)
    accounts = csv_files.read_account_export(spark, export_path)
    descriptions_df = descriptions.describe_accounts(accounts, uncertain_rows)
    descriptions_df = write_table(
        descriptions_df, storage.make_scratch_path(spark, "descriptions")
    )
    write_csv_delivery(
        descriptions.to_delivery(descriptions_df), raw_dir, overwrite=overwrite
    )
    return descriptions_df


def description_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account fields that change when serialized to text and parsed back."""
    return descriptions.find_round_trip_mismatches(
        read_table(spark, data_dir, "account_extract")
    )
