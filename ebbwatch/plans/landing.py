"""Ingestion job that loads landed CSV lines into the raw tables and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.operators import landing
from ebbwatch.sources.delivery import TABLE_NAMES, Delivery
from ebbwatch.sources.storage import make_scratch_path
from ebbwatch.sources.tables import (
    read_table,
    check_output_paths,
    write_table,
    write_tables,
)


def load_raw_tables(
    lines: DataFrame, raw_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Store the sound lines as a Parquet delivery and the broken ones in `quarantine.parquet`.

    Returns every line of a delivery's kinds of file, with its status and its fields.
    """
    paths = [f"{raw_dir}/{table}.parquet" for table in (*TABLE_NAMES, "quarantine")]
    spark = lines.sparkSession
    check_output_paths(spark, *paths, overwrite=overwrite)
    file_kinds = Delivery._fields
    classified = landing.classify_lines(
        lines.filter(col("file_kind").isin(*file_kinds))
    )
    classified = write_table(
        landing.keep_only_rejected_text(classified), make_scratch_path(spark, "lines")
    )
    outputs = {
        f"{table}.parquet": landing.records(classified, file_kind)
        for table, file_kind in zip(TABLE_NAMES, file_kinds)
    }
    outputs["quarantine.parquet"] = landing.rejected_lines(classified)
    write_tables(outputs, raw_dir, overwrite=overwrite)
    return landing.build_line_ledger(classified, file_kinds)


def csv_load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into the three raw tables and return each line's load status."""
    return load_raw_tables(
        read_table(spark, data_dir, "csv_lines"), make_scratch_path(spark, "raw")
    )


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per landed file to detect numeric columns that have drifted to strings."""
    return landing.infer_column_types(
        landing.classify_lines(read_table(spark, data_dir, "csv_lines"))
    )
