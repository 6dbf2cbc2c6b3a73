"""Read and write deliveries: batches of raw customer, service and contract descriptions."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import csv_files, schemas, tables
from ebbwatch.vocabulary import ACCEPTED

TABLE_NAMES = ("raw_customers", "raw_services", "raw_contracts")
RAW_FORMATS = ("csv", "parquet", "screened")

# A delivery directory, or the paths to its customers, services and contracts tables.
RawPaths = str | Sequence[str]


class Delivery(NamedTuple):
    customers: DataFrame
    services: DataFrame
    contracts: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_NAMES, self))


def read_delivery(
    spark: SparkSession, source: RawPaths, raw_format: str = "parquet"
) -> Delivery:
    """Read the customers, services and contracts tables from three paths or one directory.

    A directory must contain `<table>.parquet` or `<table>.csv` for each table. The "screened"
    format reads all three from the accepted customers partition of the screening job's output.
    """
    if raw_format not in RAW_FORMATS:
        raise ValueError(
            f"Unknown format {raw_format!r}. Use one of {', '.join(RAW_FORMATS)}."
        )
    paths = source
    if raw_format == "screened":
        paths = [f"{source}/customers/status={ACCEPTED}"] * len(TABLE_NAMES)
    elif isinstance(source, str):
        paths = [f"{source}/{name}.{raw_format}" for name in TABLE_NAMES]
    reader = csv_files.read_csv if raw_format == "csv" else tables.read_parquet
    read_tasks = [
        partial(reader, spark, path, schemas.TABLES[name])
        for name, path in zip(TABLE_NAMES, paths, strict=True)
    ]
    return Delivery(*tables.run_concurrently(spark, read_tasks))


def csv_paths(raw_dir: str) -> list[str]:
    return [f"{raw_dir}/{name}.csv" for name in TABLE_NAMES]


def write_csv_delivery(
    delivery: Delivery, raw_dir: str, *, overwrite: bool = False
) -> None:
    """Write the three tables to `<raw_dir>/<table>.csv`, validating all paths before any write."""
    spark = delivery.customers.sparkSession
    paths = csv_paths(raw_dir)
    tables.check_output_paths(spark, *paths, overwrite=overwrite)
    write_tasks = [
        partial(csv_files.write_csv, df, path, overwrite=overwrite)
        for df, path in zip(delivery, paths)
    ]
    tables.run_concurrently(spark, write_tasks)
