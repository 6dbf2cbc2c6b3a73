"""Read and write CSV files with headers and RFC 4180 quoting. Reads use an explicit schema."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    lower,
    split_part,
    struct,
    substring_index,
    to_json,
    trim,
)
from pyspark.sql.types import StructType

from ebbwatch.functions import csv_records
from ebbwatch.sources import schemas, storage, tables
from ebbwatch.sources.text_lines import (
    BLOCK_KEY,
    read_records,
    with_file_block,
    with_row_numbers,
)

logger = logging.getLogger(__name__)

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

# Distinguish missing fields (null) from quoted empty strings. Spark reads both as null unless
# `nullValue` is overridden, so use a Unicode noncharacter as a sentinel.
_PARSE_OPTIONS = {**_QUOTE_OPTIONS, "nullValue": chr(0xFDD0)}


def write_csv(df: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write CSV files whose strings round-trip through `read_csv`, including whitespace."""
    trim_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    with tables.replacing(df.sparkSession, path, overwrite=overwrite) as target:
        df.write.csv(target, header=True, **trim_options, **_QUOTE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a CSV file or directory.

    Columns are matched by name, ignoring order, case and underscores: `customerID` matches
    `customer_id`. Values that are missing from a truncated row or cannot be cast become null.

    Files are split across tasks even if quoted fields contain line breaks. Lines with an unclosed
    quote are parsed as far as possible without affecting other rows, and counted in a warning.
    """
    return _cast_to_schema(_read_as_strings(spark, path, schema), path, schema)


def read_account_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the billing export, deriving `row_no` from row position if the column is missing."""
    accounts = _read_as_strings(spark, path, schemas.ACCOUNT_EXTRACT)
    if "row_no" not in accounts.columns:
        accounts = with_row_numbers(accounts)
    return _cast_to_schema(accounts, path, schemas.ACCOUNT_EXTRACT)


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw lines from the files in `<landing_dir>/<file_kind>/` as a `csv_lines` table."""
    kind = split_part("file_path", lit("/"), lit(-2))
    return _read_lines(spark, f"{landing_dir}/*/*", kind, name_prefix="")


def read_delivery_lines(
    spark: SparkSession, name: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read a delivery's lines from one path per file kind, prefixing file names with `<name>/`."""
    line_dfs = (
        _read_lines(spark, path, lit(kind), f"{name}/") for kind, path in paths.items()
    )
    return reduce(DataFrame.union, line_dfs).drop("line_id")


def _read_lines(
    spark: SparkSession, pattern: str, kind: Column, name_prefix: str
) -> DataFrame:
    tables.require_input(spark, pattern)
    lines = with_row_numbers(
        with_file_block(spark.read.text(pattern)), restart_by=["file_path"]
    )
    return lines.select(
        col("scan_no").alias("line_id"),
        concat(lit(name_prefix), substring_index("file_path", "/", -1)).alias(
            "file_name"
        ),
        kind.alias("file_kind"),
        (col("row_no") + 1).cast("int").alias("line_no"),
        col("value").alias("line_text"),
    )


def _read_as_strings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all columns as strings, rename them to match `schema` and add the file block key."""
    tables.require_input(spark, path)
    unbalanced_lines = spark.read.text(path).filter(
        csv_records.has_odd_quotes(col("value"))
    )
    read_native = partial(
        spark.read.csv, path, header=True, enforceSchema=False, **_PARSE_OPTIONS
    )
    df, unbalanced_count = tables.run_concurrently(
        spark, [read_native, unbalanced_lines.count]
    )
    df = (
        _read_multiline_csv(spark, path, df.schema)
        if unbalanced_count
        else with_file_block(df)
    )
    schema_names = {_normalize_column_name(name): name for name in schema.names}
    return df.toDF(
        *(schema_names.get(_normalize_column_name(name), name) for name in df.columns)
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    records = storage.checkpoint(read_records(spark, path).filter(trim("value") != ""))
    malformed = records.filter(csv_records.has_odd_quotes(col("value")))
    count, first = malformed.agg(
        F.count("*"), F.min(struct("file_path", "row_no"))
    ).first()
    if count:
        message = "%d lines have an unbalanced quote, the first being line %d of %s"
        logger.warning(message, count, first.row_no + 1, first.file_path)

    parsed = records.withColumn(
        "fields", from_csv("value", schema.toDDL(), _PARSE_OPTIONS)
    )
    headers = parsed.groupBy("file_path").agg(
        F.min(struct("row_no", "fields")).alias("header")
    )
    headers = storage.checkpoint(headers.select("file_path", "header.*"))
    if headers.select(lower(to_json("fields"))).distinct().count() > 1:
        raise ValueError(f"The files in {path} have different headers.")
    data_rows = parsed.join(headers, ["file_path", "row_no"], "anti")
    sorted_rows = data_rows.repartition(*BLOCK_KEY).sortWithinPartitions(
        *BLOCK_KEY, "row_no"
    )
    return sorted_rows.select("fields.*", *BLOCK_KEY)


def _normalize_column_name(name: str) -> str:
    return name.strip().lower().replace("_", "")


def _cast_to_schema(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    tables.require_columns(path, df.columns, schema.names)
    return df.select([col(field.name).try_cast(field.dataType) for field in schema])
