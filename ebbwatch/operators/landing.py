"""Validate landed CSV lines, extract their fields and infer column types.

Each line is classified independently, so a file of any size can be distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from ebbwatch.functions import csv_records
from ebbwatch.functions.columns import case_when
from ebbwatch.sources.schemas import FILE_FIELDS

# Prefix that identifies a header line, including one repeated in the middle of a file.
HEADER_START = "customerID,"

LOADED = "loaded"
SKIPPED_STATUSES = ("header", "blank")
REJECTED_STATUSES = ("malformed", "no_id")

FILE_KEY = ["file_name", "file_kind"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `fields` and `status` to each line. Data lines of an unknown file kind are malformed."""
    text, fields = col("line_text"), col("fields")
    expected_field_count = case_when(
        (_is_kind(kind), len(names)) for kind, names in FILE_FIELDS.items()
    )
    is_well_formed = array_size(fields) == expected_field_count
    status = case_when(
        [
            ((col("line_no") == 1) | text.startswith(HEADER_START), "header"),
            (text == "", "blank"),
            (is_well_formed & _value(0).isNull(), "no_id"),
            (is_well_formed, LOADED),
        ],
        default="malformed",
    )
    return lines.withColumn("fields", csv_records.split_fields(text)).withColumn(
        "status", status
    )


def keep_only_rejected_text(classified: DataFrame) -> DataFrame:
    """Null out `line_text` on all but rejected lines, which halves the storage required."""
    return classified.withColumn(
        "line_text", when(_has_status(*REJECTED_STATUSES), col("line_text"))
    )


def records(classified: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
    """Return the loaded lines of one file kind, with one column per field plus `extra_columns`."""
    values = [
        _value(position).alias(name) for position, name in enumerate(FILE_FIELDS[kind])
    ]
    return classified.filter(_is_kind(kind) & _has_status(LOADED)).select(
        *values, *extra_columns
    )


def rejected_lines(classified: DataFrame, *extra_columns: str) -> DataFrame:
    rejected = classified.filter(_has_status(*REJECTED_STATUSES))
    return rejected.select(*FILE_KEY, "line_no", "line_text", "status", *extra_columns)


def build_line_ledger(classified: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return every line with its status and one column for each field of the given file kinds."""
    cases_by_field: dict[str, list[tuple[Column, Column]]] = {}
    for kind in kinds:
        is_loaded = _is_kind(kind) & _has_status(LOADED)
        for position, name in enumerate(FILE_FIELDS[kind]):
            cases_by_field.setdefault(name, []).append((is_loaded, _value(position)))
    values = [case_when(cases).alias(name) for name, cases in cases_by_field.items()]
    return classified.select("line_id", "file_kind", "status", *values)


def count_lines_by_file(classified: DataFrame) -> DataFrame:
    """Count the total, loaded, rejected and skipped lines in each file."""
    return classified.groupBy(FILE_KEY).agg(
        count("*").alias("total_lines"),
        count_if(_has_status(LOADED)).alias("loaded_lines"),
        count_if(_has_status(*REJECTED_STATUSES)).alias("rejected_lines"),
        count_if(_has_status(*SKIPPED_STATUSES)).alias("skipped_lines"),
    )


def infer_column_types(classified: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field in each file."""
    well_formed = when(_has_status(LOADED, "no_id"), col("fields"))
    fields = classified.select(
        *FILE_KEY, posexplode(well_formed).alias("position", "field")
    )
    values = fields.withColumn("value", csv_records.field_value(col("field")))
    widest_type = get(
        lit(list(csv_records.SUPPORTED_TYPES)),
        F.max(csv_records.type_rank(col("value"))),
    )
    return values.groupBy(*FILE_KEY, (col("position") + 1).alias("field_no")).agg(
        coalesce(widest_type, lit("string")).alias("inferred_type"),
        count("value").alias("value_count"),
        count_if(isnull("value")).alias("null_count"),
    )


def _value(position: int) -> Column:
    return csv_records.field_value(get("fields", position))


def _is_kind(kind: str) -> Column:
    return col("file_kind") == kind


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)
