"""Read text files with line numbers and reassemble multiline CSV records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from ebbwatch.functions import csv_records
from ebbwatch.sources import storage

# A quote pair spanning more lines than this is treated as two malformed lines, not one field.
MAX_RECORD_LINES = 10_000

BLOCK_KEY = ["file_path", "file_block_start"]
_LINE_KEY = ["file_path", "row_no"]


def with_file_block(df: DataFrame) -> DataFrame:
    """Add the `BLOCK_KEY` metadata columns to a DataFrame read directly from files."""
    return df.select("*", *(f"_metadata.{name}" for name in BLOCK_KEY))


def with_row_numbers(df: DataFrame, restart_by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based `row_no` in file order, sorting only the row counts per `BLOCK_KEY`.

    Each block's rows must be contiguous within one partition, as they are right after a file scan.
    """
    df = storage.checkpoint(df.withColumn("scan_no", monotonically_increasing_id()))
    block_window = Window.partitionBy(*restart_by).orderBy(BLOCK_KEY)
    preceding_rows = F.sum("rows").over(block_window) - col("rows")
    offsets = (
        df.groupBy(BLOCK_KEY)
        .agg(count("*").alias("rows"), F.min("scan_no").alias("first_scan_no"))
        .select(*BLOCK_KEY, (preceding_rows - col("first_scan_no")).alias("shift"))
    )
    return df.join(offsets, BLOCK_KEY).withColumn(
        "row_no", col("scan_no") + col("shift")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV record's text as `value`, with the `BLOCK_KEY` and `row_no` of its first line.

    Files are split across tasks at line boundaries. Lines spanned by a quoted field are then
    concatenated if they form a valid record. Every other line is treated as its own record.
    """
    split_lines = split(concat("value", lit("\n")), r"(?<=\r)(?!\n)")
    raw_lines = with_file_block(spark.read.text(path, lineSep="\n")).withColumn(
        "value", explode(split_lines)
    )
    lines = with_row_numbers(raw_lines, restart_by=["file_path"]).select(
        *_LINE_KEY, BLOCK_KEY[1], "value"
    )
    tagged_lines = lines.join(_find_multiline_spans(lines), _LINE_KEY, "left")

    parts = sort_array(collect_list(struct(lines.columns))).alias("parts")
    spans = (
        tagged_lines.filter(isnotnull("span")).groupBy("file_path", "span").agg(parts)
    )
    record_text = concat_ws("", "parts.value")
    merged_record = array(col("parts")[0].withField("value", record_text))
    is_valid = csv_records.is_valid_record(_strip_line_ending(record_text))
    span_records = spans.select(
        inline(when(is_valid, merged_record).otherwise(col("parts")))
    )
    records = tagged_lines.filter(isnull("span")).drop("span").unionByName(span_records)
    return records.withColumn("value", _strip_line_ending(col("value")))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the keys of lines in multiline quoted fields, with the opening line number as `span`.

    Only lines with an odd number of quotes are shuffled, and their text is dropped first. A line
    that could both close a field and open the next is treated as closing, so in a chain of such
    lines every second one opens a span.
    """
    line, row_no = col("value"), col("row_no")
    odd_quote_lines = lines.filter(csv_records.has_odd_quotes(line)).select(
        *_LINE_KEY,
        csv_records.opens_quoted_field(line).alias("opens"),
        csv_records.closes_quoted_field(_strip_line_ending(line)).alias("closes"),
    )
    file_window = Window.partitionBy("file_path").orderBy(row_no)
    end_row_no = lead(row_no).over(file_window)
    pairs_with_next = (
        col("opens")
        & lead("closes").over(file_window)
        & (end_row_no - row_no < MAX_RECORD_LINES)
    )
    candidates = odd_quote_lines.withColumns(
        {
            "last": end_row_no,
            "links": pairs_with_next,
            "place": row_number().over(file_window),
        }
    )
    chain_start = F.max(when(col("links"), 0).otherwise(col("place"))).over(file_window)
    return (
        candidates.withColumn("place", col("place") - chain_start)
        .filter(col("place") % 2 == 1)
        .select("file_path", row_no, explode(sequence(row_no, "last")))
        .toDF("file_path", "span", "row_no")
    )


def _strip_line_ending(text: Column) -> Column:
    return regexp_replace(text, r"\r?\n?\z", "")
