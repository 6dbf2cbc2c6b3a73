"""Shared column expressions for text processing. All run natively in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Inside a higher-order function's lambda, Spark would otherwise re-evaluate it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return `range(0, count, step)` as an array, which is empty if `count` is zero or negative."""
    indices = sequence(lit(0), count - 1, lit(step))
    return when(count > 0, indices).otherwise(array().cast("array<int>"))
