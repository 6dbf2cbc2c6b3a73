"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, when


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each expression or literal with its key in the mapping."""
    return [lit(value).alias(name) for name, value in columns.items()]


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    first, *rest = cases
    case_expr = reduce(lambda acc, case: acc.when(*case), rest, when(*first))
    return case_expr.otherwise(default)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per mapping.

    After a global aggregation, this produces a fixed set of report rows, even for empty input.
    """
    return inline(array([struct(alias_columns(row)) for row in rows]))
