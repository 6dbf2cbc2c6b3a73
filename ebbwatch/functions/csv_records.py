"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates missing or unclosed quotes, but malformed lines must be detected so
they can be quarantined. Here a valid field either contains no commas or quotes, or is fully
quoted with its inner quotes escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

from ebbwatch.functions.columns import case_when

# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Matches a field and its trailing comma in a valid record, capturing it without its outer quotes.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Ordered from narrowest to widest: each type covers all values of the preceding types.
SUPPORTED_TYPES = ("int", "bigint", "double", "string")


def is_valid_record(text: Column) -> Column:
    return text.rlike(_RECORD_PATTERN)


def has_odd_quotes(line: Column) -> Column:
    """Detect an odd quote count: a malformed line, or the start or end of a multiline record."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line is a valid record suffix, assuming it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z')


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    return case_when(
        [(~line.contains('"'), split(line, ",")), (is_valid_record(line), fields)]
    )


def field_value(field: Column) -> Column:
    """Unescape the quotes in a field from `split_fields`. Empty fields become null."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def type_rank(value: Column) -> Column:
    """Return the `SUPPORTED_TYPES` index of the narrowest type that fits. Null for null input."""
    is_non_numeric = ~value.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z")
    cases = [
        (value.isNull(), None),
        (is_non_numeric, SUPPORTED_TYPES.index("string")),
        (value.contains("."), SUPPORTED_TYPES.index("double")),
        (value.try_cast("int").isNotNull(), SUPPORTED_TYPES.index("int")),
        (value.try_cast("bigint").isNotNull(), SUPPORTED_TYPES.index("bigint")),
    ]
    return case_when(cases, default=SUPPORTED_TYPES.index("double"))
