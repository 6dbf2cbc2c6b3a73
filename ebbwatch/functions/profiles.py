"""Customer profiles from the base table, used to enrich contract messages.

A profile pairs a demographic segment with a services segment, either of which may be missing.
There are 50 possible profiles, so all profiles for an ID fit in one bigint bitset, regardless of
how many rows the ID has.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, lit, zeroifnull

from ebbwatch.functions.columns import flag, total
from ebbwatch.functions.segments import segment_no, segment_numbers

FAMILIES = ("demographic", "services")

# The bitset is a grid with one row per demographic segment and one column per services segment.
# Row 0 and column 0 represent a missing segment.
_ROWS, _COLUMNS = (1 + len(segment_numbers(family)) for family in FAMILIES)
_FIRST_ROW_MASK = 2**_COLUMNS - 1
_FIRST_COLUMN_MASK = sum(1 << row * _COLUMNS for row in range(_ROWS))


def collect_profile_set() -> Column:
    """Aggregate customer rows into a bitset of their profiles."""
    row, column = (
        zeroifnull(segment_no(family) - segment_numbers(family)[0] + 1)
        for family in FAMILIES
    )
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), row * _COLUMNS + column)
    )


def max_risk_points(profiles: Column, get_risk_flag: Callable[[int], Column]) -> Column:
    """Return the maximum risk points in a profile bitset, given a 0/1 flag per segment index."""
    demographic, services = (
        enumerate(segment_numbers(family), start=1) for family in FAMILIES
    )
    row_mask = total(
        get_risk_flag(index) * (_FIRST_ROW_MASK << row * _COLUMNS)
        for row, index in demographic
    )
    column_mask = total(
        get_risk_flag(index) * (_FIRST_COLUMN_MASK << column)
        for column, index in services
    )
    either_at_risk = profiles.bitwiseAND(row_mask.bitwiseOR(column_mask))
    both_at_risk = profiles.bitwiseAND(row_mask).bitwiseAND(column_mask)
    return flag(either_at_risk != 0) + flag(both_at_risk != 0)
