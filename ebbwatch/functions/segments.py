"""The 25 customer segments, in five families. A customer is in at most one segment per family.

Large shuffles and lookups encode a segment as its index in `SEGMENTS`. Stored tables use its name.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

from ebbwatch.vocabulary import CONTRACT_TYPES, PAYMENT_METHODS


class Segment(NamedTuple):
    family: str
    name: str
    condition: str


SEGMENTS = (
    Segment("demographic", "Male/1", "gender = 'Male' AND senior = 1"),
    Segment("demographic", "Male/0", "gender = 'Male' AND senior = 0"),
    Segment("demographic", "Female/1", "gender = 'Female' AND senior = 1"),
    Segment("demographic", "Female/0", "gender = 'Female' AND senior = 0"),
    Segment("charge", "0-24", "monthly_cost >= 0 AND monthly_cost <= 24"),
    Segment("charge", "24-48", "monthly_cost > 24 AND monthly_cost <= 48"),
    Segment("charge", "48-72", "monthly_cost > 48 AND monthly_cost <= 72"),
    Segment("charge", "72-96", "monthly_cost > 72 AND monthly_cost <= 96"),
    Segment("charge", "96+", "monthly_cost > 96"),
    *(
        Segment("contract", name, f"contract_type = '{name}'")
        for name in CONTRACT_TYPES
    ),
    *(
        Segment("payment", name, f"payment_method = '{name}'")
        for name in PAYMENT_METHODS
    ),
    *(
        Segment("services", str(count), f"amount_services = {count}")
        for count in range(1, 10)
    ),
)

# The customer columns that determine the segment in each family.
FAMILY_COLUMNS = {
    "demographic": ("gender", "senior"),
    "charge": ("monthly_cost",),
    "contract": ("contract_type",),
    "payment": ("payment_method",),
    "services": ("amount_services",),
}
FAMILIES = tuple(FAMILY_COLUMNS)

SEGMENT_KEY = ["family", "segment"]


def segment_numbers(family: str) -> list[int]:
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown family {family!r}. Use one of {', '.join(FAMILIES)}."
        )
    return [index for index, segment in enumerate(SEGMENTS) if segment.family == family]


def segment_no(family: str) -> Column:
    """Return the customer's segment index for a family, or null if no segment matches."""
    cases = " ".join(
        f"WHEN {SEGMENTS[i].condition} THEN {i}" for i in segment_numbers(family)
    )
    return expr(f"CASE {cases} END")


def segment_no_from_names() -> Column:
    """Look up the segment index from the `family` and `segment` columns."""
    cases = " ".join(
        f"WHEN family = '{segment.family}' AND segment = '{segment.name}' THEN {index}"
        for index, segment in enumerate(SEGMENTS)
    )
    return expr(f"CASE {cases} END")


def family_name(index: Column) -> Column:
    return get(_text_array(segment.family for segment in SEGMENTS), index)


def segment_name(index: Column) -> Column:
    return get(_text_array(segment.name for segment in SEGMENTS), index)


def _text_array(values: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(repr, values))})")
