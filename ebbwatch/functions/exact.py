"""Sums and means that match decimal arithmetic, regardless of partitioning.

Floating-point sums depend on the order of addition, so a mean on a half-cent boundary can round
either way. Casting every value to decimal fixes this but costs several times as much as the scan.
Instead, sums accumulate in a struct: small whole-cent amounts as integer cents, and other amounts
as integer and fractional parts, each in a wide decimal. Only magnitudes of 10^21 or more, which
could overflow a decimal sum, remain doubles. These structs can be merged for rollups and are
rounded only once, at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    expr,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    signum,
    transform,
    try_divide,
    when,
)

_SUM_FIELD_TYPES = {
    "terms": "bigint",
    "cents": "bigint",
    "whole": "decimal(33,0)",
    "fraction": "decimal(37,25)",
    "huge": "double",
}
SUM_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SUM_FIELD_TYPES.items())}>"

# These limits let each field sum a trillion values without overflow.
_CENTS_LIMIT = "1e4"
_DECIMAL_LIMIT = "1e21"

# Doubles of this magnitude or greater have no fractional part to round.
_ROUNDING_LIMIT = 2.0**52


def exact_sum(column: str, copies: str | None = None) -> Column:
    """Aggregate the non-null values of a numeric column into a `SUM_TYPE` struct.

    `copies` optionally names a frequency column giving the number of times to count each row.
    """
    value = f"double({column})"
    use_cents = (
        f"(abs({value}) <= {_CENTS_LIMIT} AND rint({value} * 100) / 100 = {value})"
    )
    use_double = f"abs({value}) >= {_DECIMAL_LIMIT}"
    use_decimal = f"NOT {use_cents} AND NOT {use_double}"
    high_scale, low_scale = (
        f"cast({value} AS decimal(38,{scale})) % 1" for scale in (25, 13)
    )
    terms = [
        (f"{column} IS NOT NULL", "1L"),
        (use_cents, f"bigint(rint({value} * 100))"),
        (use_decimal, f"cast({value} - {value} % 1 AS decimal(23,0))"),
        (
            use_decimal,
            f"cast(if(abs({value}) < 1e12, {high_scale}, {low_scale}) AS decimal(25,25))",
        ),
        (use_double, value),
    ]
    sum_exprs = []
    for (condition, term), dtype in zip(terms, _SUM_FIELD_TYPES.values()):
        if copies:
            term = f"{term} * cast({copies} AS {'decimal(12,0)' if 'decimal' in dtype else dtype})"
        sum_exprs.append(
            f"zeroifnull(sum(if({condition}, cast({term} AS {dtype}), NULL)))"
        )
    return _build_sum_struct(sum_exprs)


def merge_sums(column: str) -> Column:
    """Aggregate a column of `SUM_TYPE` partial sums."""
    return _build_sum_struct(
        [f"zeroifnull(sum({column}.{name}))" for name in _SUM_FIELD_TYPES]
    )


def subtract_sums(left: str, right: str) -> Column:
    """Subtract the `SUM_TYPE` column `right` from `left`, adding their term counts."""
    signs = {name: "+" if name == "terms" else "-" for name in _SUM_FIELD_TYPES}
    return _build_sum_struct(
        [f"{left}.{name} {sign} {right}.{name}" for name, sign in signs.items()]
    )


def sum_to_double(parts: Column) -> Column:
    """Convert a sum struct to a double, or null if no values were summed."""
    thousandths = floor(parts["fraction"], 3)
    remainder = pmod(parts["fraction"], lit(Decimal("0.001")))
    total = (
        _combine_sum_parts(parts, thousandths).cast("double")
        + remainder.cast("double")
        + parts["huge"]
    )
    return when(parts["terms"] > 0, total)


def rounded_sum(parts: Column) -> Column:
    """Return the sum rounded half up to two decimal places, or null if no values were summed."""
    return _divide_sum_rounded(parts, least(parts["terms"], lit(1)))


def rounded_mean(parts: Column) -> Column:
    """Return the mean rounded half up to two decimal places, or null if no values were summed."""
    return _divide_sum_rounded(parts, parts["terms"])


def percentage(count: Column, total: Column) -> Column:
    """Return the percentage rounded half up to two decimal places, or null if `total` is 0."""
    return _rounded_ratio(count * Decimal(100), total)


def _build_sum_struct(field_exprs: list[str]) -> Column:
    return expr(f"cast(struct({', '.join(field_exprs)}) AS {SUM_TYPE})")


def _combine_sum_parts(parts: Column, thousandths: Column) -> Column:
    return parts["whole"] + (parts["cents"] * Decimal("0.01") + thousandths)


def _divide_sum_rounded(parts: Column, count: Column) -> Column:
    """Divide a sum by `count` and round half up to two decimal places.

    Half cents are multiples of 0.001, so the sum can safely be truncated to three places first.
    """

    def divide_and_round(parts: Column) -> Column:
        lower, upper = (
            _combine_sum_parts(parts, round_fn(parts["fraction"], 3))
            for round_fn in (floor, ceil)
        )
        approx = try_divide(lower.cast("double") + parts["huge"], count)
        exact = _rounded_ratio(when(lower >= 0, lower).otherwise(upper), count)
        use_exact = (parts["huge"] == 0) & (F.abs(approx) < _ROUNDING_LIMIT)
        return when(use_exact, exact).otherwise(F.round(approx, 2))

    # Bind the sum to a lambda argument so it appears once in the query plan, not at every use.
    return transform(array(parts), divide_and_round)[0]


def _rounded_ratio(amount: Column, count: Column) -> Column:
    """Round a ratio via integer division in units of 0.005. Decimal division would round twice."""
    half_hundredths = call_function("div", F.abs(amount), count * Decimal("0.005"))
    hundredths = shiftright(half_hundredths + 1, 1) * signum(amount).cast("bigint")
    return when(count > 0, (hundredths * Decimal("0.01")).cast("double"))
