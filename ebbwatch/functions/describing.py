"""Format billing export columns as free-text descriptions.

A flag is true only if it is exactly "Yes". A description is null if any value it embeds is null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    when,
)

from ebbwatch.functions.columns import case_when
from ebbwatch.vocabulary import ADD_ONS

_NO_SERVICE = "None"

# At least one decimal place, with enough optional places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 324


def is_yes(column: str) -> Column:
    return col(column) == "Yes"


def has_add_on(add_on: str) -> Column:
    return is_yes(add_on.replace(" ", "_"))


def is_senior() -> Column:
    return col("senior_citizen") == 1


def lacks_internet() -> Column:
    return col("internet_service") == "No"


def customer_description() -> Column:
    """For example "Female senior with partner and dependents"."""
    dependents = case_when(
        [
            (isnull("dependents"), " and uncertain dependents"),
            (is_yes("dependents") & is_yes("partner"), " and dependents"),
            (is_yes("dependents"), " with dependents"),
        ],
        default="",
    )
    return concat(
        "gender",
        _text_or_empty(is_senior(), " senior"),
        _text_or_empty(is_yes("partner"), " with partner"),
        dependents,
    )


def phone_description() -> Column:
    """For example "Phone service with multiple lines"."""
    lines_suffix = _text_or_empty(is_yes("multiple_lines"), " with multiple lines")
    service = concat(lit("Phone service"), lines_suffix)
    return when(is_yes("phone_service"), service).otherwise(_NO_SERVICE)


def internet_description() -> Column:
    """For example "DSL with online backup, tech support"."""
    add_ons = concat_ws(", ", *(when(has_add_on(add_on), add_on) for add_on in ADD_ONS))
    service = concat(
        "internet_service", _text_or_empty(add_ons != "", " with "), add_ons
    )
    return when(lacks_internet(), _NO_SERVICE).otherwise(service)


def subscription_description() -> Column:
    """For example "Is subscribed for 12 months at a monthly cost of 31.45"."""
    return concat(
        when(is_yes("churn"), "Was").otherwise("Is"),
        lit(" subscribed for "),
        col("tenure").cast("string"),
        lit(" months at a monthly cost of "),
        plain_decimal(col("monthly_charges")),
    )


def contract_description() -> Column:
    """Format the contract terms, e.g. "One year Mailed check paperless billing"."""
    paperless_suffix = _text_or_empty(is_yes("paperless_billing"), " paperless billing")
    return concat("contract", lit(" "), "payment_method", paperless_suffix)


def plain_decimal(number: Column) -> Column:
    """Format a double with minimal digits, a decimal point and no exponent, e.g. 70.0, 0.0002."""
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))


def _text_or_empty(condition: Column, text: str) -> Column:
    return when(condition, text).otherwise("")
