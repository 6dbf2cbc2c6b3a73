"""Parse typed values from descriptions. Invalid text yields a default or null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nanvl,
    nullif,
    octet_length,
    regexp_extract,
    replace,
)

from ebbwatch.functions.columns import case_when
from ebbwatch.functions.text import classify, contains_any
from ebbwatch.vocabulary import (
    ACTIVE,
    CHURNED,
    CONTRACT_TYPES,
    PAYMENT_METHODS,
    UNKNOWN,
)

# Phrase-to-value mappings in priority order. The first matching entry is used.
STATUS_PHRASES = {"is subscribed": ACTIVE, "was subscribed": CHURNED}
DEPENDENTS_PHRASES = {"uncertain dependents": None, "dependents": 1}
PHONE_PHRASES = {"multiple lines": 2, "phone service": 1}
NO_SERVICE = "none"

# Patterns for tenure and cost in a subscription description, and for a standalone amount. The
# lookbehind anchors matches to the start of a digit sequence, which keeps the search linear.
MONTHS_PATTERN = r"(?<!\d)(\d+)\s+months"
COST_PATTERN = r"monthly cost of\s+(\d+\.\d+)"
AMOUNT_PATTERN = r"\A *(-?\d+(?:\.\d+)?) *\z"


def gender(customer_description: Column) -> Column:
    return classify(customer_description, {"female": "Female"}, "Male")


def phrase_flag(description: Column, phrase: str) -> Column:
    return classify(description, {phrase: 1}, 0)


def dependents(customer_description: Column) -> Column:
    """Parse the dependents flag as 1 or 0, or null for "uncertain dependents"."""
    return classify(customer_description, DEPENDENTS_PHRASES, 0)


def phone_count(phone_description: Column) -> Column:
    return classify(phone_description, PHONE_PHRASES, 0)


def internet_count(internet_description: Column) -> Column:
    """Count the connection and its add-ons: "with" marks the first add-on, commas the rest."""
    without_commas = replace(internet_description, lit(","))
    num_commas = octet_length(internet_description) - octet_length(without_commas)
    return case_when(
        [
            (contains_any(internet_description, NO_SERVICE), 0),
            (num_commas > 0, num_commas + 2),
        ],
        default=1 + phrase_flag(internet_description, "with"),
    )


def churn(subscription_description: Column) -> Column:
    return classify(subscription_description, STATUS_PHRASES)


def months_subscribed(subscription_description: Column) -> Column:
    return _extract_numeric_text(subscription_description, MONTHS_PATTERN).try_cast(
        "int"
    )


def monthly_cost(subscription_description: Column) -> Column:
    return _extract_finite_number(subscription_description, COST_PATTERN)


def amount(field: Column) -> Column:
    """Parse a plain decimal number with optional surrounding spaces. Other text yields null."""
    return _extract_finite_number(field, AMOUNT_PATTERN)


def contract_type(contract_description: Column) -> Column:
    return classify(
        contract_description, {name: name for name in CONTRACT_TYPES}, UNKNOWN
    )


def payment_method(contract_description: Column) -> Column:
    return classify(
        contract_description, {name: name for name in PAYMENT_METHODS}, UNKNOWN
    )


def _extract_numeric_text(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match.

    Returning null avoids the cost of a Java exception from casting an empty string.
    """
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_finite_number(text: Column, pattern: str) -> Column:
    number = _extract_numeric_text(text, pattern).cast("double")
    # Values that overflow a double parse as infinity, and infinity * 0 is NaN. Unlike a
    # CASE expression, this lets Spark evaluate the regex only once.
    return nanvl(number + number * 0, lit(None))
