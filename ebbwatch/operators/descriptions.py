"""Generate descriptions from the structured billing export and detect round-trip data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    isnotnull,
    struct,
    when,
)

from ebbwatch.functions import describing
from ebbwatch.functions.columns import flag, alias_columns, total
from ebbwatch.functions.describing import is_yes
from ebbwatch.operators import cleaning
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import TABLE_NAMES, Delivery
from ebbwatch.vocabulary import ADD_ONS

# Export row numbers whose dependents are described as uncertain, regardless of the source value.
UNCERTAIN_ROWS = (100, 500, 1000, 2000, 5000)


def describe_accounts(
    accounts: DataFrame, uncertain_rows: Sequence[int] = UNCERTAIN_ROWS
) -> DataFrame:
    """Replace each account's attributes with five descriptions, preserving any extra columns."""
    dependents = when(~col("row_no").isin(*uncertain_rows), col("dependents"))
    descriptions = {
        "customer_description": describing.customer_description(),
        "phone_description": describing.phone_description(),
        "internet_description": describing.internet_description(),
        "subscription_description": describing.subscription_description(),
        "contract_description": describing.contract_description(),
    }
    passthrough_columns = accounts.drop(*schemas.ACCOUNTS.names).columns
    return accounts.withColumn("dependents", dependents).select(
        *passthrough_columns,
        "customer_id",
        *alias_columns(descriptions),
        "total_charges",
    )


def to_delivery(descriptions: DataFrame) -> Delivery:
    return Delivery(
        *(descriptions.select(schemas.TABLES[name].names) for name in TABLE_NAMES)
    )


def find_round_trip_mismatches(accounts: DataFrame) -> DataFrame:
    """Return one row per account field that changes in a describe-then-parse round trip."""
    expected = _typed_fields()
    parsed = (
        describe_accounts(
            accounts.withColumn("source", struct(alias_columns(expected)))
        )
        .transform(cleaning.parse_customers)
        .transform(cleaning.parse_services)
        .transform(cleaning.parse_contracts)
    )
    mismatches = [when(~equal_null(name, f"source.{name}"), name) for name in expected]
    fields = parsed.select(
        "row_no", explode(array(mismatches)).alias("field"), "customer_id"
    )
    return fields.filter(isnotnull("field"))


def _typed_fields() -> dict[str, Column]:
    """Return expressions that derive the customer table columns directly from an account."""
    phone_lines = flag(is_yes("phone_service")) * (1 + flag(is_yes("multiple_lines")))
    add_ons = total(flag(describing.has_add_on(add_on)) for add_on in ADD_ONS)
    internet_services = when(describing.lacks_internet(), 0).otherwise(1 + add_ons)
    return {
        "churn": flag(is_yes("churn")),
        "gender": col("gender"),
        "senior": flag(describing.is_senior()),
        "partner": flag(is_yes("partner")),
        "dependents": is_yes("dependents").cast("int"),
        "amount_services": phone_lines + internet_services,
        "months_subscribed": col("tenure"),
        "monthly_cost": col("monthly_charges"),
        "contract_type": col("contract"),
        "payment_method": col("payment_method"),
    }
