"""Parse a delivery's free-text descriptions into the typed customer table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnull, lit, struct

from ebbwatch.functions import parsing
from ebbwatch.functions.columns import flag, total
from ebbwatch.operators import skew
from ebbwatch.operators.stacking import count_keys, is_in_all_frames
from ebbwatch.sources import schemas
from ebbwatch.sources.delivery import Delivery
from ebbwatch.sources.storage import checkpoint
from ebbwatch.sources.tables import run_concurrently

# Customer table columns derived from a contract row.
CONTRACT_COLUMNS = (
    "churn",
    "months_subscribed",
    "monthly_cost",
    "total_charges",
    "contract_type",
    "payment_method",
)


def has_id() -> Column:
    return col("customer_id") != ""


def parse_customers(rows: DataFrame) -> DataFrame:
    """Replace `customer_description` with gender and household flags. Uncertain values are null."""
    description = col("customer_description")
    fields = {
        "gender": parsing.gender(description),
        "senior": parsing.phrase_flag(description, "senior"),
        "partner": parsing.phrase_flag(description, "partner"),
        "dependents": parsing.dependents(description),
    }
    return rows.withColumns(fields).drop(description)


def parse_services(rows: DataFrame) -> DataFrame:
    """Replace the phone and internet descriptions with their service counts and the total."""
    phone = col("phone_description")
    internet = col("internet_description")
    fields = {
        "phone_count": parsing.phone_count(phone),
        "internet_count": parsing.internet_count(internet),
    }
    parsed = rows.withColumns(fields).drop(phone, internet)
    return parsed.withColumn(
        "amount_services", col("phone_count") + col("internet_count")
    )


def parse_contracts(rows: DataFrame) -> DataFrame:
    """Replace the raw text of contract rows or messages with `CONTRACT_COLUMNS` and `paperless`."""
    subscription = col("subscription_description")
    contract = col("contract_description")
    fields = {
        "churn": parsing.churn(subscription),
        "months_subscribed": parsing.months_subscribed(subscription),
        "monthly_cost": parsing.monthly_cost(subscription),
        "total_charges": parsing.amount(col("total_text")),
        "contract_type": parsing.contract_type(contract),
        "payment_method": parsing.payment_method(contract),
        "paperless": parsing.phrase_flag(contract, "paperless billing"),
    }
    parsed = rows.withColumnRenamed("total_charges", "total_text").withColumns(fields)
    return parsed.drop(subscription, contract, "total_text")


def parse_delivery(delivery: Delivery) -> Delivery:
    """Parse each table into its subset of the customer columns, dropping rows without an id."""
    customers, services, contracts = (table.filter(has_id()) for table in delivery)
    return Delivery(
        parse_customers(customers),
        parse_services(services).drop("phone_count", "internet_count"),
        parse_contracts(contracts).drop("paperless"),
    )


def materialize_parsed_tables(delivery: Delivery) -> list[DataFrame]:
    """Checkpoint the `parse_delivery` tables so that sampling and joining do not reparse them."""
    jobs = [partial(checkpoint, table) for table in parse_delivery(delivery)]
    return run_concurrently(delivery.customers.sparkSession, jobs)


def clean_delivery(delivery: Delivery, distinct: bool = False) -> DataFrame:
    """Build the typed customer table by inner-joining the three parsed tables on `customer_id`.

    Duplicate ids produce one row per combination. Null `dependents` flags are imputed with the
    truncated mean of the other customers' flags. Text is parsed once, before the join, so long
    notes are never shuffled. With `distinct`, each table is deduplicated before the join, so
    identical rows cannot fan out and the result has no duplicates.
    """
    tables = materialize_parsed_tables(delivery)
    # The truncated mean of a 0/1 flag equals its minimum. A single 0 in the hot-key sample
    # therefore determines the result, and a full scan is only needed if the sample has none.
    min_dependents = F.min("dependents").alias("dependents")

    def get_min_joined_dependents(key_counts: DataFrame) -> int | None:
        return (
            key_counts.filter(is_in_all_frames(tables)).agg(min_dependents).first()[0]
        )

    sampled_counts = skew.sample_key_counts(tables, "customer_id", min_dependents)
    mean = get_min_joined_dependents(sampled_counts)
    if mean != 0:
        mean = get_min_joined_dependents(
            count_keys(tables, "customer_id", min_dependents)
        )
    tables[0] = tables[0].withColumn("dependents", coalesce("dependents", lit(mean)))
    if distinct:
        tables = [table.distinct() for table in tables]
    return skew.join_all(tables, "customer_id", sampled_counts).select(
        schemas.SUBSCRIBERS.names
    )


def fill_with_means(
    rows: DataFrame, columns: Sequence[str], keep_types: bool = True
) -> DataFrame:
    """Impute nulls with the column mean and count each row's imputed values in `filled_count`.

    Integer columns use the mean truncated toward zero, or become doubles if `keep_types` is false.
    All-null columns stay null.
    """
    types = {
        name: rows.schema[name].dataType if keep_types else "double" for name in columns
    }
    means = struct([avg(name).cast(types[name]).alias(name) for name in columns])
    filled = {name: coalesce(name, f"means.{name}") for name in columns}
    filled_count = total(
        flag(isnull(name) & filled[name].isNotNull()) for name in columns
    )
    with_means = rows.withColumn("means", rows.agg(means).scalar())
    return with_means.withColumns({**filled, "filled_count": filled_count}).drop(
        "means"
    )
