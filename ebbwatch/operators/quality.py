"""Data quality checks for job assumptions: unique customers, parseable text, plausible amounts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.functions import parsing
from ebbwatch.functions.columns import explode_rows, case_when, alias_columns, total
from ebbwatch.functions.text import contains_any
from ebbwatch.operators import sizes, skew
from ebbwatch.operators.cleaning import has_id
from ebbwatch.operators.stacking import count_keys, row_counts, union_all
from ebbwatch.sources.delivery import Delivery
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import ACCEPTED, CONTRACT_TYPES, PAYMENT_METHODS

# Prices change over the years, but not so much that a customer's total is off by this factor.
PLAUSIBLE_FACTOR = 5

# Maps each parsed field to its source column and a predicate that checks the text is recognized.
_FIELD_MATCHERS = {
    "gender": ("customer_description", lambda text: contains_any(text, "male")),
    "phone": (
        "phone_description",
        lambda text: contains_any(text, *parsing.PHONE_PHRASES, parsing.NO_SERVICE),
    ),
    "internet": ("internet_description", lambda text: text.rlike(r"\S")),
    "churn": (
        "subscription_description",
        lambda text: contains_any(text, *parsing.STATUS_PHRASES),
    ),
    "months_subscribed": (
        "subscription_description",
        lambda text: text.rlike(parsing.MONTHS_PATTERN),
    ),
    "monthly_cost": (
        "subscription_description",
        lambda text: text.rlike(parsing.COST_PATTERN),
    ),
    "contract_type": (
        "contract_description",
        lambda text: contains_any(text, *CONTRACT_TYPES),
    ),
    "payment_method": (
        "contract_description",
        lambda text: contains_any(text, *PAYMENT_METHODS),
    ),
    "total_charges": ("total_charges", lambda text: text.rlike(parsing.AMOUNT_PATTERN)),
}


def find_id_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find each table's missing and duplicate ids, marking duplicates as exact copies or conflicts.

    Only the ids are shuffled to find the few candidates. Their rows are then grouped by all
    columns, which spreads a hot key across tasks and leaves only counts to be summed per id.
    """
    dfs = [_fill_null_ids(table) for table in tables.values()]
    is_candidate = ~has_id() | (greatest(lit(0), *row_counts(dfs)) > 1)
    id_counts = count_keys([df.select("customer_id") for df in dfs], "customer_id")
    candidate_ids = checkpoint(id_counts.filter(is_candidate).select("customer_id"))
    prefilter = sizes.make_key_prefilter(candidate_ids, "customer_id")
    variants = union_all(
        prefilter(df)
        .groupBy(df.columns)
        .count()
        .select(lit(name).alias("table_name"), "customer_id", "count")
        for name, df in zip(tables, dfs)
    )
    id_stats = variants.groupBy("table_name", "customer_id").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    problem = case_when(
        [(~has_id(), "missing"), (col("variants") > 1, "conflict")], "copies"
    )
    return id_stats.filter(~has_id() | (col("row_count") > 1)).select(
        "table_name", "customer_id", problem.alias("problem"), "row_count", "variants"
    )


def count_join_losses(delivery: Delivery) -> DataFrame:
    """Count the ids and rows that a delivery's join would drop or fan out, without running it."""
    counts = row_counts(delivery)
    id_counts = count_keys(
        [table.filter(has_id()) for table in delivery], "customer_id"
    )
    presence_flags = [
        (count > 0).alias(f"in_{name}") for name, count in zip(Delivery._fields, counts)
    ]
    return id_counts.groupBy(presence_flags).agg(
        F.count("*").alias("id_count"),
        F.sum(total(counts)).alias("input_rows"),
        count_if(greatest(*counts) > 1).alias("repeated_ids"),
        F.sum(reduce(mul, counts)).alias("joined_rows"),
    )


def profile_parse_fallbacks(delivery: Delivery) -> DataFrame:
    """Profile how often each parsed field's text is null or unrecognized, in one scan per table."""
    profile = union_all(map(_count_fallbacks, delivery))
    fallback_count = col("null_rows") + col("unmatched_rows")
    return profile.withColumn(
        "fallback_share", try_divide(fallback_count, "total_rows")
    )


def _count_fallbacks(table: DataFrame) -> DataFrame:
    return table.agg(
        explode_rows(
            {
                "field": field,
                "total_rows": F.count("*"),
                "null_rows": count_if(isnull(column)),
                "unmatched_rows": count_if(~is_recognized(col(column))),
            }
            for field, (column, is_recognized) in _FIELD_MATCHERS.items()
            if column in table.columns
        )
    )


def find_implausible_amounts(
    customers: DataFrame, factor: float = PLAUSIBLE_FACTOR
) -> DataFrame:
    """Find customers whose tenure, monthly cost and total charges are inconsistent.

    `problem` is "negative" if any of the three is negative, "total_too_low" if tenure times cost
    exceeds `factor` times the total (e.g. a misplaced decimal point), and "total_too_high" for the
    reverse. The current month may or may not have been billed. `implied_cost` is the monthly cost
    that would explain the total.
    """
    months, cost, billed = map(
        col, ("months_subscribed", "monthly_cost", "total_charges")
    )
    problem = case_when(
        [
            (least(months, cost, billed) < 0, "negative"),
            (months * cost - cost > billed * factor, "total_too_low"),
            (billed > (months * cost + cost) * factor, "total_too_high"),
        ]
    )
    diagnostics = {"problem": problem, "implied_cost": try_divide(billed, months)}
    flagged = customers.filter(problem.isNotNull())
    return flagged.select(
        "customer_id", "churn", months, cost, billed, *alias_columns(diagnostics)
    )


def validate_customers(delivery: Delivery) -> DataFrame:
    """Return one row per id with its `status`, `raw_rows` count and, if accepted, its raw fields.

    An id's rows in a table match if their minimum and maximum hashes are equal. One aggregation
    therefore validates every id, however many rows it has, and keeps a single copy of its text.
    """
    table_names = Delivery._fields
    unioned = union_all(
        table.select(
            "customer_id", struct(table.drop("customer_id").columns).alias(name)
        )
        for name, table in zip(table_names, delivery)
    )
    row_hashes = [
        _hash_row(name, unioned.schema[name].dataType.names) for name in table_names
    ]
    aggregated = (
        _fill_null_ids(unioned)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("raw_rows"),
            reduce(
                or_, (F.min(row_hash) != F.max(row_hash) for row_hash in row_hashes)
            ).alias("rows_differ"),
            *(F.min(name).alias(name) for name in table_names),
        )
    )
    status = case_when(
        [
            (~has_id(), "no_id"),
            (reduce(or_, map(isnull, table_names)), "incomplete"),
            (col("rows_differ"), "conflict"),
            (_is_parseable(col("contracts.subscription_description")), ACCEPTED),
        ],
        default="unreadable",
    )
    raw_fields = [
        when(col("status") == ACCEPTED, col(name)[field]).alias(field)
        for name in table_names
        for field in aggregated.schema[name].dataType.names
    ]
    return aggregated.withColumn("status", status).select(
        "customer_id", "status", "raw_rows", *raw_fields
    )


def get_quarantined_rows(delivery: Delivery, validated: DataFrame) -> DataFrame:
    """Return every raw row of the rejected ids, with its `table_name` and validation `status`."""
    raw_rows = union_all(
        table.select(lit(name).alias("table_name"), "*")
        for name, table in delivery.by_table_name().items()
    )
    rejected_ids = validated.filter(col("status") != ACCEPTED).select(
        "customer_id", "status"
    )
    matched = skew.SkewAwareLookup(rejected_ids, "customer_id").join(
        _fill_null_ids(raw_rows), "inner"
    )
    return matched.select(
        "customer_id", "status", *raw_rows.drop("customer_id").columns
    )


def _hash_row(struct_column: str, fields: Sequence[str]) -> Column:
    """Hash a struct's fields and null flags, as xxhash64 skips nulls. A null struct gives null."""
    values = [col(struct_column)[field] for field in fields]
    return when(isnotnull(struct_column), xxhash64(*values, *map(isnull, values)))


def _is_parseable(subscription_description: Column) -> Column:
    return (
        parsing.churn(subscription_description).isNotNull()
        & parsing.months_subscribed(subscription_description).isNotNull()
        & subscription_description.rlike(parsing.COST_PATTERN)
    )


def _fill_null_ids(df: DataFrame) -> DataFrame:
    return df.fillna({"customer_id": ""})
