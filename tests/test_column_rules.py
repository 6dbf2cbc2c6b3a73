"""Edge-case tests for column-level rules. All input strings are synthetic."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, transform

from ebbwatch.functions import (
    churn,
    csv_records,
    describing,
    exact,
    parsing,
    profiles,
    segments,
)
from ebbwatch.operators import cleaning
from ebbwatch.operators.reports import charge_range
from tests.comparing import table_to_rows


def field_values(line):
    return transform(csv_records.split_fields(line), csv_records.field_value)


TEXT_RULES = {
    parsing.gender: {
        None: "Male",
        "Female senior": "Female",
        "FEMALE": "Female",
        "x": "Male",
    },
    parsing.dependents: {
        None: 0,
        "Male and uncertain dependents": None,
        "Male with partner and dependents": 1,
        "no dependents": 1,
    },
    parsing.phone_count: {
        "Phone service with multiple lines": 2,
        "Phone service": 1,
        "None": 0,
    },
    parsing.internet_count: {
        None: 1,
        "None": 0,
        "DSL": 1,
        "DSL with online backup": 2,
        "Fiber optic with a, b": 3,
        "DSL with a, b, c, d, e, f": 7,
        "DSL,,": 4,
    },
    parsing.churn: {
        "Is subscribed": 0,
        "WAS SUBSCRIBED": 1,
        "was subscribed, is subscribed": 0,
    },
    parsing.months_subscribed: {
        None: None,
        "1 month": None,
        "12 MONTHS": None,
        "1.5  months, 7 months": 5,
        "2147483647 months": 2147483647,
        "2147483648 months, 3 months": None,
    },
    parsing.monthly_cost: {
        "monthly cost of 70": None,
        "monthly cost of -70.5": None,
        "monthly cost of\t70.55.": 70.55,
        f"monthly cost of {'9' * 400}.0": None,
    },
    parsing.amount: {
        " ": None,
        " -70.5 ": -70.5,
        "70": 70.0,
        "70\n": None,
        "1e3": None,
    },
    parsing.payment_method: {
        "One year Credit card (automatic) paperless billing": "Credit card (automatic)",
        "mailed check, then electronic check": "Electronic check",
        "Mailed chec\N{KELVIN SIGN}": "Unknown",
        None: "Unknown",
    },
    parsing.contract_type: {"two year or ONE YEAR": "One year", "Prepaid": "Unknown"},
    field_values: {
        "": [None],
        '""': [None],
        " ": [" "],
        '""""': ['"'],
        '"a ""b"""': ['a "b"'],
        'a,"b,""c""",': ["a", 'b,"c"', None],
        'a,"b': None,
        'a,b"': None,
        '"a" ,b': None,
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    },
    csv_records.type_rank: {
        "-007": 0,
        "2147483648": 1,
        "9" * 20: 2,
        "1.5": 2,
        " 1": 3,
        "+1": 3,
    },
}


def apply(spark, rule, values, data_type):
    df = spark.createDataFrame(
        [(value,) for value in values], f"monthly_cost {data_type}"
    )
    return dict(
        table_to_rows(
            df.select("monthly_cost", rule(col("monthly_cost")).alias("result"))
        )
    )


@pytest.mark.parametrize("rule", TEXT_RULES)
def test_text_rule(spark, rule):
    assert apply(spark, rule, TEXT_RULES[rule], "string") == TEXT_RULES[rule]


def test_charge_ranges_have_gaps_and_charge_segments_do_not(spark):
    expected = {
        0.0: ["0-24", "0-24"],
        24.0: ["0-24", "0-24"],
        24.5: ["97+", "24-48"],
        25.0: ["25-48", "24-48"],
        72.9: ["97+", "72-96"],
        96.0: ["73-96", "72-96"],
        96.5: ["97+", "96+"],
        -1.0: ["97+", None],
        None: ["97+", None],
    }

    def range_and_segment(cost):
        return array(
            charge_range(cost), segments.segment_name(segments.segment_no("charge"))
        )

    assert apply(spark, range_and_segment, expected, "double") == expected


def test_risk_points_map_to_tiers(spark):
    tiers = [
        "No risk",
        "Low risk",
        "Low risk",
        "Medium risk",
        "High risk",
        "High risk",
        "Unknown",
    ]
    assert apply(spark, churn.risk_tier, range(7), "int") == dict(enumerate(tiers))


def test_risk_label_requires_at_least_50_percent_churn(spark):
    clusters = spark.createDataFrame(
        [(50, 50), (499, 501), (0, 0)], "churned long, active long"
    )
    labelled = clusters.select(*churn.churn_risk_columns().values())
    assert table_to_rows(labelled) == [
        (0.5, "Risk"),
        (0.499, "Not Risk"),
        (None, "Not Risk"),
    ]


def test_charges_are_formatted_without_scientific_notation(spark):
    rng = random.Random(1)
    values = [0.0, 70.0, 1e7, 1e-4, -1.5e-9]
    values += [rng.uniform(-9, 9) * 10.0**exponent for exponent in range(-12, 15)]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert apply(spark, describing.plain_decimal, values, "double") == expected


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(2)
    groups = [
        [1.005],
        [-1.005],
        [0.01, 0.02],
        [0.1, 0.2, None, -0.3],
        [9999.99, 10000.01, 0.005],
    ]
    groups += [
        [70.35499999999999],
        [-70.35499999999999],
        [70.355, -1e-20],
        [-0.005, 1e-24],
    ]
    groups += [
        [1000000000000.01] * 300 + [-1e12] * 300,
        [1e20, 0.015, -1e20],
        [123456789012345.67],
    ]
    groups += [
        [rng.uniform(-9, 9) * 10.0**power for _ in range(5)] for power in range(-6, 14)
    ]
    groups += [
        [
            rng.randrange(-(10**7), 10**7) / rng.choice([1, 100, 1000])
            for _ in range(size % 7 + 1)
        ]
        for size in range(300)
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    amounts = spark.createDataFrame(rows, "number int, amount double")
    bucket = F.hash("amount") % 2
    partial_sums = amounts.groupBy("number", bucket).agg(
        exact.exact_sum("amount").alias("sum")
    )
    total = exact.merge_sums("sum")
    results = partial_sums.groupBy("number").agg(
        exact.rounded_sum(total), exact.rounded_mean(total)
    )

    def round_half_up(number):
        return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))

    terms = [
        [Decimal(str(value)) for value in values if value is not None]
        for values in groups
    ]
    expected = [
        (i, round_half_up(sum(t)), round_half_up(sum(t) / len(t)))
        for i, t in enumerate(terms)
    ]
    assert sorted(table_to_rows(results)) == expected


@pytest.mark.parametrize(
    ("values", "expected"), [([None], (None, None)), ([4e40, 1.5], (4e40, 2e40))]
)
def test_sums_handle_all_null_input_and_decimal_overflow(spark, values, expected):
    amounts = spark.createDataFrame([(value,) for value in values], "amount double")
    total = exact.exact_sum("amount")
    assert table_to_rows(
        amounts.agg(exact.rounded_sum(total), exact.rounded_mean(total))
    ) == [expected]


def test_exact_sum_supports_row_weights(spark):
    rows = [
        (1000000000000.01, 300),
        (-1e12, 300),
        (0.1234999999999999, 10),
        (0.5, 10**11),
    ]
    amounts = spark.createDataFrame(rows, "amount double, copies bigint")
    total = exact.rounded_sum(exact.exact_sum("amount", copies="copies"))
    assert table_to_rows(amounts.agg(total)) == [(50_000_000_004.23,)]


def test_percentages_round_half_up_even_for_large_counts(spark):
    shares = [(1, 800), (1, 3), (0, 0), (5 * 10**8, 10**13), (5 * 10**8, 10**13 + 1)]
    counts = spark.createDataFrame(shares, "part long, whole long")
    percentages = counts.select(exact.percentage(col("part"), col("whole")))
    assert table_to_rows(percentages) == [(0.13,), (33.33,), (None,), (0.01,), (0.0,)]


@pytest.mark.parametrize(("keep_types", "fill"), [(True, 0), (False, 2 / 3)])
def test_imputed_mean_is_truncated_only_when_keeping_integer_type(
    spark, keep_types, fill
):
    df = spark.createDataFrame(
        [(flag, None) for flag in (1, 0, None, 1)], "flag int, blank int"
    )
    filled = cleaning.fill_with_means(df, ["flag", "blank"], keep_types)
    assert table_to_rows(filled) == [
        (1, None, 0),
        (0, None, 0),
        (fill, None, 1),
        (1, None, 0),
    ]


def test_profile_set_scores_max_risk_points_of_its_members(spark):
    rng = random.Random(3)
    rows = [
        (
            customer,
            rng.choice(["Male", "Female", "x"]),
            rng.randrange(2),
            rng.randrange(11),
        )
        for customer in range(300)
        for _ in range(customer % 4 + 1)
    ]
    risky_segments = {"Male/1", "Female/0", "1", "4", "9"}
    expected = Counter()
    for customer, gender, senior, services in rows:
        points = len({f"{gender}/{senior}", str(services)} & risky_segments)
        expected[customer] = max(expected[customer], points)

    def score_segment(segment_no):
        return lit(int(segments.SEGMENTS[segment_no].name in risky_segments))

    df = spark.createDataFrame(
        rows, "id int, gender string, senior int, amount_services int"
    )
    points = df.groupBy("id").agg(
        profiles.max_risk_points(profiles.collect_profile_set(), score_segment)
    )
    assert dict(table_to_rows(points)) == dict(expected)
