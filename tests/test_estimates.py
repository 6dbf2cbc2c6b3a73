"""Test approximate aggregates against exact results, and the churn model against unseen outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import explode, lit, sequence

from ebbwatch.operators import churn_model
from ebbwatch.operators.feed_reports import estimate_distinct_customers
from ebbwatch.operators.segments import PERCENTILES
from ebbwatch.plans import feed, retention, segments
from ebbwatch.plans.shared_sql import segment_members_sql, typed_contracts_sql
from ebbwatch.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows, run_sql
from tests.tables import frame, make_message, make_subscriber


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir", "empty_dir"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups_sql = f"""
        SELECT family, segment, churn, measure, list(amount ORDER BY amount)
        FROM {segment_members_sql("subscribers")} UNPIVOT (amount FOR measure IN (monthly_cost, total_charges))
        WHERE churn IS NOT NULL GROUP BY ALL"""
    amounts = {
        tuple(group): values
        for *group, values in table_to_rows(run_sql(groups_sql, data_dir))
    }
    rows = table_to_rows(segments.approx_charge_quantiles(spark, data_dir))
    estimates = {row[:5]: row[5:] for row in rows}

    assert len(rows) == len(amounts) * len(PERCENTILES)
    for group, values in amounts.items():
        counts, quantiles = zip(
            *(estimates[*group, percentile] for percentile in PERCENTILES)
        )
        assert set(counts) == {len(values)}
        assert list(quantiles) == sorted(quantiles)
        for percentile, estimate in zip(PERCENTILES, quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile * len(values) / 100
                <= max_rank + tolerance
            )


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(month, 'All') AS report_month, count(*) AS feed_rows,
            count(DISTINCT customer_id) AS customers,
            count(DISTINCT customer_id) FILTER (churn = 1) AS churned_customers
        FROM (
            SELECT *, strftime(changed_at, '%Y-%m') AS month
            FROM {typed_contracts_sql("contract_feed")})
        GROUP BY ROLLUP (month)"""
    assert_matches_sql(
        feed.approx_distinct_customers(spark, data_dir), exact_sql, data_dir
    )


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    ids = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    messages = frame(spark, "contract_feed", [make_message(1, 0, "Was")]).withColumn(
        "customer_id", ids
    )
    baseline, with_duplicates = (
        sorted(table_to_rows(estimate_distinct_customers(df).drop("feed_rows")))
        for df in (messages, messages.union(messages).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[-1] == (
        "All",
        pytest.approx(100_000, rel=0.03),
        pytest.approx(100_000, rel=0.03),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir"])
def test_churn_model_outperforms_contract_type_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    outcomes_sql = """
        SELECT row_no, (churn = 'Yes')::INT AS outcome,
            coalesce(rate, (SELECT avg(churn) FROM subscribers)) AS contract_rate
        FROM account_extract LEFT JOIN (
            SELECT contract_type AS contract, avg(churn) AS rate FROM subscribers GROUP BY ALL
        ) USING (contract)
        WHERE churn IN ('Yes', 'No')"""
    predictions = retention.churn_probability_model(spark, data_dir).toPandas()
    accounts = (
        run_sql(outcomes_sql, data_dir)
        .to_pandas()
        .merge(predictions, validate="one_to_one")
    )
    model_brier, baseline_brier = (
        ((accounts[prediction_col] - accounts["outcome"]) ** 2).mean()
        for prediction_col in ("churn_probability", "contract_rate")
    )
    assert model_brier < baseline_brier


def test_predictions_are_deterministic_and_cover_all_accounts(spark, odd_dir):
    first, second = (
        table_to_rows(retention.churn_probability_model(spark, odd_dir))
        for _ in range(2)
    )
    assert sorted(first) == sorted(second)
    assert all(0 < probability < 1 for *_, probability in first)
    accounts = run_sql("SELECT row_no, customer_id FROM account_extract", odd_dir)
    assert_same_rows([row[:2] for row in first], table_to_rows(accounts))


@pytest.mark.parametrize(
    ("churns", "expected"), [([None], 0.5), ([0, 0], 0.0), ([1, None], 1.0)]
)
def test_single_class_or_unlabelled_training_data_predicts_constant(
    spark, churns, expected
):
    customers = frame(
        spark, "subscribers", [make_subscriber(churn=churn) for churn in churns]
    )
    scored = churn_model.with_churn_probability(customers.drop("churn"), customers)
    assert {row.churn_probability for row in scored.collect()} == {expected}


def test_account_outcomes_do_not_leak_into_predictions(spark, odd_dir):
    customers = read_table(spark, odd_dir, "subscribers")
    accounts = frame(
        spark, "subscribers", [make_subscriber(churn=churn) for churn in (0, 1, None)]
    )
    scored = churn_model.with_churn_probability(accounts, customers)
    assert len({row.churn_probability for row in scored.collect()}) == 1


def test_calibration_compares_predicted_and_observed_churn_per_bin(spark, odd_dir):
    outcomes = dict(
        table_to_rows(run_sql("SELECT row_no, churn FROM account_extract", odd_dir))
    )
    bins = defaultdict(list)
    for row_no, _, probability in table_to_rows(
        retention.churn_probability_model(spark, odd_dir)
    ):
        if outcomes[row_no] in ("Yes", "No"):
            bins[min(int(probability * 10), 9)].append(
                (probability, outcomes[row_no] == "Yes")
            )
    expected = [
        (
            bin_index / 10,
            len(rows),
            *map(fmean, zip(*rows)),
            fmean((p - churned) ** 2 for p, churned in rows),
        )
        for bin_index, rows in bins.items()
    ]
    assert len(expected) > 3
    assert_same_rows(retention.churn_model_calibration(spark, odd_dir), expected)
