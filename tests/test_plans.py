"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from ebbwatch.operators import (
    cleaning,
    feed,
    labels,
    quality,
    reports,
    segments,
    updates,
)
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.labels import read_labelled_base
from ebbwatch.plans.risk import write_tiers
from ebbwatch.sources.delivery import Delivery, read_delivery
from ebbwatch.sources.tables import read_table
from tests.tables import RESELLER, frame, make_message


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_report_pushes_down_churn_filter_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        reports.summarize_charge_range_cohorts(
            read_table(spark, sample_dir, "subscribers")
        )
    )
    assert "EqualTo(churn,1)" in plan
    assert (
        "ReadSchema: struct<churn:int,months_subscribed:int,monthly_cost:double>"
        in plan
    )


@pytest.mark.parametrize(
    "report",
    [reports.billing_cohorts, reports.cohort_subtotals, segments.tenure_histogram],
)
def test_multiple_groupings_share_one_scan(spark, sample_dir, plan_of, report):
    assert (
        plan_of(report(read_table(spark, sample_dir, "subscribers"))).count(
            "ReadSchema"
        )
        == 1
    )


def test_cleaning_shuffles_each_table_once_without_descriptions(
    cluster, sample_dir, plan_of
):
    plan = plan_of(cleaning.clean_delivery(read_delivery(cluster, sample_dir)))
    shuffles = get_shuffled_columns(plan)
    assert len(shuffles) == 3
    assert not any(
        name.endswith("description") for columns in shuffles for name in columns
    )
    assert "Python" not in plan


def test_scoring_does_not_shuffle_customers(cluster, sample_dir, plan_of):
    customers, clusters = read_labelled_base(cluster, sample_dir)
    plan = plan_of(RiskScorer(clusters).score_active(customers))
    assert get_shuffled_columns(plan) == []
    assert "EqualTo(churn,0)" in plan


@pytest.mark.usefixtures("nothing_fits")
def test_labels_are_not_broadcast_above_threshold(cluster, sample_dir, plan_of):
    customers, clusters = read_labelled_base(cluster, sample_dir)
    assert "Broadcast" not in plan_of(RiskScorer(clusters).score_active(customers))


def test_latest_contracts_applies_partial_window_group_limit(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        feed.latest_contracts(read_table(spark, sample_dir, "contract_feed"))
    )
    assert "row_number(), 1, Partial" in plan


def test_tier_filter_prunes_partitions(spark, sample_dir, tmp_path, plan_of):
    tiers = write_tiers(*read_labelled_base(spark, sample_dir), f"{tmp_path}/tiers")
    plan = plan_of(tiers.filter("risk_tier = 'High risk'"))
    assert re.search(r"PartitionFilters: .*High risk", plan)


def test_labels_and_reports_each_scan_customers_once(spark, sample_dir, plan_of):
    customers, clusters = read_labelled_base(spark, sample_dir)
    assert (
        plan_of(labels.assign_all_labels(customers, clusters)).count("ReadSchema") == 1
    )
    report_dfs = reports.build_all_reports(customers).values()
    assert not any("ReadSchema" in plan_of(report) for report in report_dfs)


def test_merging_small_delivery_does_not_shuffle_existing_rows(
    cluster, sample_dir, plan_of
):
    existing = read_table(cluster, sample_dir, "subscribers")
    assert (
        get_shuffled_columns(
            plan_of(updates.merge_customers(existing, existing.limit(5)))
        )
        == []
    )


def test_cleaning_deduplicates_before_joining(spark):
    names = "raw_customers", "raw_services", "raw_contracts"
    duplicates = Delivery(
        *(frame(spark, name, [{"customer_id": "a"}] * 20_000) for name in names)
    )
    assert cleaning.clean_delivery(duplicates, distinct=True).count() == 1


def test_monthly_states_do_not_shuffle_descriptions(spark, sample_dir, plan_of):
    plan = plan_of(
        feed.get_monthly_states(read_table(spark, sample_dir, "contract_feed"))
    )
    assert not any(
        "description" in name for names in get_shuffled_columns(plan) for name in names
    )


def test_validity_periods_do_not_shuffle_redundant_columns(spark, sample_dir, plan_of):
    periods = feed.build_validity_periods(
        read_table(spark, sample_dir, "contract_feed")
    )
    required_columns = {*periods.columns, "changed_at", "terms", "part"}
    assert set().union(*get_shuffled_columns(plan_of(periods))) <= required_columns


def test_validity_periods_sort_once_per_stage_without_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        feed.build_validity_periods(read_table(spark, sample_dir, "contract_feed"))
    )
    assert "Aggregate" not in plan
    assert plan.count(") Sort") == len(get_shuffled_columns(plan)) + 1


def test_validity_periods_reshuffle_only_hot_key_messages(cluster, plan_of):
    cold_rows = [
        make_message(i, i / 100, customer_id=str(i % 3000)) for i in range(9000)
    ]
    hot_rows = [
        make_message(i, i / 100, customer_id=RESELLER) for i in range(9000, 14_000)
    ]
    periods = feed.build_validity_periods(
        frame(cluster, "contract_feed", cold_rows + hot_rows)
    )
    assert len(periods.collect()) == 3001
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=(.*)\)", plan_of(periods))
    assert (
        len(cold_rows + hot_rows)
        <= sum(map(float, row_counts))
        <= len(cold_rows) + 3 * len(hot_rows)
    )


def test_validation_aggregates_each_description_once(spark, sample_dir, plan_of):
    plan = plan_of(quality.validate_customers(read_delivery(spark, sample_dir)))
    assert "partial_min(contracts" in plan and "partial_max(contracts" not in plan
