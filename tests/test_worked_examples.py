"""Test queries on small datasets against hand-calculated results, independent of any SQL."""

import math
from datetime import datetime, timedelta

import pytest

from ebbwatch.functions.segments import SEGMENTS
from ebbwatch.operators import churn_model, segments
from ebbwatch.plans import clustering, feed, quality, retention, risk
from ebbwatch.plans.segments import churn_driver_ranking
from tests.comparing import assert_same_rows
from tests.tables import frame, make_message, make_subscriber, write_tables

# Each segment has one cluster center for short tenures and one for long tenures.
CENTERS = [
    {"center_id": 2 * i + j, "family": family, "segment": name, "center": center}
    for i, (family, name, _) in enumerate(SEGMENTS)
    for j, center in enumerate([10.0, 60.0])
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, subscribers):
        return query(
            spark,
            write_tables(tmp_path, subscribers=subscribers, tenure_centers=CENTERS),
        )

    return run_query


def make_cluster_subscribers(months, num_churned, num_active):
    return [
        make_subscriber(months_subscribed=months, churn=c)
        for c in [1] * num_churned + [0] * num_active
    ]


def test_billing_anomalies(run):
    # For 10 months at 20 per month, valid totals range from 9 * 20 / 5 = 36 to 11 * 20 * 5 = 1100.
    totals = {"a": 35.0, "b": 36.0, "c": 1100.0, "d": 1101.0, "e": -1.0, "f": None}
    rows = [
        make_subscriber(customer_id=cid, total_charges=total)
        for cid, total in totals.items()
    ]
    actual_df = run(quality.billing_anomalies, rows).select(
        "customer_id", "problem", "implied_cost"
    )
    expected = [("a", "total_too_low", 3.5), ("d", "total_too_high", 110.1)]
    assert_same_rows(actual_df, [*expected, ("e", "negative", -0.1)])


def test_segment_drift(spark):
    baseline_df, current_df = (
        frame(
            spark, "subscribers", [make_subscriber(senior=senior) for senior in flags]
        )
        for flags in ([0, 0, 0, 1], [0, 1, 1, 1])
    )
    # With additive smoothing of 0.5 per segment, the shares shift between 0.7 and 0.3.
    psi_term = 0.4 * math.log(7 / 3)
    expected = [
        ("Male/0", 0.75, 0.25, psi_term, 2 * psi_term),
        ("Male/1", 0.25, 0.75, psi_term, 2 * psi_term),
    ]
    drift_df = segments.drift(baseline_df, current_df).filter("family_drift != 0")
    assert_same_rows(drift_df.drop("family"), expected)


def test_late_message_cutoffs(spark, tmp_path):
    delays = [(0, "Is"), (1, "Was"), (2, "Is"), (30, "Was")]
    rows = [
        make_message(
            i, 0, status, received_at=datetime(2025, 1, 1) + timedelta(hours=hours)
        )
        for i, (hours, status) in enumerate(delays)
    ]
    cutoffs_df = feed.late_message_cutoffs(
        spark, write_tables(tmp_path, contract_feed=rows + rows[3:])
    )
    expected = [
        (1, 2, 0.5, 1, 0.5),
        (6, 1, 0.25, 1, 0.5),
        (24, 1, 0.25, 1, 0.5),
        (72, 0, 0, 0, 0),
    ]
    assert_same_rows(cutoffs_df.filter("wait_hours <= 72"), expected)


def test_cluster_silhouette(run):
    rows = [make_subscriber(months_subscribed=months) for months in (8, 12, 50)]
    # Tenures 8 and 12 are 4 apart, and 42 and 38 away from the singleton cluster, which scores 0.
    silhouette = ((1 - 4**2 / 42**2) + (1 - 4**2 / 38**2) + 0) / 3
    actual_df = run(clustering.cluster_silhouette, rows).drop("family", "segment")
    assert_same_rows(actual_df, [(3, 2, 4.0 + 4.0 + 100.0, silhouette)] * 5)


def test_risk_tier_backtest(run):
    # Short-tenure leave-one-out churn rates are 2/3 for active customers and 1/3 for churned ones.
    actual_df = run(
        risk.risk_tier_backtest,
        make_cluster_subscribers(10, 2, 2) + make_cluster_subscribers(60, 3, 0),
    )
    expected = [
        ("No risk", 2, 2, 1.0, 0.4),
        ("Low risk", 0, 0, None, 0.0),
        ("Medium risk", 0, 0, None, 0.0),
        ("High risk", 5, 3, 0.6, 0.6),
    ]
    assert_same_rows(actual_df, expected)


def test_risk_threshold_sweep(run):
    sweep_df = run(
        risk.risk_threshold_sweep,
        make_cluster_subscribers(10, 3, 7) + make_cluster_subscribers(60, 4, 1),
    )
    high_risk_df = sweep_df.filter("risk_tier = 'High risk'").drop("risk_tier")
    assert_same_rows(
        high_risk_df, list(zip(range(10, 100, 10), [8, 8, 8, 1, 1, 1, 1, 1, 0]))
    )


def test_high_risk_call_list(run):
    costs = [("b", 15.0), ("a", 15.0), ("d", 5.0), ("d", 22.0), ("e", None)]
    rows = [make_subscriber(customer_id=cid, monthly_cost=cost) for cid, cost in costs]
    call_list_df = run(
        risk.high_risk_call_list,
        rows + make_cluster_subscribers(10, 5, 0) + make_cluster_subscribers(60, 0, 1),
    )
    expected = [
        (1, "d", 22.0, 5),
        (2, "a", 15.0, 5),
        (3, "b", 15.0, 5),
        (4, "e", None, 4),
    ]
    assert_same_rows(call_list_df.drop("payment_method"), expected)


def test_revenue_forecast(run):
    # The month-3 hazard rate is 1/2. The customer with a 1-month tenure reaches it in two months.
    forecast_df = run(
        retention.revenue_forecast,
        make_cluster_subscribers(1, 0, 1) + make_cluster_subscribers(3, 1, 1),
    )
    expected = [
        (1, 2.0, 40.0),
        *((months_ahead, 1.5, 30.0) for months_ahead in range(2, 13)),
    ]
    assert_same_rows(forecast_df.drop("contract_type"), expected)


def test_churn_probability_keeps_decreasing_for_very_long_tenures(spark):
    train_df = frame(
        spark,
        "subscribers",
        make_cluster_subscribers(2, 30, 10) + make_cluster_subscribers(70, 5, 40),
    )
    accounts_df = frame(
        spark, "subscribers", [make_subscriber(months_subscribed=m) for m in (120, 240)]
    )
    long_tenure, longer_tenure = churn_model.with_churn_probability(
        accounts_df, train_df
    ).collect()
    assert longer_tenure.churn_probability < long_tenure.churn_probability


@pytest.mark.usefixtures("quiet_and_busy")
def test_contract_history_periods(spark, tmp_path):
    # Covers periods within one hour and across hour boundaries. Message 9 corrects message 1.
    status_by_minute = {
        0: "Is",
        1: "Was",
        2: "Was",
        3: "Is",
        4: "Was",
        5: "Is",
        70: "Is",
        200: "Is",
    }
    rows = [
        make_message(i, minute / 1440, status)
        for i, (minute, status) in enumerate(status_by_minute.items())
    ]
    rows += [make_message(8, 201 / 1440, "Was"), make_message(9, 1 / 1440), rows[0]]
    periods_df = feed.contract_history_periods(
        spark, write_tables(tmp_path, contract_feed=rows)
    )
    start_times = [
        datetime(2025, 1, 1) + timedelta(minutes=minute)
        for minute in (0, 2, 3, 4, 5, 201)
    ]
    expected = zip(
        start_times,
        [*start_times[1:], None],
        [0, 2, 3, 4, 5, 8],
        [0, 1] * 3,
        [2, 1, 1, 1, 3, 1],
    )
    actual_df = periods_df.select(
        "valid_from", "valid_to", "feed_id", "churn", "messages"
    )
    assert_same_rows(actual_df, list(expected))


@pytest.mark.usefixtures("quiet_and_busy")
def test_periods_spanning_hours_preserve_boundaries_and_message_counts(spark, tmp_path):
    # Each hour starts with the previous hour's last status. Hours 1 and 3 revert to their first.
    hourly_statuses = [
        "Is Was Is Is",
        "Is",
        "Is Is Was Was Is Was Is",
        "Is Was",
        "Was Was",
    ]
    events = [
        (60 * hour + minute, status)
        for hour, statuses in enumerate(hourly_statuses, start=22)
        for minute, status in enumerate(statuses.split())
    ]
    rows = [
        make_message(i, minute / 1440, status)
        for i, (minute, status) in enumerate(events)
    ]
    periods_df = feed.contract_history_periods(
        spark, write_tables(tmp_path, contract_feed=rows)
    )
    first_feed_ids = [0, 1, 2, 7, 9, 10, 11, 13]
    message_counts = [1, 1, 5, 2, 1, 1, 2, 3]
    start_times = [rows[i]["changed_at"] for i in first_feed_ids]
    actual_df = periods_df.select("valid_from", "valid_to", "feed_id", "messages")
    assert_same_rows(
        actual_df,
        list(
            zip(start_times, [*start_times[1:], None], first_feed_ids, message_counts)
        ),
    )


@pytest.mark.usefixtures("quiet_and_busy")
def test_periods_handle_duplicate_messages_and_missing_fields(spark, tmp_path):
    # The missing values in these messages are synthetic. A null timestamp sorts first.
    null_descriptions = {"subscription_description": None, "contract_description": None}
    rows = [
        make_message(0, 0, changed_at=None),
        make_message(1, 1),
        make_message(2, 2, **null_descriptions),
        make_message(3, 3, **null_descriptions),
        make_message(4, 4, customer_id=None),
        make_message(5, 5, customer_id=""),
    ]
    periods_df = feed.contract_history_periods(
        spark, write_tables(tmp_path, contract_feed=rows * 2)
    )
    timestamps = [row["changed_at"] for row in rows]
    default_values = (0, 20.0, "Month-to-month", "Mailed check")
    expected = [
        ("c", None, timestamps[2], 0, *default_values, 2),
        ("c", timestamps[2], None, 2, None, None, "Unknown", "Unknown", 2),
        ("", timestamps[5], None, 5, *default_values, 1),
    ]
    assert_same_rows(periods_df, expected)


def test_churn_driver_ranking(run):
    # `senior` predicts churn perfectly; `partner` identifies only one of the two churned customers.
    flags = [(0, 0), (0, 0), (1, 0), (1, 1)]
    rows = [
        make_subscriber(churn=churn, senior=churn, partner=partner)
        for churn, partner in flags
    ]
    info_gain = 1 - 0.75 * (math.log2(3) - 2 / 3)
    expected = [
        ("senior", 2, 1.0, 1.0, 1),
        ("partner", 2, info_gain, info_gain, 2),
        ("gender", 1, 0, 0, 3),
    ]
    ranking_df = run(churn_driver_ranking, rows)
    assert_same_rows(
        ranking_df.filter("attribute IN ('senior', 'partner', 'gender')"), expected
    )
