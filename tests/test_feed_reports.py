"""Test feed history reports with small event sequences that can be verified by hand."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch.operators import feed_reports
from ebbwatch.plans import feed
from tests.comparing import assert_same_rows
from tests.tables import frame, make_message


def billed(feed_id, day, cost):
    description = f"Is subscribed for 3 months at a monthly cost of {cost}"
    return make_message(feed_id, day, subscription_description=description)


def test_each_monthly_change_produces_one_revenue_movement(spark):
    events = [
        billed(1, 0, "99.0"),
        billed(2, 5, "20.1"),
        billed(3, 35, "30.3"),
        billed(4, 65, "30.3"),
        make_message(5, 95, "Was"),
        billed(6, 125, "25.0"),
        billed(7, 155, "24.5"),
        billed(8, 185, "unknown"),
    ]
    assert_same_rows(
        feed_reports.compute_revenue_movements(
            frame(spark, "contract_feed", events * 2)
        ),
        [
            ("2025-01", "new", 1, 1, 20.1),
            ("2025-02", "raised", 1, 0, 10.2),
            ("2025-04", "cancelled", 1, -1, -30.3),
            ("2025-05", "returned", 1, 1, 25.0),
            ("2025-06", "lowered", 1, 0, -0.5),
            ("2025-07", "unreadable", 1, 0, -24.5),
        ],
    )


def test_movements_reconcile_with_month_end_dashboard(spark, sample_dir):
    running_window = Window.orderBy("report_month")
    totals = feed.monthly_revenue_movements(spark, sample_dir).select(
        "report_month",
        F.sum("active_change").over(running_window),
        F.sum("revenue_change").over(running_window),
    )
    dashboard = feed.month_end_dashboard(spark, sample_dir)
    assert_same_rows(totals.distinct(), dashboard.drop("total_customers"))


def test_win_back_is_attributed_to_cancellation_month(spark):
    status_by_day = {
        0: "Was",
        1: "Is",
        10: "Was",
        40: "Was",
        100: "Is",
        110: "Was",
        201: "Is",
    }
    events = [
        make_message(feed_id, *change)
        for feed_id, change in enumerate(status_by_day.items())
    ]
    messages = frame(
        spark, "contract_feed", [*events, *events, make_message(9, 205, "Was")]
    )
    assert_same_rows(
        feed_reports.compute_win_backs(messages),
        [
            ("2025-01", 1, 1, 1, 1.0, 90.0),
            ("2025-04", 1, 1, 0, 1.0, 91.0),
            ("2025-07", 1, 0, 0, 0.0, None),
        ],
    )
