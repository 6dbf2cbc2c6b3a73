"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.plans.landing_sql import CLASSIFIED_LINES
from ebbwatch.sources import storage
from ebbwatch.sources.schemas import FILE_FIELDS
from ebbwatch.streaming import (
    cleaning,
    contracts,
    landing,
    reports,
    results_sql,
    risk,
    sinks,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows
from tests.tables import (
    make_message,
    make_edge_case_tables,
    make_subscriber,
    write_rows,
    write_tables,
)

SQL_BY_QUERY = {
    landing.stream_csv_landing: results_sql.LINE_COUNTS_BY_FILE,
    cleaning.stream_clean_customers: results_sql.ASSEMBLED_CUSTOMERS,
    contracts.stream_parse_contract_feed: results_sql.CONTRACT_HISTORY,
    contracts.stream_latest_contract: results_sql.LATEST_CONTRACTS,
    contracts.stream_status_changes: results_sql.STATUS_CHANGES,
    reports.stream_dashboard: results_sql.LIVE_SUMMARY_METRICS,
    reports.stream_daily_churned_cohorts: results_sql.DAILY_CHURN_NOTICES,
    risk.stream_risk_scores: results_sql.MESSAGE_SCORES,
}

SQL_BY_JOB = {
    landing.CsvLanding: results_sql.LINE_COUNTS_BY_FILE,
    cleaning.CustomerAssembly: results_sql.ASSEMBLED_CUSTOMERS,
    contracts.ContractHistory: results_sql.CONTRACT_HISTORY,
    contracts.LatestContracts: results_sql.LATEST_CONTRACTS,
    contracts.StatusChanges: results_sql.STATUS_CHANGES,
    reports.LiveDashboard: results_sql.LIVE_SUMMARY_METRICS,
    reports.DailyChurnNotices: results_sql.DAILY_CHURN_NOTICES,
    risk.MessageScores: results_sql.MESSAGE_SCORES,
}


class StreamInputDir:
    """An input directory that simulates streaming sources by adding one file at a time."""

    def __init__(self, base_dir, **static_tables):
        self.data_dir = write_tables(base_dir / "data", **static_tables)
        self.job_dir = str(base_dir / "job")
        self._folder = base_dir / "data"
        self._files = 0

    def land(self, table, rows, days_old=0):
        self._files += 1
        path = self._folder / f"{table}.parquet" / f"{self._files}.parquet"
        write_rows(path, table, rows)
        mtime = path.stat().st_mtime + self._files - timedelta(days_old).total_seconds()
        os.utime(path, (mtime, mtime))

    def job(self, spark, job_type, **options):
        return job_type(spark, self.data_dir, self.job_dir, **options)


def make_edge_case_input(base_dir, job_type):
    """Return an input directory with the static edge-case tables, and a chunk writer.

    Each call to the writer adds one third of every streaming table.
    """
    tables = make_edge_case_tables()
    streaming_tables = {name: tables.pop(name) for name in job_type.inputs}
    source = StreamInputDir(base_dir, **tables)

    def write_chunk(chunk_index, days_old=0):
        for name, rows in streaming_tables.items():
            source.land(name, rows[chunk_index::3], days_old)

    return source, write_chunk


def assert_matches_batch_result(result, job_type, data_dir):
    """Assert that the streaming result matches a batch computation over the full input."""
    if job_type is risk.AdaptiveCenters:
        assert_same_rows(result, brute_force.compute_decayed_centers(data_dir))
    else:
        assert_matches_sql(result, SQL_BY_JOB[job_type], data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_streaming_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("job_type", [*SQL_BY_JOB, risk.AdaptiveCenters])
def test_exactly_once_with_restarts_and_backdated_files(
    spark, tmp_path, monkeypatch, job_type
):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    source, write_chunk = make_edge_case_input(tmp_path, job_type)

    def inject_failure(*_):
        raise InterruptedError("stopped for the test")

    class FailAfterWriteJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            inject_failure()

    write_chunk(0)
    source.job(spark, job_type).catch_up()
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(storage, "create_marker", inject_failure)
        source.job(spark, job_type).catch_up()
    with pytest.raises(StreamingQueryException, match="stopped"):
        source.job(spark, FailAfterWriteJob).catch_up()
    write_chunk(2, days_old=45)
    assert_matches_batch_result(
        source.job(spark, job_type).catch_up(), job_type, source.data_dir
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize(
    "job_type",
    [
        cleaning.CustomerAssembly,
        contracts.StatusChanges,
        reports.LiveDashboard,
        risk.MessageScores,
        risk.AdaptiveCenters,
    ],
)
def test_stream_matches_batch_with_hot_keys_and_no_broadcast(spark, tmp_path, job_type):
    source, write_chunk = make_edge_case_input(tmp_path, job_type)
    for chunk_index in range(3):
        write_chunk(chunk_index)
    result = source.job(spark, job_type).catch_up(files_per_batch=2)
    assert_matches_batch_result(result, job_type, source.data_dir)


def test_csv_landing_routes_lines_to_tables_or_quarantine(spark, tmp_path):
    source, write_chunk = make_edge_case_input(tmp_path, landing.CsvLanding)
    for chunk_index in range(3):
        write_chunk(chunk_index)
    job = source.job(spark, landing.CsvLanding)
    job.catch_up(files_per_batch=2)

    for kind, names in FILE_FIELDS.items():
        fields = ", ".join(
            f"fields[{i}] AS {name}" for i, name in enumerate(names, start=1)
        )
        from_clause = (
            f"FROM {CLASSIFIED_LINES} WHERE status = 'loaded' AND file_kind = '{kind}'"
        )
        assert_matches_sql(
            job.records[kind].read(), f"SELECT {fields} {from_clause}", source.data_dir
        )
    rejected_sql = f"""
        SELECT file_name, file_kind, line_no, line_text, status
        FROM {CLASSIFIED_LINES} WHERE status IN ('malformed', 'no_id')"""
    assert_matches_sql(job.quarantine.read(), rejected_sql, source.data_dir)


def test_late_messages_are_quarantined_without_duplicates(spark, tmp_path):
    source, write_chunk = make_edge_case_input(tmp_path, reports.DailyChurnNotices)
    for chunk_index in (0, 1, 2, 0):
        write_chunk(chunk_index)
    job = source.job(spark, reports.DailyChurnNotices)
    job.catch_up(files_per_batch=2)
    late_sql = "SELECT DISTINCT * FROM contract_feed WHERE received_at > changed_at + INTERVAL 168 HOUR"
    assert_matches_sql(job.late.read(), late_sql, source.data_dir)


def test_late_message_updates_and_retracts_status_changes(spark, tmp_path):
    source = StreamInputDir(tmp_path)

    def process_messages(*messages):
        source.land("contract_feed", list(messages))
        changes = source.job(spark, contracts.StatusChanges).catch_up()
        return sorted(
            table_to_rows(changes.select("feed_id", "change", "previous_feed_id"))
        )

    assert process_messages(make_message(1, 0), make_message(2, 30, "Was")) == [
        (2, "cancelled", 1)
    ]
    assert process_messages(make_message(3, 10)) == [(2, "cancelled", 3)]
    assert process_messages(make_message(4, 20, "Was")) == [(4, "cancelled", 3)]
    assert process_messages(make_message(5, -1, "Was"), make_message(3, 10)) == [
        (1, "returned", 5),
        (4, "cancelled", 3),
    ]


def test_dashboard_shows_baseline_metrics_until_first_message(spark, tmp_path):
    source = StreamInputDir(
        tmp_path, subscribers=[make_subscriber(), make_subscriber(monthly_cost=1e30)]
    )
    (tmp_path / "data" / "contract_feed.parquet").mkdir()
    assert table_to_rows(source.job(spark, reports.LiveDashboard).catch_up()) == [
        (2, 2, 1e30)
    ]
    source.land("contract_feed", [make_message(1, 0)])
    assert table_to_rows(source.job(spark, reports.LiveDashboard).catch_up()) == [
        (1, 1, 20.0)
    ]


def test_running_job_picks_up_new_files(spark, tmp_path):
    source = StreamInputDir(tmp_path)
    source.land("contract_feed", [make_message(1, 5, months=6)])
    job = source.job(spark, contracts.LatestContracts)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        source.land(
            "contract_feed",
            [make_message(2, 9, months=7), make_message(3, 1, months=5)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert table_to_rows(job.result().select("feed_id", "months_subscribed")) == [
        (2, 7)
    ]


def test_scores_are_partitioned_by_tier(spark, odd_dir, tmp_path):
    scores = risk.MessageScores(spark, odd_dir, str(tmp_path)).catch_up()
    high_risk_df = spark.read.parquet(f"{tmp_path}/scores/*/*/risk_tier=High risk")
    assert_same_rows(
        high_risk_df, scores.filter("risk_tier = 'High risk'").drop("risk_tier")
    )


def test_centers_adapt_to_new_messages_with_exponential_decay(spark, tmp_path):
    centers = [
        {
            "center_id": center_id,
            "family": "demographic",
            "segment": "Male/0",
            "center": center,
        }
        for center_id, center in enumerate([10.0, 60.0])
    ]
    source = StreamInputDir(
        tmp_path, subscribers=[make_subscriber()] * 3, tenure_centers=centers
    )

    def update_centers(*messages):
        source.land("contract_feed", list(messages))
        job = source.job(
            spark, risk.AdaptiveCenters, half_life=timedelta(10), period=timedelta(1)
        )
        return job.catch_up().select("center", "customers", "churn_rate", "risk_label")

    unchanged = (60.0, 0.0, None, "Not Risk")
    first = make_message(1, 0, "Was", months=14)
    assert_same_rows(
        update_centers(first, first), [(11.0, 4.0, 0.25, "Not Risk"), unchanged]
    )
    # After two half-lives, the four earlier customers have the combined weight of one new message.
    second = make_message(2, 20, "Was", months=21)
    assert_same_rows(
        update_centers(second, first), [(16.0, 2.0, 0.625, "Risk"), unchanged]
    )
    assert_same_rows(update_centers(second), [(16.0, 2.0, 0.625, "Risk"), unchanged])
    # A message dated 900 years in the future affects only its assigned center.
    future_dated = make_message(3, 900 * 365, months=70)
    expected = [(16.0, 2.0, 0.625, "Risk"), (70.0, 1.0, 0.0, "Not Risk")]
    assert_same_rows(update_centers(future_dated), expected)


def test_center_updates_match_sequential_replay(spark, data_dir):
    assert_matches_batch_result(
        risk.stream_center_updates(spark, data_dir), risk.AdaptiveCenters, data_dir
    )
