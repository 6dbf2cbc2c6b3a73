"""End-to-end tests from raw delivery to tier summary, covering full, staged and resumed runs."""

from collections import Counter

import pytest

from ebbwatch.functions.churn import TIER_BY_POINTS
from ebbwatch.functions.segments import FAMILIES
from ebbwatch.operators import tenure_clusters
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans import cleaning_sql, refit, resumable
from ebbwatch.plans.clustering import label_family
from ebbwatch.plans.end_to_end import STAGES, ChurnPipeline, churn_risk_end_to_end
from ebbwatch.plans.labels import read_cluster_labels, read_labelled_base
from ebbwatch.plans.reports_sql import CHARGE_RANGE_COHORTS, KPIS, HOUSEHOLD_COHORTS
from ebbwatch.plans.resumable import ResumablePipeline
from ebbwatch.plans.resumable_sql import DELIVERY_TIER_SUMMARY
from ebbwatch.plans.risk import write_tiers
from ebbwatch.plans.shared_sql import explode_families_sql, tier
from ebbwatch.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def staged_run(spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("staged")
    for stage in STAGES:
        pipeline = ChurnPipeline(
            spark, odd_dir, f"{base_dir}/cleaned", f"{base_dir}/processed", "parquet"
        )
        pipeline.run([stage])
    return pipeline


def test_stages_read_persisted_upstream_outputs(spark, odd_dir, staged_run):
    assert_matches_sql(
        staged_run.read_customers(), cleaning_sql.CLEAN_CUSTOMERS, odd_dir
    )
    names = "demographic", "charge", "dashboard"
    for name, sql in zip(names, (HOUSEHOLD_COHORTS, CHARGE_RANGE_COHORTS, KPIS)):
        report = spark.read.parquet(f"{staged_run.path('reports')}/{name}")
        assert_matches_sql(report, sql, staged_run.cleaned_dir)

    tier_counts = Counter(
        row.risk_tier.title() for row in staged_run.read_tiers().collect()
    )
    summary = spark.read.parquet(staged_run.path("summary")).collect()
    assert (
        Counter({row.risk_tier: row.customer_count for row in summary}) == tier_counts
    )
    assert sum(row.percentage for row in summary) == pytest.approx(100, abs=0.02)


def test_end_to_end_tiers_match_fitted_cluster_ranges(spark, odd_dir, staged_run):
    expected_sql = f"""
        WITH clean AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id FROM ({cleaning_sql.CLEAN_CUSTOMERS})),
        labelled AS (
            SELECT m.*, cluster_from, cluster_to,
                CASE WHEN center_id IS NOT NULL THEN
                    if(avg(churn) OVER (PARTITION BY center_id) >= 0.5, 'Risk', 'Not Risk')
                END AS risk_label
            FROM {explode_families_sql("clean")} m
            LEFT JOIN '{staged_run.path("labels")}/clusters/*/*.parquet' c
                ON m.family = c.family AND m.segment = c.segment
                AND months_subscribed BETWEEN cluster_from AND cluster_to)
        SELECT customer_id, months_subscribed, family, segment, cluster_from, cluster_to,
            risk_label,
            count(*) FILTER (risk_label = 'Risk') OVER (PARTITION BY row_id)::INT AS risk_points,
            {tier("risk_points")} AS risk_tier
        FROM labelled WHERE churn = 0"""
    assert_matches_sql(churn_risk_end_to_end(spark, odd_dir), expected_sql, odd_dir)


def test_families_can_be_labelled_and_refitted_independently(
    spark, staged_run, tmp_path
):
    customers = staged_run.read_customers()
    labels_dir = tmp_path / "labels"

    def collect_active_labels():
        scorer = RiskScorer(read_cluster_labels(spark, str(labels_dir)))
        return scorer.explain(customers).filter("churn = 0").toArrow()

    for family in FAMILIES:
        label_family(customers, family, str(labels_dir))
    before = collect_active_labels()
    mtimes_before = get_file_mtimes(labels_dir)
    columns = ["customer_id", "risk_points"]
    assert_same_rows(
        table_to_rows(before.select(columns)), staged_run.read_tiers().select(columns)
    )

    with pytest.raises(FileExistsError):
        refit.refit_family(customers, "charge", str(tmp_path), k=1)
    tiers = refit.refit_family(customers, "charge", str(tmp_path), k=1, overwrite=True)
    after = collect_active_labels()
    changed_columns = {
        name for name in after.column_names if after[name] != before[name]
    }
    assert changed_columns == {"charge_label", "risk_points", "risk_tier"}
    assert_same_rows(table_to_rows(after.select(columns)), tiers.select(columns))
    changed_files = mtimes_before.items() ^ get_file_mtimes(labels_dir).items()
    assert all("family=charge" in str(path) for path, _ in changed_files)


def test_refit_reports_labels_and_tiers_before_and_after(spark, data_dir):
    customers, stored_clusters = read_labelled_base(spark, data_dir)
    fitted_clusters = tenure_clusters.fit(customers, ["demographic"]).collect()
    expected = []
    for row in (
        RiskScorer(stored_clusters).explain(customers).filter("churn = 0").collect()
    ):
        months, label = row.months_subscribed, row.demographic_label
        matches = [
            (cluster.cluster_from, cluster.cluster_to, cluster.risk_label)
            for cluster in fitted_clusters
            if cluster.segment == f"{row.gender}/{row.senior}" and months is not None
            if cluster.cluster_from <= months <= cluster.cluster_to
        ] or [(None, None, None)]
        points = row.risk_points - (label == "Risk") + (matches[0][2] == "Risk")
        before = (label, row.risk_points, row.risk_tier)
        after = (points, TIER_BY_POINTS[points])
        expected.append(
            (
                row.customer_id,
                row.gender,
                row.senior,
                months,
                *before,
                *matches[0],
                *after,
            )
        )
    assert_same_rows(refit.refit_family_rebuild_tiers(spark, data_dir), expected)


def test_empty_delivery_produces_zero_counts_for_all_tiers(spark, empty_dir, tmp_path):
    pipeline = ChurnPipeline(
        spark, empty_dir, f"{tmp_path}/cleaned", f"{tmp_path}/processed", "parquet"
    )
    pipeline.run()
    expected = [
        (name, 0, None) for name in ("No Risk", "Low Risk", "Medium Risk", "High Risk")
    ]
    assert table_to_rows(spark.read.parquet(pipeline.path("summary"))) == expected


def test_pipeline_fails_fast_if_downstream_output_exists(spark, odd_dir, tmp_path):
    (tmp_path / "processed" / "summary").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="summary"):
        ChurnPipeline(
            spark, odd_dir, f"{tmp_path}/cleaned", f"{tmp_path}/processed", "parquet"
        ).run()
    assert not (tmp_path / "cleaned").exists()


def test_interrupted_pipeline_resumes_from_completed_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline(raw_dir):
        centers = read_table(spark, odd_dir, "tenure_centers")
        return ResumablePipeline(
            spark, raw_dir, str(tmp_path), centers, "parquet"
        ).summary()

    def write_partial_tiers_and_fail(customers, clusters, path):
        write_tiers(customers.filter("senior = 1"), clusters, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable, "write_tiers", write_partial_tiers_and_fail)
        run_pipeline(odd_dir)
    mtimes_at_failure = get_file_mtimes(tmp_path)

    assert_matches_sql(
        run_pipeline("the raw tables are not read again"),
        DELIVERY_TIER_SUMMARY,
        odd_dir,
    )
    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert mtimes_at_failure.items() <= mtimes_after_resume.items()
    new_files = mtimes_after_resume.keys() - mtimes_at_failure.keys()
    resumed_stages = {path.relative_to(tmp_path).parts[0] for path in new_files}
    assert resumed_stages == {"tiers", "summary"}

    assert_matches_sql(run_pipeline(odd_dir), DELIVERY_TIER_SUMMARY, odd_dir)
    assert get_file_mtimes(tmp_path) == mtimes_after_resume
