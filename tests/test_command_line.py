"""End-to-end tests of typical CLI workflows. The landing files are synthetic."""

import pytest

from ebbwatch import cli
from ebbwatch.plans.backfill import OUTPUTS
from ebbwatch.plans.labels import read_labelled_base, write_cluster_labels
from ebbwatch.plans.reports_sql import KPIS
from ebbwatch.plans.updates_sql import MERGED_CUSTOMERS, UPDATED_CUSTOMERS
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.tables import read_table
from ebbwatch.streaming.contracts import LatestContracts
from ebbwatch.streaming.results_sql import LATEST_CONTRACTS
from tests.comparing import assert_matches_sql, assert_same_rows

LANDED_FILES = {
    "customers/first.csv": ["customerID,text", "a,Female senior", "b,Male", 'c,"Male'],
    "customers/second.csv": ["customerID,text", "", ",Male", "b,Female"],
    "services/all.csv": [
        "customerID,phone,internet",
        'a,None,"DSL with x, y"',
        "b,None,DSL",
    ],
    "contracts/all.csv": [
        "customerID,subscription,contract,total",
        "a,Is subscribed for 2 months at a monthly cost of 9.5,One year Mailed check,19",
        "b,Is subscribed for 0 months at a monthly cost of 9.5,One year Mailed check, ",
    ],
}


def test_cli_runs_pipeline_from_export_to_summary(spark, sample_dir, tmp_path, capsys):
    write_csv(
        read_table(spark, sample_dir, "account_extract").drop("row_no"),
        f"{tmp_path}/in.csv",
    )
    raw, cleaned, processed = (
        f"{tmp_path}/{name}" for name in ("raw", "cleaned", "processed")
    )
    cli.main(["export", f"{tmp_path}/in.csv", raw])
    cli.main(["run", raw, cleaned, processed])
    assert "High Risk" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="exists"):
        cli.main(["run", raw, cleaned, processed, "--stages", "summary"])

    cli.main(["resume", raw, f"{tmp_path}/resumed"])
    summary_paths = (f"{tmp_path}/resumed/summary/*/*", f"{processed}/summary")
    assert_same_rows(
        *(spark.read.parquet(path).drop("risk_tier") for path in summary_paths)
    )

    cli.main(["refit", cleaned, processed, "payment", "--clusters", "2", "--overwrite"])
    file_args = [
        "--files",
        "raw/raw_customers.csv",
        "raw/raw_services.csv",
        f"{raw}/raw_contracts.csv",
    ]
    cli.main(
        [
            "score",
            str(tmp_path),
            f"{processed}/labels",
            f"{tmp_path}/scored",
            *file_args,
        ]
    )
    assert_same_rows(
        *map(spark.read.parquet, (f"{tmp_path}/scored", f"{processed}/tiers"))
    )

    cli.main(["query", "dashboard_summary", cleaned, "--output", f"{tmp_path}/figures"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/figures"), KPIS, cleaned)


def test_cli_runs_streaming_job(spark, sample_dir, tmp_path):
    cli.main(["stream", "latest-contracts", sample_dir, str(tmp_path)])
    stored = LatestContracts(spark, sample_dir, str(tmp_path)).result()
    assert_matches_sql(stored, LATEST_CONTRACTS, sample_dir)


def test_cli_loads_validates_and_cleans_landed_files(spark, tmp_path):
    for name, lines in LANDED_FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    raw, validated, cleaned = (
        f"{tmp_path}/{name}" for name in ("raw", "screened", "cleaned")
    )
    cli.main(["load", f"{tmp_path}/landing", raw])
    cli.main(["screen", raw, validated, "--raw-format", "parquet"])
    cli.main(
        [
            "run",
            validated,
            cleaned,
            cleaned,
            "--raw-format",
            "screened",
            "--stages",
            "clean",
        ]
    )

    rejected_rows = [
        ("first.csv", "customers", 4, 'c,"Male', "malformed"),
        ("second.csv", "customers", 3, ",Male", "no_id"),
    ]
    assert_same_rows(spark.read.parquet(f"{raw}/quarantine.parquet"), rejected_rows)
    valid_row = ("a", 0, "Female", 1, 0, 0, 3, 2, 9.5, 19.0, "One year", "Mailed check")
    assert_same_rows(read_table(spark, cleaned, "subscribers"), [valid_row])


@pytest.fixture
def base(spark, odd_dir, tmp_path):
    path = f"{tmp_path}/subscribers.parquet"
    cli.main(["create-base", f"{odd_dir}/subscribers.parquet", path])
    return path


def test_cli_merges_delivery_into_base_table(spark, odd_dir, tmp_path, base):
    cli.main(["merge", odd_dir, base, "--raw-format", "parquet"])
    merged_sql = f"SELECT * EXCLUDE (change) FROM ({MERGED_CUSTOMERS})"
    assert_matches_sql(
        read_table(spark, str(tmp_path), "subscribers"), merged_sql, odd_dir
    )


def test_cli_applies_feed_to_base_table(spark, odd_dir, tmp_path, base):
    cli.main(
        [
            "apply-feed",
            f"{odd_dir}/contract_feed.parquet",
            base,
            f"{tmp_path}/unmatched",
        ]
    )
    updated_sql = f"SELECT * EXCLUDE (feed_id) FROM ({UPDATED_CUSTOMERS})"
    assert_matches_sql(
        read_table(spark, str(tmp_path), "subscribers"), updated_sql, odd_dir
    )


def test_cli_create_base_fails_if_table_exists(odd_dir, base):
    with pytest.raises(SystemExit, match="exists"):
        cli.main(["create-base", f"{odd_dir}/subscribers.parquet", base])


def test_backfill_rerun_overwrites_only_target_delivery(spark, odd_dir, tmp_path):
    write_cluster_labels(
        read_labelled_base(spark, odd_dir).clusters, f"{tmp_path}/labels"
    )
    for name, lines in LANDED_FILES.items():
        (tmp_path / name.replace("/", "-")).write_text("\n".join(lines))

    def run_backfill(delivery_name, customers_stem, *options):
        stems = customers_stem, "services-all", "contracts-all"
        paths = [f"{tmp_path}/{stem}.csv" for stem in stems]
        cli.main(
            [
                "backfill",
                delivery_name,
                *paths,
                f"{tmp_path}/labels",
                f"{tmp_path}/out",
                *options,
            ]
        )

    run_backfill("2025/May", "customers-first")
    run_backfill("", "customers-first")
    with pytest.raises(SystemExit, match="exists"):
        run_backfill("", "customers-second")
    run_backfill("", "customers-second", "--overwrite")

    quarantine, *customer_tables = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in OUTPUTS
    )
    assert_same_rows(
        quarantine.select("delivery", "line_no"), [("2025/May", 4), ("", 3)]
    )
    for stored in customer_tables:
        expected = [("2025/May", "a"), ("2025/May", "b"), ("", "b")]
        assert_same_rows(stored.select("delivery", "customer_id"), expected)
