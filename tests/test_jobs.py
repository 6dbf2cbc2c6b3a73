"""Test batch job outputs and rerun behaviour."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from ebbwatch.functions.churn import TIERS
from ebbwatch.functions.segments import FAMILIES
from ebbwatch.operators.cleaning import clean_delivery
from ebbwatch.operators.descriptions import to_delivery
from ebbwatch.plans import (
    cleaning,
    cleaning_sql,
    clustering,
    export,
    export_sql,
    labels,
    labels_sql,
    landing,
    landing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    risk,
    updates,
)
from ebbwatch.sources import schemas
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.delivery import (
    TABLE_NAMES,
    Delivery,
    read_delivery,
    write_csv_delivery,
)
from ebbwatch.sources.tables import read_table
from ebbwatch.sources.versions import SnapshotTable
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows
from tests.tables import frame, make_subscriber


def read_rows_in_file_order(directory: Path) -> list[dict]:
    parts = sorted(directory.glob("*.parquet"))
    return [row for part in parts for row in pq.read_table(part).to_pylist()]


def test_exported_descriptions_round_trip_through_csv(spark, data_dir, tmp_path):
    accounts_path = f"{tmp_path}/accounts.csv"
    raw_dir = f"{tmp_path}/raw"
    write_csv(read_table(spark, data_dir, "account_extract"), accounts_path)
    descriptions = export.export_descriptions(spark, accounts_path, raw_dir)
    assert_matches_sql(descriptions, export_sql.DESCRIPTIONS, data_dir)
    reloaded = read_delivery(spark, raw_dir, "csv")
    for stored, table in zip(reloaded, to_delivery(descriptions)):
        assert_same_rows(stored, table)


def test_csv_delivery_is_cleaned(spark, data_dir, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    path = f"{tmp_path}/clean"
    write_csv_delivery(read_delivery(spark, data_dir), raw_dir)
    cleaning.write_clean_table(spark, raw_dir, path)
    assert_matches_sql(spark.read.parquet(path), cleaning_sql.CLEAN_CUSTOMERS, data_dir)
    with pytest.raises(FileExistsError):
        cleaning.write_clean_table(spark, raw_dir, path)


@pytest.mark.parametrize(
    ("others", "fill"),
    [(["dependents", "dependents", ""], 0), (["dependents"], 1), ([], None)],
)
def test_uncertain_dependents_are_imputed_from_joined_customers_only(
    spark, others, fill
):
    descriptions = dict(enumerate(["uncertain dependents", *others]))
    customers = [
        {"customer_id": str(customer_id), "customer_description": text}
        for customer_id, text in {**descriptions, "not in the other tables": ""}.items()
    ]
    ids = [{"customer_id": str(customer_id)} for customer_id in descriptions]
    delivery = Delivery(*map(partial(frame, spark), TABLE_NAMES, [customers, ids, ids]))
    assert (
        clean_delivery(delivery).filter("customer_id = '0'").first().dependents == fill
    )


def test_landed_lines_are_split_into_raw_tables_and_quarantine(
    spark, odd_dir, tmp_path
):
    landing.load_raw_tables(read_table(spark, odd_dir, "csv_lines"), str(tmp_path))
    for kind, table in read_delivery(spark, str(tmp_path))._asdict().items():
        loaded_sql = f"""
            FROM ({landing_sql.LINE_LEDGER}) WHERE status = 'loaded' AND file_kind = '{kind}'"""
        assert_matches_sql(
            table, f"SELECT {', '.join(table.columns)} {loaded_sql}", odd_dir
        )
    rejected_sql = f"""
        SELECT file_name, file_kind, line_no, line_text, status
        FROM {landing_sql.CLASSIFIED_LINES}
        WHERE status IN ('malformed', 'no_id') AND file_kind IN {Delivery._fields}"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantine.parquet"), rejected_sql, odd_dir
    )


def test_validation_writes_each_raw_row_as_accepted_or_quarantined(
    spark, odd_dir, tmp_path
):
    quality.validate_delivery(read_delivery(spark, odd_dir), str(tmp_path))
    validated_sql = (
        f"(SELECT customer_id, status FROM ({quality_sql.VALIDATED_CUSTOMERS}))"
    )
    accepted_sql = f"""
        SELECT DISTINCT * EXCLUDE (status)
        FROM {validated_sql}
        NATURAL JOIN raw_customers NATURAL JOIN raw_services NATURAL JOIN raw_contracts
        WHERE status = 'accepted'"""
    raw_rows_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS table_name, * REPLACE (coalesce(customer_id, '') AS customer_id) "
        f"FROM {name}"
        for name in TABLE_NAMES
    )
    quarantined_sql = (
        f"FROM {validated_sql} NATURAL JOIN ({raw_rows_sql}) WHERE status <> 'accepted'"
    )
    stored = spark.read.parquet(f"{tmp_path}/customers/status=accepted")
    assert_matches_sql(stored.drop("raw_rows"), accepted_sql, odd_dir)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantine"), quarantined_sql, odd_dir
    )


def test_validated_delivery_is_readable_with_no_accepted_rows(
    spark, empty_dir, tmp_path
):
    quality.validate_delivery(read_delivery(spark, empty_dir), str(tmp_path))
    assert clean_delivery(read_delivery(spark, str(tmp_path), "screened")).isEmpty()


def test_reports_are_written_in_sort_order(spark, odd_dir, tmp_path):
    reports.write_all_reports(read_table(spark, odd_dir, "subscribers"), str(tmp_path))
    sorted_by_count = ["contract", "payment", "contract_payment", "demographic"]
    sort_columns = dict.fromkeys(sorted_by_count, "customer_count")
    for name, column in {**sort_columns, "charge": "charge_range"}.items():
        values = [row[column] for row in read_rows_in_file_order(tmp_path / name)]
        assert len(values) > 3 and values == sorted(values, reverse=True)
    assert len(read_rows_in_file_order(tmp_path / "dashboard")) == 1
    payment_sql = f"""
        SELECT * EXCLUDE (report, contract_type)
        FROM ({reports_sql.BILLING_COHORTS}) WHERE report = 'payment'"""
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/payment"), payment_sql, odd_dir)


def test_family_labels_are_written_with_their_shares(spark, odd_dir, tmp_path):
    clustering.label_family(
        read_table(spark, odd_dir, "subscribers"), "payment", str(tmp_path)
    )
    stored = read_rows_in_file_order(tmp_path / "customers" / "family=payment")
    counts = Counter(row["risk_label"] for row in stored)
    expected = [
        (label, count, round(100 * count / counts.total(), 2), "payment")
        for label, count in counts.items()
    ]
    assert len(expected) == 2
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shares"), expected)


def test_each_label_family_partition_is_readable(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/labels"
    labels.write_labels(*labels.read_labelled_base(spark, odd_dir), output_dir)
    for family in FAMILIES:
        family_sql = f"""
            SELECT * EXCLUDE (family)
            FROM ({labels_sql.CUSTOMER_LABELS}) WHERE family = '{family}'"""
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/customers/family={family}"),
            family_sql,
            odd_dir,
        )
    shares = spark.read.parquet(f"{output_dir}/shares")
    reordered = shares.select("family", *shares.drop("family").columns)
    assert_matches_sql(reordered, labels_sql.LABEL_SHARES, odd_dir)


def test_each_tier_partition_is_readable_even_when_empty(spark, odd_dir, tmp_path):
    customers = frame(spark, "subscribers", [make_subscriber(months_subscribed=None)])
    path = f"{tmp_path}/tiers"
    risk.write_tiers(
        customers, labels.read_labelled_base(spark, odd_dir).clusters, path
    )
    tiers = [spark.read.parquet(risk.tier_path(path, tier)) for tier in TIERS]
    assert [tier.count() for tier in tiers] == [1, 0, 0, 0]
    assert all(tier.columns == [*customers.columns, "risk_points"] for tier in tiers)


JOBS = {
    "billing": lambda base: partial(reports.write_billing_reports, base.customers),
    "demographic": lambda base: partial(
        reports.write_demographic_report, base.customers
    ),
    "charge": lambda base: partial(reports.write_charge_report, base.customers),
    "dashboard": lambda base: partial(reports.write_dashboard, base.customers),
    "family": lambda base: partial(clustering.label_family, base.customers, "contract"),
    "labels": lambda base: partial(labels.write_labels, *base),
    "tiers": lambda base: partial(risk.write_tiers, *base),
    "summary": lambda base: partial(
        risk.write_summary,
        base.customers.withColumn("risk_tier", lit("No risk")),
        base.customers,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_replaced_only_with_overwrite(spark, sample_dir, tmp_path, name):
    job = JOBS[name](labels.read_labelled_base(spark, sample_dir))
    job(f"{tmp_path}/out")
    original_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(FileExistsError):
        job(f"{tmp_path}/out")
    assert set(tmp_path.rglob("*.parquet")) == original_files
    job(f"{tmp_path}/out", overwrite=True)
    all_files = set(tmp_path.rglob("*.parquet"))
    archived_files = {path for path in all_files if ".until-" in str(path)}
    assert all_files > archived_files and all_files.isdisjoint(original_files)
    assert {path.name for path in archived_files} == {
        path.name for path in original_files
    }


def test_reads_exclude_overwritten_partitions(spark, odd_dir, tmp_path):
    base = labels.read_labelled_base(spark, odd_dir)
    output_dir = f"{tmp_path}/labels"
    labels.write_labels(*base, output_dir)
    rewritten = labels.write_labels(*base, output_dir, overwrite=True)
    assert_matches_sql(rewritten, labels_sql.CUSTOMER_LABELS, odd_dir)


@pytest.mark.parametrize(
    ("job", "table", "output"),
    [
        (reports.write_billing_reports, "subscribers", "payment"),
        (
            lambda df, path: clustering.label_family(df, "charge", path),
            "subscribers",
            "shares/family=charge",
        ),
        (landing.load_raw_tables, "csv_lines", "quarantine.parquet"),
    ],
)
def test_job_fails_before_reading_input_if_output_exists(
    spark, odd_dir, tmp_path, job, table, output
):
    (tmp_path / output).mkdir(parents=True)
    failing_df = read_table(spark, odd_dir, table).filter(
        raise_error("was read").isNull()
    )
    with pytest.raises(FileExistsError, match=output):
        job(failing_df, str(tmp_path))


@pytest.fixture
def standing(spark, odd_dir, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/standing")
    table.replace(read_table(spark, odd_dir, "subscribers"))
    return table


def test_merge_delivery_is_idempotent(spark, odd_dir, standing):
    delivery = read_delivery(spark, odd_dir)
    first, second = (updates.merge_delivery(standing, delivery) for _ in range(2))
    assert_same_rows(
        first.select(schemas.SUBSCRIBERS.names), standing.read().drop("change")
    )
    assert {row.change for row in second.collect()} == {"kept", "updated"}


def test_apply_feed_is_idempotent(spark, odd_dir, standing, tmp_path):
    messages = read_table(spark, odd_dir, "contract_feed")
    unmatched = SnapshotTable(spark, f"{tmp_path}/unmatched")
    first = table_to_rows(updates.apply_feed(standing, messages, unmatched))
    updates.apply_feed(standing, messages, unmatched)
    assert_same_rows(standing.read(), first)
    unmatched_sql = "FROM contract_feed ANTI JOIN subscribers USING (customer_id)"
    assert_matches_sql(unmatched.read(), unmatched_sql, odd_dir)
