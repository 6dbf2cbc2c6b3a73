"""Tests for readers and writers. The malformed files used here are synthetic."""

import itertools
import os
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from ebbwatch.operators import feed, skew
from ebbwatch.sources import csv_files, delivery, schemas, storage, tables, text_lines
from ebbwatch.sources.versions import SnapshotTable, VersionedOutput
from ebbwatch.streaming import sinks
from ebbwatch.streaming.sinks import AppendTable, HistoryTable, UpsertTable
from tests.comparing import assert_same_rows, table_to_rows


@pytest.mark.parametrize("alphabet", ['a ,"\\#\té', 'a,"\n\r'])
def test_csv_round_trip_preserves_text(spark, tmp_path, alphabet):
    char_sequences = (itertools.product(alphabet, repeat=length) for length in range(5))
    texts = [None, "None", "null", *map("".join, itertools.chain(*char_sequences))]
    rows = [(text, text) for text in texts]
    path = str(tmp_path / "texts.csv")
    csv_files.write_csv(spark.createDataFrame(rows, schemas.RAW_CUSTOMERS), path)
    actual = csv_files.read_csv(spark, path, schemas.RAW_CUSTOMERS)
    assert_same_rows(actual, rows)


@pytest.mark.parametrize("note", ["x", '"two\r\nlines"'])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, note):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        f"\N{BOM}customerDescription,note,customerID\r\nMale,{note},a\r\n".encode()
    )
    customers = csv_files.read_csv(spark, str(path), schemas.RAW_CUSTOMERS)
    assert table_to_rows(customers) == [("a", "Male")]


def test_malformed_csv_line_does_not_affect_other_lines(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        'customerID,customerDescription\na,"Male\nb\nc,Female,extra\nd,Female\n'
    )
    customers = csv_files.read_csv(spark, str(path), schemas.RAW_CUSTOMERS)
    assert table_to_rows(customers) == [
        ("a", "Male"),
        ("b", None),
        ("c", "Female"),
        ("d", "Female"),
    ]


def test_split_file_preserves_multiline_fields_and_logs_unclosed_quote(
    spark, tmp_path, caplog
):
    rows = [
        (str(i), f"note\n{'x' * i}\nFemale" if i % 3 else "Male, old")
        for i in range(99)
    ]
    lines = [f'{customer_id},"{text}"' for customer_id, text in rows]
    path = tmp_path / "customers.csv"
    path.write_text(
        "\n".join(["customerID,customerDescription", 'a,"Male', "b,Male", *lines])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    records = text_lines.read_records(session, str(path))
    assert (
        records.select("file_block_start").distinct().count()
        >= path.stat().st_size // 500
    )
    customers = csv_files.read_csv(session, str(path), schemas.RAW_CUSTOMERS)
    assert_same_rows(customers, [("a", "Male"), ("b", "Male"), *rows])
    assert "1 lines have an unbalanced quote, the first being line 2" in caplog.text


def test_read_delivery_accepts_three_arbitrary_paths(spark, tmp_path):
    paths = [tmp_path / name for name in ("people.txt", "lines.csv", "billing")]
    for path, name in zip(paths, delivery.TABLE_NAMES):
        path.write_text(f"{','.join(schemas.TABLES[name].names)}\n{path.name}\n")
    raw_tables = delivery.read_delivery(spark, list(map(str, paths)), "csv")
    assert [table.first().customer_id for table in raw_tables] == [
        path.name for path in paths
    ]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    tables.write_table(spark.range(2), path)
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(failing_df, path, overwrite=True)
    doubled_df = spark.read.parquet(path).withColumn("id", col("id") * 2)
    assert_same_rows(tables.write_table(doubled_df, path, overwrite=True), [(0,), (2,)])


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscribers.parquet"):
        tables.read_table(spark, str(tmp_path), "subscribers")
    spark.range(1).toDF("center_id").write.parquet(f"{tmp_path}/tenure_centers.parquet")
    with pytest.raises(tables.MissingColumnError, match="center, family, segment"):
        tables.read_table(spark, str(tmp_path), "tenure_centers")
    (tmp_path / "services.csv").write_text("customerID,phoneDescription\na,None\n")
    with pytest.raises(tables.MissingColumnError, match="internet_description"):
        csv_files.read_csv(spark, f"{tmp_path}/services.csv", schemas.RAW_SERVICES)


def test_export_without_row_numbers_is_numbered_across_files_and_splits(
    spark, tmp_path
):
    header = ",".join(schemas.ACCOUNTS.names)
    for name, numbers in (("a.csv", range(700)), ("b.csv", range(700, 1000))):
        lines = [f"{number}{',x' * 20}" for number in numbers]
        (tmp_path / name).write_text("\n".join([header, *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    accounts = csv_files.read_account_export(session, str(tmp_path))
    expected = [(number, str(number), None) for number in range(1000)]
    assert_same_rows(accounts.select("row_no", "customer_id", "tenure"), expected)


def test_write_tables_writes_nothing_if_any_output_exists(spark, tmp_path):
    tables.write_table(spark.range(1), f"{tmp_path}/second")
    outputs = {"first": spark.range(2), "second": spark.range(3)}
    with pytest.raises(FileExistsError, match="second"):
        tables.write_tables(outputs, str(tmp_path))
    assert not (tmp_path / "first").exists()
    assert (
        tables.write_tables(outputs, str(tmp_path), overwrite=True)["second"].count()
        == 3
    )


def test_snapshot_table_preserves_rows_when_replace_fails(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().withColumn("id", col("id") + 5))
    assert_same_rows(table.read(), [(5,), (6,)])


def test_upsert_table_reads_only_versions_since_last_compaction(spark, tmp_path):
    merge = partial(feed.newest, keys=["key"], order=["value"])
    table = UpsertTable(spark, str(tmp_path), "key int, value int", merge, fold_every=3)
    for batch_id, row in enumerate([(1, 5), (2, 1), (1, 9), (3, 2), (1, 7)]):
        table.write(batch_id, spark.createDataFrame([row], "key int, value int"))
    table.write(4, spark.createDataFrame([(4, 4)], "key int, value int"))

    assert_same_rows(table.read(), [(1, 9), (2, 1), (3, 2)])
    assert_same_rows(table.read(before=2), [(1, 5), (2, 1)])
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_lookup_scan_size_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = HistoryTable(session, str(tmp_path), "id bigint, batch int", key="id")
    lookup = skew.SkewAwareLookup(session.range(0, 800_000, 40_000), "id")
    rows_scanned = {}
    for batch_id in range(8):
        table.write(
            batch_id,
            session.range(batch_id, 800_000, 8).withColumn("batch", lit(batch_id)),
        )
        if batch_id in (1, 7):
            rows_scanned[batch_id] = count_scanned_rows(
                lookup.seek(table.read(), "semi")
            )

    assert rows_scanned[7] <= 1.2 * rows_scanned[1] < 50_000
    assert lookup.seek(table.read(), "semi").count() == 20
    assert {path.split("/")[-4] for path in table.read().inputFiles()} == {"runs_of_8"}
    prior_batch_counts = table.read(before=7).groupBy("batch").count()
    assert_same_rows(prior_batch_counts, [(batch_id, 100_000) for batch_id in range(7)])


def test_new_versions_are_discovered_without_relisting(spark, tmp_path, monkeypatch):
    writer, reader = (VersionedOutput(spark, str(tmp_path)) for _ in range(2))
    writer.write_once(0, os.makedirs)
    assert list(reader.finished()) == [0]
    for version in (1, 2):
        writer.write_once(version, os.makedirs)
    listing_spy = Mock(wraps=storage.matching_paths)
    monkeypatch.setattr(storage, "matching_paths", listing_spy)
    assert list(reader.finished()) == [0, 1, 2]
    assert not any("version=*" in call.args[1] for call in listing_spy.call_args_list)


def test_lost_checkpoint_is_not_treated_as_batch_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.write(batch_id, spark.range(1))
    with pytest.raises(RuntimeError, match="checkpoint is lost"):
        table.write(0, spark.range(5))
    assert table.read().count() == 2


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.make_scratch_path(spark, "work") for _ in range(2))
    assert first != second
    assert first.startswith(storage.get_checkpoint_dir(spark))


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "setting.that.is.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_checkpoint_dir(spark)
