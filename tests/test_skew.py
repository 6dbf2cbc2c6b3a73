"""Tests that skew handling balances partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, spark_partition_id, struct, when

from ebbwatch.operators import feed, sizes, skew
from ebbwatch.operators.stacking import union_all
from tests.comparing import assert_same_rows
from tests.conftest import TASKS
from tests.tables import frame, make_message


def make_skewed_df(session, value_col, num_rows, hot_rows, hot_key=0):
    key = when(col("id") < hot_rows, hot_key).otherwise(col("id"))
    return session.range(num_rows, numPartitions=4).select(
        key.alias("key"), col("id").alias(value_col)
    )


def max_partition_fraction(df):
    row_counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("hot_rows", [(1000, 1, 1), (1, 2, 1000), (15, 15, 15)])
def test_join_salts_hot_key_in_any_table(cluster, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    a, b, c = (
        make_skewed_df(cluster, name, 3000, count)
        for name, count in zip("abc", hot_rows)
    )
    plain = a.join(b, "key").join(c, "key")
    salted = skew.join_all([a, b, c], "key")
    assert_same_rows(salted, plain)
    assert (
        max_partition_fraction(salted)
        < 2 / TASKS
        < 1 / 3
        < max_partition_fraction(plain)
    )


def test_join_salts_hot_key_with_identical_rows(cluster):
    tables = [cluster.range(0, 200, numPartitions=1) for _ in range(3)]
    duplicate_dfs = [
        table.select((col("id") * 0).alias("key"), (col("id") * 0).alias(name))
        for table, name in zip(tables, "abc")
    ]
    joined = skew.join_all(duplicate_dfs, "key")
    assert joined.count() == 200**3
    assert max_partition_fraction(joined) < 1 / 4


def test_join_without_hot_keys_is_a_plain_join(cluster):
    a, b = (make_skewed_df(cluster, name, 100, 3) for name in "ab")
    assert skew.join_all([a, b], "key").sameSemantics(a.join(b, "key"))


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_matches_plain_join(cluster, how):
    df = union_all(
        make_skewed_df(cluster, "a", 200, 50, hot_key) for hot_key in (0, -1, None)
    )
    lookup_df = make_skewed_df(cluster, "b", 150, 2)
    assert_same_rows(
        skew.SkewAwareLookup(lookup_df, "key").join(df, how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    cluster, monkeypatch, hot_key
):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 200)
    lookup = skew.SkewAwareLookup(make_skewed_df(cluster, "b", 30_000, 1), "key")
    joined = lookup.join(make_skewed_df(cluster, "a", 30_000, 10_000, hot_key), "left")
    assert max_partition_fraction(joined) < 2 / TASKS


def test_with_previous_row_matches_lag_without_partition_skew(cluster):
    df = make_skewed_df(cluster, "position", 3000, 1500).withColumn(
        "key", col("key") % 400
    )
    window = Window.partitionBy("key").orderBy("position")
    previous = lag(struct("key", "position")).over(window)
    actual = skew.with_previous_row(df, "key", ["position"])
    assert_same_rows(
        *(
            result.select("key", "position", "previous.*")
            for result in (actual, df.withColumn("previous", previous))
        )
    )
    assert max_partition_fraction(actual) < 4 / TASKS


def test_hot_key_limit_keeps_most_frequent_keys(cluster, monkeypatch):
    df = union_all(
        [
            make_skewed_df(cluster, "a", 50_000, 30_000, -1),
            make_skewed_df(cluster, "a", 50_000, 5000, -2),
        ]
    )
    assert_same_rows(skew.find_hot_window_keys(df, "key"), [(-1,), (-2,)])
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 1)
    assert_same_rows(skew.find_hot_window_keys(df, "key"), [(-1,)])


def test_validity_periods_spread_hot_key_across_partitions(cluster):
    rows = [make_message(i, i / 1440, ["Is", "Was"][i % 2]) for i in range(12_000)]
    periods = feed.build_validity_periods(frame(cluster, "contract_feed", rows))
    assert periods.count() == len(rows)
    assert max_partition_fraction(periods) < 3 / TASKS
