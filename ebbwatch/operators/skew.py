"""Skew-resistant joins and window operations.

Spark's built-in skew handling does not cover three-way joins, joins with an aggregate, or windows.
This module splits the rows of a hot key into salt buckets processed by different tasks. Other keys
are not salted, and without hot keys the plan is that of a regular join.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import batched
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    desc,
    equal_null,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    spark_partition_id,
    struct,
)

from ebbwatch.functions.columns import total
from ebbwatch.operators import sizes
from ebbwatch.operators.stacking import count_keys, row_counts, union_all
from ebbwatch.sources.storage import checkpoint

# Target rows per salt bucket. A key is hot if its join output fills at least two buckets.
# Beyond `MAX_SALT_BUCKETS`, buckets grow in size instead of in number.
ROWS_PER_SLICE = 50_000
MAX_SALT_BUCKETS = 65_536

# The sample is sized so that the smallest hot key is expected to appear this many times.
# Sampling affects only how work is distributed, never the result.
_HOT_KEY_SAMPLE_HITS = 4

# Approximate row count at which a window key is hot. A window needs extra memory for a key with
# over 4,096 rows, and at this setting sampling rarely misses such a key.
BUSY_ROWS = 1000

# Caps the list of hot window keys. Any other key fits one task's share even with this many tasks.
MAX_BUSY_KEYS = 65_536

_TASKS_PER_GROUP = 1024

# Maximum keys to inline in a filter. Spark pushes IN lists of up to ten values down to Parquet as
# individual equality predicates.
_MAX_INLINE_KEYS = 200
_KEYS_PER_LIST = 10


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to DataFrames that may have hot keys."""

    def __init__(self, table: DataFrame, key: str):
        self._table = checkpoint(table)
        self._key = key
        self._bytes = sizes.estimate_hash_table_bytes(self._table)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Run an inner, left, semi or anti join: broadcast if the lookup is small, else salted.

        If each lookup partition is small enough, a shuffle hash join avoids sorting either side.
        """
        if self._bytes <= sizes.BROADCAST_BYTES:
            return rows.join(broadcast(self._table), self._key, how)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        join_hint = (
            "shuffle_hash"
            if self._bytes / num_partitions <= sizes.BROADCAST_BYTES
            else "merge"
        )
        hot_keys = _find_hot_keys(
            [rows], self._key, sample_key_counts([rows], self._key)
        )
        return _join_with_salt(
            [rows, self._table], self._key, hot_keys, _salt_by_partition, how, join_hint
        )

    def seek(self, sorted_df: DataFrame, how: str) -> DataFrame:
        """Inner or semi join a stored, key-sorted table, using predicate pushdown to skip pages."""
        return self.join(sorted_df.filter(self._may_match), how)

    @cached_property
    def _may_match(self) -> Column:
        key = F.col(self._key)
        key_count, min_key, max_key = self._table.agg(
            count(key), F.min(key), F.max(key)
        ).first()
        if key_count > _MAX_INLINE_KEYS:
            return key.between(min_key, max_key)
        keys = [value for (value,) in self._table.select(key).dropna().collect()]
        return reduce(
            or_,
            (key.isin(*batch) for batch in batched(keys, _KEYS_PER_LIST)),
            lit(False),
        )


def join_all(
    dfs: Sequence[DataFrame], key: str, sampled_counts: DataFrame | None = None
) -> DataFrame:
    """Inner join the DataFrames on `key`. Pass precomputed `sample_key_counts` to save a scan."""
    if sampled_counts is None:
        sampled_counts = sample_key_counts(dfs, key)
    return _join_with_salt(
        dfs, key, _find_hot_keys(dfs, key, sampled_counts), _salt_round_robin, "inner"
    )


def sample_key_counts(
    dfs: Sequence[DataFrame], key: str, *aggregates: Column
) -> DataFrame:
    """Return `count_keys` for keys that repeat in a sample just large enough to detect hot keys."""
    samples = [
        df.sample(_compute_sample_fraction(dfs), seed=i) for i, df in enumerate(dfs)
    ]
    return checkpoint(
        count_keys(samples, key, *aggregates).filter(total(row_counts(dfs)) > 1)
    )


def _compute_sample_fraction(dfs: Sequence[DataFrame]) -> float:
    """Size the sample for the smallest key that fills a bucket: one split evenly across inputs."""
    return min(1.0, _HOT_KEY_SAMPLE_HITS / ROWS_PER_SLICE ** (1 / len(dfs)))


def _find_hot_keys(
    dfs: Sequence[DataFrame], key: str, sampled_counts: DataFrame
) -> DataFrame:
    """Return each `hot_key` with `slices`, its number of salt buckets in each input.

    A task joins one bucket from each input, so the product of the bucket counts is the number of
    tasks needed for the key's join output. Inputs with more rows get more buckets.
    """
    # A single sampled row is not evidence of more rows, so it is not scaled up.
    estimated_rows = [
        1 + greatest(n - 1, lit(0)) / _compute_sample_fraction(dfs)
        for n in row_counts(dfs)
    ]
    joined_rows = reduce(mul, estimated_rows)
    num_tasks = least(joined_rows / ROWS_PER_SLICE, lit(MAX_SALT_BUCKETS))
    bucket_counts = array(
        [rint(F.pow(n, "exponent")).cast("int") for n in estimated_rows]
    )
    return (
        sampled_counts.filter(num_tasks >= 2)
        .withColumn("exponent", log(num_tasks) / log(joined_rows))
        .select(F.col(key).alias("hot_key"), bucket_counts.alias("slices"))
    )


def _join_with_salt(
    dfs: Sequence[DataFrame],
    key: str,
    hot_keys: DataFrame,
    add_salt: Callable[[DataFrame], DataFrame],
    how: str,
    join_hint: str | None = None,
) -> DataFrame:
    bucket_cols = []
    if hot_key_bytes := sizes.estimate_hash_table_bytes(hot_keys):
        hot_keys = (
            broadcast(hot_keys) if hot_key_bytes <= sizes.BROADCAST_BYTES else hot_keys
        )
        bucket_cols = [f"slice_{i}" for i in range(len(dfs))]
        dfs = [
            _assign_salt_buckets(add_salt(df), key, hot_keys, bucket_cols, col)
            for df, col in zip(dfs, bucket_cols)
        ]
    joined, *others = dfs
    for other in others:
        joined = joined.join(
            other.hint(join_hint) if join_hint else other, [key, *bucket_cols], how
        )
    return joined.drop(*bucket_cols)


def _salt_by_partition(df: DataFrame) -> DataFrame:
    """Add a salt hashed from the partition ID and row values.

    Duplicate rows in a partition share a bucket, which is harmless if the join has no fan-out.
    The salt is independent of row order, so it is stable across task retries.
    """
    return df.withColumn("salt", F.hash(spark_partition_id(), *df.columns))


def _salt_round_robin(df: DataFrame) -> DataFrame:
    """Salt duplicate rows round-robin. Partitions are sorted first for deterministic retries."""
    salt_offset = F.hash(spark_partition_id(), *df.columns)
    sorted_df = df.sortWithinPartitions(df.columns)
    return sorted_df.withColumn("salt", salt_offset + monotonically_increasing_id())


def _assign_salt_buckets(
    df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    bucket_cols: Sequence[str],
    own_bucket_col: str,
) -> DataFrame:
    """Assign each row one bucket for its own input and replicate it across the others' buckets."""
    bucketed = df.join(hot_keys, equal_null(key, "hot_key"), "left")
    for i, bucket_col in enumerate(bucket_cols):
        num_buckets = coalesce(get("slices", i), lit(1))
        bucket = pmod("salt", num_buckets)
        all_buckets = explode(sequence(lit(0), num_buckets - 1))
        bucketed = bucketed.withColumn(
            bucket_col, bucket if bucket_col == own_bucket_col else all_buckets
        )
    return bucketed.select(*df.columns, *bucket_cols).drop("salt")


def find_hot_window_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return at most `MAX_BUSY_KEYS` hot keys to exclude from a window partitioned by `key`.

    The result is checkpointed, so a semi and an anti join on it put every key on exactly one side.
    """
    sampled_keys = rows.select(key).sample(
        min(1.0, _HOT_KEY_SAMPLE_HITS / BUSY_ROWS), seed=0
    )
    hot_keys = (
        sampled_keys.groupBy(key).count().filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS)
    )
    top_keys = hot_keys.orderBy(desc("count")).limit(MAX_BUSY_KEYS)
    return sizes.broadcast_if_small(top_keys.select(key))


def with_previous_row(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `previous`, the preceding row with the same key. `order` must be unique within a key.

    Rows are range-partitioned by (key, order), so a hot key spans many partitions. Each partition
    gets a copy of the previous partition's last row, so it can be processed independently.
    """
    rows = rows.select(key, *order, *rows.drop(key, *order).columns)
    row_struct = struct(rows.columns)
    partitioned = rows.repartitionByRange(key, *order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    boundary_rows = (
        partitioned.groupBy((F.col("range_no") + 1).alias("range_no"))
        .agg(F.max(row_struct).alias("last"))
        .select("last.*", "range_no", lit(True).alias("lent"))
    )
    previous = lag(row_struct).over(Window.partitionBy("range_no", key).orderBy(*order))
    lagged = union_all([partitioned, boundary_rows]).withColumn("previous", previous)
    return lagged.filter(isnull("lent")).drop("range_no", "lent")


def partition_group() -> Column:
    """Return a first-stage key for two-stage aggregation, so no single task merges all sketches."""
    return floor(spark_partition_id() / _TASKS_PER_GROUP)
