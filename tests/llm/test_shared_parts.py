"""Tests for helpers that keep tasks bounded and retryable: tiles, batches, files, scratch tables."""

from math import comb

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from ebbwatch.functions.columns import alias_columns
from ebbwatch.llm.batches import sized
from ebbwatch.llm.files import create_file
from ebbwatch.llm.scratch import scratch_table
from ebbwatch.llm.tiles import compare_in_tiles, candidate_pair_mask
from ebbwatch.sources import storage


def test_skewed_group_uses_bounded_tiles_and_compares_each_candidate_pair_once(spark):
    row_id = col("id")
    group = when(row_id < 1000, 0).otherwise(floor(row_id / 4))
    columns = {"group": group, "weight": 1, "is_passive": row_id < 600}
    df = spark.range(3000).select("id", *alias_columns(columns))

    def compute_tile_stats(tile, left, right):
        return pa.table(
            {"size": [len(tile)], "pairs": [candidate_pair_mask(left, right).sum()]}
        )

    tile_stats_df = compare_in_tiles(
        df, "id", 100, compute_tile_stats, "size bigint, pairs bigint"
    )
    max_tile_size, pair_count = tile_stats_df.agg(F.max("size"), F.sum("pairs")).first()
    assert max_tile_size < 260
    assert pair_count == comb(1000, 2) - comb(600, 2) + 500 * comb(4, 2)


def test_batches_split_by_byte_size_and_isolate_oversized_values():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    parts = [part["text"].to_pylist() for part in sized([batch], "text", limit=4)]
    assert parts == [["aa", None, "bb"], ["c" * 9], ["d"]]


def test_create_file_is_atomic_and_overwrites_on_retry(tmp_path):
    path = tmp_path / "part"
    with pytest.raises(InterruptedError), create_file(path.as_uri()) as file:
        file.write(b"half")
        raise InterruptedError
    assert not path.exists()
    for content in (b"first", b"second"):
        with create_file(path.as_uri()) as file:
            file.write(content)
    assert path.read_bytes() == b"second"


def test_scratch_table_deletes_files_and_restores_config(spark):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_value = spark.conf.get(config_key)
    with scratch_table(spark.range(5)) as scratch_df:
        assert scratch_df.count() == 5
        files = scratch_df.inputFiles()
    assert not any(storage.exists(spark, file) for file in files)
    assert spark.conf.get(config_key) == original_value
