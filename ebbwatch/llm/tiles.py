"""Pairwise comparison of the rows within each group, in tasks of bounded size.

A group too large for one task is hash-partitioned into blocks, and each pair of blocks (a tile) is
a unit of work. Row pairs exist only as a matrix within a tile, never as DataFrame rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.batches import columns_to_numpy
from ebbwatch.operators.skew import SkewAwareLookup

# Takes a tile and two slices of it. Compares row i of the first with row j of the second if i < j.
TileComparator = Callable[[pa.Table, slice, slice], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    id_col: str,
    block_weight: int,
    comparator: TileComparator,
    schema: str,
) -> DataFrame:
    """Compare each pair of rows in a `group` exactly once, unless both have `is_passive` set.

    Rows are assigned to blocks by a hash of `id_col`, with a total `weight` of about `block_weight`
    per block.
    """
    is_passive = col("is_passive")
    block = col("block")
    partner = col("partner")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    block_counts = count_blocks(~is_passive).alias("active_blocks"), count_blocks(
        is_passive
    ).alias("other_blocks")
    totals_df = df.groupBy("group").agg(*block_counts, F.sum("weight").alias("total"))
    large_group_lookup = SkewAwareLookup(
        totals_df.filter(col("total") > block_weight).drop("total"), "group"
    )

    n_active = col("active_blocks")
    n_passive = col("other_blocks")
    id_hash = xxhash64(id_col)
    assigned_block = when(is_passive, n_active + pmod(id_hash, n_passive)).otherwise(
        pmod(id_hash, n_active)
    )
    n_partners = coalesce(
        when(is_passive, n_active).otherwise(n_active + n_passive), lit(1)
    )
    tiled_df = (
        large_group_lookup.join(df, "left")
        .filter(n_partners > 0)
        .withColumn("block", zeroifnull(assigned_block))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns({"low": least(block, partner), "high": greatest(block, partner)})
        .drop("weight", "partner", "active_blocks", "other_blocks")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("is_passive", "ascending")])
        blocks, low, high, passive_mask = columns_to_numpy(
            tile, "block", "low", "high", "is_passive"
        )
        n_left = np.count_nonzero((blocks == low) & ~passive_mask)
        return comparator(
            tile, slice(0, n_left), slice(n_left * (low[0] != high[0]), len(tile))
        )

    return tiled_df.groupBy("group", "low", "high").applyInArrow(process_tile, schema)


def candidate_pair_mask(left: slice, right: slice) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that a `TileComparator` should compare."""
    return np.arange(left.start, left.stop)[:, None] < np.arange(
        right.start, right.stop
    )
