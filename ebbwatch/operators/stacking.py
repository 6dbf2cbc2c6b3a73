"""Union helpers for comparing several DataFrames in a single aggregation, without a join."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def count_keys(dfs: Sequence[DataFrame], key: str, *aggregates: Column) -> DataFrame:
    """Compute each key's `row_counts` and `aggregates`, with map-side partial aggregation."""
    combined = union_all(df.withColumn("frame_no", lit(i)) for i, df in enumerate(dfs))
    counts = [expr(f"count_if(frame_no = {i}) AS rows_{i}") for i in range(len(dfs))]
    return combined.groupBy(key).agg(*counts, *aggregates)


def row_counts(dfs: Sequence[DataFrame]) -> list[Column]:
    """Return the `count_keys` columns that hold a key's row count in each DataFrame."""
    return [col(f"rows_{i}") for i in range(len(dfs))]


def is_in_all_frames(dfs: Sequence[DataFrame]) -> Column:
    """Return a predicate on `count_keys` output that is true for keys in every DataFrame."""
    return least(*row_counts(dfs)) > 0
