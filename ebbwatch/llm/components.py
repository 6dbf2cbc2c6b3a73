"""Local and distributed connected components over an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from ebbwatch.llm.scratch import keep
from ebbwatch.operators.skew import SkewAwareLookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its component.

    `raw_edges` has two id columns. In each iteration, every node selects its smallest neighbor as
    its parent, shortcuts to its grandparent, and rewires its other edges to their endpoints' parents
    (Liu and Tarjan 2019). Path lengths halve each iteration, and no task loads a whole component.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        parents = keep(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parent = SkewAwareLookup(parents, "node").join(edges, "inner")
        with_both_parents = SkewAwareLookup(
            parents.toDF("other", "far_parent"), "other"
        ).join(with_parent, "left")
        is_parent_edge = col("other") == col("parent")
        if not with_both_parents.filter(
            ~is_parent_edge | isnotnull("far_parent")
        ).count():
            return parents.toDF("node", "root")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _canonicalize_edges(
            with_both_parents.select(new_src, coalesce("far_parent", "other"))
        )


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's component. Edges are `left`, `right` indices into `ids`."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = inverse[left]
    right = inverse[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return unique_ids[roots[inverse]]


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("one", "another").filter(col("one") != col("another"))
    larger_id = greatest("one", "another")
    smaller_id = least("one", "another")
    return keep(
        edges.select(larger_id.alias("node"), smaller_id.alias("other")).distinct()
    )
