"""Near-duplicate embedding detection by collision-counting LSH (Gan et al. 2012, Huang et al. 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide in a projection if one lies within a window centered on the other. A pair's collision count
is binomial, so a minimum count can be chosen that gives the target recall at the similarity
threshold. Exact cosine similarity is computed only for pairs that reach this count.

A window holds a fixed fraction of all vectors, so counting over the whole table would be quadratic.
Random-hyperplane LSH therefore first partitions the vectors into cells (buckets) of a few thousand,
across several hash tables. The false-negative budget is split evenly between bucketing and counting.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    first,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.functions.columns import alias_columns
from ebbwatch.llm.batches import columns_to_numpy
from ebbwatch.llm.components import connected_components, find_local_roots
from ebbwatch.llm.scratch import keep, scratch_table
from ebbwatch.llm.tiles import compare_in_tiles, candidate_pair_mask
from ebbwatch.operators.skew import SkewAwareLookup
from ebbwatch.operators.stacking import union_all

CELL_SIZE = 2048

# Each hash table shuffles every vector, so limit the tables per pass to bound disk usage.
_HASH_TABLES_PER_PASS = 16
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_WIDTH = 1.8
_VALUES_PER_STEP = 2**20
_TILE_RESULT_SCHEMA = "content string, node bigint, n_links bigint, root bigint"


@dataclass(frozen=True)
class LshCalibration:
    """LSH parameters that detect a pair at `threshold` with probability at least `recall`."""

    threshold: float = 0.9
    recall: float = 0.999
    projections: int = 40
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, projections below 256."
            )

    @property
    def half_window(self) -> float:
        return _WINDOW_WIDTH * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_count(self) -> int:
        n = self.projections
        p_collision = math.erf(_WINDOW_WIDTH / math.sqrt(2))
        pmf = (
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cuttings(self, n_planes: int) -> int:
        """Return the number of hash tables of `n_planes` hyperplanes needed for the target recall."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_cell))

    def directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    calibration: LshCalibration = LshCalibration(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Vectors are linked if their double-precision cosine similarity is at least the threshold. Each
    component is identified by its smallest id, which is marked `kept`. Identical vectors are always
    linked, including duplicate rows. A vector is never linked if it is null, empty or all zeros,
    contains a null or non-finite value, or has a null id. Vectors of different dimensions are never
    linked. Rows with the same id belong to the same component. Empty input produces empty output.
    """
    nodes_df = embeddings.select(
        col("vec_id").cast("bigint").alias("node"), "embedding"
    )
    nodes_df = nodes_df.withColumn("content", _content_hash(col("embedding")))
    content_groups = nodes_df.filter(isnotnull("content")).groupBy("content")
    vectors_df = content_groups.agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    with scratch_table(vectors_df) as distinct_df:
        duplicates_df = distinct_df.filter(col("copies") > 1)
        exact_matches_df = duplicates_df.select(
            "content", "node", (col("copies") - 1).alias("n_links")
        )
        matches_df = union_all(
            [*_search_neighbors(distinct_df, calibration, cell_size), exact_matches_df]
        )
        agg_exprs = F.sum("n_links").alias("n_links"), F.min("node").alias("first")
        count_lookup = SkewAwareLookup(
            matches_df.groupBy("content").agg(*agg_exprs), "content"
        )
        link_counts_df = keep(
            count_lookup.join(nodes_df, "left").select("node", "n_links", "first")
        )
        edges_df = matches_df.select("node", "root").union(
            link_counts_df.select("node", "first")
        )
        root_lookup = SkewAwareLookup(connected_components(edges_df), "node")
    return root_lookup.join(link_counts_df, "left").select(
        col("node").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("root", "node").alias("component_id"),
        isnull("root").alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections in which each point falls within each query's window.

    Both arrays have one column per projection. Once a projection is sorted, a window is a range of
    ranks, and unsigned wraparound reduces the range check to a single comparison.
    """
    counts = np.zeros((len(queries), len(points)), np.uint8)
    rank_type = np.min_scalar_type(len(points))
    ranks = np.empty(len(points), rank_type)
    for centers, projection in zip(queries.T, points.T):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(points))
        start = np.searchsorted(
            projection[order], centers - half_window, "left"
        ).astype(rank_type)
        stop = np.searchsorted(
            projection[order], centers + half_window, "right"
        ).astype(rank_type)
        counts += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
    return counts


def _content_hash(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the row is not eligible for matching."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("node") & is_finite & exists(vector, lambda value: value != 0)
    return when(
        is_valid, concat_ws(":", *(xxhash64(lit(salt), vector) for salt in (1, 2)))
    )


def _search_neighbors(
    distinct_df: DataFrame, calibration: LshCalibration, cell_size: int
) -> list[DataFrame]:
    """Return per-tile link counts and local roots, as one `_TILE_RESULT_SCHEMA` DataFrame per pass."""
    n_planes = max(3, (2 * distinct_df.count() // cell_size).bit_length())
    n_tables = calibration.cuttings(n_planes)

    @arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return _assign_lsh_cells(vectors, calibration, n_tables, n_planes)

    compare_fn = partial(_compare_tile, calibration)
    results = []
    with scratch_table(
        distinct_df.withColumn("cells", assign_cells("embedding"))
    ) as hashed_df:
        for first_table in range(0, n_tables, _HASH_TABLES_PER_PASS):
            last_table = min(first_table + _HASH_TABLES_PER_PASS, n_tables) - 1
            exploded_df = hashed_df.withColumn(
                "cutting", explode(sequence(lit(first_table), lit(last_table)))
            )
            cell_key = concat_ws(
                ":", size("embedding"), "cutting", get("cells", "cutting")
            )
            keyed_df = exploded_df.select(
                "*",
                *alias_columns({"group": cell_key, "weight": 1, "is_passive": False})
            )
            results.append(
                keep(
                    compare_in_tiles(
                        keyed_df, "content", cell_size, compare_fn, _TILE_RESULT_SCHEMA
                    )
                )
            )
    return results


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and rescale them to avoid overflow or underflow when squaring.

    Scaling by a power of two leaves cosine similarity unchanged.
    """
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_lsh_cells(
    vectors: pa.Array, calibration: LshCalibration, n_tables: int, n_planes: int
) -> pa.Array:
    """Return each vector's cell id in each hash table, packed from its hyperplane sign bits."""
    cells = np.zeros((len(vectors), n_tables), np.int32)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = _rescale_vectors(vectors.take(rows))
        for table_idx in range(n_tables):
            sign_bits = (
                matrix @ calibration.directions(1 + table_idx, length, n_planes) > 0
            )
            cells[rows, table_idx] = sign_bits @ (1 << np.arange(n_planes))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * n_tables, cells.ravel()
    )


def _compare_tile(
    calibration: LshCalibration, tile: pa.Table, left: slice, right: slice
) -> pa.Table:
    vectors = _rescale_vectors(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    directions = calibration.directions(0, vectors.shape[1], calibration.projections)
    projected = vectors @ directions / norms[:, None]
    counts = count_collisions(
        projected[left], projected[right], calibration.half_window
    )
    src, dst = np.nonzero(
        (counts >= calibration.least_count) & candidate_pair_mask(left, right)
    )
    dst += right.start

    # Skip pairs that shared a cell in an earlier hash table to avoid double counting.
    for cells in _to_matrix(tile["cells"]).T[: tile["cutting"][0].as_py()]:
        is_new_pair = cells[src] != cells[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]

    dot_products = np.empty(len(src))
    batch_size = max(1, _VALUES_PER_STEP // vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(src), batch_size)
    ):
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[src[batch]], vectors[dst[batch]]
        )
    is_match = dot_products / (norms[src] * norms[dst]) >= calibration.threshold
    src, dst = src[is_match], dst[is_match]

    nodes, copy_counts = columns_to_numpy(tile, "node", "copies")
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copy_counts[dst])
    np.add.at(n_links, dst, copy_counts[src])
    columns = {"n_links": n_links, "root": find_local_roots(nodes, src, dst)}
    return pa.table({"content": tile["content"], "node": nodes, **columns}).filter(
        n_links > 0
    )
