"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Exact duplicates are collapsed first. The remaining documents are candidates if their BagMinHash
signatures collide in an LSH band, and are linked if their exact similarity meets the threshold.
Bucket sizes are unbounded, so candidate pairs are never materialized:

1. Every member is compared with the bucket's lowest-id document. This connects most near
   duplicates at a cost linear in the bucket size.
2. If a bucket still spans several clusters, all members outside its largest cluster are compared
   with each other and with that cluster, so no edge that could merge two clusters is missed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from ebbwatch.llm.arrays import mix64
from ebbwatch.llm.bag_minhash import Bags
from ebbwatch.llm.batches import add_columns
from ebbwatch.llm.components import connected_components, find_local_roots
from ebbwatch.llm.scratch import keep, scratch_table
from ebbwatch.llm.tiles import compare_in_tiles, candidate_pair_mask
from ebbwatch.operators.skew import SkewAwareLookup

BLOCK_BYTES = 2**21

# Minimum size a row contributes to a block, which bounds the size of a tile's pairwise matrix.
_MIN_ROW_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a similarity of at least `threshold` over `words`-word shingles."""

    threshold: float = 0.8
    words: int = 5
    band_width: int = 5
    recall: float = 0.9999

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        """Band count needed for a pair at the threshold to collide with probability `recall`."""
        miss_prob = 1 - self.threshold**self.band_width
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def buckets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's LSH bucket keys, one per band, or null if it has no words."""
        bags = Bags.of_shingles(texts, self.words)
        num_hashes = self.bands * self.band_width
        hashes = mix64(
            bags.signatures(num_hashes)
            | np.arange(num_hashes, dtype=np.uint64) << np.uint64(32)
        )
        keys = hashes.reshape(-1, self.band_width).sum(axis=1).view(np.int64)
        offsets = pa.array(np.arange(bags.count + 1) * self.bands, pa.int32())
        return [
            pa.ListArray.from_arrays(offsets, keys, mask=pa.array(bags.totals() == 0))
        ]

    def link_tile(self, tile: pa.Table, left: slice, right: slice) -> pa.Table:
        """Return a minimal edge set that preserves the connectivity of a tile's similar pairs."""
        is_similar = Bags.of_shingles(tile["text"], self.words).similar(
            left, right, self.threshold
        )
        left_idx, right_idx = np.nonzero(is_similar & candidate_pair_mask(left, right))
        nodes = tile["node"].to_numpy()
        roots = find_local_roots(nodes, left_idx, right_idx + right.start)
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `kept` flag and input row count `n_rows`.

    Each cluster is identified by its smallest id, which is the document kept. Case and whitespace
    differences are ignored, and text shorter than one shingle matches only the same words. Rows
    with a null id or with null, empty or blank text never match. Rows that share an id form one
    document, which can match on any of its texts. Text is never truncated, and empty input yields
    an empty result.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("node"), "text")
    with_digest = texts.withColumn("digest", unhex(sha2("text", 256)))
    with_buckets = add_columns(
        with_digest, "buckets array<bigint>", similarity.buckets, drop=["text"]
    )
    with scratch_table(with_buckets) as sketches:
        exact_edges, members = _find_exact_duplicates_and_bucket_members(
            sketches.dropna()
        )
        id_counts = keep(sketches.groupBy("node").agg(count("*").alias("n_rows")))

    candidate_ids = SkewAwareLookup(members.select("node").distinct(), "node")
    with scratch_table(candidate_ids.join(texts, "semi").distinct()) as candidates:

        def verify(groups: DataFrame) -> DataFrame:
            with_text = groups.join(candidates.toDF("doc_id", "text"), "doc_id")
            weighted = with_text.withColumn(
                "weight", octet_length("text") + _MIN_ROW_WEIGHT
            )
            schema = "node bigint, root bigint"
            return compare_in_tiles(
                weighted, "doc_id", block_bytes, similarity.link_tile, schema
            )

        roots = connected_components(
            exact_edges.union(verify(_group_by_first_document(members)))
        )
        extra_edges = keep(verify(_group_by_largest_cluster(members, roots)))
    if extra_edges.count():
        roots = connected_components(roots.union(extra_edges))

    clustered = SkewAwareLookup(roots, "node").join(id_counts, "left")
    return clustered.select(
        col("node").alias("doc_id"),
        coalesce("root", "node").alias("class_id"),
        isnull("root").alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, preserving all columns and all rows with a null id.

    If several rows share a retained id, the one whose text sorts first is kept.
    """
    clusters = cluster_near_duplicates(documents, similarity).filter(
        isnotnull("doc_id")
    )
    duplicate_ids = keep(
        clusters.filter(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    unique_rows = SkewAwareLookup(duplicate_ids, "doc_id").join(rows, "anti")
    if not duplicate_ids.filter("kept").count():
        return unique_rows.select("row.*")
    duplicates_by_id = (
        SkewAwareLookup(duplicate_ids.filter("kept"), "doc_id")
        .join(rows, "semi")
        .groupBy("doc_id")
    )
    sort_key = struct(isnull("row.text"), "row.text", col("row").cast("string"))
    return unique_rows.union(duplicates_by_id.agg(min_by("row", sort_key))).select(
        "row.*"
    )


def _find_exact_duplicates_and_bucket_members(
    sketches: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return exact-duplicate edges and the members of shared buckets (lowest id per text)."""
    aggs = F.min("node").alias("first"), count("*").alias("size")
    duplicate_digests = sketches.groupBy("digest").agg(*aggs).filter(col("size") > 1)
    joined = SkewAwareLookup(duplicate_digests, "digest").join(sketches, "left")
    is_duplicate = coalesce(col("node") != col("first"), lit(False))
    exact_edges = keep(joined.filter(is_duplicate).select("node", "first"))

    banded = joined.filter(~is_duplicate).select(
        "node", explode("buckets").alias("bucket")
    )
    shared_buckets = banded.groupBy("bucket").agg(*aggs).filter(col("size") > 1)
    return exact_edges, keep(
        SkewAwareLookup(shared_buckets, "bucket").join(banded, "inner")
    )


def _group_by_first_document(members: DataFrame) -> DataFrame:
    """Group bucket members for comparison with their bucket's lowest-id document."""
    return _build_comparison_groups(members, group="first", doc_id="node", node="node")


def _group_by_largest_cluster(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Group members of buckets that span several clusters by each bucket's largest cluster."""
    pending = members.filter((col("size") > 2) & (col("node") != col("first")))
    clustered = SkewAwareLookup(roots, "node").join(pending, "left")
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    cluster_sizes = clustered.groupBy("bucket", "root").count().groupBy("bucket")
    largest = min_by("root", struct(-col("count"), "root"))
    bucket_stats = cluster_sizes.agg(
        largest.alias("largest"), count("*").alias("classes")
    )
    unresolved = SkewAwareLookup(
        bucket_stats.filter(col("classes") > 1), "bucket"
    ).join(clustered, "inner")
    return _build_comparison_groups(
        unresolved, group="largest", doc_id="node", node="root", passive_core=True
    )


def _build_comparison_groups(
    members: DataFrame, group: str, doc_id: str, node: str, passive_core: bool = False
) -> DataFrame:
    """Build groups, marking core rows (`node` == `group`) passive if `passive_core`, else the rest."""
    is_passive = (col(node) == col(group)) == lit(passive_core)
    groups = members.select(group, doc_id, node, is_passive)
    return keep(groups.toDF("group", "doc_id", "node", "is_passive").distinct())
