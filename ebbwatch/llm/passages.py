"""Split documents into passages and prefilter for those that may occur in another document.

A window is a substring of the minimum duplicate length. Its anchor (winnowing fingerprint) is the
minimum hash of its substrings of two thirds that length (Schleimer et al. 2003). Identical windows
have the same anchor, and about ten adjacent windows share one. Shuffling anchors is therefore much
cheaper than shuffling windows, and still rules out most of a corpus as unique. Hash collisions can
only cause false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, length, lit, substring

from ebbwatch.llm.arrays import (
    Ragged,
    run_start_mask,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    find_runs,
)
from ebbwatch.llm.batches import columns_to_numpy, sized
from ebbwatch.llm.expressions import index_range
from ebbwatch.llm.scratch import get_shuffle_partitions

MIN_WINDOW = 16

# Anchor occurrence counts are stored in one byte and saturate at this value.
SATURATED_COUNT = 255

# Long texts are split into overlapping segments of this many windows, so offsets fit in 15 bits.
_SEGMENT_SIZE = 2**15
_TEXT_BYTES_PER_BUCKET = 2**24
_CACHED_WINDOWS = 2**15
# Anchors that exceed this count in one batch bypass the filter and are salted to avoid skew.
_FREQUENT_ANCHOR_THRESHOLD = 4
_ANCHOR_DTYPES = {
    "anchor": "<i4",
    "doc_id": "<i8",
    "first": "<i4",
    "count": "<u2",
    "passes": "?",
}
_SHARED_ANCHOR_SCHEMA = "doc_id bigint, start int, stretch bigint, anchor int"

PASSAGE_SCHEMA = "doc_id bigint, start int, data binary"


@dataclass(frozen=True)
class Passages:
    """`PASSAGE_SCHEMA` rows in one contiguous buffer. Windows are identified by start offset."""

    doc_ids: np.ndarray
    starts: np.ndarray
    text: Ragged
    window: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, window: int) -> "Passages":
        return cls(
            *columns_to_numpy(batch, "doc_id", "start"),
            Ragged.from_binary(batch["data"]),
            window,
        )

    def is_window(self) -> np.ndarray:
        """Return a mask of the offsets at which a full window fits within its passage."""
        mask = np.ones(len(self.text.values), bool)
        mask[(self.text.offsets[1:, None] - np.arange(1, self.window)).ravel()] = False
        return mask

    def anchors(self) -> np.ndarray:
        """Compute the anchor of the window at each offset."""
        n_words = min(4, self.window // 12)
        n_substrings = self.window - 8 * n_words + 1
        words = sliding_uint64_view(self.text.values, self.window)
        factors = mix64(np.arange(n_words, dtype=np.uint64)) | np.uint64(1)
        anchors = np.empty(len(self.text.values), np.uint64)
        for start in range(0, len(anchors), _CACHED_WINDOWS):
            count = min(_CACHED_WINDOWS, len(anchors) - start)
            hashes = mix64(words[start : start + count + self.window])
            terms = (
                hashes[8 * i :][: count + n_substrings - 1] * f
                for i, f in enumerate(factors)
            )
            anchors[start : start + count] = _sliding_minimum(sum(terms), n_substrings)
        return anchors

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer offsets to passage indices and offsets within the source document."""
        rows = np.searchsorted(self.text.offsets, offsets, "right") - 1
        return rows, (self.starts[rows] + offsets - self.text.offsets[rows]).astype(
            np.int32
        )

    def cut(self, run_starts: np.ndarray, run_lengths: np.ndarray) -> dict[str, object]:
        """Extract runs of consecutive windows as `PASSAGE_SCHEMA` columns."""
        rows, starts = self.locate(run_starts)
        lengths = run_lengths + self.window - 1
        data = Ragged.of_lengths(
            self.text.values[concat_ranges(run_starts, lengths)], lengths
        )
        return {"doc_id": self.doc_ids[rows], "start": starts, "data": data.to_binary()}


def find_marked_runs(
    mask: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run where `mask` is true and all keys are constant."""
    starts, lengths = find_runs(mask, *keys)
    return starts[mask[starts]], lengths[mask[starts]]


def split_into_segments(documents: DataFrame, window: int) -> DataFrame:
    """Split documents into bounded-length segments that cover each window exactly once."""
    df = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna()
    starts = explode(index_range(length("text") - window + 1, _SEGMENT_SIZE))
    data = substring("text", col("start") + 1, lit(_SEGMENT_SIZE + window - 1))
    return df.withColumn("start", starts).select("doc_id", "start", data.alias("data"))


def find_candidate_windows(segments: DataFrame, window: int) -> DataFrame:
    """Find each segment's `suspects`: runs of windows whose anchor occurs in another document.

    Segments with no candidates are omitted. Each run packs its anchor's occurrence count and its
    first and last offsets into one integer. `likeness` is the minimum candidate anchor, which
    similar segments are likely to share.
    """
    text_bytes = segments.agg(F.sum(length("data"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    buckets = num_partitions * (
        1 + text_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET)
    )
    schema = ", ".join(["bucket int", *(f"{name} binary" for name in _ANCHOR_DTYPES)])
    bucketed = segments.mapInArrow(partial(_partition_anchors, window, buckets), schema)
    by_bucket = bucketed.repartitionById(num_partitions, "bucket").groupBy("bucket")
    shared_anchors = by_bucket.applyInArrow(_find_shared_anchors, _SHARED_ANCHOR_SCHEMA)
    return shared_anchors.groupBy("doc_id", "start").agg(
        collect_set("stretch").alias("suspects"), F.min("anchor").alias("likeness")
    )


def extract_candidate_passages(
    segments: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Merge `find_candidate_windows` output into maximal passages with their segment's `likeness`.

    `occurrences` stores one byte per window: the corpus-wide count of its anchor.
    """

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, "data"):
            passages = Passages.of(batch, window)
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["suspects"])
            )
            totals, bounds = np.divmod(
                batch["suspects"].flatten().to_numpy(), _SEGMENT_SIZE**2
            )
            run_starts, run_ends = np.divmod(bounds, _SEGMENT_SIZE)
            # Rows with the same id receive each other's runs, which may be out of bounds.
            run_lengths = (
                np.minimum(run_ends + 1, passages.text.lengths[rows]) - run_starts
            ).clip(0)
            occurrences = np.zeros(len(passages.text.values), np.uint8)
            windows = concat_ranges(
                passages.text.offsets[rows] + run_starts, run_lengths
            )
            np.maximum.at(
                occurrences, windows, np.repeat(totals.astype(np.uint8), run_lengths)
            )
            is_candidate = (occurrences > 0) & passages.is_window()
            run_starts, run_lengths = find_marked_runs(is_candidate)
            yield pa.record_batch(
                {
                    **passages.cut(run_starts, run_lengths),
                    "occurrences": Ragged.of_lengths(
                        occurrences[is_candidate], run_lengths
                    ).to_binary(),
                    "likeness": batch["likeness"].take(passages.locate(run_starts)[0]),
                }
            )

    joined = segments.join(candidates, ["doc_id", "start"])
    return joined.mapInArrow(
        extract_passages, f"{PASSAGE_SCHEMA}, occurrences binary, likeness int"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _partition_anchors(
    window: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition anchor runs, yielding one row of packed columns per batch and bucket."""
    for batch in sized(batches, "data"):
        passages = Passages.of(batch, window)
        anchors = passages.anchors()
        run_starts, run_lengths = find_marked_runs(passages.is_window(), anchors)
        anchors, bypass_mask = _salt_frequent_anchors(mix64(anchors[run_starts]))
        rows, doc_offsets = passages.locate(run_starts)

        bucket = (anchors >> np.uint64(32)).view(np.int64) % buckets
        order = np.sort(bucket << 32 | np.arange(len(bucket))) & (2**32 - 1)
        bucket_starts, sizes = find_runs(bucket[order])
        columns = anchors, passages.doc_ids[rows], doc_offsets, run_lengths, bypass_mask
        packed = {
            name: Ragged.of_lengths(column[order].astype(dtype), sizes).to_binary()
            for (name, dtype), column in zip(_ANCHOR_DTYPES.items(), columns)
        }
        yield pa.record_batch(
            {"bucket": bucket[order[bucket_starts]].astype(np.int32), **packed}
        )


def _salt_frequent_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag frequent anchors to bypass the filter, and salt all but one occurrence of each."""
    order = np.argsort(anchors)
    _, sizes = find_runs(anchors[order])
    is_frequent = np.repeat(sizes > _FREQUENT_ANCHOR_THRESHOLD, sizes)
    salt_idx = order[is_frequent & ~run_start_mask(anchors[order])]
    bypass_mask = np.zeros(len(anchors), bool)
    salted = anchors.copy()
    bypass_mask[order[is_frequent]] = True
    salted[salt_idx] = mix64(anchors[salt_idx] + salt_idx.view(np.uint64))
    return salted, bypass_mask


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    anchors, doc_ids, doc_offsets, run_lengths, bypass_mask = (
        Ragged.from_binary(bucket[name], dtype).values
        for name, dtype in _ANCHOR_DTYPES.items()
    )
    order = np.argsort(anchors)
    group_starts, sizes = find_runs(anchors[order])
    is_other_doc = doc_ids[order] != np.repeat(doc_ids[order[group_starts]], sizes)
    totals = np.minimum(sizes, SATURATED_COUNT) * np.logical_or.reduceat(
        is_other_doc, group_starts
    )
    totals[np.logical_or.reduceat(bypass_mask[order], group_starts)] = SATURATED_COUNT
    occurrences = np.empty(len(order), np.int64)
    occurrences[order] = np.repeat(totals, sizes)
    shared_idx = np.flatnonzero(occurrences)
    local_offsets = doc_offsets[shared_idx] % _SEGMENT_SIZE
    bounds = local_offsets * _SEGMENT_SIZE + local_offsets + run_lengths[shared_idx] - 1
    return pa.table(
        {
            "doc_id": doc_ids[shared_idx],
            "start": doc_offsets[shared_idx] - local_offsets,
            "stretch": occurrences[shared_idx] * _SEGMENT_SIZE**2 + bounds,
            "anchor": anchors[shared_idx],
        }
    )
