"""Exact substring deduplication: use suffix arrays to remove passages found in an earlier document.

1. The prefilter in `passages` excludes text that cannot be duplicated.
2. The remaining text is split into size-limited shards that colocate similar documents. Equal
   windows are adjacent in a shard's suffix array; all but those of the smallest id are duplicates.
3. A shard's first occurrences whose anchor also occurs in another shard are emitted as text
   fragments with their ranks, keyed by anchor. The ranks give one sorted run per shard and key,
   and the runs are merged by binary search. Again, the windows of the smallest id are retained.
4. Hot keys shared by too many documents are salted into slices. Each slice's first occurrences are
   merged again as single windows keyed by a content hash, until no hot keys remain.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.llm.arrays import (
    Ragged,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from ebbwatch.llm.batches import add_columns, columns_to_numpy, sized
from ebbwatch.llm.passages import (
    SATURATED_COUNT,
    MIN_WINDOW,
    Passages,
    split_into_segments,
    find_marked_runs,
    extract_candidate_passages,
    find_candidate_windows,
)
from ebbwatch.llm.scratch import keep, scratch_table
from ebbwatch.llm.suffix_arrays import (
    MAX_BYTES,
    SuffixArray,
    as_byte_strings,
    merge_order,
)
from ebbwatch.operators.skew import SkewAwareLookup

SHARD_BYTES = 2**20
DOCUMENTS_PER_SLICE = 4096

_MERGE_BYTES = 2**19

# Each row is either a duplicate span from `start` to `stop`, or a fragment still to be merged.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "data": pa.binary(),
        "ranks": pa.binary(),
        "shard": pa.int64(),
        "key": pa.int64(),
    }
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    documents_per_slice: int = DOCUMENTS_PER_SLICE,
) -> DataFrame:
    """Add the columns `removed` (duplicate byte spans in the text) and `kept` (remaining bytes).

    A byte is removed if it is in a substring of `window_bytes` bytes that also occurs in a document
    with a smaller id. With `whole_characters`, spans are narrowed so that `kept` is valid UTF-8.

    Null text is treated as empty, and long texts are never truncated. Duplicates within a text or
    among rows with the same id are retained; a span found for any row of an id is removed from all
    of them. Rows with a null id are excluded from matching. Empty input gives an empty result.
    """
    if (
        not MIN_WINDOW <= window_bytes <= shard_bytes <= MAX_BYTES // 2 + 1
        or documents_per_slice < 2
    ):
        raise ValueError("Window, shard size or slice size are out of range.")
    segments_df = split_into_segments(documents, window_bytes)
    with (
        scratch_table(
            find_candidate_windows(segments_df, window_bytes)
        ) as candidates_df,
        scratch_table(
            extract_candidate_passages(segments_df, candidates_df, window_bytes)
        ) as passages_df,
    ):
        sort_columns = "likeness", "doc_id", "start"
        shards_df = passages_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        search_shards = partial(_search_shards, window_bytes, shard_bytes)
        results_df = shards_df.mapInArrow(
            search_shards, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        duplicates_df = _resolve_duplicate_spans(
            results_df, window_bytes, documents_per_slice
        )

    span_lists_df = duplicates_df.groupBy("doc_id").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    spans_df = span_lists_df.select(
        "doc_id", arrow_udf(_merge_spans, _SPANS_TYPE)("spans").alias("removed")
    )
    rows_df = documents.drop("removed").select("doc_id", struct("*").alias("row"))
    joined_df = (
        SkewAwareLookup(spans_df, "doc_id")
        .join(rows_df, "left")
        .select("row.*", "removed")
    )
    remove_spans = partial(_remove_spans, whole_characters)
    return add_columns(
        joined_df,
        f"removed {_SPANS_TYPE}, kept binary",
        remove_spans,
        ["text", "removed"],
    )


def _resolve_duplicate_spans(
    results_df: DataFrame, window_bytes: int, documents_per_slice: int
) -> DataFrame:
    """Return the duplicate spans in `results_df`, plus those found by merging its fragments."""
    is_duplicate = isnotnull("stop")
    span_columns = ["doc_id", "start", "stop"]
    with scratch_table(results_df) as materialized_df:
        fragments_df = materialized_df.where(isnull("stop")).drop("stop")
        n_slices = ceil(count_distinct("doc_id") / documents_per_slice).alias("slices")
        hot_keys_df = keep(
            fragments_df.groupBy("key").agg(n_slices).where(col("slices") > 1)
        )
        salted_key = xxhash64("key", pmod(xxhash64("doc_id"), "slices"))
        salted_df = (
            SkewAwareLookup(hot_keys_df, "key")
            .join(fragments_df, "left")
            .withColumn("key", salted_key)
        )
        sorted_df = salted_df.repartition("key").sortWithinPartitions("key", "doc_id")
        merged_df = sorted_df.mapInArrow(
            partial(_merge_shards, window_bytes), results_df.schema
        )
        if hot_keys_df.count():
            cross_shard_spans_df = _resolve_duplicate_spans(
                merged_df, window_bytes, documents_per_slice
            )
        else:
            cross_shard_spans_df = merged_df.select(span_columns)
        return keep(
            materialized_df.where(is_duplicate)
            .select(span_columns)
            .union(cross_shard_spans_df)
        )


def _search_shards(
    window_bytes: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_index, batch in enumerate(sized(batches, "data", shard_bytes)):
        shard = Passages.of(batch, window_bytes)
        suffix_array = SuffixArray.build(shard.text.values, window_bytes)
        is_window = shard.is_window()
        has_full_window = is_window[suffix_array.order]
        window_starts = suffix_array.order[has_full_window]
        class_ids = np.cumsum(suffix_array.common_prefixes() < window_bytes)[
            has_full_window
        ]

        doc_ids = np.repeat(shard.doc_ids, shard.text.lengths)[window_starts]
        is_duplicate = np.zeros(len(is_window), bool)
        ranks = np.zeros(len(is_window), "<u4")
        is_duplicate[window_starts], ranks[window_starts] = (
            doc_ids > _min_per_run(doc_ids, class_ids),
            class_ids,
        )
        yield _build_span_batch(shard, is_duplicate)

        anchors = shard.anchors()
        needs_merge = (
            _occurs_outside_shard(anchors, is_window, batch["occurrences"])
            & ~is_duplicate
        )
        run_starts, run_lengths = find_marked_runs(needs_merge, anchors)
        yield _build_fragment_batch(
            shard,
            run_starts,
            run_lengths,
            ranks[needs_merge],
            anchors[run_starts],
            shard_index,
        )


def _occurs_outside_shard(
    anchors: np.ndarray, is_window: np.ndarray, occurrences: pa.Array
) -> np.ndarray:
    """Return a mask of windows whose anchor occurs more often in the corpus than in this shard."""
    run_starts, run_lengths = find_marked_runs(is_window, anchors)
    corpus_counts = Ragged.from_binary(occurrences).values[
        lengths_to_offsets(run_lengths)[:-1]
    ]
    _, inverse, shard_counts = np.unique(
        anchors[run_starts], return_inverse=True, return_counts=True
    )
    mask = is_window.copy()
    mask[is_window] = np.repeat(
        (shard_counts[inverse] < corpus_counts) | (corpus_counts == SATURATED_COUNT),
        run_lengths,
    )
    return mask


def _merge_shards(
    window_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge fragments to find duplicates across shards.

    Input is sorted by key and id, so a key that spans batches only carries over distinct strings.
    """
    carryover = (
        np.empty((0, window_bytes), np.uint8),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
    )
    for batch_index, batch in enumerate(sized(batches, "data", _MERGE_BYTES)):
        batch = batch.filter(_needs_merging(batch))
        fragments = Passages.of(batch, window_bytes)
        window_starts = np.flatnonzero(fragments.is_window())
        rows = fragments.text.row_numbers()[window_starts]
        fragment_keys, shard_ids = columns_to_numpy(batch, "key", "shard")

        # The windows of each (key, shard), deduplicated and ordered by rank, form a sorted run.
        run_order = np.lexsort([shard_ids, fragment_keys])
        run_ids = np.cumsum(
            run_start_mask(fragment_keys[run_order], shard_ids[run_order])
        )[np.argsort(run_order)]
        entries = run_ids[rows] << 32 | Ragged.from_binary(batch["ranks"], "<u4").values
        entries, first_indices, entry_indices = np.unique(
            entries, return_index=True, return_inverse=True
        )
        strings = sliding_window_view(fragments.text.values, window_bytes)[
            window_starts[first_indices]
        ]
        incoming = (
            strings,
            fragment_keys[rows[first_indices]],
            fragments.doc_ids[rows[first_indices]],
        )
        source_ids = np.concatenate(
            [np.zeros(len(carryover[0]), np.int64), entries >> 32]
        )
        entry_indices += len(carryover[0])
        strings, keys, min_doc_ids = map(np.concatenate, zip(carryover, incoming))

        order = merge_order(strings, keys, source_ids)
        strings = strings[order]
        is_class_start = run_start_mask(keys, as_byte_strings(strings))
        class_ids = np.cumsum(is_class_start)
        min_doc_ids = _min_per_run(min_doc_ids[order], class_ids)
        carryover = [
            column[is_class_start & (keys == keys[-1])]
            for column in (strings, keys, min_doc_ids)
        ]

        sorted_positions = np.argsort(order)[entry_indices]
        is_duplicate = np.zeros(len(fragments.text.values), bool)
        is_duplicate[window_starts] = (
            fragments.doc_ids[rows] > min_doc_ids[sorted_positions]
        )
        yield _build_span_batch(fragments, is_duplicate)

        needs_merge = (
            np.asarray(batch["slices"].is_valid())[rows] & ~is_duplicate[window_starts]
        )
        sorted_positions = sorted_positions[needs_merge]
        run_lengths = np.ones(needs_merge.sum(), np.int64)
        hashes = mix64(
            strings[sorted_positions] @ mix64(np.arange(window_bytes, dtype=np.uint64))
        )
        yield _build_fragment_batch(
            fragments,
            window_starts[needs_merge],
            run_lengths,
            class_ids[sorted_positions],
            hashes,
            batch_index,
        )


def _needs_merging(fragments: pa.RecordBatch) -> np.ndarray:
    """Flag fragments to merge, skipping keys contained entirely in this batch and in one shard."""
    keys, shard_ids = columns_to_numpy(fragments, "key", "shard")
    has_multiple_shards = _min_per_run(shard_ids, keys) != -_min_per_run(
        -shard_ids, keys
    )
    is_boundary_key = (keys == keys[0]) | (keys == keys[-1])
    return (
        has_multiple_shards
        | is_boundary_key
        | np.asarray(fragments["slices"].is_valid())
    )


def _min_per_run(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    run_starts, run_lengths = find_runs(keys)
    return np.repeat(np.minimum.reduceat(values, run_starts), run_lengths)


def _build_span_batch(passages: Passages, is_duplicate: np.ndarray) -> pa.RecordBatch:
    run_starts, run_lengths = find_marked_runs(is_duplicate)
    rows, starts = passages.locate(run_starts)
    stops = starts + run_lengths + passages.window - 1
    return _build_result_batch(doc_id=passages.doc_ids[rows], start=starts, stop=stops)


def _build_fragment_batch(
    passages: Passages,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    ranks: np.ndarray,
    keys: np.ndarray,
    shard_index: int,
) -> pa.RecordBatch:
    return _build_result_batch(
        **passages.cut(run_starts, run_lengths),
        ranks=Ragged.of_lengths(ranks.astype("<u4"), run_lengths).to_binary(),
        shard=np.full(
            len(run_starts), TaskContext.get().partitionId() << 32 | shard_index
        ),
        key=keys.view(np.int64),
    )


def _build_result_batch(**columns: object) -> pa.RecordBatch:
    n_rows = len(columns["doc_id"])
    all_columns = {
        field.name: columns.get(field.name, pa.nulls(n_rows))
        for field in _SEARCH_RESULT_SCHEMA
    }
    return pa.record_batch(all_columns).cast(_SEARCH_RESULT_SCHEMA)


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    rows, starts, stops = _flatten_spans(spans)
    order = np.lexsort([starts, rows])
    rows, starts = rows[order], starts[order]
    max_stops = np.maximum.accumulate(rows << 32 | stops[order]) - (rows << 32)
    is_span_start = run_start_mask(rows) | (starts > np.roll(max_stops, 1))
    return _build_span_lists(
        len(spans),
        rows[is_span_start],
        starts[is_span_start],
        max_stops[np.roll(is_span_start, -1)],
    )


def _remove_spans(
    whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> list[pa.Array]:
    text, (rows, *bounds) = Ragged.from_binary(texts), _flatten_spans(spans)
    starts, stops = (
        text.offsets[rows] + np.minimum(bound, text.lengths[rows]) for bound in bounds
    )
    if whole_characters:
        is_continuation_byte = np.append(text.values >> 6 == 0b10, False)
        for _ in range(3):
            starts, stops = (
                starts + is_continuation_byte[starts],
                stops - is_continuation_byte[stops],
            )
    rows, starts, stops = (column[starts < stops] for column in (rows, starts, stops))

    keep_mask = np.ones(len(text.values), bool)
    keep_mask[concat_ranges(starts, stops - starts)] = False
    n_removed = np.bincount(rows, stops - starts, len(text)).astype(np.int64)
    return [
        _build_span_lists(
            len(text), rows, starts - text.offsets[rows], stops - text.offsets[rows]
        ),
        Ragged.of_lengths(text.values[keep_mask], text.lengths - n_removed).to_binary(),
    ]


def _flatten_spans(span_lists: pa.Array) -> list[np.ndarray]:
    """Flatten per-row span lists into arrays of row indices, starts and stops."""
    rows = np.repeat(
        np.arange(len(span_lists)), pc.list_value_length(span_lists).fill_null(0)
    )
    return [rows, *map(np.asarray, span_lists.flatten().flatten())]


def _build_span_lists(
    count: int, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    bounds = [bound.astype(np.int32) for bound in (starts, stops)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=count)), spans
    )
