import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, substring_dedup
from ebbwatch.llm.suffix_arrays import SuffixArray, merge_order
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_dataframe,
    generate_text,
    write_tables,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abababab" * 3]), max_size=60
)


def brute_force_dedup(rows, window_size):
    """Return each document's removed spans and kept bytes, dropping windows seen in earlier ones."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(windows):
            if substring in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def make_overlapping_corpus():
    passage = generate_text(1, 70)
    base = generate_text(2, 300)
    boilerplate = "a line that very many pages have, é"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    texts += [apply_random_edits(base, seed, 8) for seed in range(12)]
    texts += [
        f"{generate_text(i, 9)} {passage[i % 60 :]} {generate_text(9 * i, 5)}"
        for i in range(100, 140)
    ]
    texts += [
        f"{generate_text(n, 12)} {boilerplate} {generate_text(n % 3, 2)} {generate_text(9 * n, 9)}"
        for n in range(200, 260)
    ]
    texts += [
        f"{generate_text(3, 30)} " * 3,
        generate_text(4, 15_000),
        f"{base} {generate_text(4, 15_000)[31_000:70_000]}",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_CHUNKS, st.sampled_from([1, 7, 20, 10_000]))
def test_suffix_order_and_common_prefixes(chunks, depth):
    data = b"".join(chunks)
    suffix_array = SuffixArray.build(np.frombuffer(data, np.uint8), depth)
    truncated = [data[start:][: suffix_array.depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(range(len(data)))
    assert [data[start:][:depth] for start in suffix_array.order] == sorted(
        data[start:][:depth] for start in range(len(data))
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *truncated], truncated)
    ]
    assert suffix_array.common_prefixes().tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*(st.integers(0, n) for n in (2, 6, 1, 255))), min_size=1, max_size=60
    )
)
def test_merging_runs_sorts_each_group(rows):
    table = np.array(sorted(rows))
    order = merge_order(table[:, 2:].astype(np.uint8), table[:, 0], table[:, 1])
    assert table[order][:, [0, 2, 3]].tolist() == sorted(table[:, [0, 2, 3]].tolist())


def test_query_matches_brute_force(spark, tmp_path):
    rows = make_overlapping_corpus()
    result_df = queries.suffix_array_dedup(
        spark, write_tables(tmp_path, True, documents=rows)
    )
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        rows, brute_force_dedup(rows, 50).values()
    ):
        size = len((text or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("window, documents_per_slice", [(50, 6), (21, 4096)])
def test_small_shards_and_slices_match_brute_force(
    spark, monkeypatch, window, documents_per_slice
):
    monkeypatch.setattr(substring_dedup, "_MERGE_BYTES", 700)
    rows = make_overlapping_corpus()
    result_df = substring_dedup.remove_duplicate_substrings(
        make_dataframe(spark, rows),
        window,
        shard_bytes=400,
        documents_per_slice=documents_per_slice,
    )
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    }
    assert actual == brute_force_dedup(rows, window)


def test_handles_null_and_duplicate_ids_and_preserves_utf8_boundaries(
    cluster, nothing_fits
):
    shared = "z" + generate_text(5, 20) + "z"
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (None, shared),
        *[(2, f"ũ{shared}è")] * 9,
    ]
    documents_df = make_dataframe(cluster, rows)
    result = substring_dedup.remove_duplicate_substrings(
        documents_df, whole_characters=True
    ).collect()
    assert sorted((row.doc_id or 0, row.kept.decode(), row.salt) for row in result) == [
        (0, shared, "salt"),
        *[(1, f"é{shared}é", "salt")] * 2,
        *[(2, "ũè", "salt")] * 9,
    ]
