import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import near_dedup, queries
from ebbwatch.llm.arrays import mix64
from ebbwatch.llm.bag_minhash import Bags
from ebbwatch.llm.components import connected_components, find_local_roots
from ebbwatch.llm.expressions import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_dataframe,
    generate_text,
    find_connected_components,
    write_tables,
)


def bag(text):
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_components(rows):
    bags = [(doc_id, bag(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(bags, 2)
        if jaccard_similarity(x, y) >= 0.8
    ]
    return find_connected_components(dict(rows), edges)


def make_near_duplicates():
    """Build rows with borderline matches, a transitive chain, duplicates and a shared passage."""
    base = generate_text(1, 120)
    chain = [generate_text(2, 100)]
    for seed in range(10):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[generate_text(3, 40)] * 9,
        generate_text(3, 40).upper() + "\n",
    ]
    texts += [apply_random_edits(base, seed, 1 + seed % 3) for seed in range(40)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 130)
    ]
    texts += [f"{generate_text(5, 20)} " * repeats for repeats in (1, 4, 5, 9)] + [
        "a b c",
        "a b c d",
        "A b  c",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -9))


@pytest.mark.parametrize(
    "one, other",
    [
        ([1, 1, 1], [1, 0, 1]),
        ([1, 0], [2, 0]),
        ([5, 3, 1], [7, 2, 0]),
        ([900, 4], [613, 90]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    weights = np.array([one, other] * 150)
    n_hashes = 200
    rows, columns = np.nonzero(weights)
    elements = mix64((rows // 2 * 100 + columns).astype(np.uint64))
    signatures = Bags(len(weights), rows, elements, weights[rows, columns]).signatures(
        n_hashes
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    expected_std = np.sqrt(expected * (1 - expected) / n_hashes)
    assert abs(estimates.mean() - expected) < 4 * expected_std / np.sqrt(len(estimates))
    assert estimates.std() == pytest.approx(expected_std, rel=0.25)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_exact_similarity_counts_repeated_shingles(threshold):
    texts = [text for _, text in make_near_duplicates()]
    left, right = slice(0, 50), slice(50, len(texts))
    actual = Bags.of_shingles(pa.array(texts), 5).similar(left, right, threshold)
    bags = list(map(bag, texts))
    expected = [
        [jaccard_similarity(x, y) >= threshold for y in bags[right]] for x in bags[left]
    ]
    assert actual.tolist() == expected


def test_query_matches_brute_force(spark, tmp_path):
    rows = make_near_duplicates()
    expected = brute_force_components(rows) | {900: 900, 901: 900}
    rows += [
        (900, generate_text(9, 60_000)),
        (901, apply_random_edits(generate_text(9, 60_000), 0, 900)),
    ]
    result = queries.minhash_near_duplicates(
        spark, write_tables(tmp_path, True, documents=rows)
    )
    assert sorted(map(tuple, result.collect())) == [
        (a, b, a == b) for a, b in expected.items()
    ]


def test_small_block_size_does_not_change_clusters(spark):
    rows = make_near_duplicates()
    clusters = near_dedup.cluster_near_duplicates(
        make_dataframe(spark, rows), block_bytes=15_000
    )
    assert {
        row.doc_id: row.class_id for row in clusters.collect()
    } == brute_force_components(rows)


def test_deduplication_keeps_one_full_row_per_cluster_and_id(spark, nothing_fits):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, other_text),
        (None, other_text),
        (4, None),
        (5, None),
    ]
    documents = make_dataframe(spark, rows)
    deduplicated_df = near_dedup.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(
        (row.doc_id, row.kept) for row in deduplicated_df.collect()
    ) == Counter((doc_id, "kept") for doc_id in (1, 3, None, 4, 5))


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(80), 80)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(100, 200), k=2) for _ in range(60)),
    ]
    expected = find_connected_components(range(200), edges)
    roots = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
    assert find_local_roots(np.arange(200), *np.array(edges).T).tolist() == list(
        expected.values()
    )
