import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from ebbwatch.llm import mixing, queries
from ebbwatch.llm.expressions import WORD_PATTERN
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, write_tables


def compute_capped_targets(sizes, weights, budget, max_epochs=2):
    """Iteratively cap sources at `max_epochs` and redistribute the remaining budget by weight."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            s: remaining * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def test_query_meets_redistributed_targets(spark, tmp_path):
    sources = ["", "B", "a", "hot", "hot", "hot", "null", "é", "￿", "😀", None]
    rows = [
        (i, "w " * (1 + i % 23), "en", sources[i * i % 37 % 11]) for i in range(900)
    ]
    rows += [(1000 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None, "a"), (2000, "", None, "void"), rows[5]]
    result = queries.source_mix(
        spark, write_tables(tmp_path, True, documents=rows)
    ).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, 1.5
    )
    assert len(result) == len(rows)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 23 for source, target in targets.items()
    )


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(
    cluster, nothing_fits
):
    text = repeat(lit("w "), (1 + col("id") % 9).cast("int"))
    source = when(col("id") % 10 == 0, "small").otherwise("hot")
    documents = (
        cluster.range(30_000)
        .select("id", text, source)
        .toDF("doc_id", "text", "source")
    )
    mix = mixing.plan_mix(
        documents, mixing.weights_by_source({"hot": 3, "small": 1}), [0.2, 1.1]
    )
    hashes = dict(documents.select("doc_id", xxhash64("doc_id", "text")).collect())

    copies = defaultdict(dict)
    for budget in mix.budgets:
        cumulative = Counter()
        rows = mix.assign(documents, budget).collect()
        for row in sorted(rows, key=lambda row: hashes[row.doc_id] % 2**64):
            epochs, remainder = divmod(row.target, row.source_size)
            assert row.copies == epochs + (
                cumulative[row.source] + row["size"] / 2 <= remainder
            )
            cumulative[row.source] += row["size"]
            copies[budget][row.doc_id] = row.copies
    assert all(copies[0.2][doc_id] <= copies[1.1][doc_id] for doc_id in hashes)


def test_computes_weighted_targets_for_many_sources_across_partitions(
    cluster, nothing_fits
):
    sizes = {f"host{i}": 1 + i * i % 97 for i in range(3000)} | {None: 40}
    rows = [
        (i, "w " * size, "en", source) for i, (source, size) in enumerate(sizes.items())
    ]
    mix = mixing.plan_mix(
        make_dataframe(cluster, rows),
        mixing.round_robin_weights(5, 2, 1),
        [0, 1.5, 1.9, 3],
    )

    ordered = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(ordered)}
    plan = mix.plan.collect()
    for budget in mix.budgets:
        targets = {row.source: row.target for row in plan if row.budget == budget}
        assert targets == pytest.approx(compute_capped_targets(sizes, weights, budget))


def test_take_repeats_full_rows_and_excludes_unlisted_sources(spark):
    documents = make_dataframe(
        spark, [(1, "a b", "en", "x"), (2, "w " * 100_000, "en", "y"), (3, "c")]
    )
    mix = mixing.plan_mix(
        documents, mixing.weights_by_source({"x": 1, None: 1}), [1], max_epochs=3
    )
    sampled_df = mix.take(documents, 1)
    assert sampled_df.columns == documents.columns
    assert sorted((row.doc_id, row.copies) for row in sampled_df.collect()) == [
        *[(1, "copies")] * 3,
        *[(3, "copies")] * 3,
    ]
    with pytest.raises(ValueError, match="planned"):
        mix.take(documents, 2)
