from collections import Counter

import pytest

import corpus_pipeline
from ebbwatch.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_tables,
)

QUERIES = [
    queries.embedding_near_duplicates,
    queries.byte_bpe_round_trip,
    queries.rans_token_files,
    queries.license_scan,
    queries.toxicity_scores,
    queries.quality_decision_list,
    queries.minhash_near_duplicates,
    queries.suffix_array_dedup,
    queries.source_mix,
    queries.warc_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_writes_every_stage_and_prints_row_counts(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, documents=[(i, generate_text(i % 2, 60)) for i in range(3)]
    )
    corpus_pipeline.main([data_dir, f"{tmp_path}/run"])
    assert capsys.readouterr().out.splitlines() == [
        "toxicity: 3 rows",
        "minhash_near_dedup: 2 rows",
        "suffix_array_dedup: 2 rows",
        "source_mixing: 3 rows",
        "byte_bpe: 3 rows",
    ]


def test_pipeline_applies_each_stage_and_resumes_from_saved_outputs(
    spark, tmp_path, monkeypatch
):
    # The insults are synthetic test data.
    texts = [
        generate_text(i, 80) + " you stupid idiot" * (i % 5 == 0) for i in range(100)
    ]
    passage = generate_text(500, 60)
    texts += [
        texts[1],
        apply_random_edits(texts[2], 0, 1),
        f"{generate_text(7000, 90)} {passage}",
        passage,
    ]
    texts += [f"{passage}é {generate_text(7001, 90)}", *EDGE_CASE_TEXTS]
    rows = [
        (i, text, "xx", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "no id"), (200, generate_text(200, 30_000))]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(100)]
    data_dir = write_tables(tmp_path, True, documents=rows, labels=labels)
    tokens = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/run").collect()

    outputs = [
        spark.read.parquet(f"{tmp_path}/run/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = queries.read(spark, data_dir, "documents").dtypes
    assert all(df.dtypes == input_dtypes for df in outputs[:-1])
    non_toxic, near_deduped, suffix_deduped, mixed = (
        Counter(r.doc_id for r in df.collect()) for df in outputs[:-1]
    )
    assert Counter(row[0] for row in rows) - non_toxic == Counter(range(0, 100, 5))
    assert non_toxic - near_deduped == Counter([3, 100, 101])
    assert near_deduped - suffix_deduped == Counter([103])
    changed = [
        row for row in outputs[2].collect() if row[:2] not in [r[:2] for r in rows]
    ]
    trimmed = f"é {generate_text(7001, 90)}"
    assert [(row.doc_id, row.text, row.n_chars) for row in changed] == [
        (104, trimmed, len(trimmed))
    ]
    assert set(mixed) <= set(suffix_deduped) and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in tokens) == mixed
    assert all(row.round_trips for row in tokens)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/run").count() == len(
        tokens
    )
