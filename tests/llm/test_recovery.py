"""Query results must not change when tasks fail after processing their input and are retried.

A local Spark session does not retry tasks unless configured to at startup, so these tests use a
dedicated session in a separate process.
"""

import multiprocessing
import uuid
from collections import Counter
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from ebbwatch.llm import (
    batches,
    passages,
    queries,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from ebbwatch.session import start_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="module")
def other_process():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    # The insults are synthetic test data.
    texts = [
        generate_text(i, 80) + " you stupid idiot" * (i % 5 == 0) for i in range(60)
    ]
    texts += [
        texts[1],
        apply_random_edits(texts[2], 0, 1),
        f"{generate_text(99, 90)} {texts[3]}",
        *EDGE_CASE_TEXTS,
    ]
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.standard_normal((20, 32)), (3, 1)) + rng.normal(
        0, 0.1, (60, 32)
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[(i, text, "xx", f"s{i % 3}") for i, text in enumerate(texts)],
        labels=[(i, 1, int(i % 5 == 0)) for i in range(60)],
        pages=[(i, None, text) for i, text in enumerate(texts)],
        embeddings=list(enumerate(vectors.tolist())),
    )


def calm_and_troubled_results(query, data_dir, failure_marker_dir):
    """Return the query's results from a baseline run and a run with injected task failures.

    In the second run, tasks that read an input or process text fail at the end of their first
    attempt.
    """
    spark = start_session(
        {"spark.master": "local[3,2]", "spark.sql.shuffle.partitions": "3"}
    )
    spark.sparkContext.setLogLevel("OFF")
    original_read = queries.read
    original_sized = batches.sized

    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            (failure_marker_dir / uuid.uuid4().hex).touch()
            raise RuntimeError("This loss of a task is made up for the test.")

    def flaky_read(*args):
        df = original_read(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    baseline = Counter(map(repr, query(spark, data_dir).collect()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "read", flaky_read)
        for module in (batches, passages, substring_dedup, token_files, toxicity, warc):
            patch.setattr(
                module, "sized", lambda *args: fail_first_attempt(original_sized(*args))
            )
        return baseline, Counter(map(repr, query(spark, data_dir).collect()))


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.rans_token_files,
        queries.warc_round_trip,
        corpus_pipeline.run,
    ],
)
def test_task_retries_do_not_change_results(other_process, corpus_dir, tmp_path, query):
    future = other_process.submit(
        calm_and_troubled_results, query, corpus_dir, tmp_path
    )
    baseline, with_retries = future.result()
    assert any(tmp_path.iterdir())
    assert baseline and with_retries == baseline
