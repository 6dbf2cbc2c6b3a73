import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ebbwatch.llm import queries, toxicity
from ebbwatch.llm.boosting import CalibratedForests, fit_isotonic_regression
from ebbwatch.llm.toxicity_features import FEATURES, FeatureExtractor, Lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_tables,
)

NO_LEXICON_FEATURES = FeatureExtractor(Lexicon(np.empty(0, np.uint64)))


def features(text):
    return dict(zip(FEATURES, NO_LEXICON_FEATURES.of(pa.array([text]))[0]))


def make_labelled_corpus():
    """Build a corpus where every sixth text has two fake swear words: one stem, varying suffixes."""
    documents, labels = [], []
    for doc_id in range(480):
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 40 + doc_id % 100).split()
        for _ in range(2 * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), "grumb" + rng.choice(words))
        documents.append((doc_id, " ".join(words)))
        labels.append((doc_id, 1, int(doc_id % 6 == 0)))
    return documents, labels


def test_features_capture_insults_obfuscation_and_second_person_proximity():
    # The abusive phrases are synthetic test data.
    direct = features("“You 1D1OT, you id!ot!!!”")
    indirect = features("you see the old red trash")
    assert (direct["insult_count"], direct["second_person_proximity"]) == (1, 1)
    assert (
        direct["disguise_rate"] > 0
        and direct["capitals_rate"] > indirect["capitals_rate"]
    )
    assert (indirect["insult_density"], indirect["second_person_proximity"]) == (
        1 / 6,
        1 / 5,
    )
    assert features("sooo nice")["stretch_rate"] == 1 / 9
    assert not any(features("").values())


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [*EDGE_CASE_TEXTS, "you", "idiot", "id", "!", "ot", "aa", "a", "x1", "y"]
    unbatched = [
        NO_LEXICON_FEATURES.of(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (NO_LEXICON_FEATURES.of(pa.array(texts)) == unbatched).all()
    assert np.isfinite(NO_LEXICON_FEATURES.of(pa.array([b"\xff cut \xe2"]))).all()


def test_isotonic_regression_pools_violators_and_ties():
    knots, values = fit_isotonic_regression(
        np.array([1, 2, 3, 4, 4, 5.0]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert (knots.tolist(), values.tolist()) == ([1, 2, 3, 4, 5], [0, 0.5, 0.5, 0.5, 1])


def test_forests_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 6000, 3))

    def true_probability(x):
        return np.where((x[:, 0] > 0.6) & (x[:, 1] < 0.5), 0.8, 0.1)

    labels = (rng.random(6000) < true_probability(x_train)).astype(int)
    model = CalibratedForests.fit(x_train, labels, np.arange(6000) % 4)
    assert np.abs(model.probabilities(x_test) - true_probability(x_test)).mean() < 0.03


def test_model_learns_stems_without_leaking_held_out_labels(spark, tmp_path):
    documents, labels = make_labelled_corpus()
    edge_case_docs = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        documents[1],
        (2000, generate_text(0, 80_000)),
    ]
    edge_case_labels = [
        (1000, 1, 0),
        (1001, None, None),
        (None, 1, 1),
        (7, 1, 1),
        (5000, 1, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        True,
        documents=documents + edge_case_docs,
        labels=labels + edge_case_labels,
    )
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(documents + edge_case_docs) and all(
        0 <= row.score <= 1 for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id < 1000]
    assert np.mean([row.predicted == (row.doc_id % 6 == 0) for row in held_out]) >= 0.97

    documents_df, labels_df = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    model = queries.fit_default_toxicity_model(
        documents_df.repartition(3), labels_df.withColumn("toxic", flipped_label)
    )
    assert [row.score for row in model.score(documents_df).collect()] == [
        row.score for row in rows
    ]
    non_toxic_df = model.drop_toxic(documents_df)
    assert non_toxic_df.columns == documents_df.columns
    assert non_toxic_df.filter("score = 'score'").count() == sum(
        1 - row.predicted for row in rows
    )


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 1, 0)], 0), ([(1, 1, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    documents_df = make_dataframe(spark, [(1, "some text"), (2, None)])
    model = toxicity.fit_toxicity(documents_df, make_dataframe(spark, labels, "labels"))
    assert [row.score for row in model.score(documents_df).collect()] == [score, score]


def test_held_out_accuracy_on_sample_data(spark, larger_dir):
    scores_df = queries.toxicity_scores(spark, larger_dir).filter("held_out")
    labelled_rows = scores_df.join(
        queries.read(spark, larger_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in labelled_rows]) >= 0.92
