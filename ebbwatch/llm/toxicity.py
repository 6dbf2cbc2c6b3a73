"""Score documents for toxicity with boosted trees over dense features, calibrated to probabilities.

The features count matches against a short insult list and a lexicon learned from the labels. To
avoid target leakage, each training row's features use a lexicon built from the other folds. The
trees and the calibration are therefore fitted on features representative of unseen text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, xxhash64

from ebbwatch.llm.batches import add_columns, broadcast, columns_to_numpy, sized
from ebbwatch.llm.boosting import CalibratedForests
from ebbwatch.llm.samples import sample_labelled_documents
from ebbwatch.llm.scratch import scratch_table
from ebbwatch.llm.toxicity_features import (
    FEATURES,
    STRENGTH_THRESHOLDS,
    FeatureExtractor,
    Lexicon,
    Reading,
)

SAMPLE_SIZE = 40_000
MAX_TERMS = 200_000
THRESHOLD = 0.3

_NUM_FOLDS = 4
_MIN_TOXIC_OCCURRENCES = 2
_WILSON_Z_SCORE = 2.5
_LABEL_FOLD_COLUMNS = [
    f"uses_{label}_{fold}" for label in (0, 1) for fold in range(_NUM_FOLDS)
]


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureExtractor
    classifier: CalibratedForests

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (toxicity probability) and `predicted` (1 if `score >= threshold`, else 0).

        The score depends only on the text, which is not truncated. Null text is treated as empty.
        Returns one row per input row, including duplicates and rows with null ids.
        """
        model_bc = broadcast(documents.sparkSession, self)

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            scores = model_bc.value.classifier.probabilities(
                model_bc.value.features.of(texts)
            )
            return [scores, (scores >= threshold).astype(np.int32)]

        return add_columns(documents, "score double, predicted int", predict_batch)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        original_names = documents.columns
        temp_names = (
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(original_names)
        )
        scored = self.score(documents.toDF(*temp_names), threshold)
        return (
            scored.filter(col("predicted") == 0)
            .drop("score", "predicted")
            .toDF(*original_names)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on at most `sample_size` documents that `labels` marks as `toxic` (1) or not (0).

    Sampled texts stay on the executors. The driver collects only their features and the counts of
    the `max_terms` most frequent terms in toxic texts. Texts are deduplicated, and null or
    conflicting labels are ignored. With a single class, every text scores that class's label; with
    no labels, every text scores 0.
    """
    texts = sample_labelled_documents(documents, labels, "toxic", sample_size)
    with scratch_table(
        texts.withColumn("fold", pmod(xxhash64("text"), _NUM_FOLDS))
    ) as sample:
        terms, counts = _collect_term_counts(sample, max_terms)
        totals = counts.sum(axis=1)
        out_of_fold_extractors = [
            FeatureExtractor(_build_lexicon(terms, *(totals - counts[:, fold])))
            for fold in range(_NUM_FOLDS)
        ]
        training_data = (
            _extract_features(sample, out_of_fold_extractors)
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    classifier = CalibratedForests.fit(
        feature_matrix, *columns_to_numpy(training_data, "label", "fold")
    )
    return ToxicityModel(FeatureExtractor(_build_lexicon(terms, *totals)), classifier)


def _build_lexicon(terms: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> Lexicon:
    """Build a lexicon weighted by the Wilson lower bound on each term's toxic occurrence rate.

    Strengths are rescaled so that the base rate, estimated from the most frequent terms, maps to 0.
    """
    totals = (clean + toxic).clip(1)
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(toxic * clean / totals + z_squared / 4)
    lower_bound = (toxic + z_squared / 2 - margin) / (totals + z_squared)
    base_rate = toxic.max(initial=0) / (toxic.max(initial=0) + clean.max(initial=0) + 1)
    strengths = (lower_bound - base_rate) / (1 - base_rate)
    is_informative = strengths >= STRENGTH_THRESHOLDS[0] / 2
    return Lexicon(terms[is_informative], strengths[is_informative])


def _collect_term_counts(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the frequent terms in toxic texts and their counts, indexed by label, fold and term."""
    toxic_counts = _count_term_occurrences(sample.filter(col("label") == 1), None)
    frequent = toxic_counts.select(
        "term", sum(map(col, _LABEL_FOLD_COLUMNS)).alias("uses")
    )
    frequent = frequent.filter(col("uses") >= _MIN_TOXIC_OCCURRENCES).orderBy(
        desc("uses"), "term"
    )
    candidates = frequent.limit(max_terms).toArrow()["term"].to_numpy().view(np.uint64)
    terms, *counts = columns_to_numpy(
        _count_term_occurrences(sample, Lexicon(candidates)).toArrow(),
        "term",
        *_LABEL_FOLD_COLUMNS,
    )
    return terms.view(np.uint64), np.stack(counts).reshape(2, _NUM_FOLDS, -1)


def _count_term_occurrences(sample: DataFrame, vocabulary: Lexicon | None) -> DataFrame:
    """Count each term by label and fold, once per distinct word containing it in each text."""
    vocabulary_bc = broadcast(sample.sparkSession, vocabulary)

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, "text"):
            tokenized = Reading.of(batch["text"])
            rows = tokenized.words.rows
            _, distinct_indices = np.unique(
                tokenized.terms[0] + rows.view(np.uint64), return_index=True
            )
            word_terms = tokenized.terms[:, distinct_indices]
            term_mask = (word_terms != word_terms[0]) | (
                np.arange(len(word_terms)) == 0
            )[:, None]
            if vocabulary_bc.value is not None:
                term_mask[term_mask] = (
                    vocabulary_bc.value.strengths(word_terms[term_mask]) > 0
                )
            terms, term_indices = np.unique(word_terms[term_mask], return_inverse=True)
            labels, folds = columns_to_numpy(batch, "label", "fold")
            label_fold_indices = np.broadcast_to(
                (labels * _NUM_FOLDS + folds)[rows[distinct_indices]], word_terms.shape
            )
            bin_indices = label_fold_indices[term_mask] * len(terms) + term_indices
            counts = np.bincount(
                bin_indices, minlength=len(_LABEL_FOLD_COLUMNS) * len(terms)
            )
            columns = [
                terms.view(np.int64),
                *counts.reshape(len(_LABEL_FOLD_COLUMNS), -1),
            ]
            yield pa.record_batch(columns, names=["term", *_LABEL_FOLD_COLUMNS])

    partial_counts = sample.mapInArrow(
        count_partition_terms,
        ", ".join(f"{name} bigint" for name in ["term", *_LABEL_FOLD_COLUMNS]),
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _LABEL_FOLD_COLUMNS)
    )


def _extract_features(
    sample: DataFrame, extractors_by_fold: list[FeatureExtractor]
) -> DataFrame:
    extractors_bc = broadcast(sample.sparkSession, extractors_by_fold)

    def featurize_batch(texts: pa.Array, folds: pa.Array) -> list[pa.Array]:
        feature_matrix = np.empty((len(texts), len(FEATURES)))
        for fold, extractor in enumerate(extractors_bc.value):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            feature_matrix[rows] = extractor.of(texts.take(rows))
        return [
            pa.ListArray.from_arrays(
                np.arange(len(feature_matrix) + 1) * len(FEATURES),
                feature_matrix.ravel(),
            )
        ]

    return add_columns(
        sample,
        "features array<double>",
        featurize_batch,
        ["text", "fold"],
        drop=["text"],
    )
