import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from ebbwatch.llm import quality_rules, queries
from ebbwatch.llm.decision_lists import Condition, Rule, learn_rules
from ebbwatch.llm.expressions import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_tables,
)


def expected_quality_row(doc_id, text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)}
    )
    symbols, dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        dup_lines,
        repeated,
        failed,
        not failed,
    )


def test_statistics_match_brute_force_and_no_rules_are_learned_without_labels(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#🙂  \n\n\r", k=rng.randrange(300))) for _ in range(80)
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        "a b c " * 40_000 + generate_text(2, 40_000),
        "x\nx\r\nx\n \n \n",
    ]
    texts += [
        f"{generate_text(3, 25)} {generate_text(4, n_unique)} {generate_text(3, 25)}"
        for n_unique in (49, 50)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id"), (0, texts[0])]
    result = queries.quality_decision_list(
        spark, write_tables(tmp_path, True, documents=rows)
    )
    actual = Counter(row[:-1] for row in result.collect())
    assert actual == Counter(expected_quality_row(*row) for row in rows)


def test_rules_recover_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(train, true_labels(train) ^ (rng.random(4000) < 0.03))
    predicted = np.any([rule.holds(holdout) for rule in rules], axis=0)
    assert len(rules) <= 4
    assert (predicted == true_labels(holdout)).mean() > 0.985


def test_single_class_labels_produce_no_rules():
    train = {"a": np.arange(30.0)}
    assert (
        learn_rules(train, np.zeros(30, bool))
        == learn_rules(train, np.ones(30, bool))
        == []
    )


def test_reports_first_matching_rule_without_python_udf_or_shuffle(spark):
    symbol_rule = Rule(
        (Condition("symbols_per_word", True, 0.5), Condition("n_words", False, 99.0))
    )
    digit_rule = Rule((Condition("digit_share", True, 0.1),))
    texts = [
        generate_text(1, 60).replace(" ", separator) for separator in (" ", "#1 ", "1 ")
    ]
    result = quality_rules.apply_quality_rules(
        make_dataframe(spark, [*enumerate(texts)]), [symbol_rule, digit_rule]
    )
    assert [(row.kept, row.failed_rule, row.salt) for row in result.collect()] == [
        (True, None, "salt"),
        (False, "symbols_per_word > 0.5 AND n_words <= 99.0", "salt"),
        (False, "digit_share > 0.1", "salt"),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|InArrow", plan)


def test_held_out_accuracy_on_sample_data(spark, larger_dir):
    documents, labels = (
        queries.read(spark, larger_dir, name) for name in ("documents", "labels")
    )
    rules = quality_rules.learn_quality_rules(
        documents, labels.filter(~queries.is_held_out())
    )
    predictions = quality_rules.apply_quality_rules(documents, rules).filter(
        ~col("base_failed")
    )
    held_out_rows = predictions.join(
        labels.filter(queries.is_held_out()), "doc_id"
    ).collect()
    assert np.mean([row.kept == row.quality for row in held_out_rows]) >= 0.95
