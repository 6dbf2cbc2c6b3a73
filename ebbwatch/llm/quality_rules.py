"""Filter documents with two base rules and a decision list learned from labelled text statistics.

Statistics and rules are native Spark expressions, so filtering is one scan with no UDF or shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ebbwatch.functions.columns import alias_columns
from ebbwatch.llm.decision_lists import Rule, first_matching_rule, learn_rules
from ebbwatch.llm.expressions import WORD_PATTERN, let, index_range, words
from ebbwatch.llm.samples import sample_labelled_documents

SAMPLE_SIZE = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WINDOW_WORDS = 3
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_exclamations": "[!?]",
}
# Features available to the rules in addition to `n_words`, as (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics computed over each document's full text. All are 0 for null or empty text.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    - `n_symbols`, `n_capitals`, `n_digits`, `n_exclamations`: counts per character class.
    """
    text = coalesce("text", lit(""))

    def build_counts_struct(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
        }
        return struct(
            [value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: build_counts_struct(tokens, lines)
        ),
    )
    # Unlike a projection, a generator is evaluated once however many expressions use its fields.
    fields = inline_outer(array(counts))
    return documents.drop(*documents.select(fields).columns).select("*", fields)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Learn rules that reject documents labelled `quality` 0, from at most `sample_size` documents.

    Only the features of documents that pass the base rules are collected to the driver. Null and
    conflicting labels are ignored. Returns no rules unless the sample contains both classes.
    """
    sample_df = with_statistics(
        sample_labelled_documents(documents, labels, "quality", sample_size)
    )
    features = _rule_features()
    rows = (
        sample_df.filter(~_fails_base_rules())
        .select("doc_id", "label", *alias_columns(features))
        .collect()
    )
    matrix = np.array([row[1:] for row in sorted(rows)], float).reshape(
        -1, 1 + len(features)
    )
    return learn_rules(dict(zip(features, matrix.T[1:])), matrix[:, 0] == 0)


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, `base_failed`, `failed_rule` (the first matching rule) and `kept`.

    A text fails the base rules if it has fewer than 50 words (including null or empty text), or if
    over half of its words are repeated. All rows are preserved, including duplicates and null ids.
    """
    failed_rule = first_matching_rule(rules, _rule_features())
    result_columns = {
        "base_failed": _fails_base_rules(),
        "failed_rule": failed_rule,
        "kept": ~_fails_base_rules() & failed_rule.isNull(),
    }
    return with_statistics(documents).withColumns(result_columns)


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _rule_features() -> dict[str, Column]:
    ratios = {
        name: zeroifnull(try_divide(*operands)) for name, operands in _RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words")}


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash first and comparing text only on a match."""

    def ngram_at(position: Column) -> list[Column]:
        return [all_words[position + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(position: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(position)), 32).bitwiseOR(position)

    def to_ngram_struct(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("text"), position.alias("place")
        )

    def get_word_positions(ngram: Column) -> Column:
        return array([ngram["place"] + offset for offset in range(_WINDOW_WORDS)])

    packed_ngrams = transform(
        index_range(size(all_words) - _WINDOW_WORDS + 1), pack_hash_and_position
    )
    candidates = _items_with_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, to_ngram_struct), lambda ngram: ngram["text"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), select_duplicates)
