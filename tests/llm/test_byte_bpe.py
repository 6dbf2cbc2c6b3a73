import base64
import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import byte_bpe, queries
from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.pretokens import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_tables,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return make_reference_encoder(
        {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.load_default_vocabulary(tokenizer_dir)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab e'sl1.\n\t  \u0085　àé日", max_size=40), max_size=8))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_bytes() == list(map(expected_ids, texts))


@pytest.mark.parametrize("length", [2, 4, 5, 13, 100, 511, 512, 513, 5000])
def test_merges_match_tiktoken_across_pretoken_lengths(
    vocabulary, expected_ids, length
):
    texts = [
        generate_text(length, length).replace(" ", "")[:length],
        "a" * length,
        "=" * length,
    ]
    assert vocabulary.encode(pa.array(texts)).to_bytes() == list(
        map(expected_ids, texts)
    )


def test_merges_leftmost_pair_on_ties_and_supports_custom_split_pattern():
    ranks = {**BYTE_RANKS, b"aa": 256, b"a ": 257, b"aaa": 258, b"xyz": 259}
    texts = ["aaaaa", "a a aaa a", "xyz", "xyzxyz"]
    ids = byte_bpe.Vocabulary(ranks, ".+").encode(pa.array(texts))
    assert ids.to_bytes() == list(map(make_reference_encoder(ranks, ".+"), texts))
    assert ids.values[:2].tolist() == [256, 258]


def test_invalid_utf8_round_trips(vocabulary):
    data = pa.array([b"\xff\xfe cut \xe2\x82 off\xc2", bytes(range(256))])
    assert vocabulary.decode(vocabulary.encode(data)).equals(data)


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(Ragged.of_lengths(np.array([60_000], "<u4"), [1]))
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def test_query_handles_edge_cases(spark, tmp_path, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 400_000)),
        (None, "no id"),
        (4, "one"),
        (4, "two"),
    ]
    result = queries.byte_bpe_round_trip(
        spark, write_tables(tmp_path, True, documents=rows)
    )

    def expected_row(doc_id, text):
        ids = expected_ids(text)
        data = (text or "").encode()
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(part).hexdigest() for part in (ids, data)),
        )

    assert Counter(map(tuple, result.collect())) == Counter(
        expected_row(*row) for row in rows
    )


def test_encode_and_decode_preserve_other_columns(spark, vocabulary):
    tokens = byte_bpe.encode(
        make_dataframe(spark, [(1, "two words"), (2, None)]), vocabulary
    )
    rows = sorted(byte_bpe.decode(tokens, vocabulary).collect())
    assert [(row.decoded, row.n_tokens, row["with.dot"]) for row in rows] == [
        (b"two words", 2, "with.dot"),
        (b"", 0, "with.dot"),
    ]
