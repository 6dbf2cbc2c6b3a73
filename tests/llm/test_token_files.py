import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ebbwatch.llm import queries, token_files
from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.rans import CorruptDataError, FrequencyTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_tables,
)


def expected_rows(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 3000), st.integers(1, 70_000), st.integers(0, 99))
def test_encode_decode_round_trip(num_symbols, alphabet_size, seed):
    symbols = np.random.default_rng(seed).zipf(1.2, num_symbols) % alphabet_size
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=alphabet_size))
    deserialized_table = FrequencyTable.from_bytes(table.to_bytes())
    assert (
        deserialized_table.decode(*table.encode(symbols), num_symbols) == symbols
    ).all()


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.1, 400_000) % 5000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert states.nbytes + words.nbytes < 1.03 * entropy_bytes


def test_detects_corruption_and_mismatched_frequency_table():
    token_ids = Ragged.of_lengths(np.arange(40) % 7, [30, 10])
    table = FrequencyTable.from_counts(np.bincount(token_ids.values))
    block = token_files.pack_block(table, 5, pa.array([3, None]), token_ids)
    assert token_files.unpack_block(table, block)["start"].to_pylist() == [5, 35]
    for offset in range(len(block)):
        corrupted = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        with pytest.raises(CorruptDataError):
            token_files.unpack_block(table, corrupted)
    with pytest.raises(CorruptDataError, match="another frequency table"):
        token_files.unpack_block(FrequencyTable.from_counts(np.arange(1, 8)), block)


def test_per_word_tokenization_matches_full_text_tokenization(tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rng = np.random.default_rng(2)
    fragments = [*"  \n\n\t\xa0'.,!-7×éßЖ日🙂", "s", "ll", "word", "The"]
    texts = ["".join(rng.choice(fragments, i % 25)) for i in range(5000)]
    texts += [
        f"ab a{chr(codepoint)}b, {chr(codepoint)}.\n{chr(codepoint)}"
        for codepoint in range(0x530)
    ]
    token_ids = token_files._HuggingFaceEncoder(tokenizer_path, 2).encode(
        pa.array(texts)
    )
    expected = [
        packed[:-4] for *_, packed in expected_rows(tokenizer_path, enumerate(texts))
    ]
    assert (
        Ragged(token_ids.values.astype("<u4"), token_ids.offsets).to_bytes() == expected
    )


def test_query_handles_edge_case_rows(cluster, tmp_path, tokenizer_dir):
    rows = [(-7, "first"), *enumerate(EDGE_CASE_TEXTS), (20, "twin"), (20, "twin")]
    rows += [(i, generate_text(i, 30)) for i in range(30, 90)] + [
        (99, generate_text(0, 60_000)),
        (None, "last"),
    ]
    result_df = queries.rans_token_files(
        cluster, write_tables(tmp_path, True, documents=rows[::-1])
    )
    expected = expected_rows(f"{tokenizer_dir}/byte_bpe_50k.json", rows)
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_small_blocks_decode_independently(spark, tmp_path, tokenizer_dir, name):
    rows = [(i, generate_text(i, 20 * i).title()) for i in range(25)]
    tokenizer_path = f"{tokenizer_dir}/{name}"
    output_dir = tmp_path / "with blank"
    index_df = token_files.write_token_files(
        make_dataframe(spark, rows), str(output_dir), tokenizer_path, 2, 500
    )
    assert index_df.count() > 15
    decoded_df = token_files.read_token_files(spark, str(output_dir))
    assert sorted(map(tuple, decoded_df.collect())) == list(
        expected_rows(tokenizer_path, rows)
    )

    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_dataframe(spark, rows), str(output_dir), tokenizer_path, 2
        )
    file = next(output_dir.glob("*.rans"))
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, str(output_dir)).collect()
