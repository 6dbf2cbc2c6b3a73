"""Store a tokenized corpus as entropy-coded binary files that can be decoded in parallel.

Directory layout:

- `frequencies`: the frequency table shared by all blocks, built from corpus-wide token counts.
- `tokens-<start>.rans`: blocks of whole documents. `<start>` is the file's global token offset,
  so sorting the files by name gives the corpus in `doc_id` order.
- `index`: a Parquet table of each block's file, byte range and token offset. It is written last,
  and only the blocks that it lists belong to the corpus.

Blocks decode independently. Each contains, in little-endian order, a header (`_HEADER_FORMAT`), the
document ids, token counts and id validity flags, the rANS lane states that initialize the decoder,
the encoded words, and a CRC-32 of all preceding bytes.
"""

import codecs
import json
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from ebbwatch.llm.arrays import Ragged, find_runs
from ebbwatch.llm.batches import broadcast, columns_to_numpy, sized
from ebbwatch.llm.files import create_file, open_file, to_uri
from ebbwatch.llm.pretokens import ChunkEncoder
from ebbwatch.llm.rans import CorruptDataError, FrequencyTable
from ebbwatch.llm.scratch import scratch_table, get_shuffle_partitions
from ebbwatch.sources.tables import read_parquet, check_output_paths, write_table

BLOCK_TOKENS = 2**20

# Uses about 110 MB per worker, which is worthwhile because `tokenizers` is slow on a cache miss.
_WORD_CACHE_SIZE = 690_000

# Latin and Cyrillic words, which the pre-tokenizer regex never splits in any Unicode version.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# Magic bytes, CRC-32 of the frequency table, CRC-32 of the decoded ids, global token offset, and
# the numbers of documents, lanes and encoded words.
_HEADER_FORMAT = "<4sIIQIII"
_MAGIC = b"RAN1"
_SECTION_DTYPES = ("<i8", "<u4", "?", "<u8", "<u4")

_STAGING_SCHEMA = (
    "part int, position bigint, doc_id bigint, n_tokens bigint, ids binary"
)
_INDEX_SCHEMA = (
    "file string, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and write the result to a new `folder`.

    Returns the block index. Null or empty text encodes to just `eos_id`, and special-token strings
    are treated as ordinary text. A document longer than `block_tokens` gets its own block. No rows
    are dropped: rows with duplicate ids are ordered by text hash, and null ids sort last. Empty
    input produces an empty index.
    """
    spark = documents.sparkSession
    check_output_paths(spark, folder, overwrite=False)
    uri = to_uri(spark, folder)
    broadcast_value = partial(broadcast, spark)
    encoder = _HuggingFaceEncoder(tokenizer_file, eos_id)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_table(
        sorted_texts.mapInArrow(
            partial(_tokenize, broadcast_value(encoder)), _STAGING_SCHEMA
        )
    ) as staged:
        table = FrequencyTable.from_counts(
            _count_tokens(staged, encoder.size, encoder.dtype)
        )
        with create_file(f"{uri}/frequencies") as file:
            file.write(table.to_bytes())
        split_blocks = partial(
            _split_into_blocks,
            broadcast_value(_compute_partition_offsets(staged)),
            encoder.dtype,
            block_tokens,
        )
        write_blocks = partial(
            _write_blocks, uri, broadcast_value(table), encoder.dtype
        )
        index = staged.mapInArrow(
            lambda batches: write_blocks(split_blocks(batches)), _INDEX_SCHEMA
        )
        return write_table(index, f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document with its global token offset (`start`), `n_tokens` and `token_ids`.

    Token ids are little-endian unsigned 32-bit integers. A corrupt block raises `CorruptDataError`.
    """
    index = read_parquet(spark, f"{folder}/index")
    blocks = index.repartition(get_shuffle_partitions(spark), "start")
    return blocks.mapInArrow(
        partial(_read_blocks, to_uri(spark, folder)), _DOCUMENT_SCHEMA
    )


def pack_block(
    table: FrequencyTable, start: int, doc_ids: pa.Array, ids: Ragged
) -> bytes:
    states, words = table.encode(ids.values)
    ids_crc = zlib.crc32(ids.values.astype("<u4"))
    counts = len(ids), len(states), len(words)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, table.checksum, ids_crc, start, *counts
    )
    sections = (doc_ids.fill_null(0), ids.lengths, doc_ids.is_valid(), states, words)
    body = (
        np.asarray(section).astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_DTYPES)
    )
    block = b"".join([header, *body])
    return block + zlib.crc32(block).to_bytes(4, "little")


def unpack_block(table: FrequencyTable, block: bytes) -> pa.RecordBatch:
    if (
        not block.startswith(_MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptDataError("A block does not match its checksum.")
    _, table_crc, ids_crc, start, n_documents, n_lanes, n_words = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    if table_crc != table.checksum:
        raise CorruptDataError("A block was coded with another frequency table.")
    sections = []
    offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in zip(_SECTION_DTYPES, (*[n_documents] * 3, n_lanes, n_words)):
        sections.append(np.frombuffer(block, dtype, count, offset).copy())
        offset += sections[-1].nbytes
    doc_ids, lengths, has_id, states, words = sections
    ids = Ragged.of_lengths(table.decode(states, words, int(lengths.sum())), lengths)
    if zlib.crc32(ids.values) != ids_crc:
        raise CorruptDataError("A block's decoded ids do not match their checksum.")
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=~has_id),
            "start": start + ids.offsets[:-1],
            "n_tokens": ids.lengths,
            "token_ids": ids.to_binary(),
        }
    )


class _HuggingFaceEncoder(ChunkEncoder):
    """Encoder backed by a Hugging Face tokenizer file. Uses 16-bit ids if the vocabulary fits."""

    def __init__(self, path: str, eos_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._alphabet = _byte_alphabet()
        self.end_id = eos_id
        self.size = max(eos_id, *self._tokenizer.get_vocab().values()) + 1
        dtype = "<u2" if self.size <= 2**16 else "<u4"
        super().__init__(dtype, self._splits_by_pattern(), _WORD_CACHE_SIZE)

    def encode_chunks(self, chunks: list[bytes]) -> Ragged:
        """Encode chunks, passing plain words directly to the tokenizer model for a 3x speedup."""
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This flag is lost when the tokenizer is serialized to an executor.
        self._tokenizer.encode_special_tokens = True
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            if self._by_words and _PLAIN_WORD_PATTERN.fullmatch(text):
                byte_level_text, _ = codecs.charmap_decode(
                    chunk, "strict", self._alphabet
                )
                ids += [token.id for token in tokenize_word(byte_level_text)]
            else:
                ids += self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            offsets.append(len(ids))
        return Ragged(np.array(ids, self.dtype), np.array(offsets))

    def _splits_by_pattern(self) -> bool:
        config = json.loads(self._tokenizer.to_str())
        byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        return (
            config["normalizer"] is None
            and byte_level.items() <= (config["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )


def _byte_alphabet() -> str:
    """Build the byte-level alphabet: printable bytes map to themselves, others to U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    )


def _tokenize(
    encoder_bc: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition. `position` is each document's token offset within it."""
    encoder = encoder_bc.value
    partition_id = TaskContext.get().partitionId()
    position = 0
    for batch in sized(batches, "text"):
        encoded = encoder.encode(batch["text"])
        values = np.insert(encoded.values, encoded.offsets[1:], encoder.end_id)
        ids = Ragged.of_lengths(values, encoded.lengths + 1)
        yield pa.record_batch(
            {
                "part": np.full(len(ids), partition_id, np.int32),
                "position": position + ids.offsets[:-1],
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
        )
        position += len(values)


def _count_tokens(staged: DataFrame, size: int, dtype: str) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(size, np.int64)
        for batch in sized(batches, "ids"):
            histogram += np.bincount(
                Ragged.from_binary(batch["ids"], dtype).values, minlength=size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(histogram), "times": histogram[histogram > 0]}
        )

    partial_counts = staged.select("ids").mapInArrow(
        count_partition_tokens, "token bigint, times bigint"
    )
    counts = np.zeros(size, np.int64)
    for token, count in partial_counts.groupBy("token").sum("times").collect():
        counts[token] = count
    return counts


def _compute_partition_offsets(staged: DataFrame) -> dict[int, int]:
    """Return each partition's global token offset. Collects one row per shuffle partition."""
    sizes = dict(sorted(staged.groupBy("part").sum("n_tokens").collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _split_into_blocks(
    partition_offsets_bc: Broadcast,
    dtype: str,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (file start, block start, rows) per block. A gap in token offsets starts a new file."""
    file_start = expected_start = None
    for batch in sized(batches, "ids", block_tokens * np.dtype(dtype).itemsize):
        partition_ids, positions, lengths = columns_to_numpy(
            batch, "part", "position", "n_tokens"
        )
        for run_start, run_length in zip(
            *find_runs(partition_ids, positions + lengths - np.cumsum(lengths))
        ):
            start = partition_offsets_bc.value[partition_ids[run_start]] + int(
                positions[run_start]
            )
            if start != expected_start:
                file_start = start
            expected_start = start + int(
                lengths[run_start : run_start + run_length].sum()
            )
            yield file_start, start, batch.slice(run_start, run_length)


def _write_blocks(
    folder: str,
    table: Broadcast,
    dtype: str,
    blocks: Iterable[tuple[int, int, pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    for file_start, file_blocks in groupby(blocks, itemgetter(0)):
        file_name = f"tokens-{file_start:018d}.rans"
        entries = []
        with create_file(f"{folder}/{file_name}") as file:
            for _, start, rows in file_blocks:
                ids = Ragged.from_binary(rows["ids"], dtype)
                block = pack_block(table.value, start, rows["doc_id"], ids)
                location = {
                    "file": file_name,
                    "offset": file.tell(),
                    "n_bytes": len(block),
                }
                entries.append(
                    {**location, "start": start, "n_tokens": len(ids.values)}
                )
                file.write(block)
        yield pa.RecordBatch.from_pylist(entries)


def _read_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/frequencies") as file:
        table = FrequencyTable.from_bytes(file.read())
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            block = file.read_at(entry["n_bytes"], entry["offset"])
        yield unpack_block(table, block)
