"""Rank-based byte-level BPE, vectorized over thousands of pre-tokenized pieces.

Pieces are bucketed by length into padded matrices, one piece per row. Each iteration merges the
leftmost lowest-rank pair in every row and looks up the two new adjacent pairs in a hash table.
The matrix is then compacted by dropping one column and any rows with no merges left.

Token ids are stored as one binary value per document, packed as little-endian uint32.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ebbwatch.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from ebbwatch.llm.batches import add_columns, broadcast
from ebbwatch.llm.pretokens import SPLIT_PATTERN, ChunkEncoder

MAX_VOCABULARY_SIZE = 2**21

_NO_RANK = _PADDING = np.iinfo(np.int32).max
_WORD_CACHE_SIZE = 170_000

# Each merge takes one iteration, so the cost of a row is quadratic in its length. Longer pieces
# fall back to a heap, which applies the same merges in the same order.
_MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


def encode(
    documents: DataFrame, vocabulary: "Vocabulary", decoded: bool = False
) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, without a shuffle.

    If `decoded` is true, the ids are also decoded into a binary `decoded` column. Each input row
    produces one output row, including duplicates and rows without an id. Null or empty text yields
    no tokens, long text is never truncated, and invalid UTF-8 bytes round-trip unchanged.
    """
    broadcast_vocab = broadcast(documents.sparkSession, vocabulary)

    def tokenize(texts: pa.Array) -> list:
        ids = broadcast_vocab.value.encode(texts)
        columns = [ids.to_binary(), ids.lengths]
        return [*columns, broadcast_vocab.value.decode(ids)] if decoded else columns

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded binary" if decoded else ""
    )
    return add_columns(documents, schema, tokenize, drop=["text"])


def decode(tokens: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Replace `token_ids` with `decoded` bytes. Nulls decode to empty bytes; unknown ids raise."""
    broadcast_vocab = broadcast(tokens.sparkSession, vocabulary)

    def detokenize(packed_ids: pa.Array) -> list:
        return [broadcast_vocab.value.decode(Ragged.from_binary(packed_ids, "<u4"))]

    return add_columns(
        tokens, "decoded binary", detokenize, ["token_ids"], drop=["token_ids"]
    )


class Vocabulary(ChunkEncoder):
    """A BPE vocabulary in which a token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(
            "<u4", by_words=pattern == SPLIT_PATTERN, capacity=_WORD_CACHE_SIZE
        )
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in single_bytes):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if max(ranks.values()) >= MAX_VOCABULARY_SIZE:
            raise ValueError(f"Ranks must be below {MAX_VOCABULARY_SIZE}.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[token] for token in single_bytes], np.int32)
        self._pairs = _PairRankTable(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_chunks(self, chunks: list[bytes]) -> Ragged:
        matches = [
            self._pattern.findall(chunk.decode(errors="surrogateescape"))
            for chunk in chunks
        ]
        pieces = [
            match.encode(errors="surrogateescape")
            for match in chain.from_iterable(matches)
        ]
        ids = self._encode_pieces(pieces)
        return Ragged(
            ids.values, ids.offsets[lengths_to_offsets(list(map(len, matches)))]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        tokens = self._tokens.take(
            pa.array(ids.values, mask=ids.values >= len(self._tokens))
        )
        if tokens.null_count:
            raise ValueError("Some token ids are not in the vocabulary.")
        data = Ragged.from_binary(tokens)
        return Ragged(data.values, data.offsets[ids.offsets]).to_binary()

    def _encode_pieces(self, pieces: list[bytes]) -> Ragged:
        """Encode each piece into a padded buffer at its byte offset, then strip the padding."""
        data = Ragged.from_binary(pa.array(pieces, pa.large_binary()))
        starts, lengths = data.offsets[:-1], data.lengths
        ids = np.full(len(data.values), _PADDING, np.int32)

        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        is_token = piece_ranks != _NO_RANK
        ids[starts[is_token]] = piece_ranks[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(_MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[piece_indices], lengths[piece_indices])
            valid_mask = np.arange(width) < lengths[piece_indices, None]
            matrix = np.full(valid_mask.shape, _PADDING, np.int32)
            matrix[valid_mask] = self._byte_ids[data.values[positions]]
            ids[positions] = _merge_rows(matrix, self._pairs)[valid_mask]
        for i in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            merged = _merge_long_piece(pieces[i], self._ranks)
            ids[starts[i] : starts[i] + len(merged)] = merged

        is_id = ids != _PADDING
        return Ragged(
            ids[is_id].astype(self.dtype), lengths_to_offsets(is_id)[data.offsets]
        )


class _PairRankTable:
    """An open-addressing hash table mapping a token id pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        size = 4 << len(merges).bit_length()
        self._keys = np.full(size, -1, np.int64)
        self._ranks = np.full(size, _NO_RANK, np.int32)
        keys = np.fromiter(merges, np.int64)
        values = np.fromiter(merges.values(), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % size

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys.view(np.uint64)).view(np.int64) & (len(self._keys) - 1)


def _merge_rows(matrix: np.ndarray, pair_table: _PairRankTable) -> np.ndarray:
    """Apply all BPE merges to each row. `ranks[:, c]` ranks the pair in columns `c` and `c + 1`."""
    merged = np.full_like(matrix, _PADDING)
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = pair_table.rank(ids[:, :-1], ids[:, 1:])
    source_rows = np.arange(len(ids))
    while len(ids):
        merge_col = ranks.argmin(axis=1)
        token = ranks[np.arange(len(ids)), merge_col]
        active = token != _NO_RANK
        merged[source_rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        ids = ids[active]
        ranks = ranks[active]
        source_rows = source_rows[active]
        merge_col = merge_col[active]
        token = token[active]
        rows = np.arange(len(ids))

        shift_mask = np.arange(ids.shape[1] - 1) > merge_col[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[rows, merge_col] = token
        ranks[rows, merge_col - 1] = pair_table.rank(ids[rows, merge_col - 1], token)
        ranks[rows, merge_col] = pair_table.rank(token, ids[rows, merge_col + 1])
    return merged


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap and a linked list of token offsets, skipping stale entries."""
    size = len(piece)
    next_start = [*range(1, size + 1), None]
    prev_start = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        middle = next_start[start] if start >= 0 else size
        if (
            middle < size
            and (rank := ranks.get(piece[start : next_start[middle]])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, next_start[middle]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if next_start[start] == middle and next_start[middle] == stop:
            next_start[start], next_start[middle], prev_start[stop] = stop, None, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        ranks[piece[start:stop]]
        for start, stop in enumerate(next_start)
        if stop is not None
    ]
