"""Represent the words in a batch of texts as byte spans, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Masks that select the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The row index, start offset and byte length of each word in `text`."""

    text: Ragged
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def find(cls, text: Ragged, is_word_byte: np.ndarray) -> "Words":
        """Find the maximal runs of word bytes within each text."""
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        rows = Ragged(starts, np.searchsorted(starts, text.offsets)).row_numbers()
        return cls(text, rows, starts, stops - starts)

    def first_bytes(self) -> np.ndarray:
        """Return each word's first eight bytes as a zero-padded uint64."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        hashes = mix64(self.first_bytes()) + self.lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._load(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        chunk_hashes = mix64(chunks ^ mix64(chunk_offsets.view(np.uint64)))
        hashes[long_word_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self.text.values)[starts]
            & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def lower_case(texts: pa.Array) -> Ragged:
    """Lowercase the texts, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    try:
        return Ragged.from_binary(
            pc.utf8_lower(texts.cast(pa.binary()).cast(pa.string()))
        )
    except pa.ArrowInvalid:
        sanitized = [
            text.decode(errors="replace")
            for text in Ragged.from_binary(texts).to_bytes()
        ]
        return Ragged.from_binary(pc.utf8_lower(pa.array(sanitized)))


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))
