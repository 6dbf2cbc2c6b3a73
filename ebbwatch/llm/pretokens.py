"""Encode each distinct word of a corpus once instead of at every occurrence."""

from abc import ABC, abstractmethod
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.words import byte_lookup_table

# Pre-tokenization regex of public byte-level BPE vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_CHUNK_BYTES = 48

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)
_IS_LETTER = byte_lookup_table(ascii_letters.encode())
_IS_PUNCTUATION = byte_lookup_table(punctuation.encode())


class ChunkEncoder(ABC):
    """Encodes texts chunk by chunk into token ids of `dtype`, caching up to `capacity` chunks.

    Set `by_words` only if the tokenizer splits by `SPLIT_PATTERN`. Otherwise each text is one
    chunk. When broadcast, an encoder reuses its cache across tasks.
    """

    def __init__(self, dtype: str, by_words: bool, capacity: int):
        self.dtype = dtype
        self._by_words = by_words
        self._capacity = capacity
        self._remembered: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> Ragged:
        """Return the token ids of each chunk."""

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null text yields no tokens."""
        text = Ragged.from_binary(texts)
        boundaries = (
            find_word_boundaries(text) if self._by_words else np.unique(text.offsets)
        )
        chunks = Ragged(text.values, boundaries).to_binary().dictionary_encode()
        encoded_dictionary = self._recall(
            Ragged.from_binary(chunks.dictionary).to_bytes()
        )
        ids = Ragged.from_binary(encoded_dictionary.take(chunks.indices), self.dtype)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def _recall(self, chunks: list[bytes]) -> pa.Array:
        packed = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        has_capacity = len(self._remembered) + len(cache_misses) <= self._capacity
        for i, ids in zip(
            cache_misses,
            self.encode_chunks([chunks[i] for i in cache_misses]).to_bytes(),
        ):
            packed[i] = ids
            if has_capacity and len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                self._remembered[chunks[i]] = ids
        return pa.array(packed, pa.large_binary())


def find_word_boundaries(text: Ragged) -> np.ndarray:
    """Return split offsets: text boundaries, and spaces or newlines known not to follow whitespace.

    No `SPLIT_PATTERN` match contains whitespace after non-whitespace or looks ahead across such an
    offset, so the chunks pre-tokenize exactly like the full text. The same is true between a letter
    and punctuation, and between such a newline and a letter. Splitting there too makes a word a
    single chunk regardless of its position in a sentence.
    """
    data = text.values
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_safe = (data[space_offsets - 1] > ord(" ")) & ~np.isin(
        data[space_offsets - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[is_safe]] = is_boundary[text.offsets] = True
    punct_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punct_offsets[_IS_LETTER[data[punct_offsets - 1]]]] = True
    line_starts = space_offsets[is_safe & (data[space_offsets] == ord("\n"))] + 1
    is_boundary[line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]] = True
    return np.flatnonzero(is_boundary)
