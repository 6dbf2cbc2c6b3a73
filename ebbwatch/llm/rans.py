"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved states (Giesen 2014).

Symbol `i` of a block belongs to lane `i mod n_lanes`. Each lane has a 64-bit state. All lanes
advance in one vectorized numpy operation and share a single stream of 32-bit words.
"""

import zlib
from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = np.uint64(2**31)
_WORD_BITS = np.uint64(32)

# Storing a lane's state takes 8 bytes, about 1% of the encoded size of this many symbols.
_SYMBOLS_PER_LANE = 512


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


class FrequencyTable:
    """Symbol frequencies that sum to a power of two. Zero-frequency symbols cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        if total.bit_count() != 1 or total > _STATE_LOWER_BOUND:
            raise CorruptDataError(
                "The frequencies do not add up to a power of two up to 2^31."
            )
        self._bits = np.uint64(total.bit_length() - 1)
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Give each observed symbol one slot and allocate the rest in proportion to `counts`."""
        n_slots = 8 << len(counts).bit_length()
        is_observed = counts > 0
        scaled_counts = counts / max(counts.sum(), 1) * (n_slots - is_observed.sum())
        frequencies = is_observed + scaled_counts.astype(np.int64)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        return self._frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode `symbols` and return the final lane states and word stream that `decode` takes."""
        n_lanes = max(1, len(symbols) // _SYMBOLS_PER_LANE)
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        words = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("A symbol has no share in the frequency table.")
            renorm_lanes = np.flatnonzero(
                state >> (np.uint64(63) - self._bits) >= frequency
            )
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts[lane_symbols]
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        states = states.astype(np.uint64)
        symbols = np.empty(n_symbols, "<u4")
        words_read = 0
        slot_mask = np.uint64(len(self._symbol_of_slot) - 1)
        for offset in range(0, n_symbols, len(states)):
            state = states[: n_symbols - offset]
            slot = state & slot_mask
            lane_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(lane_symbols)] = lane_symbols
            state[:] = (
                self._frequencies[lane_symbols] * (state >> self._bits)
                + slot
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptDataError("The coded words end too early.")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptDataError("Decoding did not end where encoding began.")
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self._starts), dtype=np.min_scalar_type(len(self._starts))
        )
        return np.repeat(symbols, self._frequencies.astype(np.intp))
