"""Dense document-level features for toxicity classification, computed in batches."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.words import PREFIX_BYTE_MASKS, Words, byte_lookup_table, lower_case

# Common English insults and profanities. Other words and languages are learned from labels.
INSULTS = """
    asshole bastard bitch bullshit clown creep cretin crap dickhead disgusting dumb dumbass fool
    freak fuck fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons
    pathetic prick scum scumbag shit slut stupid trash ugly useless vermin whore worthless
""".split()

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves du dich dir dein deine euch tu toi vous votre tú usted
    ustedes vosotros
""".split()

# Leetspeak characters used to evade filters, and the letters they represent.
LEET_CHARACTERS = b"013457@$!*"
LEET_REPLACEMENTS = b"oieastasiu"

# Lexicon matches are counted at each of these strength thresholds.
STRENGTH_THRESHOLDS = (0.3, 0.5, 0.7, 0.85, 0.95)

# The most direct signals come first because trees break ties between splits by feature order.
FEATURES = (
    "insult_density",
    "insult_count",
    *(f"lexicon_density_{strength}" for strength in STRENGTH_THRESHOLDS),
    "weighted_lexicon_density",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
    "log_words",
)

_STEM_BYTES = range(4, 9)
_IS_LETTER = byte_lookup_table(ascii_lowercase.encode() + bytes(range(128, 256)))
_IS_WORD_BYTE = _IS_LETTER | byte_lookup_table(digits.encode())
_IS_LEET_BYTE = byte_lookup_table(LEET_CHARACTERS)
_LEET_TRANSLATION_TABLE = np.frombuffer(
    bytes.maketrans(LEET_CHARACTERS, LEET_REPLACEMENTS), np.uint8
)
_COUNTED_BYTES = [
    byte_lookup_table(chars.encode()) for chars in (ascii_uppercase, punctuation, "!?")
]


class Lexicon:
    """A mapping of 64-bit terms to strengths. A hash prefilter avoids most binary searches."""

    def __init__(self, terms: np.ndarray, strengths: np.ndarray | float = 1.0):
        order = np.argsort(terms)
        self._terms = terms[order]
        self._strengths = np.broadcast_to(strengths, terms.shape)[order]
        self._bits = len(terms).bit_length() + 4
        self._may_hold = np.zeros(2**self._bits, bool)
        self._may_hold[self._slots(terms)] = True

    @classmethod
    def of_words(cls, words: list[str]) -> "Lexicon":
        return cls(Reading.of(pa.array(words)).terms[0])

    def strengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the strength of each term, or 0 if it is not in the lexicon."""
        strengths = np.zeros(terms.shape)
        is_candidate = self._may_hold[self._slots(terms)]
        indices = np.searchsorted(self._terms, terms[is_candidate], "right") - 1
        strengths[is_candidate] = self._strengths[indices] * (
            self._terms[indices] == terms[is_candidate]
        )
        return strengths

    def _slots(self, terms: np.ndarray) -> np.ndarray:
        return (
            terms * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)
        ).view(np.int64)


@dataclass(frozen=True)
class Reading:
    """A batch of texts split into words after lowercasing and leetspeak normalization.

    `terms` has one column per word: its hash followed by its stems, so that a lexicon can match
    unseen suffixes. `disguises` holds the byte offsets of the replaced leetspeak characters.
    """

    original: Ragged
    words: Words
    terms: np.ndarray
    disguises: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        lowercased = lower_case(texts)
        data = _blank_multibyte_punctuation(lowercased.values)
        candidates = np.flatnonzero(_IS_LEET_BYTE[data])
        candidates = candidates[
            ~np.isin(candidates, [lowercased.offsets, lowercased.offsets - 1])
        ]
        leet_offsets = candidates[
            _IS_LETTER[data[candidates - 1]] & _IS_LETTER[data[candidates + 1]]
        ]
        data[leet_offsets] = _LEET_TRANSLATION_TABLE[data[leet_offsets]]

        words = Words.find(Ragged(data, lowercased.offsets), _IS_WORD_BYTE[data])
        hashes = words.hashes()
        first_bytes = words.first_bytes()
        stems = [
            np.where(
                words.lengths >= length, first_bytes & PREFIX_BYTE_MASKS[length], hashes
            )
            for length in _STEM_BYTES
        ]
        return cls(
            Ragged.from_binary(texts), words, np.stack([hashes, *stems]), leet_offsets
        )


class FeatureExtractor:
    """Converts texts into a feature matrix with the columns listed in `FEATURES`."""

    def __init__(self, learned_lexicon: Lexicon):
        self._learned = learned_lexicon
        self._insults = Lexicon.of_words(INSULTS)
        self._second_person = Lexicon.of_words(SECOND_PERSON)

    def of(self, texts: pa.Array) -> np.ndarray:
        tokenized = Reading.of(texts)
        rows = tokenized.words.rows
        text = tokenized.words.text
        is_insult = self._insults.strengths(tokenized.terms[0])
        pronoun_indices = np.flatnonzero(
            self._second_person.strengths(tokenized.terms[0])
        )
        strengths = np.maximum(
            self._learned.strengths(tokenized.terms).max(axis=0), is_insult
        )
        hits = np.flatnonzero(strengths)
        n_words = np.bincount(rows, minlength=len(text))

        def rate_per_word(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(rows[word_indices], weights, len(text)) / n_words.clip(1)

        def max_per_text(values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(text))
            np.maximum.at(maxima, rows[hits], values)
            return maxima

        data, original = text.values, tokenized.original
        repeat_offsets = np.flatnonzero(
            (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        )
        is_within_text = ~np.isin(repeat_offsets, [text.offsets - 1, text.offsets - 2])
        columns = [
            rate_per_word(hits, is_insult[hits]),
            np.bincount(rows[hits], is_insult[hits], len(text)),
            *(
                rate_per_word(hits, strengths[hits] >= strength)
                for strength in STRENGTH_THRESHOLDS
            ),
            rate_per_word(hits, strengths[hits] ** 4),
            max_per_text(strengths[hits]),
            rate_per_word(pronoun_indices),
            max_per_text(
                strengths[hits]
                / _nearest_target_distances(hits, pronoun_indices, rows).clip(1)
            ),
            *(
                _rate_per_byte(original, np.flatnonzero(lookup[original.values]))
                for lookup in _COUNTED_BYTES
            ),
            _rate_per_byte(text, tokenized.disguises),
            _rate_per_byte(
                text, repeat_offsets[is_within_text & _IS_LETTER[data[repeat_offsets]]]
            ),
            np.log1p(n_words),
        ]
        return np.stack(columns, axis=1)


def _blank_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Replace U+0080-U+00BF and U+2000-U+203F (quotes, dashes, spaces, etc.) with ASCII spaces."""
    data = data.copy()
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    data[two_byte_starts[:, None] + np.arange(2)] = data[
        three_byte_starts[:, None] + np.arange(3)
    ] = ord(" ")
    return data


def _rate_per_byte(text: Ragged, byte_offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(byte_offsets, text.offsets)) / text.lengths.clip(1)


def _nearest_target_distances(
    word_indices: np.ndarray, target_indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each word's distance to the nearest target in the same text, or infinity if none."""
    distances = np.full(len(word_indices), np.inf)
    if len(target_indices):
        insertion_points = np.searchsorted(target_indices, word_indices)
        for nearest in target_indices.take(
            [insertion_points - 1, insertion_points], mode="clip"
        ):
            is_same_text = rows[nearest] == rows[word_indices]
            distances[is_same_text] = np.minimum(
                distances, np.abs(nearest - word_indices)
            )[is_same_text]
    return distances
