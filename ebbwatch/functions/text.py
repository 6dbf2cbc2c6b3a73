"""Substring matching of phrases in free text, case-insensitive for ASCII only."""

import re
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace

from ebbwatch.functions.columns import case_when

# The only non-ASCII letters whose lowercase form contains an ASCII letter, each with a regex for
# the phrases it could falsely match. The second lowercases to "i" plus a combining dot.
_CASE_FOLD_EXCEPTIONS = {
    "\N{KELVIN SIGN}": "k",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i$",
}


def contains_any(text: Column, *phrases: str) -> Column:
    """Check whether the text contains any of the phrases. Null for null input."""
    folded = _fold_case(text, phrases)
    return reduce(or_, (folded.contains(phrase.lower()) for phrase in phrases))


def classify(
    text: Column, phrase_map: Mapping[str, object], default: object = None
) -> Column:
    """Return the value of the first phrase in `phrase_map` that the text contains, or `default`."""
    folded = _fold_case(text, phrase_map)
    cases = [
        (folded.contains(phrase.lower()), value) for phrase, value in phrase_map.items()
    ]
    return case_when(cases, default)


def _fold_case(text: Column, phrases: Collection[str]) -> Column:
    """Lowercase the text, masking non-ASCII letters that could cause false matches.

    Case folding once and searching bytes is several times faster than one regex per phrase.
    """
    for letter, pattern in _CASE_FOLD_EXCEPTIONS.items():
        if any(re.search(pattern, phrase.lower()) for phrase in phrases):
            text = replace(text, lit(letter), lit("?"))
    return lower(text)
