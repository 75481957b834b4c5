"""Text cleaning and comparison functions that match the semantics of the stored tables."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import bind

# The characters with Unicode's White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SKILL_SEPARATOR = ", "

# Code points of the Latin, Greek and Cyrillic letters that can carry a precomposed accent.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))
_COMBINING_ACCENTS = r"[\u0300-\u036f]"
# Letters that case folding expands to multiple characters: the sharp s and the Latin ligatures.
_LIGATURES = "ßﬀﬁﬂﬃﬄﬅﬆ"


def _get_base_letter(letter: str) -> str:
    """Strip a letter's diacritics, including strokes and bars, which Unicode doesn't decompose."""
    base = unicodedata.normalize("NFD", letter.casefold())[0]
    stroke_match = re.fullmatch(
        r"LATIN SMALL LETTER (\w) WITH (STROKE|BAR)", unicodedata.name(base)
    )
    return stroke_match[1].lower() if stroke_match else base


def _build_base_letter_map() -> dict[str, str]:
    letters = (
        chr(code_point)
        for block in _ACCENTED_BLOCKS
        for code_point in block
        if chr(code_point).islower()
    )
    base_by_letter = {
        letter: _get_base_letter(letter) for letter in letters if letter not in "ßŉẚ"
    }
    return {letter: base for letter, base in base_by_letter.items() if base != letter}


_BASE_LETTERS = _build_base_letter_map()


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def clean(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def fold(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Whitespace and punctuation remain significant, which rules out the ICU collations: they also
    equate a no-break space with a space and an ellipsis with three dots.
    """
    normalized = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    for ligature in _LIGATURES:
        normalized = F.replace(normalized, F.lit(ligature), F.lit(ligature.casefold()))
    return F.regexp_replace(normalized, _COMBINING_ACCENTS, "")


def split_skills(skills: Column | str) -> Column:
    """Split a skill list into trimmed, non-empty names, keeping duplicates. Null yields ``[]``."""
    names = F.split(F.coalesce(skills, F.lit("")), SKILL_SEPARATOR)
    return F.array_remove(F.transform(names, trim), "")


def deduplicate_spellings(names: Column) -> Column:
    """Deduplicate names ignoring case and accents, keeping the first occurrences in order."""

    def keep_first_occurrences(spellings: Column) -> Column:
        return bind(
            F.transform(spellings, fold),
            lambda keys: F.filter(
                spellings, lambda _, i: F.array_position(keys, keys[i]) == i + 1
            ),
        )

    return bind(names, keep_first_occurrences)
