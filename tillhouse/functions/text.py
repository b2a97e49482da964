"""Expressions that normalize manually entered text for comparison."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, translate, trim

_LATIN_LETTERS = [chr(code) for code in range(0xC0, 0x250) if chr(code).islower()]
_BASE_LETTER = {
    letter: unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
}


def normalize_text(column: str) -> Column:
    """Trim and lowercase a string column, returning null if the result is empty."""
    return nullif(lower(trim(column)), lit(""))


def equals_normalized(column: str, value: str) -> Column:
    """Check whether a column equals `value`, ignoring case and surrounding spaces. Never returns null."""
    return lower(trim(column)).eqNullSafe(value.lower())


def digits(column: str) -> Column:
    """Extract the digits 0-9 from a string such as a phone number, returning null if there are none."""
    return nullif(regexp_replace(column, "[^0-9]", ""), lit(""))


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters, returning null if the result is empty."""
    unaccented = translate(
        lower(column), "".join(_BASE_LETTER), "".join(_BASE_LETTER.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), lit(""))
