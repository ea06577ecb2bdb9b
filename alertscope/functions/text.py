"""Tidying of text that people or sensors typed."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where Unicode keeps its Latin letters with accents.
LATIN = range(0xC0, 0x2000)

#: Spaces, tabs and line breaks.
BLANKS = " \t\n\r"


def _accented() -> dict[str, str]:
    """Every Latin letter stored with its accents in one code point, and the plain letter."""
    plain = {}
    for letter in map(chr, LATIN):
        if unicodedata.category(letter) in ("Lu", "Ll"):
            first, *marks = unicodedata.normalize("NFD", letter)
            if marks and first.isascii():
                plain[letter] = first
    return plain


_PLAIN = _accented()


def trimmed(text: Column | str) -> Column:
    """The text without spaces, tabs and line breaks at both ends; NULL when nothing is left."""
    return F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def without_accents(text: Column | str) -> Column:
    """Latin letters without their accents, whether these are part of the letter or follow it as combining marks."""
    bare = F.regexp_replace(text, r"\p{M}+", "")
    return F.translate(bare, "".join(_PLAIN), "".join(_PLAIN.values()))
