"""Comparing written names and words regardless of accents, case and spacing."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.cache
def accent_table() -> tuple[str, str]:
    """Characters to replace and, at the same places, their letters without accents;
    characters beyond the end of the second string are combining marks, to be dropped.

    Follows from canonical decomposition. Hangul syllables, which decompose into
    letters only, stay whole.
    """
    plain, marks = {}, []
    for code in range(128, sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char).startswith("M"):
            marks.append(char)
        elif unicodedata.decomposition(char) and not unicodedata.decomposition(char).startswith("<"):
            letters = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
            if len(letters) == 1:
                plain[char] = letters[0]
    return "".join([*plain, *marks]), "".join(plain.values())


def without_accents(text: "str | Column") -> Column:
    """The text without combining marks, whether composed with their letter or not."""
    return F.translate(text, *accent_table())


def one_spaced(text: Column) -> Column:
    """Each run of Unicode white space as one space, none outside; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def words(text: "str | Column") -> Column:
    """Every run of letters, in lower case and without accents, in order; NULL for NULL."""
    return F.regexp_extract_all(F.lower(without_accents(text)), F.lit(r"\p{L}+"), F.lit(0))
