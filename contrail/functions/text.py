"""Tokenising expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: space, tab, newline, carriage return, form feed.
WHITESPACE = "[ \\t\\n\\r\\f]"
TOKEN = "[^ \\t\\n\\r\\f]+"
WORD_CHARS = "[\\p{L}\\p{N}_]+"


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.array().cast("array<string>"))


def word_char_tokens(text: Column) -> Column:
    """Maximal runs of letters or digits of any script or underscore, in order."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_CHARS), 0),
                      F.array().cast("array<string>"))


def space_split_tokens(line: Column) -> Column:
    """Split at every single space, keeping empty tokens (an empty line gives one empty token)."""
    return F.split(line, " ", -1)
