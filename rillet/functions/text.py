"""Tokenizers for free-text lines.

Two rules are offered because they answer different questions:

* ``space_tokens`` keeps case and punctuation and splits at every single
  space.  An empty line is one empty token, a line of only spaces has none,
  otherwise trailing spaces are removed first and leading or inner empty
  tokens stay (``'be  be '`` gives ``be``, ``''``, ``be``).
* ``word_tokens`` lowercases the line and keeps maximal runs of ASCII
  letters, digits and underscore; every other character separates words, so
  accented and non-Latin letters split them (``'Café'`` gives ``caf``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a word for word_tokens: ASCII letters, digits and underscore.
ASCII_WORD = "[A-Za-z0-9_]+"


def space_tokens(value: Column) -> Column:
    trimmed = F.rtrim(value)
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_tokens(value: Column, pattern: str = ASCII_WORD) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit(pattern), F.lit(0))


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return df.select(*keep, F.posexplode(tokens).alias("pos", "token"))
