"""Two-field CSV records: comma separated, optional double-quote enclosure.

Inside quotes a doubled quote stands for one quote and commas are literal.
Nothing is trimmed.  A record is well formed when it holds exactly two fields
and every quote is closed; an unquoted field may not contain a quote.
Possessive quantifiers keep the JVM regex engine from recursing per character
on very long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
TWO_FIELD_RECORD = rf"^{_FIELD},{_FIELD}\z"


def is_two_field_record(text: Column) -> Column:
    return text.rlike(TWO_FIELD_RECORD)


def _unquote(raw: Column) -> Column:
    return F.when(
        raw.startswith('"'),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)


def csv_field(text: Column, i: int) -> Column:
    """Decoded field ``i`` (1 or 2) of a well-formed two-field record; empty stays empty."""
    return _unquote(F.regexp_extract(text, TWO_FIELD_RECORD, i))


def csv_quote(value: Column) -> Column:
    """Encode one field: enclose in quotes, doubling inner quotes, when it holds a comma, quote or line break."""
    return F.when(
        value.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(value)


def csv_line(*fields: Column) -> Column:
    """A CSV line of the given fields that decodes back to exactly those fields."""
    return F.concat_ws(",", *[csv_quote(f) for f in fields])
