"""Column expressions that turn raw delimited text into typed values.

Lines are split at every comma, with no quoting and no trimming, and trailing
empty fields are dropped (``'1,'`` has one field, ``'1,,x'`` has three).
Integers must be an optional sign and ASCII digits within range: Spark's own
cast would also accept surrounding spaces, so a pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Event times are written as yyyy-MM-dd HH:mm:ss with two-digit parts.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def split_fields(value: Column | str) -> Column:
    """Fields of a comma-separated line, trailing empty fields removed."""
    value = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line has fewer fields."""
    return F.get(fields, i)


def strict_int(text: Column, bits: int = 32) -> Column:
    """Signed decimal integer of ``bits`` bits, or null when malformed or out of range."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))


def strict_time(text: Column) -> Column:
    """UTC instant of a ``yyyy-MM-dd HH:mm:ss`` text that names a real calendar time, else null."""
    return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(text, F.lit(TIME_PATTERN)))

