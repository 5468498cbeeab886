"""Fingerprints of documents: all shingle hashes below a fixed share of the hash range.

A shingle is five words in a row.  Since every text keeps the hashes of the same
range, the fingerprint grows with the text, two fingerprints can be compared
however unequal the texts are, and that of several texts together is the union
of theirs.  The share of one text's kept hashes that another one has estimates
how much of it the other contains.

A text that has no hash in the range keeps its smallest one, so short texts have
a fingerprint too.  Odd input: a text of one to four words is one shingle; null,
empty and blank texts have an empty fingerprint and are alike only among
themselves.  Repeated shingles count once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.llm.tables import let

GRAM = 5
# Share of the shingle hashes that a fingerprint keeps.
KEPT = 1 / 8
# Hashes have 40 bits, written as 10 hexadecimal digits.
_BITS, _DIGITS = 40, 10


def _in_range(hashes: Column, kept: float) -> Column:
    """The hashes below the border, or the smallest one if there are none."""
    low = F.filter(hashes, lambda h: h < int(kept * (1 << _BITS)))
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), low).otherwise(F.array(F.array_min(hashes)))


def sketch(text: Column, kept: float = KEPT) -> Column:
    """The kept shingle hashes of a text in rising order, as a column of arrays."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    short = lambda *x: F.shiftrightunsigned(F.xxhash64(*x), 64 - _BITS)
    shingles = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda codes: F.when(F.size(codes) >= GRAM, F.transform(F.sequence(F.lit(0), F.size(codes) - GRAM), lambda i: short(*(F.get(codes, i + k) for k in range(GRAM)))))
        .when(F.size(codes) > 0, F.array(short(codes)))
        .otherwise(F.array().cast("array<bigint>")),
    )
    return F.array_sort(F.array_distinct(let(shingles, lambda s: _in_range(s, kept))))


def merged(a: Column, b: Column, kept: float = KEPT) -> Column:
    """The sketch of two texts together, without the shingles that span both."""
    return F.array_sort(let(F.array_union(a, b), lambda s: _in_range(s, kept)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 0 for an empty sketch ``a``."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(0.0))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the text with the smaller sketch in the other one; 1 for equal sketches."""
    return F.when(a == b, 1.0).otherwise(F.when(F.size(a) <= F.size(b), containment(a, b)).otherwise(containment(b, a)))


def written(hashes: Column) -> Column:
    """A sketch as text: its hashes in rising order, ten hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), _DIGITS, "0")), "")
