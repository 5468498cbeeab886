"""Fix computed columns so Catalyst evaluates each expensive expression once per row.

Catalyst inlines projected expressions into every filter and projection that
reads them, and pushes filters down as far as it can, even below a
repartition into the scan.  A parse whose validity check reads the same split
and regex results several times then runs each of them several times, in the
scan's tasks.  Passing the rows through a one-element ``inline`` (a Generate
node) stops both: filters on the generated columns stay above it, and the
expressions below it run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed below a barrier."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
