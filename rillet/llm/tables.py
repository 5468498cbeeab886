"""Tables of corpora, and intermediate tables that cut long lineages."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import work_dir

# Words are runs of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "documents")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and Spark
    knows the table's true size when it chooses between join strategies.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows known to the caller, as a constant of the plan."""
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_fields(schema)}>>")))


def _fields(schema: str) -> str:
    return ", ".join(":".join(part.split()) for part in schema.split(","))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# A table of a few numbers per row is copied to all executors up to this many rows (some tens of MB).
COPIED_ROWS = 1_000_000


def copied_if_small(numbers: DataFrame, most: int = COPIED_ROWS) -> DataFrame:
    """Mark a written table of fixed-width columns for a broadcast join if its row count allows it.

    The other side, which carries the texts, then stays where it is.  A larger
    table is joined by a shuffle.
    """
    return F.broadcast(numbers) if numbers.count() <= most else numbers
