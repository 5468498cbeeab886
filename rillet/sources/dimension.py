"""Product dimensions read once at job start: from text files or from a database table.

A text file is read line by line in parallel.  File order is kept without
reading the whole file in one task: each line is ordered by its file, the
byte offset where its split starts, and its position within the split.  The
last valid line for a pid wins.

For a stream job the dimension is then frozen with a reliable checkpoint in
the shared checkpoint folder, so later edits of the file change nothing and a
lost executor does not lose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.ingest import Parsed, parse_product_file
from rillet.plans.products import dimension_from_lines
from rillet.session import checkpoint_root


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as (line_no, value), numbered 1.. in file order.

    A final newline does not make an extra empty line.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    # The only global order is over split boundaries, so the numbering window
    # runs over one small row per split and is broadcast back.
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_file", "_block").orderBy("_pos")
    numbered = raw.join(F.broadcast(offsets), ["_file", "_block"]).withColumn(
        "line_no", (F.col("_before") + F.row_number().over(inside)).cast("long")
    )
    return numbered.select("line_no", "value")


def product_file_dimension(spark: SparkSession, path: str) -> tuple[DataFrame, Parsed]:
    """The product dimension of a ``pid,pname`` text file, and its parsed lines with rejects."""
    parsed = parse_product_file(text_file_lines(spark, path))
    return dimension_from_lines(parsed.valid), parsed


def frozen(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def jdbc_dimension(spark: SparkSession, url: str, table: str = "dim_product", properties: dict | None = None) -> DataFrame:
    """``pid, pname`` of a database table, read once.

    A failed read raises: an empty lookup would silently drop every probe.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT pid, pname FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
