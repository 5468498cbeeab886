"""Small per-batch state for stream jobs whose rules span the whole arrival order.

Rules such as "the largest event time seen before this record" couple all
keys, so they cannot live in Spark's per-key state store.  Instead each
micro-batch computes them exactly with bucketed operators, and hands a row of
maxima over all batches so far to the next one.  A batch reads only the row of
the batch before it, so its cost does not grow with the age of the stream, and
a batch that is run again sees exactly what it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.streaming.sinks import BATCH, exists, read_batches, write_batch


def carried_max(spark: SparkSession, folder: str, batch_id: int, columns: list[str]) -> dict[str, int | None]:
    """The maximum of each column over all batches before ``batch_id``."""
    if batch_id == 0:
        return dict.fromkeys(columns)
    return spark.read.parquet(f"{folder}/{BATCH}={batch_id - 1}").select(*columns).first().asDict()


def save_max(df: DataFrame, folder: str, batch_id: int, columns: dict[str, object], prior: dict[str, int | None]) -> None:
    """Record the maxima of the given expressions over this batch and, from ``prior``, all earlier ones."""
    so_far = [F.greatest(F.max(expr), F.lit(prior[name]).cast("long")).alias(name) for name, expr in columns.items()]
    write_batch(df.agg(*so_far), folder, batch_id)


def carried_table(spark: SparkSession, folder: str, batch_id: int, schema: str | StructType) -> DataFrame:
    """The rows that the batch before ``batch_id`` handed on in ``folder``; none if it had none."""
    path = f"{folder}/{BATCH}={batch_id - 1}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def carried_rows(spark: SparkSession, log: str, snapshots: str, before: int, schema: str) -> DataFrame:
    """Rows kept by batches before ``before``: the latest snapshot and what the batches after it added to the log.

    Both folders are partitioned by batch, so older parts of the log are not read.
    """
    names = StructType.fromDDL(schema).fieldNames()
    base, start = None, -1
    snaps = read_batches(spark, snapshots, StructType.fromDDL(schema))
    if snaps is not None:
        last = snaps.where(F.col(BATCH) < before).agg(F.max(BATCH)).first()[0]
        if last is not None:
            base, start = snaps.where(F.col(BATCH) == last).select(*names), last
    added = read_batches(spark, log, StructType.fromDDL(schema))
    if added is not None:
        recent = added.where((F.col(BATCH) > start) & (F.col(BATCH) < before)).select(*names)
        base = recent if base is None else base.unionByName(recent)
    return spark.createDataFrame([], schema) if base is None else base
