"""Plain text files as a source for every line job.

Log shippers drop text files into a folder.  ``text_folder_stream`` turns them
into the line rows that the other streams read: ``seq`` numbers the lines over
all files without gaps, ``arrival`` is when the job took them in.  A batch takes
the files that are new; among them, files are ordered by path, so name them by
time.  A file must be complete when it appears and is never read twice.

Numbers go on from those of the batch before, and depend on a line's file and
place only.  A batch that is run again after a failure gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.session import work_dir
from rillet.streaming.sinks import BATCH, write_batch


def numbered(lines: DataFrame, last: int) -> DataFrame:
    """Add ``seq`` to lines with ``file``, ``block`` (offset of their split) and ``place`` (their order in it).

    ``place`` may start anywhere but has no gaps within a split.  Only one row
    per split is put in order, never the lines.
    """
    splits = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
    before = F.sum("n").over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("start") + last + 1).alias("shift"))
    return lines.join(splits, ["file", "block"]).withColumn("seq", F.col("place") + F.col("shift"))


class NumberedLinesBatch:
    """``foreachBatch`` function that numbers the lines of new files."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        last, latest = 0, None
        if batch_id:
            last, latest = spark.read.parquet(f"{self.out}/state/{BATCH}={batch_id - 1}").select("seq", "arrival").first()
        # The places hold for one reading of the files, so the lines are written once before they are counted.
        taken = work_dir(spark, "taken-lines")
        lines.withColumn("place", F.monotonically_increasing_id()).write.parquet(taken)
        rows = numbered(spark.read.parquet(taken), last)
        now = spark.range(1).select(F.greatest(F.current_timestamp(), F.lit(latest).cast("timestamp")).alias("t")).first()["t"]
        rows = rows.select("seq", F.lit(now).cast("timestamp").alias("arrival"), "value")
        write_batch(rows, f"{self.out}/lines", batch_id)
        so_far = rows.agg(F.coalesce(F.max("seq"), F.lit(last)).cast("long").alias("seq")).withColumn("arrival", F.lit(now).cast("timestamp"))
        write_batch(so_far, f"{self.out}/state", batch_id)


def text_folder_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start numbering the lines of the text files in ``source``; other streams read ``line_files(out_dir)``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    return (
        lines.writeStream.foreachBatch(NumberedLinesBatch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def line_files(out_dir: str) -> str:
    """The folders of numbered lines, as a source for the other streams."""
    return f"{out_dir.rstrip('/')}/lines/*"
