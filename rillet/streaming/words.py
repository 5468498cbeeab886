"""Word counts per arrival window as a stream.

A native streaming aggregation with a watermark on ``arrival``: Spark keeps
each open window's counts in its state store, and each micro-batch writes the
windows it changed to an upsert log.  The result keeps, per window and word,
the row of the latest batch, so no window is lost or counted twice across a
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import space_tokens
from rillet.plans.words import Tokenizer, windowed_counts
from rillet.sources.tables import LINE_SCHEMA, read_stream
from rillet.streaming.sinks import latest_per_key, read_batches, write_updates

AVAILABLE_NOW = {"availableNow": True}


def wordcount_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    tokenizer: Tokenizer = space_tokens,
    window: str = "5 seconds",
    delay: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start counting tokens of the line files under ``source`` per ``window`` of arrival time."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger).withWatermark("arrival", delay)
    return (
        windowed_counts(lines, tokenizer, window)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_wordcount_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir), ["window_start", "word"])
