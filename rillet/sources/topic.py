"""Message topics: connector options, and topic records stored as files.

Transport is kept apart from decoding.  ``kafka_source_options`` and
``kafka_sink_options`` map a topic declaration to Spark's Kafka connector;
records that were already captured as files with the topic's record layout
(key, value, topic, partition, offset, timestamp, timestampType) are read
with the same decoding functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STARTS = ("earliest", "latest")


def kafka_source_options(servers: str, topic: str, group: str | None = None, start: str = "latest") -> dict[str, str]:
    """Options of ``spark.readStream.format("kafka")`` for one topic.

    Read progress lives in the query checkpoint; the group id only names the
    consumer on the broker.
    """
    if start not in STARTS:
        raise ValueError(f"start must be one of {STARTS}")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}
    if group:
        opts["kafka.group.id"] = group
    return opts


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def value_text(records: DataFrame) -> Column:
    """The record value as UTF-8 text (null stays null)."""
    return F.col("value").cast("string")


def to_topic_records(df: DataFrame, value: Column, topic: str) -> DataFrame:
    """Rows in the layout a topic sink takes: no key, the value as bytes, the topic name."""
    return df.select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic")
    )
