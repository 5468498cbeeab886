"""Pauses in event streams: names that fell silent, and visits grouped into sessions.

Both first reduce the events of a key to one row per time slot as wide as the
shortest pause.  Events within a slot are never that far apart, so only
neighbouring slots need comparing, and a hot key shrinks before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.ingest import log_records, visit_records
from rillet.session import prepare

HOUR_S = 3600
SESSION_GAP_S = 1800


def _micros(column: str) -> Column:
    return F.unix_micros(column)


def silences(records: DataFrame, min_silence_s: int = HOUR_S) -> DataFrame:
    """Times in which a name sent nothing for more than ``min_silence_s`` seconds (whole-second event times).

    ``silent_to`` is null for a name that has not come back by the latest event of all names.
    """
    slot = F.floor(F.unix_seconds("event_time") / min_silence_s)
    slots = records.groupBy("name", slot.alias("slot")).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    following = slots.withColumn("silent_to", F.lead("first").over(Window.partitionBy("name").orderBy("slot")))
    latest = slots.agg(F.max("last").alias("latest"))
    seconds = F.unix_seconds(F.coalesce("silent_to", "latest")) - F.unix_seconds("last")
    found = following.join(F.broadcast(latest)).select("name", F.col("last").alias("silent_from"), "silent_to", seconds.alias("seconds"))
    return found.where(F.col("seconds") > min_silence_s)


def sessions(visits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Visits of a user with no more than ``gap_s`` seconds between neighbours, in order of ts, partition and offset."""
    gap = gap_s * 1_000_000
    place = F.struct("ts", "partition", "offset")
    slotted = visits.withColumn("slot", F.floor(_micros("ts") / gap))
    slots = slotted.groupBy("user", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("visits"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url"),
    )
    in_order = Window.partitionBy("user").orderBy("slot")
    before = F.lag(_micros("last")).over(in_order)
    begins = F.when(before.isNull() | (_micros("first") - before > gap), F.col("first"))
    marked = slots.withColumn("begins", begins).withColumn("session_start", F.last("begins", ignorenulls=True).over(in_order))
    urls = slotted.select("user", "slot", "url").distinct().join(marked.select("user", "slot", "session_start"), ["user", "slot"])
    urls = urls.groupBy("user", "session_start").agg(F.countDistinct("url").alias("urls"))
    found = marked.groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("visits").alias("visits"),
        F.min_by("entry_url", "slot").alias("entry_url"), F.max_by("exit_url", "slot").alias("exit_url"),
    )
    return found.join(urls, ["user", "session_start"]).select(
        "user", "session_start", "session_end", "visits", "urls", "entry_url", "exit_url"
    )


def page_flows(visits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """How often, and for how many users, a session went from one url to another with the next visit.

    Neighbours are found within slots as wide as the gap; only the last visit of a
    slot is carried to the user's next one, so a user with many visits is split.
    """
    gap = gap_s * 1_000_000
    slotted = visits.withColumn("slot", F.floor(_micros("ts") / gap))
    place = F.struct("ts", "partition", "offset")
    slots = slotted.groupBy("user", "slot").agg(F.max_by(F.struct("url", "ts"), place).alias("end"))
    carried = slots.select("user", "slot", F.lag("end").over(Window.partitionBy("user").orderBy("slot")).alias("before"))
    inside = Window.partitionBy("user", "slot").orderBy("ts", "partition", "offset")
    steps = slotted.withColumn("previous", F.lag(F.struct("url", "ts")).over(inside)).join(carried, ["user", "slot"])
    steps = steps.withColumn("previous", F.coalesce("previous", "before"))
    moves = steps.where((_micros("ts") - F.unix_micros("previous.ts") <= gap) & (F.col("previous.url") != F.col("url")))
    return moves.groupBy(F.col("previous.url").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user").alias("users")
    )


# Table-level queries over log_lines and visit_topic under ``root``.


def silent_names(spark: SparkSession, root: str, min_silence_s: int = HOUR_S) -> DataFrame:
    prepare(spark)
    return silences(log_records(spark, root).valid, min_silence_s)


def visit_sessions(spark: SparkSession, root: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    prepare(spark)
    return sessions(visit_records(spark, root).valid, gap_s)


def visit_page_flows(spark: SparkSession, root: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    prepare(spark)
    return page_flows(visit_records(spark, root).valid, gap_s)
