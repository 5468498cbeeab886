"""Recovery of log lines that the strict parser refused, by a looser reading of their time.

Numbers may have fewer or more digits and blanks before them, text after the
seconds is ignored, and numbers outside their range carry over: the 30th of
February is the 2nd of March, and 25:00 is 01:00 of the next day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.fields import field, split_fields
from rillet.operators.once import computed_once
from rillet.plans.ingest import Parsed, log_records
from rillet.session import prepare, work_dir

_BLANK, _NUMBER = r"[ \t]*+", r"([0-9]{1,4})(?![0-9])"
LOOSE_TIME = rf"^{_BLANK}([0-9]{{4}})-{_BLANK}{_NUMBER}-{_BLANK}{_NUMBER} {_BLANK}{_NUMBER}:{_BLANK}{_NUMBER}:{_BLANK}{_NUMBER}"
YEARS = 1600, 9000


def loose_time(text: Column) -> Column:
    """The instant that a text starts with, read as UTC with numbers carried over; null if there is none."""
    year, month, day, hour, minute, second = (F.regexp_extract(text, LOOSE_TIME, i + 1).try_cast("int") for i in range(6))
    months = year * 12 + month - 1
    first = F.make_date(F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1))
    days = F.unix_date(first).cast("long") + day - 1
    at = F.timestamp_seconds(days * 86400 + hour * 3600 + minute * 60 + second)
    return F.when(text.rlike(LOOSE_TIME) & year.between(*YEARS), at)


def recovered(parsed: Parsed) -> DataFrame:
    """Rejected log lines that the looser rule can read: seq, name, time, event_time."""
    fields = parsed.rejected.select(F.col("position").alias("seq"), split_fields("value").alias("f"))
    named = fields.where(F.size("f") >= 2).select("seq", field(F.col("f"), 0).alias("name"), field(F.col("f"), 1).alias("time"))
    return computed_once(named.withColumn("event_time", loose_time(F.col("time")))).where("event_time is not null")


def add_recovered(parsed: Parsed, table: str) -> None:
    """Put the recovered records into the typed log table, in a part of their own (``rule=loose``).

    Running again replaces that part by the same rows.
    """
    rows = recovered(parsed).withColumn("rule", F.lit("loose"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("rule").parquet(table)


def recover_log_lines(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recover refused log lines into the typed log table, made here if none is named, and return them."""
    parsed = log_records(prepare(spark), root)
    if table is None:
        table = work_dir(spark, "typed-log")
        strict = parsed.valid.select("seq", "name", "time", "event_time").withColumn("rule", F.lit("strict"))
        strict.write.partitionBy("rule").parquet(table)
    add_recovered(parsed, table)
    return spark.read.parquet(table).where("rule = 'loose'").drop("rule")
