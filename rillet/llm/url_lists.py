"""Check web captures against lists of blocked and allowed addresses as they stood at fetch time.

A list is a history of dated entries.  An entry holds for its pattern until the
next entry of the same pattern, which turns the history into validity
intervals; every capture is then joined to the intervals that contain its
fetch time.  A pattern is a host, which covers its subdomains, or a host with
the first segments of a path.  The most specific pattern decides.

Every capture asks for patterns that most others ask for too, such as its
top-level domain.  Patterns on no list are dropped before anything is shuffled,
unless the lists are too long to copy to every executor.  A listed pattern with
very many captures is one key of a plain join, which adaptive execution splits.

Odd input: a null or malformed url, or a null fetch time, matches no entry and
has a null verdict, like any capture without an active entry.  Entries without
pattern or date are left out.  Of entries of one pattern at the same moment the
strictest counts: block, then allow, then an entry with a null verdict, which
ends what was in force.  Repeated captures each get their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import COPIED_ROWS, stored

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#]*)?"


def _strictness(verdict: Column) -> Column:
    return F.when(verdict == "block", 2).when(verdict == "allow", 1).otherwise(0)


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which a verdict holds: pattern, verdict, since, until (null: still in force).

    ``entries`` has pattern, verdict ('block', 'allow' or null to end it) and listed_at.
    """
    host = F.lower(F.substring_index("pattern", "/", 1))
    path = F.rtrim(F.substring(F.col("pattern"), F.length(host) + 1, F.length("pattern")), F.lit("/"))
    clean = entries.filter("pattern <> '' and listed_at is not null").select(
        F.concat(host, path).alias("pattern"), "verdict", "listed_at"
    )
    latest = clean.groupBy("pattern", F.col("listed_at").alias("since")).agg(F.max_by("verdict", _strictness(F.col("verdict"))).alias("verdict"))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return latest.withColumn("until", following).filter("verdict is not null")


def _patterns(url: Column) -> Column:
    """All patterns that cover a url: each ending of its host, and the full host with each beginning of its path."""
    labels = F.split(F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit(".")), r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda x: x != "")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(hosts, paths))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and more) with verdict, pattern and since of the entry in force at fetch time."""
    held = stored(validity(entries), "listed_addresses")
    moments = captures.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__time")).filter("__url is not null and __time is not null").distinct()
    asked = moments.select("__url", "__time", F.explode(_patterns(F.col("__url"))).alias("pattern"))
    if held.count() <= COPIED_ROWS:
        codes = held.select(F.xxhash64("pattern").alias("__code")).distinct()
        asked = asked.join(F.broadcast(codes), F.xxhash64(asked["pattern"]) == codes["__code"], "left_semi")
    active = (F.col("since") <= F.col("__time")) & (F.col("until").isNull() | (F.col("__time") < F.col("until")))
    met = asked.join(held, "pattern").filter(active)
    rank = F.struct(F.instr("pattern", "/") > 0, F.length("pattern"))
    best = met.groupBy("__url", "__time").agg(F.max_by(F.struct("verdict", "pattern", "since"), rank).alias("__entry"))
    same = (captures["url"] == best["__url"]) & (captures["fetched_at"] == best["__time"])
    return captures.join(best, same, "left").select(*(captures[x] for x in captures.columns), "__entry.verdict", "__entry.pattern", "__entry.since")
