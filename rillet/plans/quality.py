"""Data-quality reports across all raw inputs: rejected rows, replays and key skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.topk import top_k
from rillet.plans.ingest import (
    feed_records,
    log_records,
    order_records,
    product_file_lines,
    product_updates,
    visit_records,
)
from rillet.session import prepare
from rillet.sources.tables import read_table


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected row of every raw source, with its position and the reason."""
    prepare(spark)
    left, right = feed_records(spark, root)
    parts = [
        log_records(spark, root),
        order_records(spark, root),
        product_updates(spark, root),
        left,
        right,
        product_file_lines(spark, root),
        visit_records(spark, root),
    ]
    return reduce(DataFrame.unionByName, [p.rejected for p in parts])


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per seq: replays of one delivery share seq and are equal, so any copy serves.

    Copies are combined map-side before the shuffle, so a hot group of copies
    never reaches one task whole.
    """
    return lines.groupBy("seq").agg(F.first("arrival").alias("arrival"), F.first("value").alias("value"))


def dedupe_log_lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return dedupe_lines(read_table(spark, root, "log_lines"))


def key_skew_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per keyed source, the heaviest keys among valid rows and their share."""
    prepare(spark)
    left, right = feed_records(spark, root)
    sources = {
        "log_lines": log_records(spark, root).valid.select(F.col("name").alias("key")),
        "order_lines": order_records(spark, root).valid.select(F.col("pid").alias("key")),
        "feed_left": left.valid.select("key"),
        "feed_right": right.valid.select("key"),
        "probe_rows": read_table(spark, root, "probe_rows").select(F.col("pid").alias("key")),
        "visit_topic": visit_records(spark, root).valid.select(F.col("user").alias("key")),
    }
    keyed = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), F.col("key").cast("string").alias("key")) for name, df in sources.items()],
    )
    counts = keyed.groupBy("source", "key").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("source").agg(F.sum("rows").alias("_total"))
    ranked = top_k(counts, ["source"], [F.col("rows").desc(), F.col("key").asc()], k, salt="key")
    return ranked.join(F.broadcast(totals), "source").select(
        "source", F.col("rank").cast("int"), "key", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def key_variants(keyed: DataFrame) -> DataFrame:
    """Keys that differ from another key of the same source only by case or surrounding spaces.

    ``keyed`` holds (source, key).  One row per source and raw variant of a
    normalized key (lowercased, spaces trimmed) that has at least two variants,
    with the variant's rows and the number of variants; the raw keys are
    counted by an aggregate, never collected.
    """
    norm = F.lower(F.trim(F.col("key")))
    per_variant = keyed.groupBy("source", norm.alias("normal_key"), "key").agg(F.count(F.lit(1)).alias("rows"))
    counts = per_variant.groupBy("source", "normal_key").agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_variant.join(counts.where(F.col("variants") > 1), ["source", "normal_key"])
        .select("source", "normal_key", F.col("key").alias("variant"), "rows", "variants")
    )


def key_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Per keyed text source, the keys that only differ by case or surrounding spaces."""
    prepare(spark)
    left, right = feed_records(spark, root)
    sources = {
        "log_lines": log_records(spark, root).valid.select(F.col("name").alias("key")),
        "feed_left": left.valid.select("key"),
        "feed_right": right.valid.select("key"),
        "visit_topic": visit_records(spark, root).valid.select(F.col("user").alias("key")),
    }
    keyed = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), F.col("key")) for name, df in sources.items()],
    )
    return key_variants(keyed)
