"""Extreme but valid values, and results that must not be cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.fields import split_fields
from rillet.operators.interval import interval_join
from rillet.plans import activity, feeds, words
from rillet.sources.catalog import TableSpec, declare
from tests.helpers import lines

LARGEST = 2**63 - 1


def test_every_frequent_word_is_kept(spark):
    text = lines(spark, [(i, i, f"word{i}") for i in range(500)])
    assert words.frequent_words(text).count() == 500


def test_interval_join_at_the_ends_of_the_number_range(spark):
    left = spark.createDataFrame([("a", LARGEST), ("a", -LARGEST - 1), ("a", 5000)], "k string, t long")
    right = spark.createDataFrame([("a", LARGEST), ("a", -LARGEST - 1), ("a", 3000), ("a", 8001)], "k2 string, t2 long")
    found = interval_join(left, right, "k", "t", "k2", "t2").select("t", "t2").collect()
    assert {tuple(r) for r in found} == {(LARGEST, LARGEST), (-LARGEST - 1, -LARGEST - 1), (5000, 3000)}


def test_lateness_of_the_smallest_time(spark):
    rows = [("left", 1, "a", -LARGEST - 1), ("right", 2, "a", -LARGEST - 1), ("left", 3, "a", 0)]
    checked = feeds.with_lateness(spark.createDataFrame(rows, "side string, seq long, key string, ts long"))
    assert not checked.where("dropped").count()


def test_a_carriage_return_is_part_of_the_last_field(spark):
    got = spark.createDataFrame([("7,name,\r",), ("7,\r",), ("7,,",)], "value string").select(split_fields("value")).collect()
    assert [r[0] for r in got] == [["7", "name", "\r"], ["7", "\r"], ["7"]]


def test_sources_with_their_own_schema_are_declared_and_compared(spark):
    assert declare(spark, TableSpec("ticks", "timestamp timestamp, value long", "rate"), streaming=True).isStreaming
    with pytest.raises(ValueError, match="declared"):
        declare(spark, TableSpec("ticks", "value string", "rate"), streaming=True)


def test_backfill_of_part_of_a_day_and_of_a_day_that_becomes_empty(spark, scratch):
    rows = [("2026-02-02 01:00:00", "old"), ("2026-02-02 09:00:00", "old"), ("2026-02-03 05:00:00", "old"), ("2026-02-04 00:00:00", "old")]
    table = lambda rows: spark.createDataFrame(rows, "t string, name string").select(F.to_timestamp("t").alias("window_start"), "name")
    activity.write_result_table(table(rows), f"{scratch}/result")
    activity.replace_range(table([("2026-02-02 10:00:00", "new")]), f"{scratch}/result", "2026-02-02 08:00:00", "2026-02-04 00:00:00")
    left = spark.read.parquet(f"{scratch}/result").select(F.date_format("window_start", "dd HH"), "name").collect()
    assert {tuple(r) for r in left} == {("02 01", "old"), ("02 10", "new"), ("04 00", "old")}
