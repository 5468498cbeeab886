"""Builders of small raw tables for tests."""

from __future__ import annotations

import datetime as dt

from rillet.sources.tables import FILE_LINE_SCHEMA, LINE_SCHEMA, TOPIC_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def lines(spark, rows):
    """Rows of (seq, arrival seconds after BASE, value)."""
    return spark.createDataFrame([(s, at(a), v) for s, a, v in rows], LINE_SCHEMA)


def file_lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], FILE_LINE_SCHEMA)


def topic(spark, values, partition=0):
    """Topic records with the given values (bytes or None) at offsets 0, 1, 2, ..."""
    rows = [(None, v, "visits", partition, i, at(i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def log_line(name: str, second: int) -> str:
    return f"{name},{at(second).strftime('%Y-%m-%d %H:%M:%S')}"
