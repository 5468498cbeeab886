"""Smaller public helpers: strict times, custom token patterns, text output, stream quarantines."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.fields import strict_int, strict_time
from rillet.functions.text import space_tokens
from rillet.plans import activity, words
from tests.conftest import data_dir
from tests.helpers import lines


def test_strict_time_and_int(spark):
    df = spark.createDataFrame(
        [("2024-02-29 23:59:59",), ("2023-02-29 00:00:00",), ("2024-1-01 00:00:00",), (" 12",), ("-12",)], "s string"
    )
    got = [tuple(r) for r in df.select(strict_time(F.col("s")).isNotNull(), strict_int(F.col("s"))).collect()]
    assert got == [(True, None), (False, None), (False, None), (False, None), (False, -12)]


def test_custom_word_pattern(spark):
    src = lines(spark, [(1, 0, "abc123 Déf_g")])
    toks = [r["token"] for r in words.tokens(src, words.word_pattern_tokenizer("[a-z]+")).orderBy("pos").collect()]
    assert toks == ["abc", "d", "f", "g"]


def test_processing_time_windows_count_every_token(spark):
    src = lines(spark, [(1, 0, "a b"), (2, 9, "c")])
    counts = words.windowed_counts(src, space_tokens, "1 hour", time_col=None)
    assert counts.agg(F.sum("n")).first()[0] == 3


def test_activity_lines_written_as_text(spark, scratch):
    root = str(data_dir() / "sf0.001")
    activity.write_activity_lines(spark, root, f"{scratch}/lines")
    text = spark.read.text(f"{scratch}/lines")
    want = activity.render_activity_lines(spark, root).select(F.col("line").alias("value"))
    assert text.count() == want.count() and text.exceptAll(want).count() == 0
