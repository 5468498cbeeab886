"""Word counts over text lines: tokens, totals, arrival-time windows, top words and estimates.

The same functions run on a bounded table and on a stream of lines; the
window is taken on the line's ``arrival`` column, so a replay of stored lines
gives the same counts as the live run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import ASCII_WORD, explode_tokens, space_tokens, word_tokens
from rillet.operators.topk import top_k
from rillet.session import prepare
from rillet.sources.tables import read_table, spread

Tokenizer = Callable[[Column], Column]


def tokens(lines: DataFrame, tokenizer: Tokenizer, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: the kept line columns, ``pos`` (0-based) and ``token``."""
    return explode_tokens(spread(lines), tokenizer(F.col("value")), list(keep))


def word_pattern_tokenizer(pattern: str = ASCII_WORD) -> Tokenizer:
    return lambda value: word_tokens(value, pattern)


def totals(toks: DataFrame) -> DataFrame:
    """Occurrences of each distinct token."""
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def windowed_counts(
    lines: DataFrame, tokenizer: Tokenizer, window: str = "5 seconds", time_col: str | None = "arrival"
) -> DataFrame:
    """Per tumbling window and token: occurrences; windows are aligned to the epoch.

    Windows follow the recorded ``arrival`` column by default, so a replay
    gives the same counts; with ``time_col=None`` they follow the processing
    clock (``current_timestamp()``, fixed per micro-batch), which cannot be
    replayed.
    """
    if time_col is None:
        lines = lines.withColumn("_now", F.current_timestamp())
        time_col = "_now"
    toks = tokens(lines, tokenizer, (time_col,))
    return toks.groupBy(F.window(time_col, window).alias("w"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def top_words(lines: DataFrame, k: int = 10, tokenizer: Tokenizer = word_tokens) -> DataFrame:
    """Per arrival hour, the ``k`` most frequent tokens; ties by token in byte order."""
    toks = tokens(lines, tokenizer, ("arrival",))
    counts = toks.groupBy(F.date_trunc("hour", "arrival").alias("hour"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k(counts, ["hour"], [F.col("n").desc(), F.col("word").asc()], k, salt="word")
    return ranked.select("hour", F.col("rank").cast("int"), "word", "n")


def frequent_words(lines: DataFrame, support: float = 1 / 1000) -> DataFrame:
    """Words occurring at least ``support`` times the total token count, most frequent first.

    Counts are exact (a distributed aggregate with map-side combining), so
    they meet any count-error allowance; every word at or above the support
    threshold is kept.
    """
    counts = totals(tokens(lines, word_tokens))
    total = counts.agg(F.sum("n")).first()[0] or 0
    threshold = total * support
    frequent = counts.where(F.col("n") >= F.lit(threshold)).orderBy(F.col("n").desc(), F.col("word").asc())
    return frequent.select("word", F.col("n").alias("n_est"))


def distinct_words_per_hour(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival hour, a HyperLogLog++ estimate of distinct lowercased words."""
    toks = tokens(lines, word_tokens, ("arrival",))
    return toks.groupBy(F.date_trunc("hour", "arrival").alias("hour")).agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_est")
    )


# Table-level queries over the text_lines table under ``root``.


def _lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "text_lines")


def tokens_space(spark: SparkSession, root: str) -> DataFrame:
    return tokens(_lines(spark, root), space_tokens).select("seq", F.col("pos").cast("int"), "token")


def tokens_words(spark: SparkSession, root: str) -> DataFrame:
    return tokens(_lines(spark, root), word_tokens).select("seq", F.col("pos").cast("int"), "token")


def word_totals_space(spark: SparkSession, root: str) -> DataFrame:
    return totals(tokens(_lines(spark, root), space_tokens))


def word_totals_words(spark: SparkSession, root: str) -> DataFrame:
    return totals(tokens(_lines(spark, root), word_tokens))


def wordcount_space(spark: SparkSession, root: str) -> DataFrame:
    return windowed_counts(_lines(spark, root), space_tokens)


def wordcount_words(spark: SparkSession, root: str) -> DataFrame:
    return windowed_counts(_lines(spark, root), word_tokens)


def top_words_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return frequent_words(_lines(spark, root))


def approx_distinct_words_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return distinct_words_per_hour(_lines(spark, root))
