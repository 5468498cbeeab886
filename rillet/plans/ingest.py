"""Turn raw lines and topic records into typed tables, with a quarantine.

Every parser returns a :class:`Parsed`: ``valid`` holds the typed rows,
``rejected`` every input row that could not be parsed, with its position, raw
value and a reason.  Nothing is silently dropped: each input row is in
exactly one of the two.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.csv import csv_field, is_two_field_record
from rillet.functions.fields import TIME_TEXT, TIME_PATTERN, field, split_fields, strict_int
from rillet.operators.once import computed_once
from rillet.session import prepare
from rillet.sources.tables import read_table, spread

REASON = "reason"


@dataclass(frozen=True)
class Parsed:
    """Typed rows and rejected rows of one raw input."""

    checked: DataFrame
    columns: tuple[str, ...]
    source: str
    position: str
    partition: str | None = None
    raw: DataFrame | None = None

    @property
    def valid(self) -> DataFrame:
        return self.checked.where(F.col(REASON).isNull()).select(*self.columns)

    def order_buckets(self, buckets: int | None = None):
        """Buckets of the position column sized from the raw input alone (no parsing needed)."""
        from rillet.operators.ordered import order_buckets

        base = self.raw if self.raw is not None else self.checked
        return order_buckets(base.select(self.position), self.position, buckets)

    def valid_with(self, *extra: str) -> DataFrame:
        """Typed rows plus extra input columns such as ``arrival``."""
        return self.checked.where(F.col(REASON).isNull()).select(*self.columns, *extra)

    def held(self, *extra: str) -> "Parsed":
        """The same rows, parsed at their first use and held for the next ones until ``release``.

        Held are the typed columns, those named in ``extra``, and of the raw
        text only that of rejected rows.
        """
        raw = F.when(F.col(REASON).isNotNull(), F.col("_raw")).alias("_raw")
        return replace(self, checked=self.checked.select(*self.columns, *extra, raw, REASON).persist())

    def release(self) -> None:
        self.checked.unpersist()

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows as (source, position, partition, value, reason)."""
        part = F.col(self.partition) if self.partition else F.lit(None).cast("int")
        return self.checked.where(F.col(REASON).isNotNull()).select(
            F.lit(self.source).alias("source"),
            F.col(self.position).cast("long").alias("position"),
            part.alias("partition"),
            F.col("_raw").alias("value"),
            F.col(REASON),
        )


def _reasons(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, text in rules:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def _split(lines: DataFrame, *keep: str) -> DataFrame:
    """Raw value and its comma-separated fields, computed once."""
    return spread(lines).select(*keep, F.col("value").alias("_raw"), split_fields(F.col("value")).alias("_fs"))


def parse_log_lines(lines: DataFrame, source: str = "log_lines", keep: tuple[str, ...] = ()) -> Parsed:
    """``name,yyyy-MM-dd HH:mm:ss`` lines into (seq, name, time, ts, event_time).

    ``ts`` is epoch milliseconds of the UTC time text; ``event_time`` is the
    same instant as a timestamp.  ``keep`` names more input columns that
    ``valid_with`` can return.
    """
    x = _split(lines, "seq", "arrival", *keep).select(
        "seq", "arrival", *keep, "_raw", field(F.col("_fs"), 0).alias("name"),
        field(F.col("_fs"), 1).alias("time"), F.size("_fs").alias("_n"),
    )
    x = x.withColumn("_fmt", F.col("time").rlike(TIME_TEXT))
    x = x.withColumn("event_time", F.when(F.col("_fmt"), F.try_to_timestamp("time", F.lit(TIME_PATTERN))))
    checked = computed_once(
        x.select(
            "seq", "arrival", *keep, "_raw", "name", "time", F.unix_millis("event_time").alias("ts"), "event_time",
            _reasons(
                (F.col("_raw").isNull(), "null value"),
                (F.col("_n") < 2, "fewer than two fields"),
                (~F.col("_fmt"), "time is not yyyy-MM-dd HH:mm:ss"),
                (F.col("event_time").isNull(), "time is not a calendar date and time"),
            ).alias(REASON),
        )
    )
    return Parsed(checked, ("seq", "name", "time", "ts", "event_time"), source, "seq", raw=lines)


def parse_order_lines(lines: DataFrame, source: str = "order_lines") -> Parsed:
    """``pid,ts`` lines into (seq, pid INT, ts BIGINT epoch milliseconds)."""
    x = _split(lines, "seq", "arrival").select(
        "seq", "arrival", "_raw", F.size("_fs").alias("_n"),
        strict_int(field(F.col("_fs"), 0), 32).alias("pid"), strict_int(field(F.col("_fs"), 1), 64).alias("ts"),
    )
    checked = computed_once(
        x.select(
            "seq", "arrival", "_raw", "pid", "ts",
            _reasons(
                (F.col("_raw").isNull(), "null value"),
                (F.col("_n") < 2, "fewer than two fields"),
                (F.col("pid").isNull(), "pid is not a 32-bit integer"),
                (F.col("ts").isNull(), "ts is not a 64-bit integer"),
            ).alias(REASON),
        )
    )
    return Parsed(checked, ("seq", "pid", "ts"), source, "seq", raw=lines)


def _products(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    x = _split(lines, *keep).select(
        *keep, "_raw", F.size("_fs").alias("_n"),
        strict_int(field(F.col("_fs"), 0), 32).alias("pid"), field(F.col("_fs"), 1).alias("pname"),
    )
    return computed_once(
        x.select(
            *keep, "_raw", "pid", "pname",
            _reasons(
                (F.col("_raw").isNull(), "null value"),
                (F.col("_n") < 2, "fewer than two fields"),
                (F.col("pid").isNull(), "pid is not a 32-bit integer"),
            ).alias(REASON),
        )
    )


def parse_product_lines(lines: DataFrame, source: str = "product_lines") -> Parsed:
    """``pid,pname`` update lines into (seq, pid INT, pname); the name is kept exactly as written."""
    return Parsed(_products(lines, ("seq", "arrival")), ("seq", "pid", "pname"), source, "seq", raw=lines)


def parse_product_file(lines: DataFrame, source: str = "product_file") -> Parsed:
    """Lines of a ``pid,pname`` file, in file order, into (line_no, pid, pname)."""
    return Parsed(_products(lines, ("line_no",)), ("line_no", "pid", "pname"), source, "line_no", raw=lines)


def parse_feed(lines: DataFrame, side: str, source: str) -> Parsed:
    """``key,ts`` lines of one feed into (side, seq, key, ts); the key may be empty."""
    x = _split(lines, "seq", "arrival").select(
        F.lit(side).alias("side"), "seq", "arrival", "_raw", F.size("_fs").alias("_n"),
        field(F.col("_fs"), 0).alias("key"), strict_int(field(F.col("_fs"), 1), 64).alias("ts"),
    )
    checked = computed_once(
        x.select(
            "side", "seq", "arrival", "_raw", "key", "ts",
            _reasons(
                (F.col("_raw").isNull(), "null value"),
                (F.col("_n") < 2, "fewer than two fields"),
                (F.col("ts").isNull(), "ts is not a 64-bit integer"),
            ).alias(REASON),
        )
    )
    return Parsed(checked, ("side", "seq", "key", "ts"), source, "seq", raw=lines)


def parse_visit_records(records: DataFrame, source: str = "visit_topic") -> Parsed:
    """Topic records whose value is a two-field CSV ``user,url`` into (partition, offset, user, url, ts).

    Records with a null value carry nothing and are skipped, not rejected.
    ``ts`` is the record's own timestamp.
    """
    x = spread(records).where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("_raw")
    )
    x = x.withColumn("_ok", is_two_field_record(F.col("_raw")))
    x = x.withColumns(
        {
            "user": F.when(F.col("_ok"), csv_field(F.col("_raw"), 1)),
            "url": F.when(F.col("_ok"), csv_field(F.col("_raw"), 2)),
        }
    )
    quotes = F.length("_raw") - F.length(F.replace(F.col("_raw"), F.lit('"'), F.lit("")))
    checked = computed_once(
        x.select(
            "partition", "offset", "_raw", "user", "url", "ts",
            _reasons(
                (F.col("_raw") == "", "empty record"),
                (F.pmod(quotes, F.lit(2)) == 1, "unclosed quote"),
                (~F.col("_ok"), "not exactly two CSV fields"),
            ).alias(REASON),
        )
    )
    return Parsed(checked, ("partition", "offset", "user", "url", "ts"), source, "offset", "partition", raw=records)


# Table-level entry points: read the raw table under ``root`` and parse it.


def log_records(spark: SparkSession, root: str) -> Parsed:
    prepare(spark)
    return parse_log_lines(read_table(spark, root, "log_lines"))


def order_records(spark: SparkSession, root: str) -> Parsed:
    prepare(spark)
    return parse_order_lines(read_table(spark, root, "order_lines"))


def product_updates(spark: SparkSession, root: str) -> Parsed:
    prepare(spark)
    return parse_product_lines(read_table(spark, root, "product_lines"))


def product_file_lines(spark: SparkSession, root: str) -> Parsed:
    prepare(spark)
    return parse_product_file(read_table(spark, root, "product_file"))


def feed_records(spark: SparkSession, root: str) -> tuple[Parsed, Parsed]:
    prepare(spark)
    return (
        parse_feed(read_table(spark, root, "feed_left"), "left", "feed_left"),
        parse_feed(read_table(spark, root, "feed_right"), "right", "feed_right"),
    )


def visit_records(spark: SparkSession, root: str) -> Parsed:
    prepare(spark)
    return parse_visit_records(read_table(spark, root, "visit_topic"))


def typed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid log records of the log_lines table, replays included."""
    return log_records(spark, root).valid


def typed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders of the order_lines table."""
    return order_records(spark, root).valid


def typed_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid product updates of the product_lines table."""
    return product_updates(spark, root).valid


def joint_buckets(*parsed: Parsed, buckets: int | None = None):
    """Buckets of a position shared by several raw inputs (one arrival order), from raw columns only."""
    from rillet.operators.ordered import order_buckets

    union = None
    for p in parsed:
        base = p.raw if p.raw is not None else p.checked
        col = base.select(F.col(p.position).alias("_pos"))
        union = col if union is None else union.unionByName(col)
    return order_buckets(union, "_pos", buckets)


def write_parsed(parsed: Parsed, typed_path: str, quarantine_path: str) -> None:
    """Write the typed rows and the quarantined rows of one input as two Parquet tables."""
    parsed.valid.write.mode("errorifexists").parquet(typed_path)
    parsed.rejected.write.mode("errorifexists").parquet(quarantine_path)
