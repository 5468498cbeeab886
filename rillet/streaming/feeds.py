"""The interval match of two feeds as a stream, with the exact per-feed lateness rule.

Each micro-batch decides which of its records are too late from the largest
event times of both feeds (earlier batches carried in a small table, this
batch by the bucketed running maximum).  Kept records are buffered per batch;
a new record pairs with the new and buffered records of the other feed.  Only
buffered records that a future record can still reach are read: once both
feeds have passed ``t``, no kept record can be older than ``t - disorder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.functions.format import pair_line
from rillet.operators.interval import with_time_buckets
from rillet.plans import feeds as J
from rillet.plans.ingest import parse_feed
from rillet.sources.tables import LINE_SCHEMA, read_stream
from rillet.streaming.sinks import BATCH, read_batches, read_batches_or_empty, write_batch
from rillet.streaming.state import carried_max, carried_rows, carried_table, save_max

AVAILABLE_NOW = {"availableNow": True}


def _valid_records(lines: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Typed records of both feeds; invalid lines go to the quarantine of this batch."""
    left, right = (parse_feed(lines.where(F.col("side") == s).drop("side"), s, f"feed_{s}") for s in ("left", "right"))
    write_batch(left.rejected.unionByName(right.rejected), f"{out}/quarantine", batch_id)
    return left.valid.unionByName(right.valid)


def _times_of_sides() -> dict[str, Column]:
    return {f"max_{side}": F.when(F.col("side") == side, F.col("ts")) for side in ("left", "right")}


def _kept(valid: DataFrame, disorder_ms: int, prior: dict[str, int | None]) -> DataFrame:
    """Records that are not too late, given the largest event times of earlier batches."""
    judged = J.with_lateness(valid, disorder_ms, prior_left=prior["max_left"], prior_right=prior["max_right"])
    return judged.where(~F.col("dropped")).select("side", "seq", "key", "ts")


def _both_feeds(spark: SparkSession, left_source: str, right_source: str, max_files_per_trigger: int | None) -> DataFrame:
    sides = {"left": left_source, "right": right_source}
    left, right = (read_stream(spark, p, LINE_SCHEMA, max_files_per_trigger).withColumn("side", F.lit(s)) for s, p in sides.items())
    return left.unionByName(right)


class ExactIntervalBatch:
    """``foreachBatch`` function of the exact interval-match stream.

    Every ``compact_every`` batches the buffered records that a future record
    can still reach are written as one snapshot; later batches read that
    snapshot and the batches after it, so reading the buffer does not grow
    with the age of the stream.
    """

    def __init__(
        self, out_dir: str, lower_ms=J.LOWER_MS, upper_ms=J.UPPER_MS, disorder_ms=J.DISORDER_MS, compact_every: int = 20
    ):
        self.out = out_dir.rstrip("/")
        self.lower_ms, self.upper_ms, self.disorder_ms = lower_ms, upper_ms, disorder_ms
        self.compact_every = compact_every

    def _floors(self, max_left: int | None, max_right: int | None) -> tuple[int | None, int | None]:
        """Oldest left and right event times a record kept from now on can still pair with."""
        if max_left is None or max_right is None:
            return None, None
        low = min(max_left, max_right) - self.disorder_ms - 1
        return low - self.upper_ms, low + self.lower_ms

    def _buffered(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Buffered kept records of batches before ``batch_id``."""
        schema = "side string, seq long, key string, ts long"
        return carried_rows(spark, f"{self.out}/buffer", f"{self.out}/buffer_snapshot", batch_id, schema)

    def _buffer(self, buffered: DataFrame, side: str, floor: int | None) -> DataFrame:
        buf = buffered.where(F.col("side") == side)
        return buf if floor is None else buf.where(F.col("ts") >= floor)

    def _compact(self, spark: SparkSession, batch_id: int, maxes: dict) -> None:
        floor_l, floor_r = self._floors(maxes["max_left"], maxes["max_right"])
        live = self._buffered(spark, batch_id + 1)
        if floor_l is not None:
            live = live.where(
                ((F.col("side") == "left") & (F.col("ts") >= floor_l)) | ((F.col("side") == "right") & (F.col("ts") >= floor_r))
            )
        write_batch(live, f"{self.out}/buffer_snapshot", batch_id)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.persist()
        try:
            valid = _valid_records(lines, self.out, batch_id)
            prior = carried_max(spark, f"{self.out}/state", batch_id, ["max_left", "max_right"])
            kept = _kept(valid, self.disorder_ms, prior).persist()
            floor_l, floor_r = self._floors(prior["max_left"], prior["max_right"])
            new_l, new_r = kept.where(F.col("side") == "left"), kept.where(F.col("side") == "right")
            buffered = self._buffered(spark, batch_id)
            old_l = self._buffer(buffered, "left", floor_l)
            old_r = self._buffer(buffered, "right", floor_r)
            found = J.pairs(new_l, new_r.unionByName(old_r), self.lower_ms, self.upper_ms)
            found = found.unionByName(J.pairs(old_l, new_r, self.lower_ms, self.upper_ms))
            text = found.select(
                "left_seq", "right_seq", pair_line(F.col("key"), F.col("left_ts"), F.col("right_ts")).alias("value")
            )
            write_batch(text, f"{self.out}/pairs", batch_id)
            (
                text.select("value", F.lit(batch_id).cast("long").alias(BATCH))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .text(f"{self.out}/lines")
            )
            write_batch(kept, f"{self.out}/buffer", batch_id)
            save_max(valid, f"{self.out}/state", batch_id, _times_of_sides(), prior)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self._compact(spark, batch_id, carried_max(spark, f"{self.out}/state", batch_id + 1, ["max_left", "max_right"]))
            kept.unpersist()
        finally:
            lines.unpersist()


def exact_interval_stream(
    spark: SparkSession,
    left_source: str,
    right_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    **rule,
) -> StreamingQuery:
    """Start the interval match over two folders of raw feed line files.

    ``rule`` may set ``lower_ms``, ``upper_ms``, ``disorder_ms`` and ``compact_every``.
    """
    return (
        _both_feeds(spark, left_source, right_source, max_files_per_trigger)
        .writeStream.foreachBatch(ExactIntervalBatch(out_dir, **rule))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_interval_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/pairs").select("left_seq", "right_seq", "value")


class UnansweredBatch:
    """``foreachBatch`` function that reports left events whose right partner did not come in time.

    Each batch hands on the events that can still matter: left events without
    a partner whose wait is not over, and right events that a left event yet
    to come could pair with.  Everything older is given up, so the state is as
    small as the recent input.
    """

    def __init__(self, out_dir: str, lower_ms=J.LOWER_MS, upper_ms=J.UPPER_MS, disorder_ms=J.DISORDER_MS):
        self.out = out_dir.rstrip("/")
        self.lower_ms, self.upper_ms, self.disorder_ms = lower_ms, upper_ms, disorder_ms

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.persist()
        valid = None
        try:
            valid = _valid_records(lines, self.out, batch_id).persist()
            prior = carried_max(spark, f"{self.out}/state", batch_id, ["max_left", "max_right"])
            save_max(valid, f"{self.out}/state", batch_id, _times_of_sides(), prior)
            # The typed records are complete in memory now, so the lines make room for what follows.
            lines.unpersist()
            reached = carried_max(spark, f"{self.out}/state", batch_id + 1, ["max_left", "max_right"])
            waiting = carried_table(spark, f"{self.out}/waiting", batch_id, "side string, seq long, key string, ts long")
            known = _kept(valid, self.disorder_ms, prior).unionByName(waiting).persist()
            left, right = (known.where(F.col("side") == side) for side in ("left", "right"))
            alone = J.unmatched_left(left, right, self.lower_ms, self.upper_ms).persist()
            over = J.wait_is_over(F.lit(reached["max_left"]), F.lit(reached["max_right"]), self.upper_ms, self.disorder_ms)
            write_batch(alone.where(over), f"{self.out}/unanswered", batch_id)
            # A right event is of use to left events up to -lower_ms after it.
            useless = J.wait_is_over(F.lit(reached["max_left"]), F.lit(reached["max_right"]), -self.lower_ms, self.disorder_ms)
            still = alone.where(~over).withColumn("side", F.lit("left")).unionByName(right.where(~useless))
            write_batch(still, f"{self.out}/waiting", batch_id)
            alone.unpersist()
            known.unpersist()
        finally:
            lines.unpersist()
            if valid is not None:
                valid.unpersist()


def unanswered_stream(
    spark: SparkSession,
    left_source: str,
    right_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    **rule,
) -> StreamingQuery:
    """Start the report of unanswered left events over two folders of raw feed line files.

    ``rule`` may set ``lower_ms``, ``upper_ms`` and ``disorder_ms``.  An event is
    reported once, when no partner can come any more.
    """
    return (
        _both_feeds(spark, left_source, right_source, max_files_per_trigger)
        .writeStream.foreachBatch(UnansweredBatch(out_dir, **rule))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_unanswered(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches_or_empty(spark, f"{out_dir.rstrip('/')}/unanswered", StructType.fromDDL("seq long, key string, ts long"))


def watermark_interval_stream(
    spark: SparkSession,
    left_source: str,
    right_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    before_ms: int = 2000,
    after_ms: int = 3000,
    delay: str = "60 seconds",
) -> StreamingQuery:
    """Spark's own join of two streams: right events from ``before_ms`` before to ``after_ms`` after a left one of equal key.

    Both feeds have a watermark.  An event leaves the state once no partner can
    come any more, so stored state stays as small as the recent input.  Events
    behind the watermark of an earlier batch find no partner; the exact stream
    judges them one by one instead.  Pairs are appended to Parquet files.

    The join compares a new event with every stored one of equal join keys, so
    the time bucket is a key too: a frequent event key then costs no more than
    its events near in time, and is spread over the tasks.
    """
    sides = []
    for name, source in (("left", left_source), ("right", right_source)):
        events = parse_feed(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger), name, f"feed_{name}").valid
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("seq", "key", "ts")]
        sides.append(events.select(*columns, F.timestamp_millis("ts").alias(f"{name}_time")).withWatermark(f"{name}_time", delay))
    left, right = with_time_buckets(*sides, "left_ts", "right_ts", -before_ms, after_ms)
    near = F.expr(
        f"left_key = right_key and _tb = _tb_r and right_time >= left_time - interval {before_ms} milliseconds "
        f"and right_time <= left_time + interval {after_ms} milliseconds"
    )
    pairs = left.join(right, near).select("left_seq", "right_seq", F.col("left_key").alias("key"), "left_ts", "right_ts")
    return (
        pairs.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
