"""Sliding-window activity over several inputs of one log, each with its own progress.

Windows close by a clock that no input may hold up by being silent, and that no
record of a slow input may be late for.  After each record, the clock is the
smallest of the inputs' largest event times, over the inputs heard from within
``idle_ms`` of arrival time; it never goes back.  A silent input drops out of
this minimum and comes back with its next record.

The inputs' progress is worked out in buckets of the arrival order.  A bucket
starts from what each input had reached before it, a table of at most one row
per bucket and input, so no task reads the whole log.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import OrderBuckets, QuantileBuckets, order_buckets, running_aggregate
from rillet.plans import activity as A
from rillet.plans.ingest import parse_log_lines
from rillet.session import prepare, ship_by_value
from rillet.sources.tables import read_table

IDLE_MS = 30_000

# Record and input pairs that a task looks at together.
_CELLS = 2_000_000
# Stands for an input not heard from yet, far from any time.
_NEVER = -(1 << 62)

_TYPES = {
    "seq": pa.int64(), "name": pa.string(), "time": pa.string(), "ts": pa.int64(), "event_time": pa.timestamp("us", "UTC"), "least": pa.int64()
}

PROGRESS = "input_id bigint, ts bigint, heard bigint"


def _progress(idle_ms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to each record of a bucket the smallest time that the active inputs have reached."""

    def run(records: pa.Table, before: pa.Table) -> pa.Table:
        n = records.num_rows
        if not n:
            return pa.table([pa.array([], t) for t in _TYPES.values()], names=list(_TYPES))
        records = records.sort_by("seq")
        of_input, ts, heard = (before[c].to_numpy() if before.num_rows else np.zeros(0, np.int64) for c in ("of_input", "reached", "heard"))
        known = np.concatenate((records["input_id"].to_numpy(), of_input))
        inputs, place = np.unique(known, return_inverse=True)
        so_far = np.full((2, len(inputs)), _NEVER)
        so_far[:, place[n:]] = ts, heard
        ts, arrival = records["ts"].to_numpy(), records["arrived"].to_numpy()
        least = np.empty(n, dtype=np.int64)
        step = max(1, _CELLS // max(1, len(inputs)))
        for start in range(0, n, step):
            part = slice(start, min(start + step, n))
            rows = np.arange(1, part.stop - start + 1)
            grids = np.full((2, len(rows) + 1, len(inputs)), _NEVER)
            grids[:, 0] = so_far
            grids[:, rows, place[part]] = ts[part], arrival[part]
            reached, heard = np.maximum.accumulate(grids, axis=1)
            active = arrival[part, None] - heard[1:] <= idle_ms * 1000
            least[part] = np.where(active, reached[1:], -_NEVER).min(axis=1)
            so_far = reached[-1], heard[-1]
        return records.drop_columns(["bucket", "input_id", "arrived"]).append_column("least", pa.array(least))

    return run


def progress_of_inputs(records: DataFrame) -> DataFrame:
    """Per input the largest event time and, in microseconds, when it was last heard from."""
    return records.groupBy("input_id").agg(F.max("ts").alias("ts"), F.max(F.unix_micros("arrival")).alias("heard"))


def clocked(
    records: DataFrame,
    idle_ms: int = IDLE_MS,
    before: DataFrame | None = None,
    clock: int | None = None,
    buckets: OrderBuckets | QuantileBuckets | int | None = None,
) -> DataFrame:
    """Records with ``clock``, the time that the inputs had reached before each of them; null for the first.

    ``records`` has seq, name, time, ts, event_time, input_id and arrival, which
    must not fall as seq grows.  ``before`` (``PROGRESS``) and ``clock`` are the
    state after all earlier records, if there were any.
    """
    spark = records.sparkSession
    cut = buckets if isinstance(buckets, (OrderBuckets, QuantileBuckets)) else order_buckets(records, "seq", buckets)
    dealt = cut.assign(records, "seq", "bucket").withColumn("arrived", F.unix_micros("arrival")).drop("arrival")
    ends = dealt.groupBy("bucket", "input_id").agg(F.max("ts").alias("ts"), F.max("arrived").alias("heard"))
    if before is not None:
        ends = ends.unionByName(before.withColumn("bucket", F.lit(-1).cast("long")))
    in_order = Window.partitionBy("input_id").orderBy("bucket")
    # What an input has reached after a bucket holds for all buckets up to its next records.
    next_bucket = F.coalesce(F.lead("bucket").over(in_order), F.lit(cut.count - 1).cast("long"))
    so_far = ends.select("input_id", "bucket", next_bucket.alias("until"), *(F.max(c).over(in_order).alias(c) for c in ("ts", "heard")))
    later = F.explode(F.sequence(F.col("bucket") + 1, "until")).alias("for_bucket")
    so_far = so_far.filter("until > bucket").select(F.col("input_id").alias("of_input"), F.col("ts").alias("reached"), F.col("heard").alias("heard"), later)
    shape = "seq bigint, name string, time string, ts bigint, event_time timestamp, least bigint"
    order = ["seq", "name", "time", "ts", "event_time", "input_id", "arrived", "bucket"]
    together = dealt.select(order).groupBy("bucket").cogroup(so_far.groupBy("for_bucket"))
    found = together.applyInArrow(_progress(idle_ms), shape)
    found = running_aggregate(found, "seq", {"clock": F.col("least")}, buckets=cut)
    return found if clock is None else found.withColumn("clock", F.greatest("clock", F.lit(clock)))


def kept_in_windows(clocked_records: DataFrame, size_ms: int, slide_ms: int, disorder_ms: int, lateness_ms: int) -> DataFrame:
    """One row per record and window whose end the clock had not passed by more than disorder and lateness."""
    assigned = A.assign_windows(clocked_records, size_ms, slide_ms)
    return assigned.where(F.col("clock").isNull() | (F.col("clock") < F.unix_millis("window_end") + disorder_ms + lateness_ms))


def multi_input_activity(
    spark: SparkSession,
    root: str,
    size_ms: int = A.SIZE_MS,
    slide_ms: int = A.SLIDE_MS,
    disorder_ms: int = A.DISORDER_MS,
    lateness_ms: int = A.LATENESS_MS,
    idle_ms: int = IDLE_MS,
) -> DataFrame:
    """Per log name and window, the records kept, with their time texts in order of arrival."""
    lines = read_table(prepare(spark), root, "input_lines")
    records = parse_log_lines(lines, "input_lines", ("input_id",)).valid_with("input_id", "arrival")
    kept = kept_in_windows(clocked(records, idle_ms), size_ms, slide_ms, disorder_ms, lateness_ms)
    return A.window_results(kept.withColumn("outcome", F.lit("kept"))).select("name", "window_start", "window_end", "n", "times")


ship_by_value(__name__)
