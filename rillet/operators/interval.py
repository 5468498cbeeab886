"""Equi-join with a time band: ``lower <= right_ts - left_ts <= upper`` (both inclusive).

A plain equi-join on the key compares every left and right row of a key, which
is quadratic for a hot key.  Right rows are placed in time buckets as wide as
the band; each left row is copied into the one or two buckets its band
touches, and the join key becomes (key, bucket).  Every matching pair meets in
exactly one bucket, so no pair is lost or doubled, and a hot key is spread
over all of its time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shifted(ms: Column, by: int) -> Column:
    """``ms + by``, held at the largest or smallest 64-bit integer where it would pass them."""
    return F.coalesce(F.try_add(ms, F.lit(by).cast("long")), F.lit(2**63 - 1 if by > 0 else -(2**63)))


def _bucket(ms: Column, width: int) -> Column:
    # Whole-number division, exact for every 64-bit value.
    return F.call_function("div", ms, F.lit(width).cast("long"))


def with_time_buckets(
    left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, lower_ms: int, upper_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Both inputs with a time bucket, ``_tb`` and ``_tb_r``; rows within the band have exactly one bucket in common."""
    width = max(1, upper_ms - lower_ms)
    lb = left.withColumn(
        "_tb",
        F.explode(
            F.sequence(
                _bucket(shifted(F.col(left_ts), lower_ms), width), _bucket(shifted(F.col(left_ts), upper_ms), width)
            )
        ),
    )
    return lb, right.withColumn("_tb_r", _bucket(F.col(right_ts), width))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_ts: str,
    right_key: str,
    right_ts: str,
    lower_ms: int = -2000,
    upper_ms: int = 3000,
) -> DataFrame:
    """All pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Column names of the two inputs must be distinct.  Keys compare by exact
    bytes; null keys never match.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    lb, rb = with_time_buckets(left, right, left_ts, right_ts, lower_ms, upper_ms)
    cond = (
        (lb[left_key] == rb[right_key])
        & (lb["_tb"] == rb["_tb_r"])
        & (rb[right_ts] >= shifted(lb[left_ts], lower_ms))
        & (rb[right_ts] <= shifted(lb[left_ts], upper_ms))
    )
    return lb.join(rb, cond, "inner").drop("_tb", "_tb_r")


def partner_counts(left: DataFrame, right: DataFrame, key: str, ts: str, lower_ms: int = -2000, upper_ms: int = 3000) -> DataFrame:
    """Per key and time of left rows: ``records``, and ``partners``, the right rows in each one's band.

    No pair is built.  Both sides are first counted per key and time, and a
    band's count is the right rows up to its end less those before its start.
    The running counts restart in every time bucket as wide as the band, so a
    band needs one or two of them and a hot key is spread over its time range.
    """
    width = max(1, upper_ms - lower_ms)
    start, end = shifted(F.col(ts), lower_ms), shifted(F.col(ts), upper_ms)

    def mark(at: Column, place: int, goes_on: Column) -> Column:
        return F.struct(at.alias("_at"), F.lit(place).alias("_place"), _bucket(at, width).alias("_tb"), goes_on.alias("_on"))

    # At equal times a band's start comes before the right rows, and its end after them.
    bands = left.groupBy(key, ts).agg(F.count(F.lit(1)).alias("records")).select(
        key, ts, "records",
        F.inline(F.array(mark(start, 0, _bucket(start, width) != _bucket(end, width)), mark(end, 2, F.lit(False)))),
    )
    rows = right.groupBy(key, F.col(ts).alias("_at")).agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_at", F.lit(1).alias("_place"), _bucket(F.col("_at"), width).alias("_tb"), "_n"
    )
    bucket = Window.partitionBy(key, "_tb")
    so_far = F.coalesce(F.sum("_n").over(bucket.orderBy("_at", "_place").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    rest = F.when(F.col("_on"), F.coalesce(F.sum("_n").over(bucket), F.lit(0))).otherwise(0)
    counted = bands.unionByName(rows, allowMissingColumns=True).withColumn(
        "_part", F.when(F.col("_place") == 2, so_far).otherwise(rest - so_far)
    )
    return counted.where("_place <> 1").groupBy(key, ts).agg(F.max("records").alias("records"), F.sum("_part").alias("partners"))
