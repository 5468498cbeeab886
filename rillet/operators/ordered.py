"""Running aggregates and previous-value lookups over a global order.

A window ordered over a whole table runs in one task.  Instead the order
column is cut into buckets; each bucket is scanned by its own window, and a
small table with one row per bucket carries the aggregate of all earlier
buckets across the border.  Bucket borders are approximate quantiles of the
order column, so a burst of arrivals in a narrow range of the order is split
like any other stretch; only rows sharing one order value stay together.  The
carry table has at most ``MAX_BUCKETS`` rows, so it is broadcast only below
``BROADCAST_BUCKETS`` and joined by a shuffle otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 1_000_000
BROADCAST_BUCKETS = 200_000

_ORD = "_ord"
_BUCKET = "_ob"


@dataclass(frozen=True)
class OrderBuckets:
    """Equal-width buckets ``[low + i*width, low + (i+1)*width)`` of an integer order.

    Used where the order is known to be uniform (a dense grid of cells).
    """

    low: int
    width: int
    count: int

    def bucket(self, order: Column) -> Column:
        # Only monotonicity matters for correctness: a row never lands in an
        # earlier bucket than a row with a smaller order.
        return F.floor((order - F.lit(self.low)) / F.lit(self.width)).cast("long")

    def negated(self) -> "OrderBuckets":
        """The same cut for the negated order (for scans from the end backwards)."""
        return OrderBuckets(-(self.low + self.width * self.count - 1), self.width, self.count)

    def assign(self, df: DataFrame, order: str, out: str) -> DataFrame:
        return df.withColumn(out, self.bucket(F.col(order)))


@dataclass(frozen=True)
class QuantileBuckets:
    """Coarse buckets between approximate quantiles, each cut into ``sub`` equal-width parts.

    ``edges`` are the coarse borders including the smallest and one past the
    largest order seen; coarse bucket ``i`` holds orders in
    ``[edges[i], edges[i+1])`` and about the same number of rows as every
    other, so a fine bucket never holds more than one coarse bucket's share
    of the rows.  The coarse index is found by a binary search in the JVM
    (Spark's ``Bucketizer``) on the order as a double; rounding only merges
    neighbouring orders, which keeps the assignment monotone, and
    monotonicity is all the scans need.
    """

    edges: tuple[float, ...]
    sub: int = 1

    @property
    def count(self) -> int:
        return max(1, len(self.edges) - 1) * self.sub

    def negated(self) -> "QuantileBuckets":
        if len(self.edges) < 2:
            return self
        # Negated orders lie in (-last, -first]; shift by one so the half-open cut still covers them.
        return QuantileBuckets(tuple(sorted(1 - e for e in self.edges)), self.sub)

    def assign(self, df: DataFrame, order: str, out: str) -> DataFrame:
        if len(self.edges) < 2:
            return df.withColumn(out, F.lit(0).cast("long"))
        from pyspark.ml.feature import Bucketizer

        inner = list(self.edges[1:-1])
        v = F.col(order).cast("double")
        x = df.withColumn("_ord_d", v)
        if inner:
            inf = float("inf")
            cut = Bucketizer(splits=[-inf, *inner, inf], inputCol="_ord_d", outputCol="_cb_d")
            x = cut.transform(x).withColumn("_cb", F.col("_cb_d").cast("int")).drop("_cb_d")
        else:
            x = x.withColumn("_cb", F.lit(0))
        if self.sub == 1:
            return x.withColumn(out, F.col("_cb").cast("long")).drop("_ord_d", "_cb")
        lows = F.expr("array(" + ", ".join(repr(float(e)) + "D" for e in self.edges[:-1]) + ")")
        highs = F.expr("array(" + ", ".join(repr(float(e)) + "D" for e in self.edges[1:]) + ")")
        lo, hi = F.element_at(lows, F.col("_cb") + 1), F.element_at(highs, F.col("_cb") + 1)
        width = F.greatest((hi - lo) / F.lit(self.sub), F.lit(1e-9))
        part = F.least(F.greatest(F.floor((F.col("_ord_d") - lo) / width), F.lit(0)), F.lit(self.sub - 1))
        return x.withColumn(out, (F.col("_cb").cast("long") * self.sub + part).cast("long")).drop("_ord_d", "_cb")


QUANTILE_ACCURACY = 10_000
# Coarse quantile borders are capped so the quantile sketch stays small at any input size.
MAX_COARSE = 4_096


def order_buckets(df: DataFrame, order: str | Column, buckets: int | None = None) -> QuantileBuckets:
    """Size buckets for ``order``: count and range, then approximate quantiles as coarse borders.

    Without an explicit bucket count, there is about one bucket per
    ``TARGET_ROWS_PER_BUCKET`` rows, and at least two per core so that small
    inputs still run in parallel.  Up to ``MAX_COARSE`` buckets are cut at
    quantiles; beyond that each quantile bucket is split evenly.  Both passes
    read the order column only.
    """
    col = F.col(order) if isinstance(order, str) else order
    row = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if not n:
        return QuantileBuckets(())
    if buckets is None:
        floor = 2 * df.sparkSession.sparkContext.defaultParallelism
        buckets = max(floor, math.ceil(n / TARGET_ROWS_PER_BUCKET))
    buckets = max(1, min(int(buckets), MAX_BUCKETS, n))
    coarse = min(buckets, MAX_COARSE)
    sub = max(1, min(math.ceil(buckets / coarse), MAX_BUCKETS // coarse))
    inner: list[float] = []
    if coarse > 1:
        probs = [i / coarse for i in range(1, coarse)]
        q = df.agg(F.percentile_approx(col, probs, max(QUANTILE_ACCURACY, 4 * coarse)).alias("q")).first()["q"]
        inner = [float(v) for v in (q or []) if v is not None]
    edges = sorted({float(lo), *inner, float(hi) + 1.0})
    return QuantileBuckets(tuple(edges), sub)


def _carry_join(x: DataFrame, carry: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    side = F.broadcast(carry) if n_buckets <= BROADCAST_BUCKETS and not keys else carry
    return x.join(side, [*keys, _BUCKET], "left")


def running_aggregate(
    df: DataFrame,
    order: str | Column,
    values: dict[str, Column],
    how: str = "max",
    inclusive: bool = False,
    buckets: OrderBuckets | QuantileBuckets | int | None = None,
) -> DataFrame:
    """Add, for every row, the max (or min) of each value over rows earlier in ``order``.

    ``values`` maps output column names to value expressions.  Rows with an
    equal order value are not earlier than each other, so with
    ``inclusive=False`` they are excluded; ``inclusive=True`` includes them
    (and the row itself).  Null when there is no such row.

    The per-bucket summary is taken from the same shuffle as the in-bucket
    window, so the input is read and shuffled once.
    """
    agg = F.max if how == "max" else F.min
    pick = F.greatest if how == "max" else F.least
    x = df.withColumn(_ORD, F.col(order) if isinstance(order, str) else order)
    ob = buckets if isinstance(buckets, (OrderBuckets, QuantileBuckets)) else order_buckets(x, _ORD, buckets)
    x = ob.assign(x, _ORD, _BUCKET)
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    x = x.withColumns({tmp[name]: expr for name, expr in values.items()})

    frame_end = 0 if inclusive else -1
    inside = Window.partitionBy(_BUCKET).orderBy(_ORD).rangeBetween(Window.unboundedPreceding, frame_end)
    w = x.withColumns({f"{t}_in": agg(t).over(inside) for t in tmp.values()})

    # Aggregating the window's output (not its input) keeps this on the same shuffle.
    per_bucket = w.groupBy(_BUCKET).agg(*[agg(pick(F.col(t), F.col(f"{t}_in"))).alias(t) for t in tmp.values()])
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(_BUCKET, *[agg(t).over(earlier).alias(f"{t}_c") for t in tmp.values()])

    out = _carry_join(w, carry, [], ob.count)
    out = out.withColumns({name: pick(F.col(f"{t}_c"), F.col(f"{t}_in")) for name, t in tmp.items()})
    drop = [_ORD, _BUCKET, *tmp.values(), *[f"{t}_c" for t in tmp.values()], *[f"{t}_in" for t in tmp.values()]]
    return out.drop(*drop)


def last_value_before(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    out: str,
    after: bool = False,
    buckets: OrderBuckets | QuantileBuckets | int | None = None,
) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the same key at the closest earlier order.

    With ``after=True`` the closest later order is used instead.  Rows with an
    equal order are never each other's neighbour.  A key holding a large share
    of the rows is split across order buckets, so no task holds a whole key;
    only one value per key and bucket crosses bucket borders.  Explicit
    ``buckets`` must be sized on the order as given (negated when ``after``).
    """
    x = df.withColumn(_ORD, -F.col(order) if after else F.col(order))
    ob = buckets if isinstance(buckets, (OrderBuckets, QuantileBuckets)) else order_buckets(x, _ORD, buckets)
    x = ob.assign(x, _ORD, _BUCKET).withColumn("_val", value)

    inside = Window.partitionBy(*keys, _BUCKET).orderBy(_ORD).rangeBetween(Window.unboundedPreceding, -1)
    w = x.withColumn("_in", F.last("_val", ignorenulls=True).over(inside))

    # The bucket's last value is read from the window's output so the shuffle is shared;
    # at equal orders a row's own value beats the one carried into it.
    last = F.coalesce("_val", "_in")
    rank = F.when(last.isNotNull(), F.struct(F.col(_ORD), F.col("_val").isNotNull()))
    last_in_bucket = w.groupBy(*keys, _BUCKET).agg(F.max_by(last, rank).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*keys, _BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    res = _carry_join(w, carry, keys, ob.count)
    return res.withColumn(out, F.coalesce("_in", "_carry")).drop(_ORD, _BUCKET, "_val", "_in", "_carry")
