"""Pairs of nearby events from two keyed feeds (an interval join), and its bookkeeping.

A left event ``l`` and a right event ``r`` pair when their keys are equal and
``l.ts + lower <= r.ts <= l.ts + upper`` (defaults -2 s and +3 s, both
inclusive).  The bounds are asymmetric, so swapping the feeds changes the
answer.

The streaming form tolerates bounded disorder per feed: before a record
arrives, let ``L`` and ``R`` be the largest event times seen so far on each
feed; once both exist, a record with ``ts < min(L, R) - disorder - 1 ms`` is
dropped as too late.  Both maxima come from one bucketed running maximum over
the joint arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.format import pair_line
from rillet.operators.interval import interval_join, partner_counts, shifted
from rillet.operators.ordered import running_aggregate
from rillet.plans.ingest import feed_records, joint_buckets
from rillet.session import prepare

LOWER_MS = -2_000
UPPER_MS = 3_000
DISORDER_MS = 60_000


def pairs(left: DataFrame, right: DataFrame, lower_ms: int = LOWER_MS, upper_ms: int = UPPER_MS) -> DataFrame:
    """All (left, right) pairs of typed feed records within the band."""
    lt = left.select(F.col("seq").alias("left_seq"), F.col("key").alias("_lk"), F.col("ts").alias("left_ts"))
    rt = right.select(F.col("seq").alias("right_seq"), F.col("key").alias("_rk"), F.col("ts").alias("right_ts"))
    j = interval_join(lt, rt, "_lk", "left_ts", "_rk", "right_ts", lower_ms, upper_ms)
    return j.select(
        "left_seq", "right_seq", F.col("_lk").alias("key"), "left_ts", "right_ts",
        (F.col("right_ts") - F.col("left_ts")).alias("gap_ms"),
    )


def with_lateness(
    records: DataFrame,
    disorder_ms: int = DISORDER_MS,
    buckets=None,
    prior_left: int | None = None,
    prior_right: int | None = None,
) -> DataFrame:
    """Adds ``dropped``: whether the record is too late under the per-feed disorder bound.

    ``records`` holds both feeds with a ``side`` column and one joint ``seq``
    order.  ``prior_left`` and ``prior_right`` are the largest event times of
    each feed seen before this input (earlier micro-batches of a stream).
    """
    maxes = running_aggregate(
        records,
        "seq",
        {
            "_max_left": F.when(F.col("side") == "left", F.col("ts")),
            "_max_right": F.when(F.col("side") == "right", F.col("ts")),
        },
        how="max",
        buckets=buckets,
    )
    for col, prior in (("_max_left", prior_left), ("_max_right", prior_right)):
        if prior is not None:
            maxes = maxes.withColumn(col, F.greatest(F.col(col), F.lit(prior).cast("long")))
    low = shifted(F.least("_max_left", "_max_right"), -(disorder_ms + 1))
    dropped = F.col("_max_left").isNotNull() & F.col("_max_right").isNotNull() & (F.col("ts") < low)
    return maxes.withColumn("dropped", dropped).drop("_max_left", "_max_right")


def unmatched_left(left: DataFrame, right: DataFrame, lower_ms: int = LOWER_MS, upper_ms: int = UPPER_MS) -> DataFrame:
    """Left records without a right record of their key in the band."""
    alone = partner_counts(left, right, "key", "ts", lower_ms, upper_ms).where("partners = 0")
    return left.join(alone, ["key", "ts"], "left_semi").select("seq", "key", "ts")


def wait_is_over(max_left: Column, max_right: Column, reach_ms: int = UPPER_MS, disorder_ms: int = DISORDER_MS) -> Column:
    """Whether no partner up to ``reach_ms`` after a record's ``ts`` can be kept any more, given both feeds' largest times."""
    low = shifted(F.least(max_left, max_right).cast("long"), -(disorder_ms + 1))
    return max_left.isNotNull() & max_right.isNotNull() & (shifted(F.col("ts"), reach_ms) < low)


def match_rate(left: DataFrame, right: DataFrame, lower_ms: int = LOWER_MS, upper_ms: int = UPPER_MS) -> DataFrame:
    """Per key of left records: how many there are, how many have a partner, and the number of pairs."""
    res = partner_counts(left, right, "key", "ts", lower_ms, upper_ms).groupBy("key").agg(
        F.sum("records").alias("left_records"),
        F.sum(F.when(F.col("partners") > 0, F.col("records")).otherwise(0)).alias("matched"),
        F.sum(F.col("records") * F.col("partners")).alias("pairs"),
    )
    return res.withColumn("match_rate", F.col("matched") / F.col("left_records"))


def kept_pairs_text(records: DataFrame, buckets=None) -> DataFrame:
    """The pairs of kept records, rendered as ``LEFT:(k,t) => RIGHT:(k,t)`` lines."""
    kept = with_lateness(records, buckets=buckets).where(~F.col("dropped"))
    found = pairs(kept.where(F.col("side") == "left"), kept.where(F.col("side") == "right"))
    return found.select("left_seq", "right_seq", pair_line(F.col("key"), F.col("left_ts"), F.col("right_ts")).alias("value"))


def _typed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    left, right = feed_records(spark, root)
    return left.valid, right.valid


# Table-level queries over feed_left and feed_right under ``root``.


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    left, right = _typed(spark, root)
    return left.unionByName(right)


def interval_pairs(spark: SparkSession, root: str) -> DataFrame:
    left, right = _typed(spark, root)
    return pairs(left, right)


def interval_unmatched_left(spark: SparkSession, root: str) -> DataFrame:
    left, right = _typed(spark, root)
    return unmatched_left(left, right)


def interval_match_rate_by_key(spark: SparkSession, root: str) -> DataFrame:
    left, right = _typed(spark, root)
    return match_rate(left, right)


def interval_match(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    left, right = feed_records(spark, root)
    return kept_pairs_text(left.valid.unionByName(right.valid), joint_buckets(left, right))


def feed_late_counts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    left, right = feed_records(spark, root)
    checked = left.checked.unionByName(right.checked)
    valid = checked.where(F.col("reason").isNull()).select("side", "seq", "ts", "arrival")
    late = with_lateness(valid, buckets=joint_buckets(left, right)).where(F.col("dropped")).groupBy(
        "side", F.date_trunc("hour", "arrival").alias("hour")
    ).agg(F.count(F.lit(1)).alias("dropped"))
    counts = checked.groupBy("side", F.date_trunc("hour", "arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")
    )
    return counts.join(late, ["side", "hour"], "left").select(
        "side", "hour", "rows", "valid", F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped")
    )


def gap_profile(found: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per key: pair count and the spread of right-minus-left gaps (exact extremes and mean, approximate quartiles)."""
    q = F.percentile_approx("gap_ms", [0.25, 0.5, 0.75], accuracy)
    res = found.groupBy("key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("gap_ms").alias("min_gap"),
        F.max("gap_ms").alias("max_gap"),
        F.avg("gap_ms").alias("mean_gap"),
        q.alias("q"),
    )
    return res.select(
        "key", "pairs", "min_gap",
        F.col("q")[0].alias("p25_gap"), F.col("q")[1].alias("p50_gap"), F.col("q")[2].alias("p75_gap"),
        "max_gap", "mean_gap",
    )


def interval_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per key, how far right events of interval pairs fall from their left events."""
    left, right = _typed(spark, root)
    return gap_profile(pairs(left, right))
