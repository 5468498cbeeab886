"""Per-name activity of log records in sliding event-time windows, with lateness rules.

Records are valid log lines in arrival (``seq``) order.  Windows are ``size``
long and start at every multiple of ``slide`` since the epoch; a record
belongs to every window with ``start <= ts < end``.

Lateness follows a bounded-disorder watermark with allowed lateness.  Let
``M`` be the largest event time among records that arrived earlier (smaller
``seq``).  For each of a record's windows:

* ``M < end + disorder``: on time;
* ``end + disorder <= M < end + disorder + lateness``: late, still counted, and
  the window's result is emitted again;
* otherwise the record is dropped from that window.

``M >= t`` holds exactly when a record with ``ts >= t`` has a smaller ``seq``.
So all a record needs is, for each of its windows, the first ``seq`` at which
any record reached the two limits: :func:`limits` works these out in a table
with one row per window end, and the records themselves are never put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.format import summary_line, window_label
from rillet.operators.ordered import BROADCAST_BUCKETS, OrderBuckets, running_aggregate
from rillet.operators.topk import top_k
from rillet.plans.ingest import log_records
from rillet.session import prepare, work_dir

SIZE_MS = 5_000
SLIDE_MS = 3_000
DISORDER_MS = 30_000
LATENESS_MS = 5_000
# Window ends that one task puts in order.
ENDS_PER_BUCKET = 20_000


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def _ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def assign_windows(records: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """One row per record and sliding window holding it: adds window_start and window_end."""
    w = F.window("event_time", _interval(size_ms), _interval(slide_ms))
    return records.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def limits(
    records: DataFrame,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    disorder_ms: int = DISORDER_MS,
    lateness_ms: int = LATENESS_MS,
) -> DataFrame:
    """Per window end that records fall in (``end_ms``): after which ``seq`` its records are late, and dropped.

    ``late_after`` is the first arrival at or past ``end + disorder``, and
    ``dropped_after`` that at or past ``end + disorder + lateness``; null if
    there is none.  The records are reduced to the first arrival of each event
    time before anything else, so what is ordered here grows with the number of
    distinct times, and not with the distance between them.
    """
    ts = F.col("ts")
    none = F.lit(None).cast("long")

    def step(end: Column, late: Column, dropped: Column) -> Column:
        return F.struct(end.alias("end_ms"), late.alias("late_after"), dropped.alias("dropped_after"))

    def last_end(delay: int) -> Column:
        """The last window end that this time lies at least ``delay`` past."""
        return F.floor((ts - size_ms - delay) / slide_ms) * slide_ms + size_ms

    own = F.floor(ts / slide_ms) * slide_ms + size_ms
    first = records.groupBy("ts").agg(F.min("seq").alias("seq"))
    steps = F.array(
        step(last_end(disorder_ms), F.col("seq"), none),
        step(last_end(disorder_ms + lateness_ms), none, F.col("seq")),
        *[step(own - i * slide_ms, none, none) for i in range(-(-size_ms // slide_ms))],
    )
    ends = first.select(F.inline(steps)).groupBy("end_ms").agg(
        F.min("late_after").alias("late_after"), F.min("dropped_after").alias("dropped_after")
    )
    # A record past one end is past all earlier ends too: a running minimum from the last end backwards.
    return running_aggregate(
        ends,
        -F.col("end_ms"),
        {"late_after": F.col("late_after"), "dropped_after": F.col("dropped_after")},
        how="min",
        inclusive=True,
        buckets=OrderBuckets(0, ENDS_PER_BUCKET * slide_ms, BROADCAST_BUCKETS + 1),
    )


def outcome(end_ms: Column, disorder_ms: int, lateness_ms: int, prior_max: int | None = None) -> Column:
    """On time, late or dropped, from ``seq`` and the window's limits.

    ``prior_max`` is the largest ts of records seen before this input (earlier
    micro-batches of a stream).
    """
    late, dropped = F.col("late_after") < F.col("seq"), F.col("dropped_after") < F.col("seq")
    if prior_max is not None:
        late |= end_ms + disorder_ms <= prior_max
        dropped |= end_ms + disorder_ms + lateness_ms <= prior_max
    return F.when(dropped, "dropped").when(late, "late").otherwise("on_time")


def audit(
    records: DataFrame,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    disorder_ms: int = DISORDER_MS,
    lateness_ms: int = LATENESS_MS,
    prior_max: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Every record-window pair with its outcome; ``only`` picks the records to judge, against all of them."""
    judged = records if only is None else records.where(only)
    assigned = assign_windows(judged, size_ms, slide_ms).withColumn("end_ms", _ms(F.col("window_end")))
    found = assigned.join(limits(records, size_ms, slide_ms, disorder_ms, lateness_ms), "end_ms")
    return found.withColumn("outcome", outcome(F.col("end_ms"), disorder_ms, lateness_ms, prior_max)).drop("end_ms")


def window_results(audited: DataFrame, with_times: bool = True) -> DataFrame:
    """Per name and window: kept records ``n`` and their time texts in seq order."""
    kept = audited.where(F.col("outcome") != "dropped")
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_times:
        aggs.append(arrivals().alias("_recs"))
    out = kept.groupBy("name", "window_start", "window_end").agg(*aggs)
    if with_times:
        out = out.withColumn("times", F.transform("_recs", lambda r: r["time"])).drop("_recs")
    return out


def arrivals() -> Column:
    """The (seq, time) of a group's records in seq order."""
    return F.sort_array(F.collect_list(F.struct("seq", "time")))


def activity(audited: DataFrame) -> DataFrame:
    """The sliding activity result: name, bounds, label, n and times."""
    res = window_results(audited)
    return res.select(
        "name",
        "window_start",
        "window_end",
        window_label(F.col("name"), F.col("window_start"), F.col("window_end")).alias("label"),
        "n",
        "times",
    )


def rendered_lines(result: DataFrame) -> DataFrame:
    """Each result row as its printed text line ``(label,n,List(t1, t2))``."""
    return result.select("name", "window_start", summary_line(F.col("label"), F.col("n"), F.col("times")).alias("line"))


def dropped_everywhere(
    records: DataFrame,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    disorder_ms: int = DISORDER_MS,
    lateness_ms: int = LATENESS_MS,
) -> DataFrame:
    """Records dropped from every window they belong to.

    A record's windows differ only in their end, so it is dropped from all of
    them exactly when it is dropped from the one that ends last.
    """
    last_end = F.floor(F.col("ts") / slide_ms) * slide_ms + size_ms
    placed = records.withColumn("end_ms", last_end).where("ts < end_ms")
    found = placed.join(limits(records, size_ms, slide_ms, disorder_ms, lateness_ms), "end_ms")
    return found.where("dropped_after < seq").select(*records.columns)


def emissions(audited: DataFrame) -> DataFrame:
    """Every result a window emits: the first firing and one revision per later kept record.

    A window fires after the first record that reaches ``end + disorder``
    (its ``late_after``) while the window holds a kept record.
    """
    per_window = (
        audited.where(F.col("outcome") != "dropped")
        .groupBy("name", "window_start", "window_end")
        .agg(
            arrivals().alias("recs"),
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("total"),
            F.min("late_after").alias("fired_by"),
        )
    )
    held = (
        F.when(F.col("fired_by").isNull(), F.col("total"))
        .when(F.col("fired_by") <= F.col("first_seq"), F.lit(1).cast("long"))
        .otherwise(F.size(F.filter("recs", lambda r: r["seq"] < F.col("fired_by"))).cast("long"))
    )
    out = per_window.select(
        "name", "window_start", "window_end", "recs", F.posexplode(F.sequence(held, F.col("total"))).alias("e", "n")
    )
    return out.select(
        "name",
        "window_start",
        "window_end",
        (F.col("e") + 1).cast("int").alias("emission"),
        F.col("n").cast("long").alias("n"),
        F.transform(F.slice("recs", 1, F.col("n").cast("int")), lambda r: r["time"]).alias("times"),
    )


def late_rates(audited: DataFrame) -> DataFrame:
    """Per name and hour of window start: pair counts per outcome and the dropped share."""
    hour = F.date_trunc("hour", "window_start").alias("hour")
    counts = audited.groupBy("name", hour).agg(
        *[
            F.count(F.when(F.col("outcome") == o, 1)).alias(o)
            for o in ("on_time", "late", "dropped")
        ]
    )
    total = F.col("on_time") + F.col("late") + F.col("dropped")
    return counts.withColumn("dropped_share", F.col("dropped") / total)


def per_minute(records: DataFrame) -> DataFrame:
    """Records per name in one-minute event-time windows, nothing dropped."""
    w = F.window("event_time", "1 minute")
    return records.groupBy("name", w.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        "name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )


def delay_profile(records_with_arrival: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival hour: record count, exact max delay and approximate delay quantiles (ms)."""
    delay = F.floor(F.unix_micros("arrival") / 1000).cast("long") - F.col("ts")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    res = records_with_arrival.groupBy(F.date_trunc("hour", "arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max(delay).alias("max_delay"), q.alias("q")
    )
    return res.select(
        "hour", "n", "max_delay",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def busiest(result: DataFrame, k: int = 3) -> DataFrame:
    """Per name, the ``k`` windows with most kept records, earlier windows first on ties."""
    ranked = top_k(
        result.select("name", "window_start", "window_end", "n"),
        ["name"],
        [F.col("n").desc(), F.col("window_start").asc()],
        k,
        salt="window_start",
    )
    return ranked.select("name", F.col("rank").cast("int"), "window_start", "window_end", "n")


# Table-level queries over the log_lines table under ``root``.


def _audited(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return audit(log_records(spark, root).valid)


def sliding_window_assign(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    recs = log_records(spark, root).valid
    return assign_windows(recs).select("seq", "name", "ts", "window_start", "window_end")


def late_record_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audited(spark, root).select("seq", "name", "ts", "window_start", "window_end", "outcome")


def sliding_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity(_audited(spark, root))


def sliding_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    return window_results(_audited(spark, root), with_times=False).select("name", "window_start", "window_end", "n")


def render_activity_lines(spark: SparkSession, root: str) -> DataFrame:
    return rendered_lines(sliding_activity(spark, root))


def write_activity_lines(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the printed lines of the activity result to a text folder."""
    render_activity_lines(spark, root).select("line").write.mode("errorifexists").text(out_dir)


def dropped_log_records(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return dropped_everywhere(log_records(spark, root).valid_with("arrival")).select("seq", "name", "time", "ts", "arrival")


def sliding_activity_emissions(spark: SparkSession, root: str) -> DataFrame:
    return emissions(_audited(spark, root))


def late_rate_by_name_hour(spark: SparkSession, root: str) -> DataFrame:
    return late_rates(_audited(spark, root)).select("name", "hour", "on_time", "late", "dropped", "dropped_share")


def activity_per_minute(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return per_minute(log_records(spark, root).valid)


def event_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return delay_profile(log_records(spark, root).valid_with("arrival"))


def busiest_windows_topk(spark: SparkSession, root: str) -> DataFrame:
    return busiest(sliding_activity(spark, root))


# Default backfill range, UTC.
BACKFILL_FROM = "2026-02-03 00:00:00"
BACKFILL_TO = "2026-02-04 00:00:00"


def backfill_rows(records: DataFrame, start: str, end: str) -> DataFrame:
    """Activity rows whose window starts in ``[start, end)``, recomputed from all history.

    The lateness limits still cover every record, so dropping is the same as in
    the full job; only records that can fall in those windows are windowed and
    grouped.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    near = (F.col("event_time") >= lo) & (F.col("event_time") < hi + F.expr(f"INTERVAL {SIZE_MS} MILLISECONDS"))
    res = activity(audit(records, only=near))
    return res.where((F.col("window_start") >= lo) & (F.col("window_start") < hi))


def backfill_sliding_activity(
    spark: SparkSession, root: str, start: str = BACKFILL_FROM, end: str = BACKFILL_TO
) -> DataFrame:
    prepare(spark)
    return backfill_rows(log_records(spark, root).valid, start, end)


def write_result_table(result: DataFrame, path: str) -> None:
    """Create an activity result table at ``path``, partitioned by the UTC day of window start."""
    result.withColumn("window_day", F.to_date("window_start")).write.mode("errorifexists").partitionBy(
        "window_day"
    ).parquet(path)


def replace_range(result_rows: DataFrame, path: str, start: str, end: str) -> None:
    """Replace the windows starting in ``[start, end)`` of the result table at ``path``.

    Only the days that the range touches are rewritten.  Their windows outside
    the range are kept, and windows that the new rows no longer have go, also
    where that leaves a day without any.
    """
    spark = result_rows.sparkSession
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    inside = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    touched = (F.col("window_day") >= F.to_date(lo)) & (F.col("window_day") <= F.to_date(hi))
    old = spark.read.parquet(path).where(touched)
    new = result_rows.where(inside).withColumn("window_day", F.to_date("window_start"))
    days = work_dir(spark, "backfill")
    old.where(~inside).unionByName(new).write.partitionBy("window_day").parquet(days)
    schema = old.schema
    merged = spark.read.schema(schema).parquet(days)
    emptied = old.select("window_day").distinct().join(merged.select("window_day").distinct(), "window_day", "left_anti").collect()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day").parquet(path)
    for row in emptied:
        merged.drop("window_day").limit(0).write.mode("overwrite").parquet(f"{path}/window_day={row['window_day']}")


def backfill_table(spark: SparkSession, root: str, path: str, start: str = BACKFILL_FROM, end: str = BACKFILL_TO) -> None:
    """Recompute ``[start, end)`` from stored history and replace that range in the result table."""
    prepare(spark)
    replace_range(backfill_rows(log_records(spark, root).valid, start, end), path, start, end)
