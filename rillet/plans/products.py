"""Orders enriched with product names, and the product dimension itself.

Three dimensions are supported:

* a product text file read once, where the last line for a pid wins;
* a database table read once, used for an inner lookup;
* a changing dimension built from a stream of updates, where each order gets
  the name most recently received before it (an as-of join on arrival order).

The as-of join runs on :func:`rillet.operators.ordered.last_value_before`,
which splits a hot product over arrival buckets instead of giving one task all
of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import last_value_before
from rillet.operators.topk import top_k
from rillet.plans.ingest import joint_buckets, order_records, product_file_lines, product_updates
from rillet.session import prepare, work_dir
from rillet.sources.tables import read_table

MISSING = "N/A"
# Stored orders are kept in one folder per day of their order time.
ORDER_DAY = "order_day"
# A product's name is forgotten after a day without a record of the product.
IDLE_MS = 24 * 3600 * 1000
AS_OF = "2026-02-03 12:00:00"


def dimension_from_lines(valid_lines: DataFrame) -> DataFrame:
    """One row per pid: the name on its valid line with the largest line_no."""
    return valid_lines.groupBy("pid").agg(
        F.max_by("pname", "line_no").alias("pname"), F.max("line_no").alias("line_no")
    )


def latest_by_key(updates: DataFrame) -> DataFrame:
    """Current dimension from updates: per pid the name and seq of its largest-seq update."""
    return updates.groupBy("pid").agg(F.max_by("pname", "seq").alias("pname"), F.max("seq").alias("seq"))


def history(updates: DataFrame, buckets=None) -> DataFrame:
    """Each update with the previous name of its pid and the seq of the next update."""
    prev = last_value_before(updates, ["pid"], "seq", F.col("pname"), "previous", buckets=buckets)
    after = buckets.negated() if buckets is not None else None
    both = last_value_before(prev, ["pid"], "seq", F.col("seq"), "next_seq", after=True, buckets=after)
    return both.select("pid", "previous", "pname", "seq", "next_seq")


def dimension_before(hist: DataFrame, seq: int) -> DataFrame:
    """The dimension as it stood just before update ``seq``, selected from the history."""
    return hist.where(
        (F.col("seq") < seq) & (F.col("next_seq").isNull() | (F.col("next_seq") >= seq))
    ).select("pid", "pname", "seq")


def connect(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One stream of orders and updates, tagged by kind, in one arrival order by seq."""
    o = orders.select(F.lit("order").alias("kind"), "seq", "pid", F.lit(None).cast("string").alias("pname"), "ts", *_extra(orders))
    u = updates.select(F.lit("product").alias("kind"), "seq", "pid", "pname", F.lit(None).cast("long").alias("ts"), *_extra(updates))
    return o.unionByName(u, allowMissingColumns=True)


def _extra(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "arrival"]


def enrich_changing(orders: DataFrame, updates: DataFrame, buckets=None) -> DataFrame:
    """Each order with the name of the same pid's latest update with a smaller seq, else N/A."""
    both = connect(orders, updates)
    named = last_value_before(both, ["pid"], "seq", F.col("pname"), "_name", buckets=buckets)
    out = named.where(F.col("kind") == "order").withColumn("pname", F.coalesce("_name", F.lit(MISSING)))
    return out.drop("_name", "kind")


def expiring_names(records: DataFrame, idle_ms: int, buckets=None) -> DataFrame:
    """Orders and updates with the name that is known at each of them, ``known_name``.

    A product's name is forgotten when none of its records arrived for more than
    ``idle_ms``; only a new update brings it back.  ``records`` is that of
    ``connect``, with arrival.
    """
    arrived = F.unix_micros("arrival")
    x = last_value_before(records, ["pid"], "seq", arrived, "_used", buckets=buckets)
    x = x.withColumn("_forgotten", F.coalesce(arrived - F.col("_used") > idle_ms * 1000, F.lit(False)))
    is_update = F.col("kind") == "product"
    change = F.when(is_update, F.struct("pname")).when(F.col("_forgotten"), F.struct(F.lit(None).cast("string").alias("pname")))
    x = last_value_before(x, ["pid"], "seq", change, "_last", buckets=buckets)
    known = F.when(is_update, F.col("pname")).when(~F.col("_forgotten"), F.col("_last.pname"))
    return x.withColumn("known_name", known).drop("_used", "_forgotten", "_last")


def named_or_missing(records: DataFrame) -> DataFrame:
    """The orders among the records of ``expiring_names``."""
    name = F.coalesce("known_name", F.lit(MISSING)).alias("pname")
    return records.where("kind = 'order'").select("seq", "pid", name, "ts")


def unnamed_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders that came before their product's first update, with that update's name and seq.

    A product without any update keeps the missing name; ``update_seq`` is null.
    """
    first = updates.groupBy("pid").agg(F.min_by("pname", "seq").alias("pname"), F.min("seq").alias("update_seq"))
    found = orders.select("seq", "pid", "ts").join(first, "pid", "left").where("update_seq is null or update_seq > seq")
    return found.select("seq", "pid", "ts", F.coalesce("pname", F.lit(MISSING)).alias("pname"), "update_seq")


def write_named_orders(named: DataFrame, path: str) -> None:
    """Store enriched orders (seq, pid, pname, ts) by the day of their order time."""
    day = F.to_date(F.timestamp_millis("ts"))
    named.withColumn(ORDER_DAY, day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ORDER_DAY).parquet(path)


def repair_named_orders(spark: SparkSession, path: str, repairs: DataFrame) -> int:
    """Put the names of ``repairs`` (seq, pname) into the stored orders at ``path``; returns the number of days rewritten.

    Only days with a name that changes are read again and replaced, each once its
    new rows are complete elsewhere.  A second run finds nothing to change.
    """
    table = spark.read.parquet(path)
    names = repairs.select("seq", F.col("pname").alias("_new"))
    wrong = table.join(names, "seq").where(~F.col("pname").eqNullSafe(F.col("_new")))
    days = [r[0] for r in wrong.select(ORDER_DAY).distinct().collect()]
    if not days:
        return 0
    touched = table.where(F.col(ORDER_DAY).isin([d for d in days if d is not None]) | (F.col(ORDER_DAY).isNull() if None in days else F.lit(False)))
    mended = touched.join(names, "seq", "left").withColumn("pname", F.coalesce("_new", "pname")).drop("_new", ORDER_DAY)
    aside = work_dir(spark, "mended-orders")
    mended.write.parquet(aside)
    write_named_orders(spark.read.schema(mended.schema).parquet(aside), path)
    return len(days)


def enrich_expiring_orders(spark: SparkSession, root: str, idle_ms: int = IDLE_MS) -> DataFrame:
    """Each order with its product's latest name, unless the product was unused for too long."""
    prepare(spark)
    orders, updates = order_records(spark, root), product_updates(spark, root)
    both = connect(orders.valid_with("arrival"), updates.valid_with("arrival"))
    return named_or_missing(expiring_names(both, idle_ms, joint_buckets(orders, updates)))


def repair_unnamed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Name the orders of the stored enriched result that came before their product's first update."""
    prepare(spark)
    path = work_dir(spark, "named-orders")
    write_named_orders(enrich_changing_orders(spark, root), path)
    found = unnamed_orders(order_records(spark, root).valid, product_updates(spark, root).valid)
    repair_named_orders(spark, path, found)
    return found


def enrich_with(orders: DataFrame, dim: DataFrame, out: str = "pname") -> DataFrame:
    """Left lookup of each order's pid in a one-row-per-pid dimension; a miss gives N/A.

    Adaptive execution copies a dimension of few bytes to all executors and
    splits hot keys of a larger one.
    """
    d = dim.select("pid", F.col("pname").alias("_dim_name"))
    return orders.join(d, "pid", "left").withColumn(out, F.coalesce("_dim_name", F.lit(MISSING))).drop("_dim_name")


def lookup_inner(probes: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner lookup: probes with a matching pid get its name, others are dropped."""
    return probes.join(dim.select("pid", "pname"), "pid", "inner").select("pid", "payload", "pname")


def update_stats(updates: DataFrame) -> DataFrame:
    return updates.groupBy("pid").agg(
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("pname").alias("distinct_names"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("pname", "seq").alias("last_pname"),
    )


def reconcile(file_dim: DataFrame, stream_dim: DataFrame) -> DataFrame:
    """Pids whose file name and stream name differ, or that only one side knows."""
    f = file_dim.select("pid", F.col("pname").alias("file_pname"), F.lit(True).alias("_in_file"))
    s = stream_dim.select("pid", F.col("pname").alias("stream_pname"), F.lit(True).alias("_in_stream"))
    j = f.join(s, "pid", "full_outer")
    status = (
        F.when(F.col("_in_stream").isNull(), F.lit("file_only"))
        .when(F.col("_in_file").isNull(), F.lit("stream_only"))
        .when(~F.col("file_pname").eqNullSafe(F.col("stream_pname")), F.lit("different"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "pid", "file_pname", "stream_pname", "status"
    )


def both_names(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order with its changing-dimension name and its product-file name."""
    o, u = order_records(spark, root), product_updates(spark, root)
    stream_named = enrich_changing(o.valid_with("arrival"), u.valid, joint_buckets(o, u)).withColumnRenamed(
        "pname", "stream_pname"
    )
    file_dim = dimension_from_lines(product_file_lines(spark, root).valid)
    return enrich_with(stream_named, file_dim, "file_pname")


# Table-level queries.


def load_product_file(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return dimension_from_lines(product_file_lines(spark, root).valid)


def current_products(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return latest_by_key(product_updates(spark, root).valid)


def product_history(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    parsed = product_updates(spark, root)
    return history(parsed.valid, parsed.order_buckets())


def products_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    prepare(spark)
    ups = product_updates(spark, root).valid_with("arrival")
    return latest_by_key(ups.where(F.col("arrival") < F.to_timestamp(F.lit(as_of))))


def connect_order_product(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return connect(order_records(spark, root).valid, product_updates(spark, root).valid)


def enrich_changing_orders(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    o, u = order_records(spark, root), product_updates(spark, root)
    return enrich_changing(o.valid, u.valid, joint_buckets(o, u)).select("seq", "pid", "pname", "ts")


def enrich_file_orders(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    dim = dimension_from_lines(product_file_lines(spark, root).valid)
    return enrich_with(order_records(spark, root).valid, dim).select("seq", "pid", "pname", "ts")


def lookup_inner_probes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return lookup_inner(read_table(spark, root, "probe_rows"), read_table(spark, root, "dim_product"))


def product_update_stats(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return update_stats(product_updates(spark, root).valid)


def dimension_reconcile(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    file_dim = dimension_from_lines(product_file_lines(spark, root).valid)
    return reconcile(file_dim, latest_by_key(product_updates(spark, root).valid))


def lookup_miss_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    named = both_names(spark, root)
    res = named.groupBy(F.date_trunc("hour", "arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("file_pname") == MISSING, 1)).alias("file_misses"),
        F.count(F.when(F.col("stream_pname") == MISSING, 1)).alias("stream_misses"),
    )
    return res.withColumns(
        {
            "file_miss_rate": F.col("file_misses") / F.col("orders"),
            "stream_miss_rate": F.col("stream_misses") / F.col("orders"),
        }
    )


def enrichment_disagreement(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    named = both_names(spark, root)
    return named.where(F.col("stream_pname") != F.col("file_pname")).select("seq", "pid", "stream_pname", "file_pname")


def order_volume_by_product_window(spark: SparkSession, root: str, window: str = "5 minutes") -> DataFrame:
    prepare(spark)
    o, u = order_records(spark, root), product_updates(spark, root)
    named = enrich_changing(o.valid_with("arrival"), u.valid, joint_buckets(o, u))
    return named.groupBy(F.window("arrival", window).alias("w"), "pid", "pname").agg(
        F.count(F.lit(1)).alias("orders")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pid", "pname", "orders")


def top_products_per_hour(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    prepare(spark)
    dim = dimension_from_lines(product_file_lines(spark, root).valid)
    named = enrich_with(order_records(spark, root).valid_with("arrival"), dim)
    counts = named.groupBy(F.date_trunc("hour", "arrival").alias("hour"), "pid", "pname").agg(
        F.count(F.lit(1)).alias("orders")
    )
    ranked = top_k(counts, ["hour"], [F.col("orders").desc(), F.col("pid").asc()], k, salt="pid")
    return ranked.select("hour", F.col("rank").cast("int"), "pid", "pname", "orders")
