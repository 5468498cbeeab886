"""Stream jobs run over stored tables, replayed in arrival order.

Every run stops its job after each chunk of the input and resumes it from its
checkpoint, which must neither lose nor repeat a result.  It works in a new
folder under the shared checkpoint root and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.hooks import connect_with_state
from rillet.functions.text import space_tokens
from rillet.plans.hooks import name_order, remember_name
from rillet.plans.ingest import parse_order_lines, parse_product_lines
from rillet.session import prepare, work_dir
from rillet.sources.tables import LINE_SCHEMA, read_stream, read_table
from rillet.streaming import activity as SA
from rillet.streaming import feeds as SF
from rillet.streaming import products as SP
from rillet.streaming import visits as SV
from rillet.streaming import words as SW
from rillet.streaming.replay import OrderedReplay, run_chunks

SHARDS = 4


def resume_wordcount_space(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "wordcount-space")
    replay = OrderedReplay({"text_lines": read_table(spark, root, "text_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(
        replay,
        lambda: SW.wordcount_stream(spark, replay.path("text_lines"), f"{base}/out", f"{base}/checkpoint", space_tokens),
    )
    return SW.read_wordcount_result(spark, f"{base}/out").select("window_start", "window_end", "word", "n")


def resume_sliding_activity(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "sliding-activity")
    replay = OrderedReplay({"log_lines": read_table(spark, root, "log_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(
        replay, lambda: SA.exact_activity_stream(spark, replay.path("log_lines"), f"{base}/out", f"{base}/checkpoint")
    )
    return SA.read_activity_result(spark, f"{base}/out")


def multi_input_activity(spark: SparkSession, root: str, chunks: int | None = None, **rule) -> DataFrame:
    """Activity windows over several inputs, some silent at times and some slow."""
    prepare(spark)
    base = work_dir(spark, "multi-input-activity")
    replay = OrderedReplay({"input_lines": read_table(spark, root, "input_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(
        replay, lambda: SA.progress_activity_stream(spark, replay.path("input_lines"), f"{base}/out", f"{base}/checkpoint", **rule)
    )
    return SA.read_activity_result(spark, f"{base}/out").select("name", "window_start", "window_end", "n", "times")


def resume_interval_match(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "interval-match")
    replay = OrderedReplay(
        {"feed_left": read_table(spark, root, "feed_left"), "feed_right": read_table(spark, root, "feed_right")},
        "seq",
        f"{base}/input",
        chunks,
    )
    run_chunks(
        replay,
        lambda: SF.exact_interval_stream(
            spark, replay.path("feed_left"), replay.path("feed_right"), f"{base}/out", f"{base}/checkpoint"
        ),
    )
    return SF.read_interval_pairs(spark, f"{base}/out")


def resume_enrich_changing(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "enrich-changing")
    replay = OrderedReplay(
        {"order_lines": read_table(spark, root, "order_lines"), "product_lines": read_table(spark, root, "product_lines")},
        "seq",
        f"{base}/input",
        chunks,
    )
    run_chunks(
        replay,
        lambda: SP.enrich_changing_stream(
            spark, replay.path("order_lines"), replay.path("product_lines"), f"{base}/out", f"{base}/checkpoint"
        ),
    )
    return SP.read_enriched_orders(spark, f"{base}/out")


def enrich_expiring(spark: SparkSession, root: str, chunks: int | None = None, **options) -> DataFrame:
    """Orders with names from the update stream that are forgotten after a day without use."""
    prepare(spark)
    base = work_dir(spark, "enrich-expiring")
    tables = {name: read_table(spark, root, name) for name in ("order_lines", "product_lines")}
    replay = OrderedReplay(tables, "seq", f"{base}/input", chunks)
    sources = replay.path("order_lines"), replay.path("product_lines")
    run_chunks(replay, lambda: SP.enrich_expiring_stream(spark, *sources, f"{base}/out", f"{base}/checkpoint", **options))
    return SP.read_enriched_orders(spark, f"{base}/out")


def user_connect_functions(
    spark: SparkSession, root: str, on_update=remember_name, on_order=name_order, chunks: int | None = None
) -> DataFrame:
    """Orders and product updates connected by two user functions that share one state per product."""
    prepare(spark)
    base = work_dir(spark, "user-connect")
    tables = {name: read_table(spark, root, name) for name in ("order_lines", "product_lines")}
    replay = OrderedReplay(tables, "seq", f"{base}/input", chunks)

    def start():
        orders = parse_order_lines(read_stream(spark, replay.path("order_lines"), LINE_SCHEMA)).valid
        updates = parse_product_lines(read_stream(spark, replay.path("product_lines"), LINE_SCHEMA)).valid
        out, state = "seq long, pid int, pname string, ts long", "pname string"
        named = connect_with_state(updates, orders, "pid", "seq", on_update, on_order, out, state)
        sink = named.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
        return sink.trigger(availableNow=True).start(f"{base}/out")

    run_chunks(replay, start)
    return spark.read.parquet(f"{base}/out")


def resume_click_etl(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "click-etl")
    replay = OrderedReplay({"visit_topic": read_table(spark, root, "visit_topic")}, "offset", f"{base}/input", chunks)
    sink = SV.visit_sink(f"{base}/sink")
    run_chunks(
        replay,
        lambda: SV.click_etl_stream(
            spark, SV.visit_source(replay.path("visit_topic")), sink, f"{base}/quarantine", f"{base}/checkpoint",
            topic_dir=f"{base}/topic",
        ),
    )
    return SV.read_sink(spark, sink)


def upsert_current_products(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "upsert-products")
    replay = OrderedReplay({"product_lines": read_table(spark, root, "product_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(
        replay, lambda: SP.upsert_products_stream(spark, replay.path("product_lines"), f"{base}/table", f"{base}/checkpoint")
    )
    return SP.current_table(spark, f"{base}/table")


def publish_renames(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    """Every change of a product's name, with the name before it."""
    prepare(spark)
    base = work_dir(spark, "publish-renames")
    replay = OrderedReplay({"product_lines": read_table(spark, root, "product_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(replay, lambda: SP.publish_renames_stream(spark, replay.path("product_lines"), f"{base}/out", f"{base}/checkpoint"))
    return SP.read_renames(spark, f"{base}/out")


def unanswered_events(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    """Left feed events whose right partner did not come in time."""
    prepare(spark)
    base = work_dir(spark, "unanswered-events")
    replay = OrderedReplay({name: read_table(spark, root, name) for name in ("feed_left", "feed_right")}, "seq", f"{base}/input", chunks)
    sources = replay.path("feed_left"), replay.path("feed_right")
    run_chunks(replay, lambda: SF.unanswered_stream(spark, *sources, f"{base}/out", f"{base}/checkpoint"))
    return SF.read_unanswered(spark, f"{base}/out")


def interval_match_watermark(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    """Pairs of both feeds by Spark's own stream join, whose state is given up behind the watermark."""
    prepare(spark)
    base = work_dir(spark, "interval-watermark")
    replay = OrderedReplay({name: read_table(spark, root, name) for name in ("feed_left", "feed_right")}, "seq", f"{base}/input", chunks)
    sources = replay.path("feed_left"), replay.path("feed_right")
    run_chunks(replay, lambda: SF.watermark_interval_stream(spark, *sources, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def sliding_activity_watermark(spark: SparkSession, root: str, chunks: int | None = None) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, "activity-watermark")
    replay = OrderedReplay({"log_lines": read_table(spark, root, "log_lines")}, "seq", f"{base}/input", chunks)
    run_chunks(
        replay, lambda: SA.watermark_activity_stream(spark, replay.path("log_lines"), f"{base}/out", f"{base}/checkpoint")
    )
    return SA.read_watermark_result(spark, f"{base}/out")


def idle_input_progress(spark: SparkSession, root: str, chunks: int | None = None, shards: int = SHARDS) -> DataFrame:
    """Closed sliding windows from a log split into ``shards`` inputs by a hash of the name.

    Each name lives in one input; while an input has no records its watermark
    stands still, and the global watermark follows the others.
    """
    prepare(spark)
    base = work_dir(spark, "idle-inputs")
    logs = read_table(spark, root, "log_lines")
    shard = F.pmod(F.xxhash64(F.split(F.col("value"), ",").getItem(0)), F.lit(shards))
    tables = {f"shard{i}": logs.where(shard == i) for i in range(shards)}
    replay = OrderedReplay(tables, "seq", f"{base}/input", chunks)
    run_chunks(
        replay,
        lambda: SA.multi_input_activity_stream(
            spark, [replay.path(n) for n in tables], f"{base}/out", f"{base}/checkpoint"
        ),
    )
    return spark.read.parquet(f"{base}/out")
