"""User-function hooks, declared tables and connector options."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.hooks import flat_map, fold, map_records, per_row
from rillet.plans import activity, feeds, hooks, products, words
from rillet.sources.catalog import TableSpec, declare, insert_by_position
from rillet.sources.topic import kafka_sink_options, kafka_source_options, to_topic_records
from tests.conftest import data_dir
from tests.helpers import lines


def test_user_flat_map_equals_native_space_tokens(spark):
    root = str(data_dir() / "odd")
    got = hooks.user_flat_map_job(spark, root).select("seq", F.col("word").alias("token"))
    want = words.tokens_space(spark, root).select("seq", "token")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_user_window_function_equals_native_summary(spark):
    root = str(data_dir() / "sf0.001")
    got = hooks.user_window_function(spark, root)
    want = activity.sliding_activity(spark, root).select("name", "window_start", "label", "n", "times")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def _same(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_user_functions_equal_the_native_jobs(spark):
    root = str(data_dir() / "sf0.001")
    _same(hooks.user_setup_flat_map(spark, root), products.enrich_file_orders(spark, root))
    pairs = hooks.user_join_function(spark, root)
    _same(pairs.select("left_seq", "right_seq"), feeds.interval_pairs(spark, root))
    assert {r["first"] for r in pairs.select("first").distinct().collect()} <= {"left", "right", "both"}
    spans = hooks.user_accumulator(spark, root)
    _same(spans.select("name", "window_start", "n"), activity.sliding_activity_counts(spark, root))
    assert spans.where("span_ms < 0 or span_ms >= 5000").count() == 0


def test_flat_map_with_setup_runs_setup_per_task(spark):
    src = lines(spark, [(1, 0, "a b"), (2, 0, "c")])
    out = flat_map(
        src.select("seq", "value"),
        lambda row, table: [(row["seq"], table.get(w, "?")) for w in row["value"].split(" ")],
        "seq long, code string",
        setup=lambda: {"a": "A", "c": "C"},
    )
    assert sorted(tuple(r) for r in out.collect()) == [(1, "?"), (1, "A"), (2, "C")]
    mapped = map_records(src.select("seq", "value"), lambda r: (r["seq"], len(r["value"])), "seq long, n long")
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, 3), (2, 1)]


def test_fold_merges_partials(spark):
    df = spark.createDataFrame([(k, v) for k in ("x", "y") for v in range(100)] + [("z", 5)], "k string, v long")
    out = fold(
        df, ["k"], F.col("v"), F.lit(0).cast("long"),
        add=lambda acc, x: acc + x, merge=lambda a, b: a + b, finish=lambda acc: acc * 2, block_rows=7,
    )
    assert sorted(tuple(r) for r in out.collect()) == [("x", 9900), ("y", 9900), ("z", 10)]


def test_per_row_callback(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    out = per_row(df, lambda d: {"s": d["a"] + d["b"]}, ["a"])
    assert out.collect()[0].asDict() == {"a": 1, "s": 3}


def test_insert_by_position_renames_and_checks(spark, scratch):
    sink = TableSpec("sink", "user string, url string")
    df = spark.createDataFrame([("u", "/x")], "concat_user string, whatever string")
    assert insert_by_position(df, sink).columns == ["user", "url"]
    with pytest.raises(ValueError):
        insert_by_position(df.select("concat_user"), sink)
    with pytest.raises(TypeError):
        insert_by_position(spark.createDataFrame([(1, "x")], "a long, b string"), sink)
    src = TableSpec("clicks_src", "user string, url string", "parquet", {}, f"{scratch}/src")
    df.write.parquet(src.path)
    assert declare(spark, src).count() == 1
    assert spark.table("clicks_src").columns == ["user", "url"]


def test_topic_options_and_record_layout(spark):
    assert kafka_source_options("h:9092", "visits", "g1", "earliest") == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "visits", "startingOffsets": "earliest", "kafka.group.id": "g1",
    }
    assert kafka_sink_options("h:9092", "out") == {"kafka.bootstrap.servers": "h:9092", "topic": "out"}
    with pytest.raises(ValueError):
        kafka_source_options("h", "t", start="middle")
    recs = to_topic_records(spark.createDataFrame([("a,b",)], "v string"), F.col("v"), "out")
    row = recs.collect()[0]
    assert row["key"] is None and bytes(row["value"]) == b"a,b" and row["topic"] == "out"


def test_text_file_dimension_keeps_file_order(spark, scratch):
    from rillet.sources.dimension import frozen, product_file_dimension, text_file_lines

    path = f"{scratch}/products.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("1,a\n2,b\n3,c\n1,z\n\nx,y\n")
    numbered = sorted(tuple(r) for r in text_file_lines(spark, path).collect())
    assert numbered == [(1, "1,a"), (2, "2,b"), (3, "3,c"), (4, "1,z"), (5, ""), (6, "x,y")]
    dim, parsed = product_file_dimension(spark, path)
    assert sorted(r["position"] for r in parsed.rejected.collect()) == [5, 6]
    snapshot = frozen(dim)
    with open(path, "w", encoding="utf-8") as f:
        f.write("1,changed\n")
    assert sorted(tuple(r) for r in snapshot.collect()) == [(1, "z", 4), (2, "b", 2), (3, "c", 3)]


def test_command_line_runs_a_job(spark, scratch):
    from rillet.__main__ import main
    from rillet.jobs import JOBS

    assert "sliding_activity" in JOBS
    out = f"{scratch}/result"
    assert main(["run", "word_totals_words", "--tables", str(data_dir() / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == words.word_totals_words(spark, str(data_dir() / "sf0.001")).count()


def test_write_parsed_writes_both_tables(spark, scratch):
    from rillet.plans.ingest import log_records, write_parsed

    parsed = log_records(spark, str(data_dir() / "odd"))
    write_parsed(parsed, f"{scratch}/typed", f"{scratch}/quarantine")
    typed, quarantine = spark.read.parquet(f"{scratch}/typed"), spark.read.parquet(f"{scratch}/quarantine")
    raw = spark.read.parquet(str(data_dir() / "odd" / "log_lines.parquet")).count()
    assert typed.count() + quarantine.count() == raw and quarantine.count() > 0
