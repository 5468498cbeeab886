"""Stream forms: replayed in arrival order, stopped half-way and resumed, they equal the batch jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from rillet.plans import activity, feeds, products, visits, words
from rillet.streaming import runs
from tests.conftest import data_dir

CASES = {
    "wordcount": (runs.resume_wordcount_space, words.wordcount_space),
    "sliding_activity": (runs.resume_sliding_activity, activity.sliding_activity),
    "interval_match": (runs.resume_interval_match, feeds.interval_match),
    "enrich_changing": (runs.resume_enrich_changing, products.enrich_changing_orders),
    "click_etl": (runs.resume_click_etl, visits.click_etl),
    "upsert_products": (runs.upsert_current_products, products.current_products),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restart_equals_batch(spark, name):
    root = str(data_dir() / "sf0.001")
    stream_run, batch = CASES[name]
    got = stream_run(spark, root, chunks=4)
    want = batch(spark, root)
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermark_stream_keeps_no_more_than_the_exact_rule_allows(spark):
    root = str(data_dir() / "sf0.001")
    native = runs.sliding_activity_watermark(spark, root, chunks=4)
    every = activity.sliding_window_assign(spark, root).groupBy("name", "window_start").count()
    joined = native.join(every, ["name", "window_start"])
    assert joined.count() == native.count() > 0
    assert joined.where("n > count").count() == 0


def test_backfill_replaces_only_its_days(spark, scratch):
    from pyspark.sql import functions as F

    root = str(data_dir() / "sf0.001")
    path = f"{scratch}/activity"
    full = activity.sliding_activity(spark, root)
    # Made-up damage: every count in the table is set to zero before the backfill repairs one day.
    activity.write_result_table(full.withColumn("n", F.lit(0).cast("long")), path)
    activity.backfill_table(spark, root, path)
    table = spark.read.parquet(path).drop("window_day")
    day = "window_start >= '2026-02-03 00:00:00' AND window_start < '2026-02-04 00:00:00'"
    inside, outside = table.where(day), table.where(f"NOT ({day})")
    assert inside.count() == full.where(day).count() > 0
    assert inside.exceptAll(full.where(day).select(*inside.columns)).count() == 0
    assert outside.where("n <> 0").count() == 0 and outside.count() == full.where(f"NOT ({day})").count()


@pytest.mark.parametrize("chunks", [2, 7])
def test_changing_dimension_does_not_depend_on_batch_cuts(spark, chunks):
    root = str(data_dir() / "odd")
    got = runs.resume_enrich_changing(spark, root, chunks=chunks)
    want = products.enrich_changing_orders(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_user_stateful_connect_reproduces_the_changing_dimension(spark):
    root = str(data_dir() / "sf0.001")
    got, want = runs.user_connect_functions(spark, root, chunks=3), products.enrich_changing_orders(spark, root)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0


def test_changing_dimension_keeps_large_times_and_reads_only_the_last_snapshot(spark, scratch):
    from rillet.streaming.products import enrich_changing_stream, read_enriched_orders
    from tests.helpers import lines

    big = 2**53 + 1
    for i, (name, first) in enumerate([("old", 0), ("new", 100), (None, 200), (None, 300)]):
        updates = [(first, 0, f"7,{name}")] if name else []
        lines(spark, updates).write.parquet(f"{scratch}/updates/{i}")
        lines(spark, [(first + k, 0, f"7,{big + k}") for k in range(1, 50)]).write.parquet(f"{scratch}/orders/{i}")
        args = f"{scratch}/orders/*", f"{scratch}/updates/*", f"{scratch}/out", f"{scratch}/chk"
        enrich_changing_stream(spark, *args, compact_every=2).awaitTermination()
        if i == 2:
            # What the snapshot covers is made unreadable: later batches must not need it.
            for part in Path(f"{scratch}/out/names/changes/batch_id=0").glob("*.parquet"):
                part.write_bytes(b"damaged on purpose by this test")
    got = read_enriched_orders(spark, f"{scratch}/out").collect()
    assert len(got) == 4 * 49
    assert all(r["ts"] == big + r["seq"] % 100 and r["pname"] == ("old" if r["seq"] < 100 else "new") for r in got)
