"""Stream jobs that publish renames, join by watermark, start at the latest record, or take a large resource."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.hooks import flat_map_with_resource
from rillet.plans import feeds_sql
from rillet.plans.ingest import product_updates
from rillet.streaming import feeds as stream_feeds
from rillet.streaming import runs
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.helpers import lines

ROOT = str(data_dir() / "sf0.001")


def test_renames_over_restarts_match_a_walk(spark):
    names, want = {}, []
    for r in product_updates(spark, ROOT).valid.orderBy("seq").collect():
        if r.pid not in names or names[r.pid] != r.pname:
            want.append((r.seq, r.pid, names.get(r.pid), r.pname))
        names[r.pid] = r.pname
    assert [tuple(r) for r in runs.publish_renames(spark, ROOT, chunks=3).orderBy("seq").collect()] == want


def test_watermark_join_compares_a_frequent_key_only_near_in_time(spark, scratch, capsys):
    # One key sends every 700 ms; gaps of exactly -2 s and +3 s are inside the band, one more ms is outside.
    left = [1_000_000 + 700 * i for i in range(300)] + [2_000_000]
    right = [1_000_013 + 700 * i for i in range(300)] + [1_997_999, 1_998_000, 2_003_000, 2_003_001]
    for name, times in (("left", left), ("right", right)):
        lines(spark, [(i, i, f"k,{ts}") for i, ts in enumerate(times)]).write.parquet(f"{scratch}/{name}")
    query = stream_feeds.watermark_interval_stream(spark, f"{scratch}/left", f"{scratch}/right", f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    got = sorted((r.left_seq, r.right_seq) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if a - 2000 <= b <= a + 3000]
    query.explain()
    join = next(line for line in capsys.readouterr().out.split("\n") if "StreamingSymmetricHashJoin" in line)
    keys = join.split("StreamingSymmetricHashJoin")[1].split("Inner")[0]
    assert "left_key" in keys and "_tb" in keys and "_tb_r" in keys


def test_each_task_gets_the_resource_of_its_own_keys(spark):
    names = spark.range(2000).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name"))
    # One key holds half of the records; some have no resource row.
    rows = spark.range(6000).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"))
    look = lambda r, held: [(r["id"], held[0].get(r["k"]), held[1])]
    out = flat_map_with_resource(rows, names, "k", look, "id long, name string, held int", setup=lambda pairs: (dict(pairs), len(pairs)))
    got = out.collect()
    assert {r.id: r.name for r in got} == {i: f"n{k}" if k < 2000 else None for i in range(6000) for k in [7 if i % 2 == 0 else i]}
    assert len(got) == 6000


def test_unused_names_are_forgotten(spark):
    from rillet.plans import products
    from rillet.plans.ingest import order_records
    from rillet.plans.products import connect

    idle_s = 3600
    both = connect(order_records(spark, ROOT).valid_with("arrival"), product_updates(spark, ROOT).valid_with("arrival"))
    names, used, want, forgotten = {}, {}, {}, 0
    for r in both.orderBy("seq").collect():
        if r.pid in used and (r.arrival - used[r.pid]).total_seconds() > idle_s:
            forgotten += names.pop(r.pid, None) is not None
        used[r.pid] = r.arrival
        if r.kind == "product":
            names[r.pid] = r.pname
        else:
            want[r.seq] = names.get(r.pid, "N/A")
    assert forgotten > 10 and len(set(want.values())) > 5
    for result in (products.enrich_expiring_orders(spark, ROOT, idle_s * 1000), runs.enrich_expiring(spark, ROOT, chunks=4, idle_ms=idle_s * 1000, compact_every=2)):
        rows = result.collect()
        assert len(rows) == len(want) and {r.seq: r.pname for r in rows} == want


@pytest.mark.parametrize("chunks", [1, 5])
def test_unanswered_events_match_sql_whatever_the_batches(spark, chunks):
    for tables in ("sf0.001", "odd"):
        root = data_dir() / tables
        assert assert_same(runs.unanswered_events(spark, str(root), chunks=chunks), duck(root), feeds_sql.UNANSWERED_EVENTS_SQL) > 0
