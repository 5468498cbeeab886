"""Repair of stored results, the refreshed product file, and the user map function."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.plans import hooks, product_file, products
from rillet.plans.ingest import log_records, order_records, product_updates
from rillet.session import work_dir
from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.001")


def test_repairs_touch_only_unnamed_orders_and_their_days(spark):
    path = work_dir(spark, "orders")
    before = products.enrich_changing_orders(spark, ROOT)
    products.write_named_orders(before, path)
    updates = product_updates(spark, ROOT).valid
    found = products.unnamed_orders(order_records(spark, ROOT).valid, updates)
    first = {}
    for r in updates.orderBy("seq").collect():
        first.setdefault(r.pid, (r.seq, r.pname))
    want = {}
    for r in before.collect():
        at, name = first.get(r.pid, (None, "N/A"))
        if at is None or at > r.seq:
            want[r.seq] = (r.pid, name, at)
    assert {r.seq: (r.pid, r.pname, r.update_seq) for r in found.collect()} == want
    files = lambda: {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    old = files()
    few = found.where("update_seq is not null").orderBy("ts").limit(3)
    assert 1 <= products.repair_named_orders(spark, path, few) <= 3 and old & files()
    assert products.repair_named_orders(spark, path, found) >= 1
    after = {r.seq: r.pname for r in spark.read.parquet(path).collect()}
    assert after == {r.seq: want[r.seq][1] if r.seq in want else r.pname for r in before.collect()}
    old = files()
    assert products.repair_named_orders(spark, path, found) == 0 and files() == old


def test_refreshed_file_loads_as_written_and_is_stable(spark, scratch):
    # Made-up names: empty, with line breaks, with quotes and spaces.
    old = spark.createDataFrame([(1, "a"), (2, ""), (3, "x\ny"), (4, " b ")], "pid int, pname string")
    new = spark.createDataFrame([(1, ""), (5, 'q"'), (6, "r\r"), (4, " b ")], "pid int, pname string")
    assert product_file.newest_version(spark, scratch) is None
    got = {tuple(r) for r in product_file.refresh(old, new, scratch).collect()}
    assert got == {(1, "", "stream"), (2, "", "file"), (4, " b ", "stream"), (5, 'q"', "stream")}
    assert {r.pid for r in spark.read.parquet(f"{scratch}/unwritable").collect()} == {3, 6}
    path = product_file.newest_version(spark, scratch)
    again = product_file.product_file_dimension(spark, path)[0]
    second = product_file.refresh(again, new, scratch)
    assert {(r.pid, r.pname) for r in second.collect()} == {(i, n) for i, n, _ in got}
    assert product_file.newest_version(spark, scratch) > path
    # A version that broke off is not taken.
    product_file.product_lines(old).write.text(f"{scratch}/version-000009")
    assert product_file.newest_version(spark, scratch).endswith("version-000002")


def test_refresh_covers_both_sources(spark):
    out = product_file.refresh_product_file(spark, ROOT)
    both = products.load_product_file(spark, ROOT).select("pid").union(products.current_products(spark, ROOT).select("pid")).distinct()
    assert out.count() == out.select("pid").distinct().count() == both.count()


def test_user_map_gives_one_record_per_line(spark):
    want = log_records(spark, ROOT).valid.select("seq", "ts", "name", "time")
    got = hooks.user_map_function(spark, ROOT)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_loose_times_carry_over(spark):
    from datetime import datetime, timezone

    from rillet.plans.recovery import loose_time

    cases = {
        "2026-2-3 10:00:00": (2026, 2, 3, 10, 0, 0), " 2026-02-03 10:00:00 UTC": (2026, 2, 3, 10, 0, 0), "2026-02-30 01:02:03": (2026, 3, 2, 1, 2, 3),
        "2026-02-03 25:00:00": (2026, 2, 4, 1, 0, 0), "2026-0-1 00:00:00": (2025, 12, 1, 0, 0, 0), "2026-01-00  0:61:0x": (2025, 12, 31, 1, 1, 0),
        "2026-25-1 0:0:9999": (2028, 1, 1, 2, 46, 39), "1600-1-1 0:0:0": (1600, 1, 1, 0, 0, 0), "2026-02-03T10:00:00": None, "26-02-03 10:00:00": None,
        "2026-02-03 10:00": None, "2026-02-03 10:00:00000": None, "1599-12-31 1:1:1": None, "20260-1-1 1:1:1": None, "2026 -1-1 1:1:1": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.unix_seconds(loose_time(F.col("t"))).alias("s")).collect()
    want = {t: None if c is None else int((datetime(*c, tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) for t, c in cases.items()}
    assert {r.t: r.s for r in rows} == want


def test_recovered_lines_join_the_typed_table_once(spark, scratch):
    from rillet.plans.recovery import recover_log_lines

    parsed = log_records(spark, ROOT)
    table = f"{scratch}/typed"
    parsed.valid.select("seq", "name", "time", "event_time").withColumn("rule", F.lit("strict")).write.partitionBy("rule").parquet(table)
    first = recover_log_lines(spark, ROOT, table)
    n = first.count()
    recover_log_lines(spark, ROOT, table)
    assert spark.read.parquet(table).count() == parsed.valid.count() + n and 0 < n < parsed.rejected.count()
