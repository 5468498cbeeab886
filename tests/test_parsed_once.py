"""Stream batches that use their records several times parse each line once."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators import ordered
from rillet.plans import activity
from rillet.streaming import feeds as stream_feeds
from rillet.streaming import products as stream_products
from rillet.streaming import state
from tests.helpers import lines


def plans_written(monkeypatch, *modules) -> list[str]:
    """The plan of every table that the modules write from now on, without what is already held in memory."""
    found = []

    def note(write):
        def noted(df, folder, batch_id):
            plan, below = [], None
            for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
                depth = len(line) - len(line.lstrip(" :+-"))
                below = None if below is not None and depth <= below else below
                if below is None:
                    plan.append(line)
                    below = depth if "InMemoryRelation" in line else None
            found.append("\n".join(plan))
            write(df, folder, batch_id)

        return noted

    for module in modules:
        monkeypatch.setattr(module, "write_batch", note(module.write_batch))
    return found


def test_expiring_names_batches(spark, scratch, monkeypatch):
    # Made-up lines: one order and one update come twice, and some lines are null, empty or without a number.
    orders = [(1, 1, "7,10"), (3, 3, "7,11"), (3, 3, "7,11"), (4, 4, "8,12"), (6, 6, None), (7, 7, "x,1"), (9, 99, "7,13")]
    updates = [(2, 2, "7,lamp"), (2, 2, "7,lamp"), (5, 5, "8,"), (8, 8, ""), (10, 100, "9,desk")]
    both = [lines(spark, rows).withColumn("kind", F.lit(kind)) for kind, rows in (("order", orders), ("product", updates))]
    every = both[0].unionByName(both[1])
    sized = []
    monkeypatch.setattr(ordered, "order_buckets", lambda *given: sized.append(given))
    batch = stream_products.EnrichExpiringBatch(scratch, idle_ms=50_000)
    for n, part in enumerate(("seq < 4", "seq >= 4", "seq > 99")):
        batch(every.where(part), n)
    assert not sized  # both lookups of a batch use the buckets that the batch has sized

    got = stream_products.read_enriched_orders(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [(1, 7, "N/A", 10), (3, 7, "lamp", 11), (3, 7, "lamp", 11), (4, 8, "N/A", 12), (9, 7, "N/A", 13)]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4


def test_unanswered_batch(spark, scratch, monkeypatch):
    # Made-up events: one comes twice, one has an empty key, and some lines are null, empty or without a time.
    left = [(1, 1, "a,1000"), (1, 1, "a,1000"), (2, 2, "b,2000"), (3, 3, ",3000"), (4, 4, None), (5, 5, "a"), (6, 6, "z,900000")]
    right = [(7, 7, "b,4000"), (8, 8, ""), (9, 9, "z,900000")]
    sides = [lines(spark, rows).withColumn("side", F.lit(side)) for side, rows in (("left", left), ("right", right))]
    written = plans_written(monkeypatch, stream_feeds, state)
    stream_feeds.UnansweredBatch(scratch)(sides[0].unionByName(sides[1]), 0)
    assert ["split(" in plan for plan in written] == [True, False, False, False]  # only the quarantine parses outside memory

    got = stream_feeds.read_unanswered(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1000), (1, "a", 1000), (3, "", 3000)]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3
