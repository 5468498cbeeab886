"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from rillet.plans import feeds, products, words
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_join_is_an_equi_join_on_key_and_time_bucket(spark):
    plan = _plan(feeds.interval_pairs(spark, str(data_dir() / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "_tb" in plan


def test_bounded_dimensions_are_broadcast(spark):
    root = str(data_dir() / "sf0.001")
    assert "BroadcastHashJoin" in _plan(products.enrich_file_orders(spark, root))
    assert "BroadcastHashJoin" in _plan(products.lookup_inner_probes(spark, root))


def test_scans_read_only_needed_columns(spark):
    plan = _plan(words.word_totals_words(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


def test_no_python_in_batch_jobs(spark):
    root = str(data_dir() / "sf0.001")
    for df in (products.enrich_changing_orders(spark, root), feeds.interval_match(spark, root)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_bucket_summaries_meet_in_one_partition(spark):
    from rillet.plans import activity

    root = str(data_dir() / "sf0.001")
    for df in (activity.sliding_activity(spark, root), feeds.interval_match(spark, root), products.product_history(spark, root)):
        lines = _plan(df).split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[_ob" in lines[i + 1], lines[i + 1]


def test_counting_partners_builds_no_pairs(spark):
    root = str(data_dir() / "sf0.001")
    assert "Join" not in _plan(feeds.interval_match_rate_by_key(spark, root))
    assert "LeftSemi" in _plan(feeds.interval_unmatched_left(spark, root))


def test_lateness_puts_no_records_in_order(spark):
    from rillet.plans import activity

    # Only the table of window ends is windowed and gathered by key; records keep their place.
    plan = activity.late_record_audit(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.split("\n") if "Exchange" in line and "name#" in line and "Broadcast" not in line]
