"""Activity over several inputs against a walk over the records, and text folders as a source."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rillet.plans import activity, inputs
from rillet.plans.ingest import parse_log_lines
from rillet.sources.tables import INPUT_LINE_SCHEMA, read_table
from rillet.streaming import runs
from tests.conftest import data_dir

START = datetime(2026, 2, 2, tzinfo=timezone.utc)


def made_up_lines():
    """Three inputs: one even, one slow by a minute, one silent for two minutes and then sending what it held back."""
    rng = random.Random(4)
    rows, held = [], []
    for k in range(1500):
        now = k * 0.4 + (45 if k > 1100 else 0)
        which = rng.randrange(3)
        late = {0: rng.choice([0, 0, 0, 20, 60]), 1: 60 + rng.random() * 30, 2: rng.random() * 5}[which]
        text = (START + timedelta(seconds=600 + now - late)).strftime("%Y-%m-%d %H:%M:%S")
        row = (now, which, f"{rng.choice('ab')},{text}")
        if which == 2 and 150 < now < 280:
            held.append(row)
            continue
        if which == 2 and held:
            rows += [(now, 2, v) for _, _, v in held]
            held = []
        rows.append(row)
    rows.insert(700, (rows[699][0], 1, "a,not a time"))
    return [(3 * i, START + timedelta(seconds=now), which, value) for i, (now, which, value) in enumerate(rows)]


def walk(rows, idle=30):
    reached, heard, clock, out = {}, {}, None, defaultdict(list)
    for _, arrival, which, value in rows:
        name, text = value.split(",")
        try:
            at = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        ts = int(at.timestamp())
        start = ts - ts % 3
        while start > ts - 5:
            if clock is None or clock < start + 5 + 35:
                out[name, start].append(text)
            start -= 3
        reached[which], heard[which] = max(ts, reached.get(which, ts)), arrival
        least = min(t for i, t in reached.items() if (arrival - heard[i]).total_seconds() <= idle)
        clock = least if clock is None else max(clock, least)
    return dict(out)


def as_dict(result):
    rows = result.select("name", F.unix_seconds("window_start").alias("s"), "n", "times").collect()
    assert all(r.n == len(r.times) for r in rows)
    return {(r.name, r.s): r.times for r in rows}


def test_silent_inputs_are_passed_over_and_slow_ones_waited_for(spark, scratch):
    rows = made_up_lines()
    spark.createDataFrame(rows, INPUT_LINE_SCHEMA).write.parquet(f"{scratch}/input_lines.parquet")
    want = walk(rows)
    assert want != walk(rows, idle=10**6) and want != walk([(s, a, 0, v) for s, a, _, v in rows])
    assert as_dict(inputs.multi_input_activity(spark, scratch)) == want
    assert as_dict(runs.multi_input_activity(spark, scratch, chunks=5)) == want


def test_one_input_gives_the_plain_job(spark):
    lines = read_table(spark, str(data_dir() / "sf0.001"), "log_lines").dropDuplicates(["seq"]).withColumn("input_id", F.lit(7).cast("long"))
    records = parse_log_lines(lines, keep=("input_id",)).valid_with("input_id", "arrival")
    kept = inputs.kept_in_windows(inputs.clocked(records), 5000, 3000, 30_000, 5000)
    want = activity.audit(records.drop("input_id", "arrival")).where("outcome <> 'dropped'").select("seq", "window_start")
    got = kept.select("seq", "window_start")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_a_long_run_of_commas_is_split_in_linear_time(spark):
    from rillet.functions.fields import split_fields

    lines = spark.createDataFrame([("," * 1_000_000 + "x",), ("a,b,,,",), (",,",), ("",)], "value string")
    lines.select(F.size(split_fields("value"))).tail(3)
    start = time.time()
    got = [r[0] for r in lines.select(F.size(split_fields("value"))).collect()]
    assert got == [1_000_001, 2, 1, 1] and time.time() - start < 10
