"""The bucketed operators against direct computations on small generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.interval import interval_join
from rillet.operators.ordered import last_value_before, running_aggregate
from rillet.operators.topk import top_k

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(
    st.tuples(st.integers(-50, 50), st.integers(0, 3), st.one_of(st.none(), st.integers(-1000, 1000))),
    min_size=1,
    max_size=40,
)


@FAST
@given(rows=rows_st, buckets=st.integers(1, 9), inclusive=st.booleans(), how=st.sampled_from(["max", "min"]))
def test_running_aggregate_matches_direct(spark, rows, buckets, inclusive, how):
    df = spark.createDataFrame([(i, o, k, v) for i, (o, k, v) in enumerate(rows)], "id int, o long, k int, v long")
    got = {r["id"]: r["out"] for r in running_aggregate(df, "o", {"out": F.col("v")}, how, inclusive, buckets).collect()}
    pick = max if how == "max" else min
    for i, (o, _, _) in enumerate(rows):
        vals = [v for (o2, _, v) in rows if v is not None and (o2 < o or (inclusive and o2 == o))]
        assert got[i] == (pick(vals) if vals else None)


@FAST
@given(rows=rows_st, buckets=st.integers(1, 9), after=st.booleans())
def test_last_value_before_matches_direct(spark, rows, buckets, after):
    # Orders are unique per key here, as for arrival sequence numbers.
    seen, uniq = set(), []
    for o, k, v in rows:
        if (o, k) not in seen:
            seen.add((o, k))
            uniq.append((o, k, v))
    df = spark.createDataFrame([(i, o, k, v) for i, (o, k, v) in enumerate(uniq)], "id int, o long, k int, v long")
    got = {r["id"]: r["out"] for r in last_value_before(df, ["k"], "o", F.col("v"), "out", after, buckets).collect()}
    for i, (o, k, _) in enumerate(uniq):
        cands = [(o2, v) for (o2, k2, v) in uniq if k2 == k and v is not None and (o2 > o if after else o2 < o)]
        want = (min(cands) if after else max(cands))[1] if cands else None
        assert got[i] == want


@FAST
@given(
    left=st.lists(st.tuples(st.sampled_from(["a", "b", ""]), st.integers(0, 20_000)), max_size=25),
    right=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20_000)), max_size=25),
    lower=st.integers(-3000, 0),
    width=st.integers(0, 6000),
)
def test_interval_join_matches_all_pairs(spark, left, right, lower, width):
    upper = lower + width
    l = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "li int, lk string, lt long")
    r = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(right)], "ri int, rk string, rt long")
    got = sorted((x["li"], x["ri"]) for x in interval_join(l, r, "lk", "lt", "rk", "rt", lower, upper).collect())
    want = sorted(
        (i, j) for i, (k1, t1) in enumerate(left) for j, (k2, t2) in enumerate(right) if k1 == k2 and t1 + lower <= t2 <= t1 + upper
    )
    assert got == want


@FAST
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.text("ab", max_size=3), st.integers(0, 5)), min_size=1, max_size=40),
    k=st.integers(1, 4),
    salts=st.integers(1, 5),
)
def test_top_k_two_phase_equals_one_phase(spark, rows, k, salts):
    uniq = list({(g, w): n for g, w, n in rows}.items())
    df = spark.createDataFrame([(g, w, n) for (g, w), n in uniq], "g int, w string, n int")
    got = sorted(tuple(r) for r in top_k(df, ["g"], [F.col("n").desc(), F.col("w")], k, salt="w", salts=salts).collect())
    want = []
    for g in {g for (g, _), _ in uniq}:
        ranked = sorted([(w, n) for (g2, w), n in uniq if g2 == g], key=lambda x: (-x[1], x[0].encode()))
        want += [(g, w, n, i + 1) for i, (w, n) in enumerate(ranked[:k])]
    assert got == sorted(want)


def test_quantile_buckets_split_a_dense_burst(spark):
    from rillet.operators.ordered import order_buckets

    # A third of the rows sit in a narrow stretch of the order.
    df = spark.range(0, 60_000).select(
        F.when(F.col("id") < 20_000, F.col("id") % 500 + 10**12).otherwise(F.col("id") * 10**9).alias("o")
    )
    ob = order_buckets(df, "o", 10)
    sizes = [r["count"] for r in ob.assign(df, "o", "b").groupBy("b").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2 * 60_000 / 10


def test_even_split_inside_quantile_buckets_is_monotone(spark, monkeypatch):
    import rillet.operators.ordered as ordered
    from pyspark.sql import Window

    monkeypatch.setattr(ordered, "MAX_COARSE", 4)
    df = spark.range(0, 20_000).select((F.col("id") * F.col("id") % 1_000_003).alias("o"))
    ob = ordered.order_buckets(df, "o", 12)
    assert ob.sub == 3 and ob.count == 12
    for buckets, col in ((ob, F.col("o")), (ob.negated(), -F.col("o"))):
        got = buckets.assign(df.withColumn("k", col), "k", "b")
        prev = F.lag("b").over(Window.orderBy("k"))
        assert got.withColumn("p", prev).where("p > b").count() == 0
        assert got.where("b < 0 OR b >= 12").count() == 0
