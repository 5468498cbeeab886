"""Small exact cases built by hand, covering the edge rules of each job."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.text import space_tokens, word_tokens
from rillet.plans import activity as A
from rillet.plans import feeds as J
from rillet.plans import products as P
from rillet.plans import visits as V
from rillet.plans import words as W
from rillet.plans.ingest import (
    parse_feed,
    parse_log_lines,
    parse_order_lines,
    parse_product_file,
    parse_product_lines,
    parse_visit_records,
)
from tests.helpers import at, file_lines, lines, log_line, topic


def _counts(df):
    return {(r["window_start"], r["word"]): r["n"] for r in df.collect()}


def test_word_counts_both_tokenizers(spark):
    src = lines(spark, [(1, 0, "To be, or not to be"), (2, 4, "be  be "), (3, 5, " Café it's"), (4, 6, ""), (5, 7, "  ")])
    space = _counts(W.windowed_counts(src, space_tokens))
    w0, w5 = at(0).replace(tzinfo=None), at(5).replace(tzinfo=None)
    assert space == {
        (w0, "To"): 1, (w0, "be,"): 1, (w0, "or"): 1, (w0, "not"): 1, (w0, "to"): 1, (w0, "be"): 3, (w0, ""): 1,
        (w5, "Café"): 1, (w5, "it's"): 1, (w5, ""): 2,
    }
    words = _counts(W.windowed_counts(src, word_tokens))
    assert words == {(w0, "to"): 2, (w0, "be"): 4, (w0, "or"): 1, (w0, "not"): 1, (w5, "caf"): 1, (w5, "it"): 1, (w5, "s"): 1}


def test_space_token_positions(spark):
    src = lines(spark, [(1, 0, " a  b "), (2, 0, "\tx"), (3, 0, "   ")])
    got = sorted(tuple(r) for r in W.tokens(src, space_tokens).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "\tx")]


def test_lowercasing_happens_before_word_extraction(spark):
    # The Kelvin sign lowercases to an ASCII k; the dotted capital I to i plus a combining dot.
    src = lines(spark, [(1, 0, "Kelvin İstanbul ÜBER_2x")])
    got = [r["token"] for r in W.tokens(src, word_tokens).orderBy("pos").collect()]
    assert got == ["kelvin", "i", "stanbul", "ber_2x"]


# Event times are seconds after BASE; the rows follow the lateness walk-through of the job.
FX2 = [(1, "a", 1), (2, "a", 4), (3, "b", 2), (4, "a", 36), (5, "a", 2), (6, "a", 41), (7, "a", 3)]


def _fx2(spark):
    return parse_log_lines(lines(spark, [(s, s, log_line(n, t)) for s, n, t in FX2])).valid


def test_lateness_outcomes_and_lists(spark):
    recs = _fx2(spark)
    audited = A.audit(recs)
    outcome = {(r["seq"], r["window_start"].second if r["window_start"].year == 2024 else -3): r["outcome"] for r in audited.collect()}
    assert outcome[(5, 0)] == "late"
    assert outcome[(7, 0)] == "dropped" and outcome[(7, 3)] == "late"
    assert all(v == "on_time" for k, v in outcome.items() if k[0] in (1, 2, 3, 4, 6))
    res = {(r["name"], r["window_start"]): list(r["times"]) for r in A.activity(audited).collect()}

    def t(s):
        return at(s).strftime("%Y-%m-%d %H:%M:%S")

    def ws(s):
        return at(s).replace(tzinfo=None)

    assert res == {
        ("a", ws(-3)): [t(1)], ("a", ws(0)): [t(1), t(4), t(2)], ("a", ws(3)): [t(4), t(3)],
        ("a", ws(33)): [t(36)], ("a", ws(36)): [t(36)], ("a", ws(39)): [t(41)], ("b", ws(0)): [t(2)],
    }


def test_label_and_rendered_line(spark):
    res = A.activity(A.audit(_fx2(spark)))
    row = res.where((F.col("name") == "a") & (F.col("n") == 3)).collect()[0]
    assert row["label"] == "a\t[2024-01-01 00:00:00,2024-01-01 00:00:05)"
    line = A.rendered_lines(res).where(F.col("window_start") == row["window_start"]).where("name = 'a'").collect()[0]["line"]
    assert line == "(a\t[2024-01-01 00:00:00,2024-01-01 00:00:05),3,List(2024-01-01 00:00:01, 2024-01-01 00:00:04, 2024-01-01 00:00:02))"


def test_dropped_everywhere_only_when_all_windows_drop(spark):
    recs = parse_log_lines(lines(spark, [(1, 0, log_line("a", 100)), (2, 1, log_line("a", 50)), (3, 2, log_line("a", 64))])).valid
    dropped = A.dropped_everywhere(recs).select("seq").collect()
    # seq 2 (ts 50): windows end 53 and 56, both + 35 <= 100.  seq 3 (ts 64): dropped from the
    # window ending 65, kept in the one ending 68.
    assert [r["seq"] for r in dropped] == [2]


def test_interval_bounds_are_inclusive_and_asymmetric(spark):
    left = parse_feed(lines(spark, [(1, 0, "a,10000"), (2, 0, "b,10000")]), "left", "feed_left").valid
    right = parse_feed(
        lines(spark, [(3, 0, "a,7999"), (4, 0, "a,8000"), (5, 0, "a,13000"), (6, 0, "a,13001"), (7, 0, "c,10000")]),
        "right", "feed_right",
    ).valid
    got = sorted((r["left_seq"], r["right_seq"], r["gap_ms"]) for r in J.pairs(left, right).collect())
    assert got == [(1, 4, -2000), (1, 5, 3000)]
    swapped = sorted((r["left_seq"], r["right_seq"]) for r in J.pairs(right, left).collect())
    # With the feeds swapped the band is l.ts - 3000 .. l.ts + 2000 around the other feed.
    assert swapped == [(3, 1), (4, 1)]
    text = sorted(r["value"] for r in J.kept_pairs_text(left.unionByName(right)).collect())
    assert text == ["LEFT:(a,10000) => RIGHT:(a,13000)", "LEFT:(a,10000) => RIGHT:(a,8000)"]


def test_feed_lateness_needs_both_feeds(spark):
    recs = parse_feed(lines(spark, [(1, 0, "k,100000"), (3, 0, "k,1")]), "left", "feed_left").valid.unionByName(
        parse_feed(lines(spark, [(2, 0, "k,100000"), (4, 0, "k,39998"), (5, 0, "k,39999")]), "right", "feed_right").valid
    )
    dropped = {r["seq"]: r["dropped"] for r in J.with_lateness(recs).collect()}
    # Before seq 2 only the left feed has a maximum, so nothing is dropped yet.
    assert dropped == {1: False, 2: False, 3: True, 4: True, 5: False}


def test_changing_dimension_history_and_state(spark):
    orders = parse_order_lines(lines(spark, [(1, 0, "1,100"), (3, 0, "1,50"), (5, 0, "1,300"), (6, 0, "2,400")])).valid
    updates = parse_product_lines(lines(spark, [(2, 0, "1,a"), (4, 0, "1,z")])).valid
    got = sorted(tuple(r) for r in P.enrich_changing(orders, updates, buckets=4).select("seq", "pid", "pname", "ts").collect())
    assert got == [(1, 1, "N/A", 100), (3, 1, "a", 50), (5, 1, "z", 300), (6, 2, "N/A", 400)]
    assert [tuple(r) for r in P.latest_by_key(updates).collect()] == [(1, "z", 4)]
    hist = sorted((tuple(r) for r in P.history(updates).collect()), key=lambda t: t[3])
    assert hist == [(1, None, "a", 2, 4), (1, "a", "z", 4, None)]
    before_4 = [tuple(r) for r in P.dimension_before(P.history(updates), 4).collect()]
    assert before_4 == [(1, "a", 2)]


def test_file_lookup_last_line_wins_and_keeps_order_count(spark):
    dim = P.dimension_from_lines(parse_product_file(file_lines(spark, ["1,a", "2,b", "3,c", "1,z", "", "x,q", "4"])).valid)
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "z", 4), (2, "b", 2), (3, "c", 3)]
    orders = parse_order_lines(lines(spark, [(1, 0, "1,100"), (2, 0, "3,200"), (3, 0, "9,300")])).valid
    got = sorted(tuple(r) for r in P.enrich_with(orders, dim).select("pid", "pname", "ts").collect())
    assert got == [(1, "z", 100), (3, "c", 200), (9, "N/A", 300)]


def test_inner_lookup(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "pid long, pname string")
    probes = spark.createDataFrame([(1, "x"), (1, "y"), (9, "w"), (3, "v"), (1, "x")], "pid long, payload string")
    got = sorted(tuple(r) for r in P.lookup_inner(probes, dim).collect())
    assert got == [(1, "x", "a"), (1, "x", "a"), (1, "y", "a"), (3, "v", None)]
    empty = spark.createDataFrame([], "pid long, pname string")
    assert P.lookup_inner(probes, empty).count() == 0


def test_malformed_lines_follow_the_strict_rules(spark):
    # Made-up malformed lines, one per rule.
    orders = parse_order_lines(
        lines(spark, [(i, 0, v) for i, v in enumerate(
            ["1,100,extra", "+1,100", "x,100", "1", "1, 100", " 1,100", "2147483648,1", "1,", "-5,-7", "1,1.0"])])
    )
    assert sorted(tuple(r) for r in orders.valid.collect()) == [(0, 1, 100), (1, 1, 100), (8, -5, -7)]
    assert orders.rejected.count() == 7
    products = parse_product_lines(lines(spark, [(i, 0, v) for i, v in enumerate(["1,a,b", "1,", "1,,x", "1, a", "1,,"])]))
    assert sorted(tuple(r) for r in products.valid.collect()) == [(0, 1, "a"), (2, 1, ""), (3, 1, " a")]
    logs = parse_log_lines(lines(spark, [(i, 0, v) for i, v in enumerate(
        ["a,2021-02-30 00:00:00", "a,2026-2-3 00:00:00", "a,2026-02-03 00:00:00x", "a,2024-02-29 23:59:59,", "a"])]))
    assert [r["seq"] for r in logs.valid.collect()] == [3]
    reasons = {r["position"]: r["reason"] for r in logs.rejected.collect()}
    assert reasons[0] == "time is not a calendar date and time" and reasons[4] == "fewer than two fields"


def test_visit_csv_decoding_and_copy(spark):
    # Made-up visit payloads, including quoting edge cases and broken records.
    values = [b"alice,/home", b'bob,"/q?a=1,2"', b'"c""d",/x', b",/anon", b"a", b"a,b,c", b'"open,/x', b"", None, b'x,""']
    parsed = parse_visit_records(topic(spark, values))
    got = sorted((r["offset"], r["user"], r["url"]) for r in parsed.valid.collect())
    assert got == [(0, "alice", "/home"), (1, "bob", "/q?a=1,2"), (2, 'c"d', "/x"), (3, "", "/anon"), (9, "x", "")]
    assert sorted(r["position"] for r in parsed.rejected.collect()) == [4, 5, 6, 7]
    copies = V.copy_with_suffix(parsed.valid)
    decoded = parse_visit_records(
        topic(spark, [r["value"].encode() for r in copies.orderBy("offset").collect()])
    ).valid.orderBy("offset").collect()
    assert [(r["user"], r["url"]) for r in decoded] == [
        ("alice_2", "/home"), ("bob_2", "/q?a=1,2"), ('c"d_2', "/x"), ("_2", "/anon"), ("x_2", "")
    ]
