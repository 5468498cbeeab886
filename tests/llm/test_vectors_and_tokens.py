"""Hard negatives, token alignment and fingerprints against plain versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import fingerprints, hard_negatives, token_alignment

VECTORS = "vec_id long, label int, embedding array<float>, score double, place int"


def plain_negatives(rows, positives, negatives):
    """Scores every row against every anchor."""
    rows = [(i, lab, np.floor(256 * np.array(v, np.float64))) for i, lab, v in rows if i is not None and lab is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in rows)
    rows = [(i, lab, np.pad(v, (0, width - len(v)))) for i, lab, v in rows]
    out = set()
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, lab) for j, lab, w in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out |= {(i, j, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(hard)}
    return out


def vectors():
    """Tight and loose directions, ties, a vector with hundreds of copies, zeros, short vectors and rows to leave out."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * (0.05 if i % 2 else 1)).tolist()) for i in range(700)]
    rows += [(i, i % 3, centres[0].tolist()) for i in range(700, 1100)]
    odd = [[0.0] * 8, [1.0, 2.0], None, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, []]
    rows += [(1100 + 10 * k, 1, v) for k, v in enumerate(odd)] + [(1200, None, [1.0] * 8), (None, 1, [1.0] * 8), (1210, 9, [1.0] * 8)]
    return [(i, lab, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, lab, v in rows]


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rows = vectors()
    table = spark.createDataFrame([(*r, 0.0, 1) for r in rows], VECTORS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got}) > 1000
    assert {tuple(r) for r in got} == plain_negatives(rows, 5, 10)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_a_walk_stops_when_nothing_better_can_follow():
    rng = np.random.default_rng(1)
    near, far = np.eye(4)[:1] + rng.normal(size=(500, 4)) * 0.01, rng.normal(size=(50_000, 4)) * 0.05
    vectors = np.concatenate((near, far))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, part):
            read.append(np.size(part))
            return np.asarray(self)[part]

    bound = np.linalg.norm(vectors, axis=1)
    rows = {"vector": vectors.view(Counted), "id": np.arange(len(vectors)), "label": np.zeros(len(vectors)), "largest": bound.max()}
    member = {"vector": np.eye(4)[:1], "size": np.ones(1), "id": np.array([-1]), "label": np.zeros(1), "low": np.full((1, 1), -np.inf), "high": np.full((1, 1), np.inf)}
    [(_, (_, score, _))] = hard_negatives.walk(member, rows, np.argsort(-bound), bound, 5, True)
    assert sorted(score) == sorted(vectors[:, 0])[-5:]
    assert sum(read) < 2000


class Letters:
    """A made-up tokenizer that cuts its text, after a space, into parts of random length."""

    def __init__(self, seed, vocabulary):
        self.spelled = vocabulary
        self._ids = {b: i for i, b in enumerate(vocabulary)}
        self._rng = random.Random(seed)

    def encode(self, texts):
        out = []
        for text in texts:
            raw, ids = b" " + text.encode(), []
            while raw:
                size = self._rng.choice([1, 1, 1, 2, 3])
                ids.append(self._ids[raw[:size]])
                raw = raw[size:]
            out.append(ids)
        return out


def plain_groups(a, b, left, right):
    out, x, y = [([], [])], 0, 0
    a, b = list(a), list(b)
    while a or b:
        if a and (x <= y):
            x += len(left[a[0]])
            out[-1][0].append(a.pop(0))
        else:
            y += len(right[b[0]])
            out[-1][1].append(b.pop(0))
        if x == y:
            out.append(([], []))
    return out[:-1]


def test_groups_and_pairs_match_a_walk_over_all_tokens():
    parts = [b" "] + [bytes(x) for n in (1, 2, 3) for x in itertools.product(b"ab ", repeat=n) if bytes(x) != b" "]
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 2, 5, 40, 300]))) for _ in range(60)] + ["", None, "a" * 5000]
    align = token_alignment.Aligner(Letters(1, parts), Letters(2, parts))
    left, right = Letters(1, parts).encode([t for t in texts if t]), Letters(2, parts).encode([t for t in texts if t])
    got, at = align(texts), 0
    tokens = iter(zip(left, right))
    for k, text in enumerate(texts):
        groups = plain_groups(*next(tokens), parts, parts) if text else []
        assert got["groups"][k] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = Counter(x * align.width + y for a, b in groups for x in a for y in b)
        assert (got["n_groups"][k], got["n_links"][k], got["n_pairs"][k]) == (len(groups), links.total(), len(links))
        here = slice(at, at + len(links))
        assert dict(zip(got["pairs"][here].tolist(), got["times"][here].tolist())) == links
        at += len(links)


TEXTS = ["Plain words, 123 numbers!", "  two  spaces ", "tab\tand\nline\r\n", "naïve café 你好 😀", "<|endoftext|> <s> </s> <unk>", "x", "", None, "▁mark", "a" * 30_000, " " * 3000, "don't they'll", "\x00\x01", "ﬁ ligature"]


@pytest.fixture()
def found(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS + TEXTS[:2])], "doc_id long, text string, row int, pairs string")
    return token_alignment.alignments(docs.coalesce(1))


def test_tokens_are_those_of_the_public_libraries(found):
    from tokenizers import Tokenizer

    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_FILE))
    file.encode_special_tokens = True
    for row in found.collect():
        text = (TEXTS + TEXTS[:2])[row.doc_id]
        if not text or row.groups == "":
            assert row.n_a == row.n_b == row.n_groups == row.n_links == 0 and row.pairs == []
            assert not text or text == "▁mark"
            continue
        ids = [int(i) for g in row.groups.split(";") for i in g.split("|")[0].split(",")]
        assert ids == file.encode(" " + text, add_special_tokens=False).ids


def test_support_is_the_same_with_few_copied_pairs(found):
    width = 32_000
    rows = found.collect()
    held = Counter(p for r in rows for p in r.pairs)
    top = Counter()
    for p, n in held.items():
        top[p // width] = max(top[p // width], n)
    want = {(r.row, sum(t for p, t in zip(r.pairs, r.times) if held[p] == top[p // width]), sum(t * held[p] for p, t in zip(r.pairs, r.times))) for r in rows if r.pairs}
    for copied in (1_000_000, 10):
        assert {tuple(r) for r in token_alignment.link_support(found, width, copied).collect()} == want


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    short, long = " ".join(word() for _ in range(1500)), " ".join(word() for _ in range(9000))
    texts = [short, long + " " + short, long, short.replace(" ", "\t\n"), "one two", "one  two", "one", "", None, " \n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("s", fingerprints.sketch(F.col("text")))
    s = {r.i: r for r in rows.withColumn("w", fingerprints.written(F.col("s"))).collect()}
    assert abs(len(s[0].s) / 1496 - fingerprints.KEPT) < 0.03
    assert s[0].w == s[3].w and s[4].w == s[5].w != s[6].w and len(s[6].w) == 10
    assert s[7].w == s[8].w == s[9].w == ""
    pairs = rows.alias("a").join(rows.alias("b"), F.lit(True)).select(
        F.col("a.i").alias("a"), F.col("b.i").alias("b"),
        fingerprints.likeness(F.col("a.s"), F.col("b.s")).alias("near"),
        fingerprints.containment(F.col("a.s"), F.col("b.s")).alias("held"),
        fingerprints.merged(F.col("a.s"), F.col("b.s")).alias("both"),
    )
    p = {(r.a, r.b): r for r in pairs.collect()}
    assert p[0, 1].near == p[0, 1].held == 1.0
    assert abs(p[1, 0].held - 1500 / 10_500) < 0.03
    assert p[0, 2].near == p[0, 7].near == 0.0 and p[7, 8].near == 1.0
    assert len(set(s[1].s) ^ set(p[0, 2].both)) <= 4
    assert p[0, 6].both == s[0].s
