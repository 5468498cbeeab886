"""Toxicity scores from a support vector machine on gapped character subsequences.

Two words are alike if they share subsequences of four characters, which may
lie up to two characters apart from being adjacent; each gap lowers the
weight.  So an insult with an inserted letter or another ending is still close
to the plain one.  Words with punctuation inside are scored in parts and as a
whole without it.  The kernel is approximated from landmark words (Nyström),
chosen among the words that set labelled toxic texts apart and among common
ones.  A text is as toxic as its worst words, so training goes back and forth
between picking the worst word of each labelled sentence group and fitting the
machine.  A logistic step turns a text's worst word and number of bad words
into a score from 0 to 1.

A linear machine on this kernel is one weight per subsequence.  Scoring is
therefore a table lookup per character and reads the corpus once.

Odd input: a null or empty text has no words and gets the lowest score.
Labels that are null, or of unknown documents, are left out.  Without labels
of both kinds every score is 0.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import copied_if_small, read, read_documents, stored
from rillet.llm.words import column_bytes, mix, ranges, slices
from rillet.session import ship_by_value

# Labelled documents used for fitting, per label, and the longest text among them in bytes.
SAMPLE = 3000
SAMPLE_BYTES = 40_000
TOXIC_FROM = 0.7

_LENGTH, _SPAN, _DECAY, _BITS = 4, 6, 0.6, 20
_LANDMARKS = 320
# Words scored at a time, to bound memory.
_BLOCK = 50_000
_ROUNDS = 6
# Offsets of the characters of a subsequence after its first one.
_SHAPES = [c for c in combinations(range(1, _SPAN), _LENGTH - 1)]


class Subsequences:
    """Subsequence features of words, taken from the bytes of a text."""

    def __init__(self) -> None:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        lower[0x80:0x9F] += 0x20
        lower[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
        self._lower = lower
        self._gap = np.isin(lower, [9, 10, 11, 12, 13, 32])
        self._space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self._turn = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * k + 3)).astype(np.uint32) for k in range(_LENGTH)]

    def plain(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case bytes, one for each Latin letter, with punctuation as spaces.

        Words with punctuation inside follow their text once more without it,
        so that both the parts and the whole are scored.
        """
        keep = data != 0xC3
        cuts = np.concatenate(([0], np.cumsum(keep)))[bounds]
        data = data[keep]
        low = self._lower[data]
        start, end = self.words(low, cuts)
        spaces = np.concatenate(([0], np.cumsum(self._space[data], dtype=np.int32)))
        text = np.searchsorted(cuts, start, side="right")
        # Whether a part goes on from the part before it.
        on = np.zeros(len(start) + 1, dtype=bool)
        on[1:-1] = (spaces[start[1:]] == spaces[end[:-1]]) & (text[1:] == text[:-1])
        part = np.flatnonzero(on[:-1] | on[1:])
        if not len(part):
            return low, cuts
        head = ~on[part]
        size = end[part] - start[part] + head
        whole = low[ranges(start[part] - head, size)]
        stop = np.concatenate(([0], np.cumsum(size)))
        whole[stop[:-1][head]] = 32
        more = stop[np.searchsorted(start[part], cuts)]
        pieces = [x for i in range(len(cuts) - 1) for x in (low[cuts[i] : cuts[i + 1]], whole[more[i] : more[i + 1]])]
        return np.concatenate(pieces), cuts + more

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = ~self._gap[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | cut[1:-1]
        closes[:-1] &= ~inside[1:] | cut[1:-1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def each(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per shape: word numbers, feature numbers and weight.  A mark stands before each word."""
        size = end - start + 1
        first = np.cumsum(size) - size
        word = np.repeat(np.arange(len(start)), size)
        at = np.arange(int(size.sum())) - np.repeat(first, size) + np.repeat(start, size) - 1
        text = data[np.maximum(at, 0)]
        text[first] = 0
        left = np.repeat(first + size, size) - np.arange(len(at))
        codes = [turn[text] for turn in self._turn]
        for shape in _SHAPES:
            ok = np.flatnonzero(left > shape[-1])
            code = codes[0][ok]
            for turn, shift in zip(codes[1:], shape, strict=True):
                code = code + turn[ok + shift]
            yield word[ok], code >> np.uint32(32 - _BITS), _DECAY ** (shape[-1] - _LENGTH + 1)

    def norms(self, size: np.ndarray) -> np.ndarray:
        """Length of a word's feature vector, by its number of characters."""
        total = sum(np.maximum(size + 1 - shape[-1], 0) * _DECAY ** (2 * (shape[-1] - _LENGTH + 1)) for shape in _SHAPES)
        return np.sqrt(np.maximum(total, 1e-9))

    def scores(self, weights: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Kernel machine's value for each word."""
        out = np.zeros(len(start))
        for first in range(0, len(start), _BLOCK):
            block = slice(first, min(first + _BLOCK, len(start)))
            for word, feature, weight in self.each(data, start[block], end[block]):
                out[block] += weight * np.bincount(word, weights=weights[feature], minlength=block.stop - first)
        return out / self.norms(end - start)

    def rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse normalised features of single words: word, feature, value."""
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        size = np.array([len(w) for w in words])
        end = np.cumsum(size + 1) - 1
        parts = [(w, f, np.full(len(w), v)) for w, f, v in self.each(data, end - size, end)]
        word, feature, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        return word, feature.astype(np.int64), value / self.norms(size)[word]


def _table(model: dict, maker: Subsequences) -> np.ndarray:
    """One weight per subsequence from the landmarks and their coefficients."""
    word, feature, value = maker.rows([w.encode("latin-1") for w in model["landmarks"]])
    return np.bincount(feature, weights=value * np.array(model["alpha"])[word], minlength=1 << _BITS)


def _signals(maker: Subsequences, table: np.ndarray, bias: float, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: value of the worst word, bad words (log), and bad words per word."""
    data, bounds = maker.plain(data, bounds)
    start, end = maker.words(data, bounds)
    value = np.concatenate((maker.scores(table, data, start, end) + bias, [-2.0]))
    first = np.searchsorted(start, bounds)
    count = np.diff(first)
    worst = np.where(count > 0, np.maximum.reduceat(value, first[:-1]), -2.0)
    bad = np.diff(np.concatenate(([0], np.cumsum(value > 0)))[first])
    return np.stack((np.clip(worst, -2, 2), np.log1p(bad), np.minimum(1, 20 * bad / np.maximum(count, 1))), axis=1)


def _machine(z: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last column of ``z`` is the bias."""
    w = np.zeros(z.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(25):
        inside = y * (z @ w) < 1
        c = (cost * inside)[:, None]
        new = np.linalg.solve(ridge + z.T @ (c * z), z.T @ (c[:, 0] * y))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(0.05 * np.eye(len(w)) + x.T @ ((p * (1 - p))[:, None] * x), x.T @ (y - p) - 0.05 * w)
    return w


def fit(data: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> dict:
    """Fit the machine to labelled texts; returns landmarks, coefficients, bias and the logistic step."""
    none = {"landmarks": [], "alpha": [], "bias": 0.0, "scale": []}
    if not 0 < toxic.sum() < len(toxic):
        return none
    maker, chance = Subsequences(), np.random.default_rng(7)
    plain, cuts = maker.plain(data, bounds)
    start, end = maker.words(plain, cuts)
    body = plain.tobytes()
    number: dict[bytes, int] = {}
    of = np.array([number.setdefault(body[a:b], len(number)) for a, b in zip(start, end)], dtype=np.int64)
    if not len(number):
        return none
    names = list(number)
    text = np.searchsorted(cuts[1:-1], start, side="right")
    pairs = np.unique(text * len(names) + of)
    text, of = pairs // len(names), pairs % len(names)
    train = chance.random(len(toxic)) < 0.75
    bad, good = (np.bincount(of[train[text] & (toxic[text] == k)], minlength=len(names)) for k in (True, False))
    n_bad, n_good = max(1, (train & toxic).sum()), max(1, (train & ~toxic).sum())
    contrast = np.log((bad + 0.3) / n_bad) - np.log((good + 0.3) / n_good)
    apart = np.where(bad > 1, contrast, 0) * np.sqrt(bad)
    often = np.argsort(-good)[: _LANDMARKS // 4]
    picks = np.concatenate((np.argsort(-apart)[: _LANDMARKS // 2], often, chance.integers(0, len(names), _LANDMARKS // 4)))
    picks = np.unique(picks)
    word, feature, value = maker.rows([names[i] for i in picks])
    known, column = np.unique(feature, return_inverse=True)
    base = np.zeros((len(picks), len(known)))
    np.add.at(base, (word, column), value)
    spread, turn = np.linalg.eigh(base @ base.T)
    root = turn / np.sqrt(np.maximum(spread, 1e-3)) @ turn.T

    def map_words(ids: np.ndarray) -> np.ndarray:
        word, feature, value = maker.rows([names[i] for i in ids])
        at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
        ok = known[at] == feature
        dense = np.zeros((len(ids), len(known)), dtype=np.float32)
        np.add.at(dense, (word[ok], at[ok]), value[ok])
        return np.column_stack((dense @ base.T @ root, np.ones(len(ids))))

    lines = np.frombuffer(b" ".join(names), dtype=np.uint8)
    size = np.array([len(w) for w in names])
    stop = np.cumsum(size + 1) - 1
    worth, against = apart, set()
    order = np.lexsort((chance.random(len(of)), text))
    text, of = text[order], of[order]
    first = np.searchsorted(text, np.arange(len(toxic)))
    for _ in range(_ROUNDS):
        rank = np.lexsort((-worth[of], text))
        top = lambda texts, k: {int(of[rank[first[t] + i]]) for t in texts for i in range(k) if first[t] + i < len(of) and text[rank[first[t] + i]] == t}
        worst = Counter(int(of[rank[first[t]]]) for t in np.flatnonzero(train & toxic) if first[t] < len(of) and text[rank[first[t]]] == t)
        against |= top(np.flatnonzero(train & ~toxic), 2)
        if len(against) > 12_000:
            against = set(sorted(against, key=lambda i: -worth[i])[:12_000])
        plus = [i for i in worst if contrast[i] > 0.5]
        minus = [i for i in against if i not in worst or contrast[i] <= 0.5]
        if not plus or not minus:
            return none
        z = map_words(np.array(plus + minus))
        y = np.array([1.0] * len(plus) + [-1.0] * len(minus))
        cost = np.array([worst[i] for i in plus] + [1 + good[i] for i in minus], dtype=float)
        w = _machine(z, y, 4 * np.sqrt(cost))
        model = {"landmarks": [names[i].decode("latin-1") for i in picks], "alpha": (root @ w[:-1]).tolist(), "bias": float(w[-1])}
        worth = maker.scores(_table(model, maker), lines, stop - size, stop) + w[-1]
    signals = _signals(maker, _table(model, maker), model["bias"], data, bounds)
    check = ~train if (~train & toxic).sum() > 20 else np.ones(len(train), dtype=bool)
    return model | {"scale": _logistic(signals[check], toxic[check].astype(float)).tolist()}


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.bool_())])).sort_by("text").combine_chunks()
    data, bounds = column_bytes(got["text"])
    model = fit(data, bounds, got["toxic"].to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([json.dumps(model)])], names=["model"])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict:
    """Fit to at most ``sample`` documents of each label (labels: doc_id, toxic 0 or 1), in one task."""
    votes = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    few = lambda kind: votes.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    votes = copied_if_small(stored(few(True).union(few(False)), "labels"))
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= SAMPLE_BYTES).join(votes, "doc_id")
    texts = stored(texts.select("text", "toxic"), "labelled")
    return json.loads(stored(texts.coalesce(1).mapInArrow(_fit_batches, "model string"), "model").first()["model"])


def _score(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Subsequences()
        table = _table(model, maker) if model["scale"] else None
        for batch in batches:
            for row, after, data, bounds in slices(batch.column(1), 1 << 18):
                if table is None:
                    score = np.zeros(after - row)
                else:
                    signals = _signals(maker, table, model["bias"], data, bounds)
                    value = signals @ np.array(model["scale"][:-1]) + model["scale"][-1]
                    score = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, after - row), pa.array(score)], names=["doc_id", "score"])

    return run


def toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a machine that never saw a third of the labels; those documents are marked."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = read_documents(spark, root)
    model = learn(docs, read(spark, root, "labels").filter(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


ship_by_value(__name__)
