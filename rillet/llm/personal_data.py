"""Personal data found by fixed patterns and by a classifier trained without labels.

Fixed patterns give the plain e-mail addresses, IP addresses, card and phone
numbers.  Wider patterns add candidates that are written around them, such as
``name (at) host (dot) org`` or a phone number without its plus sign.  Simple
labelers vote on every span: does its form fit, is its checksum or range
right, is its ending or prefix in a gazetteer, do the words before it speak
for or against it.  Expectation-maximisation estimates from the counts of vote
patterns how far each labeler can be trusted, and a logistic classifier learns
the resulting probabilities from the spans' features.  Candidates it is sure of
join the plain ones, which always stay.

Odd input: a null text is empty and has no spans.  Without candidates nothing
is trained.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read_documents, stored
from rillet.session import ship_by_value

KINDS = ("email", "ip", "card", "phone")
# Candidates are reported from this probability on.
SURE = 0.9
# The classifier is trained on about this many spans, or on all if there are fewer.
SAMPLE = 20_000

# Runs are taken whole and from their first character, so a long one is read once.
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NAME_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
# Names are looked for in steps of this many characters before the at sign.
_STEP = 256

# The same things written in other ways.
_HIDDEN_AT = re.compile(r"\s?(?:[\[(]\s?at\s?[\])]|@)\s?", re.IGNORECASE)
_HIDDEN_HOST = re.compile(r"[A-Za-z0-9-]{2,63}(?:\s?(?:[\[(]\s?(?:dot|\.)\s?[\])]|\.)\s?[A-Za-z0-9-]{2,24}){1,4}", re.IGNORECASE)
_HIDDEN_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_HIDDEN_IP = re.compile(r"[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}")
_HIDDEN_PHONE = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[ ./-][0-9]{2,4}){2,4}(?![0-9A-Za-z-])")

# Gazetteers: common endings of host names, and words that stand before personal data or before other numbers.
ENDINGS = frozenset("com org net edu gov io de fr es uk eu it nl ch at us ca info biz".split())
FOR = {
    "email": frozenset("email e-mail mail contact write address correo courriel".split()),
    "ip": frozenset("ip host server address login".split()),
    "card": frozenset("card visa mastercard amex credit debit payment karte carte tarjeta".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax whatsapp telefon téléphone teléfono contact".split()),
}
AGAINST = frozenset("version v isbn issn id token key order invoice page section number no part license hash sha md5 =".split())
LABELERS = ("form", "check", "gazetteer", "context", "border")


@dataclass(frozen=True)
class Span:
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    """Checksum of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Plain e-mail addresses: a name, an at sign, and a host of two or more parts."""
    done, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        start = at
        while host and start > done:
            part = text[max(done, start - _STEP) : start]
            more = len(part) - len(part.rstrip(_NAME_CHARACTERS))
            start -= more
            if more < len(part):
                break
        if start < at:
            yield start, host.end()
        done = host.end() if start < at else at + 1
        at = text.find("@", done)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def plain_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost first and without overlaps within a kind."""
    out = [Span(start, end, 0) for start, end in _addresses(text)]
    out += [Span(*m.span(), 1) for m in _IP.finditer(text) if _is_ip(m[0])]
    for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= low and low <= len(digits := _digits(m[0])) <= high and (kind == 3 or luhn(digits)):
                out.append(Span(*m.span(), kind))
    return sorted(out, key=lambda s: (s.start, s.kind))


def hidden_spans(text: str, plain: list[Span]) -> list[Span]:
    """Candidates in other forms that do not overlap a plain span or each other."""
    found = []
    for m in _HIDDEN_AT.finditer(text) if "@" in text or "at" in text else ():
        name = _HIDDEN_NAME.search(text, max(0, m.start() - 64), m.start())
        host = _HIDDEN_HOST.match(text, m.end())
        if name and host:
            found.append(Span(name.start(), host.end(), 0))
    found += [Span(*m.span(), 1) for m in _HIDDEN_IP.finditer(text)]
    found += [Span(*m.span(), 3) for m in _HIDDEN_PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 13]
    out, last, taken = [], 0, []
    for start, end in sorted((s.start, s.end) for s in plain):
        if taken and start < taken[-1][1]:
            start, end = taken[-1][0], max(end, taken.pop()[1])
        taken.append((start, end))
    for span in sorted(found, key=lambda s: (s.start, s.kind)):
        # The first plain stretch that ends behind the start of the span.
        near = bisect.bisect_right(taken, span.start, key=lambda t: t[1])
        if span.start >= last and (near == len(taken) or taken[near][0] >= span.end):
            out.append(span)
            last = span.end
    return out


def votes(text: str, span: Span, plain: bool) -> list[int]:
    """One vote per labeler: 1 for personal data, -1 against, 0 undecided."""
    body, kind = text[span.start : span.end], KINDS[span.kind]
    before = re.findall(r"[\w=-]+", text[max(0, span.start - 40) : span.start].lower())[-3:]
    digits = _digits(body)
    if kind == "card":
        check = 1 if luhn(digits) else -1
    elif kind == "ip":
        check = 1 if _is_ip(re.sub(r"[\[()\]]", "", body)) else -1
    elif kind == "phone":
        check = 1 if 10 <= len(digits) <= 13 else 0
    else:
        check = 1 if re.search("[A-Za-z]", body.rpartition(".")[2]) else -1
    known = re.split(r"[^A-Za-z0-9]+", body.rstrip(")]"))[-1].lower() in ENDINGS if kind == "email" else body.startswith(("+", "00", "("))
    context = 1 if FOR[kind] & set(before) else -1 if AGAINST & set(before) else 0
    around = text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
    return [1 if plain else 0, check, 1 if known else 0 if kind != "email" else -1, context, -1 if re.search(r"[\w=/]", around) else 1]


def features(text: str, span: Span) -> list[float]:
    """What the classifier sees: kind, lengths, share of digits, separators and the words before."""
    body = text[span.start : span.end]
    before = set(re.findall(r"[\w=-]+", text[max(0, span.start - 40) : span.start].lower())[-3:])
    n = len(body)
    kinds = [float(span.kind == k) for k in range(len(KINDS))]
    signs = [float(c in body) for c in "+(@.-/ "]
    words = [float(bool(FOR[KINDS[span.kind]] & before)), float(bool(AGAINST & before))]
    return [1.0, *kinds, *signs, *words, len(_digits(body)) / n, min(n, 40) / 40, float(re.search(r"[\[(]\s?(at|dot)", body, re.I) is not None)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    Each labeler has a table of how often it votes -1, 0 and 1 on true and on
    false spans.  It starts as better than chance, which tells the classes apart.
    """
    rates = np.array([[[0.1, 0.3, 0.6], [0.5, 0.4, 0.1]]] * patterns.shape[1])
    share, truth = 0.5, np.zeros(len(patterns))
    for _ in range(rounds):
        each = np.log(rates[np.arange(patterns.shape[1])[None, :], :, patterns + 1]).sum(axis=1)
        truth = 1 / (1 + np.exp(np.clip(each[:, 1] - each[:, 0] + np.log((1 - share) / share), -30, 30)))
        weight = np.stack((truth * counts, (1 - truth) * counts))
        share = np.clip(weight[0].sum() / counts.sum(), 0.01, 0.99)
        prior = 0.02 * counts.sum() + 1
        for labeler in range(patterns.shape[1]):
            for side in (0, 1):
                seen = np.bincount(patterns[:, labeler] + 1, weights=weight[side], minlength=3)
                start = np.array([0.1, 0.3, 0.6] if side == 0 else [0.5, 0.4, 0.1])
                rates[labeler, side] = (seen + prior * start) / (seen.sum() + prior)
    return truth


def train(x: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(np.eye(len(w)) + x.T @ ((p * (1 - p))[:, None] * x), x.T @ (truth - p) - w)
    return w


_SPAN = "struct<start: int, end: int, kind: int, plain: boolean, votes: array<int>, features: array<double>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("plain", pa.bool_())]
        + [("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.float64()))]
    )
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            plain = plain_spans(text)
            both = [(s, True) for s in plain] + [(s, False) for s in hidden_spans(text, plain)]
            rows.append([
                {"start": s.start, "end": s.end, "kind": s.kind, "plain": p, "votes": votes(text, s, p), "features": features(text, s)}
                for s, p in both
            ])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])


def personal_data(docs: DataFrame, sure: float = SURE) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text).

    Columns: doc_id and spans, an array of start, end, kind (index in
    ``KINDS``) and plain (found by a fixed pattern), by start and kind.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id bigint, spans array<{_SPAN}>"), "spans")
    each = found.select("doc_id", F.explode("spans").alias("s"))
    counts = each.groupBy(F.col("s.votes").alias("votes")).count().collect()
    accepted = F.col("spans")
    if counts:
        patterns, number = np.array([r["votes"] for r in counts]), np.array([r["count"] for r in counts], dtype=float)
        truth = {tuple(p): t for p, t in zip(patterns.tolist(), estimate(patterns, number), strict=True)}
        part = F.pmod(F.xxhash64("doc_id", "s"), F.lit(1_000_000)) < 1e6 * SAMPLE / number.sum()
        sample = each.filter(part).select("s.votes", "s.features").collect()
        weights = train(np.array([r["features"] for r in sample]), np.array([truth[tuple(r["votes"])] for r in sample]))
        value = lambda s: F.aggregate(
            F.zip_with(s["features"], F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
        )
        bound = float(np.log(sure / (1 - sure)))
        accepted = F.filter("spans", lambda s: s["plain"] | (value(s) >= bound))
    brief = F.transform(accepted, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["plain"].alias("plain")))
    return found.select("doc_id", F.array_sort(brief).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of plain finds per kind, their digest, and all spans of every document."""
    found = personal_data(read_documents(spark, root))
    names = F.array(*map(F.lit, KINDS))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda k: F.size(F.filter(plain, lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)), F.sha2(line(plain), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


ship_by_value(__name__)
