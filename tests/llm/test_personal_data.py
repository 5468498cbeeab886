"""Personal data search against plain pattern searches, on long texts, and with known hidden spans.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm import personal_data
from rillet.llm.personal_data import KINDS, Span, hidden_spans, luhn, plain_spans


def searched(text):
    """What the plain patterns find, one by one."""
    out = [Span(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(Span(*m.span(), 1))
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                out.append(Span(*m.span(), kind))
    return sorted(out, key=lambda s: (s.start, s.kind))


PARTS = st.sampled_from(["a", "Z9", "é", "@", "@@", ".", "..", "-", "_", "%", "+", " ", "(", ")", "1", "25", "255", "256", "007", "4111 1111 1111 1111", "+1 202 555 0143", "x@y.zz", "\n"])


@settings(max_examples=3000, deadline=None)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_plain_spans_are_those_of_the_patterns(text):
    assert plain_spans(text) == searched(text)
    plain = plain_spans(text)
    hidden = hidden_spans(text, plain)
    assert all(h is s or h.end <= s.start or h.start >= s.end for h in hidden for s in plain + hidden)


LONG = {
    "zeros": ("0" * 5000 + ".1.2.3", [1]),
    "digits": ("7" * 1_000_000, []),
    "dotted": ("1." * 300_000, None),
    "letters before a lone at sign": ("a" * 1_000_000 + "@", []),
    "many at signs": ("a@" * 300_000, []),
    "long name": ("a" * 1_000_000 + "@b.cd", [0]),
    "phone numbers": ("+1 202 555 0143, (030) 123 45 67; " * 30_000, None),
    "spaces after a plus": ("+1" + " " * 1_000_000, []),
}


@pytest.mark.parametrize("name", LONG)
def test_long_runs_take_linear_time(name):
    text, kinds = LONG[name]
    start = time.time()
    plain = plain_spans(text)
    hidden_spans(text, plain)
    assert time.time() - start < 10
    assert kinds is None or [s.kind for s in plain] == kinds


def test_hidden_addresses_are_added_and_version_numbers_are_not(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(6))
    rows, hidden, clean = [], set(), set()
    for i in range(600):
        text, kind = f"{word()} {word()} ", i % 3
        if kind == 0:
            text += f"please mail {word()}@{word()}.com or call +1 202 555 {rng.randrange(1000, 9999)} today"
        elif kind == 1:
            start = len(text) + len("contact ")
            address = f"{word()} (at) {word()} (dot) com"
            text += f"contact {address} today"
            hidden.add((i, start, start + len(address), "email"))
        else:
            text += f"order number {rng.randrange(100, 999)}-{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)} was sent"
            clean.add(i)
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_data(docs).collect()
    added = {(r.doc_id, s["start"], s["end"], KINDS[s["kind"]]) for r in found for s in r.spans if not s["plain"]}
    assert len(added & hidden) >= 0.9 * len(hidden)
    assert not {i for i, *_ in added} & clean
