"""Corpus operators against brute-force versions and exact round trips.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from rillet.llm import archives, leaks, mixing, near_copies, personal_data, quality, repeats, sharding, toxicity, url_lists
from rillet.llm.components import components
from rillet.session import checkpoint_root

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, place string, class_id string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with more columns whose names operators use too."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", "y") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def corpus():
    """Random texts with copies, edited copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "ré") for b in ("ra", "ne", "so", "x", "ß", "quo")]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = text(45)
    rows = [text(rng.randint(1, 150)) for _ in range(60)]
    rows += [text(30) + "\n" + shared + "\t" + text(20) for _ in range(12)]
    for base in rows[20:32]:
        words = base.split(" ")
        words[rng.randrange(len(words))] = "edited"
        rows += [base, " ".join(words)]
    rows += [None, "", " \n\t", "one", "a b c d", "la " * 300, "\n".join([text(9)] * 6), text(12_000)]
    return [(i, t, rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(rows)]


def grams(text, n):
    words = WORDS.findall(text or "")
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize("blocks", [{}, {"most": 20, "sampled": 1.0}])
def test_repeated_passages_match_a_plain_search(spark, corpus, blocks):
    seen, want = {}, {}
    for i, text, _ in corpus:
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (i, k)) != (i, k):
                gone[k : k + 20] = [True] * 20
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeats.without_repeats(documents(spark, corpus).repartition(5), **blocks).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want


def test_a_frequent_phrase_is_spread_over_blocks(spark):
    # All texts hold one phrase, each with other words around it.
    rng = random.Random(2)
    other = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    phrase = "the same fourteen words of greeting stand in every single text of this corpus"
    rows = [(i, f"{other(10)} {phrase} {other(11)}", "a") for i in range(3000)]

    def largest(most):
        index = repeats.indexed_windows(documents(spark, rows), 20, most, 1.0).where("found = 0")
        sizes = [r["n"] for r in index.groupBy("block").agg((F.sum(F.octet_length("codes")) / 6).alias("n")).collect()]
        assert sum(sizes) == 3000 * 16
        return max(sizes)

    assert largest(10**9) > 2000
    assert largest(100) < 200


def test_near_copies_match_all_pairs(spark, corpus):
    texts = {i: text or "" for i, text, _ in corpus}
    sets = {i: grams(t, 5) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = defaultdict(set)
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            near = both and both >= 0.8 * len(sets[i] | sets[j])
            if near and texts[i] != texts[j]:
                links[i].add(texts[j])
                links[j].add(texts[i])
            if near or texts[i] == texts[j]:
                a, b = sorted((group[i], group[j]))
                group = {k: a if v == b else v for k, v in group.items()}
    docs = documents(spark, corpus)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (group[i], len(links[i])) for i in texts}
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(40)]
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 7)
    got = near_copies.near_copies(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 39)}


def test_chains_of_unlike_texts_are_compared_in_their_buckets(spark, monkeypatch):
    """Every text shares much with the next ones, so that bands chain all of them into one group."""
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words[k * 12 : k * 12 + 100]) for k in range(150)]
    for k in range(0, 150, 5):
        texts += [texts[k] + " more", "some " + texts[k]]
    sets = [grams(t, 5) for t in texts]
    near = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    met = []
    real = near_copies.meetings
    monkeypatch.setattr(near_copies, "meetings", lambda *tables: met.append(real(*tables)) or met[-1])
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 12)
    got = near_copies.near_copies(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: sum(row) - 1 for i, row in enumerate(near)}
    rows = met[0].collect()
    largest = Counter(r["label"] for r in {(r["text_id"], r["label"]): r for r in rows}.values()).most_common(1)[0]
    assert largest[1] > 100
    ours = [r for r in rows if r["label"] == largest[0]]
    assert all(r["bucket"] is not None for r in ours)
    assert sum(r["blocks"] for r in ours) < largest[1] * -(-largest[1] // 12)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 91), (91, 91)], "a long, b long")
    labels = {r["node"]: r["label"] for r in components(edges).collect()}
    assert labels == {i: 0 for i in range(51)} | {90: 90, 91: 90}
    assert components(edges.limit(0)).isEmpty()


def test_text_statistics_match_python(spark, corpus):
    docs = documents(spark, [*corpus, (900, "#a# b|c\nx y z x y z\n\nx y z x y z\n", "a")])
    for row in docs.select("text", quality.text_statistics(docs["text"]).alias("s")).collect():
        text, s = row["text"] or "", row["s"]
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(s[x] for x in quality.STATISTICS[:5]) == want


def test_learned_rules_reject_what_labels_reject(spark):
    rng = random.Random(1)
    text = lambda sign: " ".join(f"w{rng.randrange(5000)}{sign}" for _ in range(80))
    rows = [(i, text("###" if i % 4 == 0 else ""), "a") for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None), (None, 0), (9999, 0)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.good_documents(docs, labels).collect()} == {i for i in range(400) if i % 4}
    assert quality.learn_rules(docs, labels.limit(0)) == []


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 120), rng.choice(["a"] * 6 + ["b", "c", None])) for i in range(900)]
    docs = documents(spark, [*rows, rows[7], rows[7], (None, None, None)])
    taken = mixing.copies(docs)
    got = taken.collect()
    assert sorted(map(tuple, mixing.copies(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert sum(r["rows"] for r in got) == len(rows) + 3 and all(0 <= r["copies"] <= 3 for r in got)
    for source in ("a", "b", "c", None):
        part = [r for r in got if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] * r["rows"] for r in part) - part[0]["target"]) < 20
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    want = Counter({(r["doc_id"], r["source"]): r["copies"] * r["rows"] for r in got if r["copies"]})
    assert Counter((r["doc_id"], r["source"]) for r in mixed.collect()) == want
    assert mixing.copies(docs.limit(0)).isEmpty()


def test_shards_are_even_and_mostly_stable(spark):
    docs = documents(spark, [(i, f"text {i}", "a") for i in range(3000)] + [(None, None, None)] * 3 + [(5, "text 5", "a")] * 3)
    placed = {n: sharding.sharded(docs, n).collect() for n in (7, 8)}
    for n, rows in placed.items():
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        assert len(slots) == n and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    at = {r["doc_id"]: r["shard"] for r in placed[7]}
    moved = sum(at[r["doc_id"]] != r["shard"] for r in placed[8])
    assert moved < 3000 * 0.45
    assert sharding.sharded(docs.limit(0)).isEmpty()


def test_leaks_are_found_with_other_values_but_not_with_inconsistent_ones(spark):
    item = "A farmer named Alice sells 12 apples for 3 euros each and then Alice gives 12 pears to her friend in town"
    other = item.replace("Alice", "Bob").replace("12", "40")
    mixed_up = item.replace("Alice", "Bob", 1).replace("12", "40", 1)
    rows = [(1, f"Some words. {item} And more.", "a"), (2, f"Some words. {other} x", "a"), (3, f"Some words. {mixed_up} x", "a")]
    rows += [(4, item.upper(), "a"), (5, "a farmer sells apples in town and then goes home", "a"), (6, None, None), (7, "", "a")]
    docs = documents(spark, [*rows, rows[0]])
    items = spark.createDataFrame([(70, item), (70, item), (71, None), (72, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in leaks.benchmark_leaks(docs, items).collect()}
    assert set(found) >= {(1, 70), (2, 70), (3, 70), (4, 70)} and found[1, 70] == 0 and found[2, 70] == 4
    assert not {i for i, _ in found} & {5, 6, 7}
    assert not {1, 2, 3, 4} & {r["doc_id"] for r in leaks.without_leaks(docs, items).collect()}


def leaked(spark, texts, items):
    """Document and item numbers of the leaks, with words in common and changed ones."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.benchmark_leaks(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), items).collect()
    return {(r["doc_id"], r["item_id"]): (r["n_words"], r["n_changed"]) for r in found}


def test_same_words_leak_whatever_they_are(spark):
    sums = "Add 12 7 31 5 88 and 41 9 63 20 15 then 77 6 2"
    story = "A farmer named Alice sells 12 apples for 3 euros each and then Alice gives 12 pears to her friend in town"
    edited = story.replace("Alice", "Bob", 1).replace("12", "40", 1)
    other_sums = "Add 13 8 32 6 89 and 42 10 64 21 16 then 78 7 3"
    basket = "Here Alice picks 12 pears then 12 figs then 12 plums and keeps 12 nuts in a box"
    mixed_up = basket.replace("12", "{}").format(40, 41, 42, 43)
    found = leaked(spark, [f"so {x} ok" for x in (sums, edited, other_sums, mixed_up)], [sums, story, basket])
    assert found == {(0, 0): (16, 0), (1, 1): (16, 0)}


def test_a_phrase_of_all_items_pairs_no_text_with_all_of_them(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    phrase = "which of the following is the best answer"
    items = [f"{text(12)} {phrase} {text(12)}" for _ in range(300)]
    docs = [f"{text(30)} {phrase} {text(30)}" for _ in range(100)]
    docs[::10] = [f"{text(9)} {item} {text(9)}" for item in items[:10]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    pairs = leaks.candidates(documents(spark, [(i, t, "a") for i, t in enumerate(docs)]).select("doc_id", "text"), table)
    assert {tuple(r) for r in pairs.collect()} == {(10 * i, i) for i in range(10)}
    assert {key[:2] for key in leaked(spark, docs, items)} == {(10 * i, i) for i in range(10)}


def test_leaks_are_found_in_other_case(spark):
    item = "When Alice meets Robert near Lake Como they share 12 plums with Maria and Peter before Alice leaves"
    found = leaked(spark, [item.lower(), item.upper(), item.lower().replace("12", "30")], [item])
    assert found == {(0, 0): (18, 0), (1, 0): (18, 0), (2, 0): (18, 1)}


def test_leaks_are_found_if_a_changed_name_opens_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?"
    found = leaked(spark, ["An exercise. " + item.replace("Tom", "Bob"), "Tom has no apples. How many does Bob have?"], [item])
    assert found == {(0, 0): (15, 3)}


def test_short_items_are_found_whole_in_longer_documents(spark):
    items = [" ".join(f"q{i}x{k}" for k in range(5 + i % 8)) for i in range(64)]
    around = " ".join(f"v{k}" for k in range(30))
    cut = [x.rsplit(" ", 1)[0] for x in items]
    found = leaked(spark, [f"{around} {x} {around}" for x in items + cut], items)
    assert found == {(i, i): (5 + i % 8, 0) for i in range(64)}


def test_archives_give_back_every_page(spark, scratch):
    big = "<p>é " + "page " * 400
    pages = [(1, "http://a.example/x\ny", big), (2, None, big), (3, "http://b.example", "short"), (4, "http://b.example", "short")]
    pages += [(5, "u", None), (None, "u", "no id"), *((10 + i, f"http://c.example/{i}", f"{i} " * 900) for i in range(40))]
    made = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"file://{scratch}")
    rows = {r["page_id"]: r for r in archives.read_archives(made).collect()}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        body, r = (html or "").encode(), rows[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert r["payload"] == (None if i == 1 else body) and r["refers_to"] == (2 if i == 1 else None)
    path = next(os.path.join(scratch, f) for f in os.listdir(scratch) if f.endswith(".zst"))
    with open(path, "rb") as f:
        head = f.read()
    with open(f"{scratch}/cut.warc.zst", "wb") as f:
        f.write(head[:-9])
    with pytest.raises(Exception, match="cut off"):
        archives.read_archives(spark.createDataFrame([(f"file://{scratch}/cut.warc.zst",)], "archive string")).collect()


def test_archives_of_other_writers_are_read(spark, scratch):
    # Made-up records, as crawlers write them.
    sha1 = lambda x: hashlib.sha1(x).hexdigest()
    http = "application/http; msgtype="
    records = [
        ("warcinfo", "application/warc-fields", [], b"software: made up\r\n", b"software: made up\r\n"),
        ("request", http + "request", [], b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", b""),
        ("response", http + "response", ["WARC-Payload-Digest: sha1:" + sha1(b"body")], b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\nbody", b"body"),
        ("response", http + "response", ["WARC-Truncated: length"], b"HTTP/1.1 200 OK\r\nContent-Length: 900\r\n\r\nbo", b"bo"),
        ("response", http + "response", ["WARC-Payload-Digest: md5:abc"], b"HTTP/1.1 204 No Content\r\n\r\n", b""),
        ("metadata", "text/plain", [], b"", b""),
        ("revisit", http + "response", [], b"HTTP/1.1 304 Not Modified\r\n\r\n", None),
    ]
    packer = zstandard.ZstdCompressor()
    frames = []
    for kind, content, more, block, _ in records:
        head = [f"WARC/1.0\r\nWARC-Type: {kind}", f"Content-Type: {content}", f"Content-Length: {len(block)}", *more]
        frames.append(packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    with open(f"{scratch}/other.warc.zst", "wb") as f:
        f.write(b"".join(frames))
    got = archives.read_archives(spark.createDataFrame([(f"file://{scratch}/other.warc.zst",)], "archive string")).collect()
    assert [(r["record_type"], r["payload"]) for r in got] == [(kind, payload) for kind, *_, payload in records]
    assert all(r["payload_digest"] == (None if r["payload"] is None else sha1(r["payload"])) for r in got)
    damaged = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 40\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nab\r\n\r\n"
    with pytest.raises(ValueError, match="does not match"):
        archives.parse_record(damaged)


def test_personal_data_in_plain_and_other_forms(spark):
    hidden = "You can write an email to jane.doe{} (at) example (dot) org for more"
    rows = [(i, hidden.format(i), "a") for i in range(60)] + [(100 + i, f"mail bob{i}@example.com or call +1 (555) 010-99{i:02d} now", "a") for i in range(60)]
    rows += [(200, "version 1.2.3.4 and 999.1.1.1, card 4111 1111 1111 1111, not 4111 1111 1111 1112", "a"), (201, None, "a"), (202, "Meet at noon (at) last.", "a")]
    got = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.personal_data(documents(spark, rows)).collect()}
    assert got[0] == [("email", 26, 58)]
    assert [k for k, *_ in got[100]] == ["email", "phone"]
    assert [k for k, *_ in got[200]] == ["ip", "card"] and got[201] == got[202] == []


def test_toxicity_of_texts_with_altered_insults(spark):
    rng = random.Random(2)
    calm = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so", "li") for c in ("", "n", "st")]
    text = lambda *more: " ".join(rng.sample([rng.choice(calm) for _ in range(40)] + list(more), 40 + len(more)))
    bad = ["blockhead", "nitwit", "scoundrel"]
    rows = [(i, text(*([rng.choice(bad)] * (i % 3 == 0))), "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, rows), labels)
    new = [(0, text("block-head"), "a"), (1, text("nitwits"), "a"), (2, text("scoundrrel"), "a"), (3, text(), "a"), (4, None, "a"), (5, "", "a")]
    new += [(6, text("n.i.t.w.i.t"), "a"), (7, text("scoun*drel,"), "a"), (8, text("kara/nitwit/loso"), "a"), (9, text("ka-ra", "lo.so"), "a")]
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity(documents(spark, new), model).collect()}
    assert min(score[i] for i in (0, 1, 2, 6, 7, 8)) > 0.7 and max(score[i] for i in (3, 4, 5, 9)) < 0.3
    none = toxicity.learn(documents(spark, rows), labels.limit(0))
    assert {r["score"] for r in toxicity.toxicity(documents(spark, new), none).collect()} == {0.0}


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = [("Example.com", "block", "2024-01-01"), ("example.com", None, "2024-03-01"), ("example.com/safe/", "allow", "2024-01-15")]
    entries += [("b.example.net", "allow", "2024-01-01"), ("b.example.net", "block", "2024-01-01"), (None, "block", "2024-01-01")]
    entries = spark.createDataFrame(entries, "pattern string, verdict string, day string").selectExpr("pattern", "verdict", "to_timestamp(day) listed_at")
    asked = [
        ("http://www.example.com/a", "2023-12-31", None), ("http://www.example.com/a", "2024-01-01", "block"),
        ("http://example.com/safe/x?y", "2024-02-01", "allow"), ("http://example.com/safely", "2024-02-01", "block"),
        ("http://example.com/a", "2024-03-01", None), ("https://b.example.net:80", "2024-05-01", "block"),
        (None, "2024-05-01", None), ("not a url", "2024-05-01", None), ("http://example.com", None, None),
    ]
    captures = spark.createDataFrame([*asked, asked[1]], "url string, day string, want string").selectExpr("*", "to_timestamp(day) fetched_at")
    rows = url_lists.judge(captures, entries).collect()
    assert len(rows) == len(asked) + 1 and all(r["verdict"] == r["want"] for r in rows)


def test_shared_folder_is_set(spark):
    assert checkpoint_root(spark)


@pytest.mark.parametrize("copied", [10**6, 0])
def test_captures_are_judged_like_in_a_plain_search(spark, monkeypatch, copied):
    monkeypatch.setattr(url_lists, "COPIED_ROWS", copied)
    rng = random.Random(8)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "xa.com", "d.org", "com"]
    paths = ["", "/p", "/p/q", "/pq", "/r"]
    entries = sorted({(rng.choice(hosts) + rng.choice(paths), t): rng.choice(["block", "allow", None]) for t in range(0, 900, 7)}.items())
    # Half of the captures are of one address.
    captures = [(i, "http://a.com/p" if i % 2 else f"https://{rng.choice(hosts)}{rng.choice(paths)}?x=1", rng.randrange(1000)) for i in range(600)]

    def verdict(url, time):
        address = url.split("://")[1].split("?")[0]
        host = address.split("/")[0]
        latest = {p: v for (p, t), v in entries if t <= time}
        covers = lambda p: f"{address}/".startswith(f"{p}/") if "/" in p else f".{host}".endswith(f".{p}")
        met = [("/" in p, len(p), v, p) for p, v in latest.items() if v and covers(p)]
        return max(met)[2:] if met else (None, None)

    at = F.timestamp_seconds("t")
    listed = spark.createDataFrame([(p, v, t) for (p, t), v in entries], "pattern string, verdict string, t long")
    asked = spark.createDataFrame(captures, "id long, url string, t long").withColumn("fetched_at", at)
    got = url_lists.judge(asked, listed.withColumn("listed_at", at).drop("t")).collect()
    assert {r["id"]: (r["verdict"], r["pattern"]) for r in got} == {i: verdict(u, t) for i, u, t in captures}
    assert len(got) == len(captures) and len({r["verdict"] for r in got}) == 3
