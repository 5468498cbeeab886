"""Alignment of two tokenizers' tokens over the same texts, and how well token pairs agree corpus-wide.

Both tokenizers cut the same bytes, a space and the text.  Offsets at which
tokens of both end cut a text into groups, the smallest stretches that both can
spell.  Most groups are one token against one, in long runs in which the two
arrays of token ends agree at a fixed shift.  The search compares 1, 2, 4, ...
ends at the current shift and so jumps over such a run in a few steps.  What
differs is resolved token by token, which gives the next shift.

Each token of a group is linked with each token that the other side has there.  A
pair of ids is as well supported as there are documents that hold it linked.

Odd input: a null or empty text has no tokens, nor has one whose tokens do not
spell its bytes again (the piece model may alter characters).  Repeated rows are
separate documents.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import COPIED_ROWS, read_documents, stored
from rillet.llm.words import ranges
from rillet.session import ship_by_value

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts are aligned together up to about this many characters.
SLICE_CHARS = 1 << 20

# How byte-level vocabularies split texts before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level vocabulary file; special tokens are left out, so their strings are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.spelled[i] = text

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A piece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelled = [
            bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i) else self._model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=2)
def _tokenizers(folder: str | None, byte_file: str, piece_file: str) -> tuple[ByteTokens, PieceTokens]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return ByteTokens(os.path.join(folder, byte_file)), PieceTokens(os.path.join(folder, piece_file))


def inner_tokens(x: list[int], y: list[int]) -> tuple[list[int], list[int]]:
    """Tokens of each side that end where none of the other side does.

    ``x`` and ``y`` are rising end offsets with the same last one.
    """
    i, j, inner_x, inner_y = 0, 0, [], []
    while i < len(x):
        size = 1
        while i < len(x) and x[i : i + size] == y[j : j + size]:
            i, j, size = i + size, j + size, 2 * size
        while size > 1 and i < len(x):
            size //= 2
            if x[i : i + size] == y[j : j + size]:
                i, j = i + size, j + size
        if i >= len(x):
            break
        a, b = x[i], y[j]
        while a != b:
            if a < b:
                inner_x.append(i)
                i += 1
                a = x[i]
            else:
                inner_y.append(j)
                j += 1
                b = y[j]
        i, j = i + 1, j + 1
    return inner_x, inner_y


class Aligner:
    """Aligns batches of texts; ``width`` is the factor of the first id in a pair's code."""

    def __init__(self, first, second):
        self.sides = first, second
        self.width = len(second.spelled)
        self._sizes = [np.array([len(b) for b in s.spelled]) for s in self.sides]
        # Each id as text, followed by what separates it from the next one.
        marks = [f"{i}{mark}" for s, end in zip(self.sides, "|;", strict=True) for mark in ("," + end) for i in range(len(s.spelled))]
        self._texts = np.array(marks, dtype=object)

    def __call__(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text: numbers of tokens, groups and links, the groups in writing, and the pairs with how often each is linked."""
        n = len(texts)
        full = [i for i, t in enumerate(texts) if t]
        both = [side.encode([texts[i] for i in full]) for side in self.sides]
        spells = lambda side, ids, raw: b"".join(map(side.spelled.__getitem__, ids)) == raw
        sound = [k for k, i in enumerate(full) if all(spells(s, ids[k], b" " + texts[i].encode()) for s, ids in zip(self.sides, both, strict=True))]
        rows = np.array([full[k] for k in sound], dtype=np.int64)
        out = {name: np.zeros(n, dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
        out |= {"groups": [""] * n, "pairs": np.zeros(0, np.int64), "times": np.zeros(0, np.int64)}
        if not len(rows):
            return out
        ids, counts, ends, inner = [], [], [], []
        for tokens, size in zip(both, self._sizes, strict=True):
            counts.append(np.array([len(tokens[k]) for k in sound]))
            ids.append(np.concatenate([np.array(tokens[k], dtype=np.int64) for k in sound]))
            ends.append(np.cumsum(size[ids[-1]]))
        # Texts end at common offsets, so they are aligned as one.
        inner = inner_tokens(ends[0].tolist(), ends[1].tolist())
        last, group, heads = [], [], []
        for mine, within in zip(ids, inner, strict=True):
            closes = np.ones(len(mine), dtype=bool)
            closes[within] = False
            last.append(closes)
            group.append(np.cumsum(closes) - closes)
            heads.append(np.concatenate(([0], np.flatnonzero(closes) + 1)))
        doc = np.repeat(np.arange(len(rows)), counts[0])[last[0]]
        each = [np.diff(h) for h in heads]
        out["n_a"][rows], out["n_b"][rows] = counts
        out["n_groups"][rows] = np.bincount(doc, minlength=len(rows))
        links = np.concatenate(([0], np.cumsum(each[0] * each[1])))
        borders = np.concatenate(([0], np.cumsum(out["n_groups"][rows])))
        out["n_links"][rows] = np.diff(links[borders])
        for row, text in zip(rows, self._written(ids, last, group, heads, counts), strict=True):
            out["groups"][row] = text
        code, times = self._pairs(ids, group, each, heads)
        of, pair, times = doc[code[0]], code[1], times
        key = of * (len(self.sides[0].spelled) * self.width) + pair
        key, place = np.unique(key, return_inverse=True)
        out["times"] = np.bincount(place, weights=times, minlength=len(key)).astype(np.int64)
        of, out["pairs"] = np.divmod(key, len(self.sides[0].spelled) * self.width)
        out["n_pairs"][rows] = np.bincount(of, minlength=len(rows))
        return out

    def _written(self, ids, last, group, heads, counts) -> Iterator[str]:
        """``a1,a2|b1;a3|b2`` for each text."""
        total = len(ids[0]) + len(ids[1])
        which = np.empty(total, dtype=np.int64)
        which[np.arange(len(ids[0])) + heads[1][group[0]]] = ids[0] + len(self.sides[0].spelled) * last[0]
        which[np.arange(len(ids[1])) + heads[0][group[1] + 1]] = ids[1] + self.width * last[1] + 2 * len(self.sides[0].spelled)
        parts, at = self._texts[which].tolist(), 0
        for size in (counts[0] + counts[1]).tolist():
            yield "".join(parts[at : at + size])[:-1]
            at += size

    def _pairs(self, ids, group, each, heads):
        """Linked pairs as (group, code) with how often; a pair may come more than once."""
        single = (each[0] == 1) & (each[1] == 1)
        of = np.flatnonzero(single)
        code, times = ids[0][heads[0][of]] * self.width + ids[1][heads[1][of]], np.ones(len(of), dtype=np.int64)
        seen = []
        for mine, g, side in zip(ids, group, self.sides, strict=True):
            many = ~single[g]
            key, often = np.unique(g[many] * len(side.spelled) + mine[many], return_counts=True)
            seen.append((*np.divmod(key, len(side.spelled)), often))
        (ga, a, ta), (gb, b, tb) = seen
        left, right = (np.searchsorted(gb, ga, side=s) for s in ("left", "right"))
        x, y = np.repeat(np.arange(len(ga)), right - left), ranges(left, right - left)
        return (np.concatenate((of, ga[x])), np.concatenate((code, a[x] * self.width + b[y]))), np.concatenate((times, ta[x] * tb[y]))


def _aligned(folder: str | None, byte_file: str, piece_file: str):
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*_tokenizers(folder, byte_file, piece_file))
        for batch in batches:
            texts = batch.column(2)
            sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if end == start:
                    continue
                found = align(texts.slice(start, end - start).to_pylist())
                ends = np.concatenate(([0], np.cumsum(found["n_pairs"]))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(found[k])) for k in ("pairs", "times")]
                columns = [batch.column(i).slice(start, end - start) for i in (0, 1)]
                columns += [pa.array(found[k]) for k in names] + [pa.array(found["groups"], pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", *names, "groups", "pairs", "times"])

    return run


def alignments(docs: DataFrame, folder: str | None = None, byte_file: str = BYTE_FILE, piece_file: str = PIECE_FILE) -> DataFrame:
    """Tokens of both vocabularies and their common groups for every row of ``docs`` (doc_id, text).

    ``folder`` holds the two files and must be readable by all executors; by
    default it is the one that TOKENIZER_DIR names there.  Columns: row (a number
    of its own), doc_id, n_a, n_b, n_groups, n_links, groups (ids written as
    ``a1,a2|b1;a3|b2``), pairs (different linked pairs, coded) and times (how
    often each is linked).
    """
    shape = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(_aligned(folder, byte_file, piece_file), shape)


def pair_support(found: DataFrame, width: int) -> DataFrame:
    """For every linked pair: pair, n_docs (documents that hold it) and best (no pair of its first id has more)."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    same_first = Window.partitionBy(F.floor(F.col("pair") / width))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_first))


def link_support(found: DataFrame, width: int, copied: int = COPIED_ROWS) -> DataFrame:
    """Per row of stored alignments: n_best (links with their first id's best pair) and count_sum (documents of all links).

    The pairs in most documents, about ``copied`` of them, are copied to all
    executors, so frequent pairs cause no shuffle.  The rare rest is joined by one.
    """
    support = stored(pair_support(found, width), "pair_support")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    summed = lambda joined: joined.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    total = support.count()
    if total <= copied:
        return summed(links.join(F.broadcast(support), "pair"))
    border = support.agg(F.percentile_approx("n_docs", 1 - copied / total, 100_000)).first()[0]
    often, rare = support.filter(F.col("n_docs") > border), support.filter(F.col("n_docs") <= border)
    rest = links.join(F.broadcast(often.select("pair")), "pair", "left_anti").join(rare, "pair")
    parts = summed(links.join(F.broadcast(often), "pair")).unionByName(summed(rest))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Token, group and link counts of every document, the digest of its groups, and how well its links are supported."""
    found = alignments(read_documents(spark, root))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    support = link_support(found, len(_tokenizers(None, BYTE_FILE, PIECE_FILE)[1].spelled))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    return found.select("row", "doc_id", *counts, "groups_sha256").join(support, "row", "left").select(
        "doc_id", *counts, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )


ship_by_value(__name__)
