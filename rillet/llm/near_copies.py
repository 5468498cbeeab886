"""Similarity join of documents on the Jaccard index of their five-word grams.

Texts meet in a bucket when one band of their MinHash signatures agrees; the
number of bands and rows follows from the wanted recall at the threshold.
Texts that share buckets, directly or through others, form a candidate group.
A group that fits one task is checked there, all pairs on their full gram sets.
In a large corpus chance meetings chain unlike texts into groups of any size;
such a group is taken apart into its buckets again, so that only texts which
share a band are compared and the work grows with the number of texts.  What is
still too large, a group or a bucket of thousands of copies, is split into
blocks, and a task holds two blocks at most.  Tasks return link counts and one
edge per text, never the pairs themselves, and classes follow from checked
links alone.

Equal texts are joined before any of this and carried as one text, known by a
64-bit hash.  Odd input: null and empty texts are equal texts.  A text of
fewer than five words has no gram and links to its equals only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.tables import copied_if_small, read_documents, stored
from rillet.llm.words import Hasher, inside_text, mix, slices
from rillet.session import ship_by_value

GRAM = 5
THRESHOLD = 0.8
# Share of the pairs exactly at the threshold that meet in at least one bucket.
RECALL = 0.9999
# A signature has at most this many hashes.
MOST_HASHES = 128
# A block of a candidate group holds about this many texts and bytes.
BLOCK_TEXTS = 1500
BLOCK_BYTES = 6 << 20
# Meetings of texts are copied to all executors up to this many rows; a row may hold all bands of a text.
COPIED_MEETINGS = 200_000
# Gram columns compared at a time.
_COLUMNS = 4096


def band_plan(threshold: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective plan of at most ``most`` hashes that reaches ``recall``."""
    plans = [(1, 1)]
    for rows in range(1, 33):
        miss = 1 - threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log(miss)) if miss > 0 else 1
        if bands * rows <= most:
            plans.append((bands, rows))
    return plans[-1]


def _sketch(bands: int, rows: int):
    """MinHash bands of each text: nulls where it has no gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        turns = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for row, after, data, bounds in slices(batch.column(2)):
                words = hasher.words(data, bounds)
                ok = inside_text(words, GRAM)
                grams = hasher.windows(words.code, GRAM)[ok]
                held = np.maximum(words.counts() - GRAM + 1, 0)
                full = np.flatnonzero(held)
                out = np.zeros((len(full), bands), dtype=np.uint64)
                if len(full):
                    heads = (np.cumsum(held) - held)[full]
                    for i, turn in enumerate(turns):
                        low = np.minimum.reduceat(grams * turn, heads)
                        out[:, i // rows] = mix(out[:, i // rows] + low + turn)
                ends = np.cumsum(np.where(held > 0, bands, 0))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(out.ravel().view(np.int64))
                )
                kept = [batch.column(i).slice(row, after - row) for i in (0, 1)]
                size = pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([*kept, size, lists], names=["doc_id", "text_id", "size", "bands"])

    return run


def _links(threshold: float):
    """Compare the texts of one block, or those of two blocks with each other, on their gram sets.

    Pairs that agree in one of their ``earlier`` bands are left to the bucket of that band.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node = group["text_id"].to_numpy()
        _, once = np.unique(node, return_index=True)
        group, node = group.take(once), node[once]
        left = group["block"].to_numpy() == group["low"].to_numpy()
        alone = bool((group["low"].to_numpy() == group["high"].to_numpy()).all())
        hasher, texts, codes, row = Hasher(), [], [], 0
        for row, _, data, bounds in slices(group["text"].combine_chunks()):
            words = hasher.words(data, bounds)
            ok = inside_text(words, GRAM)
            codes.append(hasher.windows(words.code, GRAM)[ok])
            texts.append(words.text_of_word()[: len(ok)][ok] + row)
        _, gram = np.unique(np.concatenate(codes), return_inverse=True)
        wide = int(gram.max()) + 1 if len(gram) else 1
        pairs = np.unique(np.concatenate(texts) * wide + gram)
        text, gram = pairs // wide, pairs % wide
        size = np.bincount(text, minlength=len(node)).astype(np.float32)
        shared = np.bincount(gram, minlength=wide) > 1
        column = np.cumsum(shared) - 1
        text, gram = text[shared[gram]], column[gram[shared[gram]]]
        order = np.argsort(gram, kind="stable")
        text, gram = text[order], gram[order]
        ours, theirs = (np.arange(len(node)),) * 2 if alone else (np.flatnonzero(left), np.flatnonzero(~left))
        common = np.zeros((len(ours), len(theirs)), dtype=np.float32)
        for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, _COLUMNS):
            a, b = np.searchsorted(gram, (start, start + _COLUMNS))
            has = np.zeros((len(node), _COLUMNS), dtype=np.float32)
            has[text[a:b], gram[a:b] - start] = 1
            common += has[ours] @ has[theirs].T
        union = size[ours][:, None] + size[theirs][None, :] - common
        linked = (common >= threshold * union - 1e-3) & (union > 0)
        earlier = group["earlier"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        for band in earlier.T:
            linked &= band[ours][:, None] != band[theirs][None, :]
        if alone:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(node), dtype=np.int64)
        links[ours] += linked.sum(axis=1)
        if not alone:
            links[theirs] += linked.sum(axis=0)
        root = np.arange(len(node))
        while True:
            low = root.copy()
            big = len(node)
            if linked.any():
                low[ours] = np.minimum(low[ours], np.where(linked, root[theirs][None, :], big).min(axis=1))
                low[theirs] = np.minimum(low[theirs], np.where(linked, low[ours][:, None], big).min(axis=0))
            low = low[low]
            if (low == root).all():
                break
            root = low
        some = links > 0
        return pa.table({"text_id": node[some], "links": links[some], "root": node[root[some]]})

    return run


def _blocks() -> Column:
    """Number of blocks for the texts of a group, from their count and sizes."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int")


def meetings(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Where each text of a candidate group is compared with others.

    ``sketches`` has doc_id, text_id, size and bands; ``members`` text_id, first
    (the doc_id whose row stands for the text), size and label (its group).
    Returns text_id, first, label, bucket, blocks and earlier.  A group of one
    block meets as a whole (bucket null), a larger one as a whole or in its
    buckets, whichever copies fewer bytes.  ``earlier`` holds the text's bands
    before that of the bucket.
    """
    copied = (F.sum("size") * _blocks()).alias("copied")
    groups = stored(members.groupBy("label").agg(_blocks().alias("blocks"), copied), "groups")
    large = members.join(groups.filter("blocks > 1"), "label").select(F.col("text_id").alias("node"), "first", "label")
    large = stored(large, "large_groups")
    same = (sketches.text_id == large.node) & sketches.doc_id.eqNullSafe(large["first"])
    banded = sketches.join(copied_if_small(large), same).select(
        "text_id", "first", "label", "size", "bands", F.posexplode("bands").alias("place", "bucket")
    )
    buckets = banded.groupBy("label", "bucket").agg(
        _blocks().alias("blocks"), copied, (F.min("text_id") != F.max("text_id")).alias("shared")
    )
    buckets = stored(buckets.filter("shared"), "buckets")
    apart = buckets.groupBy("label").agg(F.sum("copied").alias("in_buckets")).join(groups, "label")
    apart = stored(apart.filter("in_buckets < copied").select("label"), "groups_apart")
    whole = members.join(apart, "label", "left_anti").join(groups, "label").select(
        "text_id", "first", "label", F.lit(None).cast("long").alias("bucket"), "blocks", F.array().cast("array<bigint>").alias("earlier")
    )
    split = banded.join(buckets.join(apart, "label").select("label", "bucket", "blocks"), ["label", "bucket"]).select(
        "text_id", "first", "label", "bucket", "blocks", F.slice("bands", F.lit(1), F.col("place")).alias("earlier")
    )
    return whole.union(split)


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Class and link count of every document.

    Columns: doc_id, class_id (smallest doc_id of all documents that can be
    reached over links or equal texts), n_links (different texts at
    ``threshold`` or above), n_copies (other rows with an equal text), text_id
    (hash of the text).  One row per row of ``docs`` (doc_id, text).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    shape = "doc_id bigint, text_id bigint, size bigint, bands array<bigint>"
    sketches = stored(texts.mapInArrow(_sketch(*band_plan(threshold, recall)), shape), "sketches")
    distinct = stored(
        sketches.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"), F.max("size").alias("size")),
        "texts",
    )
    one_each = sketches.join(distinct, (sketches.text_id == distinct.text_id) & sketches.doc_id.eqNullSafe(distinct["first"]))
    banded = one_each.select(sketches.text_id, F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("text_id").alias("lead"), F.max("text_id").alias("other"))
    met = met.filter("lead != other").select("band", "lead")
    # One edge per text, to its smallest lead; its other leads join that one and are mostly shared with other texts.
    leads = banded.join(met, "band").groupBy("text_id").agg(F.collect_set("lead").alias("leads"))
    ends = F.explode(F.array_append("leads", F.col("text_id"))).alias("a")
    groups = components(leads.select(ends, F.array_min("leads").alias("b")).distinct())
    members = groups.join(distinct, groups.node == distinct.text_id).select("text_id", "first", "size", "label")
    met = stored(meetings(sketches, stored(members, "members")), "meetings")
    found = texts.join(copied_if_small(met, COPIED_MEETINGS), "text_id").filter(F.col("doc_id").eqNullSafe(F.col("first")))
    found = found.withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    dealt = found.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text_id", "text", "label", "bucket", "earlier", "block",
        F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
    )
    links = "text_id bigint, links bigint, root bigint"
    checked = dealt.groupBy("label", "bucket", "low", "high").applyInArrow(_links(threshold), links)
    checked = stored(checked, "links")
    linked = components(checked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    counts = checked.groupBy("text_id").agg(F.sum("links").alias("links"))
    classed = distinct.join(linked, distinct.text_id == linked.node, "left").select(
        "text_id", "first", "rows", F.coalesce("label", "text_id").alias("label")
    )
    named = classed.filter(F.col("label").isNotNull()).groupBy("label").agg(F.min("first").alias("class_id"))
    known = stored(
        classed.join(named, "label").join(counts, "text_id", "left").select(
            "text_id", "class_id", F.coalesce("links", F.lit(0)).alias("n_links"), (F.col("rows") - 1).alias("n_copies")
        ),
        "classes",
    )
    return sketches.select("doc_id", "text_id").join(known, "text_id").select("doc_id", "class_id", "n_links", "n_copies", "text_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, that with the smallest ``doc_id``; columns stay as they are."""
    classes = near_copies(docs)
    extra = classes.filter(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "text_id").distinct()
    extra = stored(extra.select(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text")), "extra")
    same = docs["doc_id"].eqNullSafe(extra["__id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == extra["__text"])
    return docs.join(copied_if_small(extra), same, "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class, number of links and number of equal copies of every document."""
    return near_copies(read_documents(spark, root)).select("doc_id", "class_id", "n_links", "n_copies")


ship_by_value(__name__)
