"""Removal of repeated passages by lookup of word windows.

Every run of ``window`` words is looked up in the text that comes before it in
the corpus.  Neighbouring runs found at one earlier place make a factor.  The
words of all factors are cut from the text; the earliest occurrence of a
passage stays.

The reference text is indexed in blocks spread over the cluster.  Each window
of words belongs to the block of its smallest five-word gram, so equal windows
always meet in one block and neighbouring windows travel as one row.  Windows
that repeat within a batch of documents are settled before the shuffle, so a
passage that stands in a third of all documents reaches its block once per
batch.  A frequent phrase with ever other text around it would still fill one
block.  Such grams are estimated from a sample of the documents, and their
windows are spread over several blocks by the window's own code.  The sample
decides where windows meet and never whether they do.  A passage put together from several earlier places is cut as far as
its windows each stand at one of them.

Odd input: a null or empty text has no words and no factor; texts under
``window`` words are kept whole.  A null ``doc_id`` counts as the smallest.
Rows that share a ``doc_id`` are versions of one document: a span found in one
is cut from all, and equal windows at the same place in them are no repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read_documents
from rillet.llm.words import Hasher, Words, inside_text, mix, ranges, slices
from rillet.session import ship_by_value

# A passage counts as repeated from this many words on.
WINDOW = 20
# Grams of this many words decide which block of the index a window belongs to.
GRAM = 5
# Bytes of a window's code that travel beside the code of its gram.
_CODE_BYTES = 6

# A block should hold no more windows than this, so that one task can keep its different ones in memory.
BLOCK_WINDOWS = 1_000_000
# Share of the documents from which the sizes of blocks are estimated, and how many grams are split at most.
SAMPLED = 0.01
SPLIT_GRAMS = 200_000

_NO_ID = np.iinfo(np.int64).min
_PIECE = "block bigint, doc bigint, start int, found int, codes binary"
_FACTOR = "doc bigint, start int, length int, source_doc bigint, source_start int"


def _leftmost_smallest(x: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` entries: the place of its smallest entry, the first one if tied."""
    place, value, reach = np.arange(len(x)), x, 1
    while reach < size:
        step = min(reach, size - reach)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = np.where(right, value[step:], value[:-step])
        reach += step
    return place


def _pieces(words: Words, ids: np.ndarray, hasher: Hasher, window: int) -> tuple[np.ndarray, ...] | None:
    """All windows of a slice: code, block, document and start, in order of document and start."""
    code = hasher.windows(words.code, window)
    keep = np.flatnonzero(inside_text(words, window))
    if not len(keep):
        return None
    gram = hasher.windows(words.code, GRAM)
    at = _leftmost_smallest(gram, window - GRAM + 1)[keep]
    text = words.text_of_word()[keep]
    return code[keep], gram[at], ids[text], keep - words.first[text]


def _emit(block, doc, start, code, found) -> Iterator[pa.RecordBatch]:
    """Rows of neighbouring windows of one block; windows found earlier become factors without codes."""
    if not len(doc):
        return
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (
        (doc[1:] != doc[:-1])
        | (start[1:] != start[:-1] + 1)
        | (found[1:] != found[:-1])
        | (~found[1:] & (block[1:] != block[:-1]))
    )
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(doc)))
    known = found[head]
    shown = np.repeat(~known, size)
    raw = np.ascontiguousarray(code[shown].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES])
    bounds = np.concatenate(([0], np.cumsum(np.where(known, 0, size) * _CODE_BYTES))).astype(np.int32)
    codes = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    place = np.where(known, mix(doc[head].astype(np.uint64)), block[head]).view(np.int64)
    columns = [
        pa.array(place),
        pa.array(doc[head]),
        pa.array(start[head].astype(np.int32)),
        pa.array(np.where(known, size, 0).astype(np.int32)),
        codes,
    ]
    yield pa.RecordBatch.from_arrays(columns, names=["block", "doc", "start", "found", "codes"])


def _index_entries(window: int, grams: np.ndarray, parts: np.ndarray):
    """Windows of each batch of documents, those that repeat in a slice already settled.

    The windows of ``grams`` (sorted) are spread over as many blocks as ``parts`` says.
    """

    def spread(block: np.ndarray, code: np.ndarray) -> np.ndarray:
        if not len(grams):
            return block
        at = np.minimum(np.searchsorted(grams, block), len(grams) - 1)
        return np.where(grams[at] == block, mix(block ^ mix(code % parts[at])), block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for row, after, data, bounds in slices(batch.column(1), 4 << 20):
                got = _pieces(hasher.words(data, bounds), ids[row:after], hasher, window)
                if got is None:
                    continue
                code, block, doc, start = got
                block = spread(block, code)
                order = np.lexsort((start, doc)) if (np.diff(ids[row:after]) < 0).any() else slice(None)
                code, block, doc, start = code[order], block[order], doc[order], start[order]
                _, first, same = np.unique(code, return_index=True, return_inverse=True)
                source = first[same]
                found = (doc[source] != doc) | (start[source] != start)
                yield from _emit(block, doc, start, code, found)

    return run


def _factor_batch(doc, start, length, source_doc, source_start) -> pa.RecordBatch:
    columns = [
        pa.array(doc),
        pa.array(start.astype(np.int32)),
        pa.array(length.astype(np.int32)),
        pa.array(source_doc),
        pa.array(source_start.astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc", "start", "length", "source_doc", "source_start"])


def _factors(window: int):
    """Look up each window in its block and merge neighbours with one source into factors.

    Rows arrive sorted by block, document and start, so the first sight of a
    window is its earliest place.  Between batches only the windows of the
    block at the border are remembered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            block, doc, start, found = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            known = found > 0
            if known.any():
                where = np.flatnonzero(known)
                none = np.full(len(where), -1)
                yield _factor_batch(doc[where], start[where], found[where] + window - 1, none, none)
            rows = np.flatnonzero(~known)
            if not len(rows):
                continue
            codes = batch.column(4).take(pa.array(rows))
            bounds = np.frombuffer(codes.buffers()[1], dtype=np.int32)[codes.offset : codes.offset + len(codes) + 1]
            size = np.diff(bounds) // _CODE_BYTES
            wide = np.zeros((int(size.sum()), 8), dtype=np.uint8)
            raw = np.frombuffer(codes.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
            wide[:, :_CODE_BYTES] = raw.reshape(-1, _CODE_BYTES)
            code = wide.view("<u8").ravel()
            of_row = np.repeat(rows, size)
            w_block, w_doc = block[of_row], doc[of_row]
            w_start = ranges(start[rows].astype(np.int64), size)
            key = mix(w_block.view(np.uint64)) ^ code
            _, first, same = np.unique(key, return_index=True, return_inverse=True)
            source = first[same]
            from_doc, from_start = w_doc[source], w_start[source]
            if last is not None and w_block[0] == last and len(seen[0]):
                border = np.flatnonzero(w_block == last)
                at = np.minimum(np.searchsorted(seen[0], key[border]), len(seen[0]) - 1)
                old = seen[0][at] == key[border]
                from_doc[border[old]], from_start[border[old]] = seen[1][at[old]], seen[2][at[old]]
            else:
                seen = tuple(x[:0] for x in seen)
            fresh = (w_block == w_block[-1]) & (source == np.arange(len(key)))
            if last != w_block[-1]:
                seen = tuple(x[:0] for x in seen)
            elif len(seen[0]):
                fresh &= (from_doc == w_doc) & (from_start == w_start) & ~np.isin(key, seen[0])
            last = w_block[-1]
            keys, docs, starts = (np.concatenate(x) for x in zip(seen, (key[fresh], w_doc[fresh], w_start[fresh])))
            order = np.argsort(keys)
            seen = keys[order], docs[order], starts[order]
            hit = np.flatnonzero((from_doc != w_doc) | (from_start != w_start))
            if not len(hit):
                continue
            shift = from_start[hit] - w_start[hit]
            new = np.ones(len(hit), dtype=bool)
            new[1:] = (
                (of_row[hit[1:]] != of_row[hit[:-1]])
                | (np.diff(hit) != 1)
                | (from_doc[hit[1:]] != from_doc[hit[:-1]])
                | (shift[1:] != shift[:-1])
            )
            head = np.flatnonzero(new)
            count = np.diff(np.append(head, len(hit)))
            at = hit[head]
            yield _factor_batch(w_doc[at], w_start[at], count + window - 1, from_doc[at], from_start[at])

    return run


def crowded_grams(docs: DataFrame, window: int, most: int, sampled: float) -> tuple[np.ndarray, np.ndarray]:
    """Grams that more than ``most`` windows belong to, as estimated from a share of ``docs``, and blocks for each."""
    none = np.zeros(0, np.uint64)
    pieces = docs.sample(sampled, seed=1).mapInArrow(_index_entries(window, none, none), _PIECE).where("found = 0")
    windows = F.sum(F.octet_length("codes")) / (_CODE_BYTES * sampled)
    sizes = pieces.groupBy("block").agg(windows.alias("n")).where(F.col("n") > most)
    rows = sizes.orderBy(F.desc("n"), "block").limit(SPLIT_GRAMS).collect()
    grams = np.array([r["block"] for r in rows], dtype=np.int64).view(np.uint64)
    parts = np.array([-(-r["n"] // most) for r in rows]).astype(np.uint64)
    order = np.argsort(grams)
    return grams[order], parts[order]


def indexed_windows(docs: DataFrame, window: int, most: int = BLOCK_WINDOWS, sampled: float = SAMPLED) -> DataFrame:
    """Runs of neighbouring windows with the block of the index that each run belongs to."""
    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(_index_entries(window, *crowded_grams(texts, window, most, sampled)), _PIECE)


def repeated_factors(docs: DataFrame, window: int = WINDOW, most: int = BLOCK_WINDOWS, sampled: float = SAMPLED) -> DataFrame:
    """Factors of at least ``window`` words that each document shares with earlier text.

    Columns: doc, start (word position), length (words), source_doc and
    source_start (an earlier place; -1 where it lies in the same batch).
    ``docs`` has doc_id and text.
    """
    blocks = indexed_windows(docs, window, most, sampled).repartition("block").sortWithinPartitions("block", "doc", "start")
    return blocks.mapInArrow(_factors(window), _FACTOR)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of each text that its spans cover."""
    hasher = Hasher()
    for batch in batches:
        spans = batch.column(2)
        for row, after, data, bounds in slices(batch.column(1)):
            words = hasher.words(data, bounds)
            count = words.counts()
            gone = np.zeros(len(words.code), dtype=bool)
            for i in range(row, after):
                if spans[i].is_valid:
                    base, end = words.first[i - row], words.first[i - row + 1]
                    pairs = spans.slice(i, 1).flatten()
                    starts, lengths = (pairs.field(k).to_numpy() for k in (0, 1))
                    edge = np.zeros(end - base + 1, dtype=np.int64)
                    np.add.at(edge, np.minimum(starts, end - base), 1)
                    np.add.at(edge, np.minimum(starts + lengths, end - base), -1)
                    gone[base:end] = np.cumsum(edge)[:-1] > 0
            left = np.flatnonzero(~gone)
            # Each kept word is copied with the byte after it, which then becomes the joining space.
            size = words.end[left] - words.start[left] + 1
            out = np.append(data, np.uint8(32))[ranges(words.start[left], size)]
            stop = np.cumsum(size)
            out[stop - 1] = 32
            stop = np.concatenate(([0], stop))[np.searchsorted(left, words.first)]
            body = out.tobytes()
            kept = [body[a : max(a, b - 1)].decode() for a, b in zip(stop[:-1], stop[1:])]
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
            columns = [batch.column(0).slice(row, after - row), pa.array(count), pa.array(removed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = WINDOW, most: int = BLOCK_WINDOWS, sampled: float = SAMPLED) -> DataFrame:
    """Each document with its repeated passages cut.

    Columns: doc_id, n_words, n_removed, kept (the remaining words joined by
    one space).  One row per row of ``docs``.
    """
    spans = (
        repeated_factors(docs, window, most, sampled)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"))
    joined = keyed.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words cut as repeats, and the digest of what stays."""
    cut = without_repeats(read_documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
