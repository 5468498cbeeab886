"""Search for benchmark questions in documents, also with other numbers and names.

Both sides are reduced to templates: words in lower case without punctuation,
with numbers, units after a number, and names replaced by one placeholder per
kind.  Since capitals may be lost or added in a copy, the words are also read
without placeholders for names, and without any.  Of each reading of an item
some five-word windows are picked, so that any 13 words in a row hold one, and
so does every shorter item.  Those that the fewest items hold are preferred, so
that a phrase of many items ("which of the following") pairs no text with all
of them.  A hash join with all windows of the documents names candidates.  Each candidate pair is then compared word by word.  It is
a leak if at least 13 words in a row (or the whole item) are the same, whatever
they are.  It is also one if as many template words in a row agree, at least
half of them plain words, and the slots are consistent: wherever the item
repeats a value, the document repeats one too, and never one value for two.

A name is a word whose first letter alone is a capital.  One that opens a
sentence may be a name or not, so both are tried.  Odd input: null and empty
texts match nothing, nor does an item of fewer than five words.  A document
without id is not searched, and so is always kept.  Repeated rows of one document
or item count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import copied_if_small, read, read_documents, stored
from rillet.llm.words import Hasher, Words, inside_text, mix, ranges, slices
from rillet.session import ship_by_value

GRAM = 5
# Template words in a row that make a leak; shorter items must match whole.
RUN = 13

# Units of measure and money that may follow a number.
UNITS = (
    "mm cm m km inch inches feet miles mg g kg t grams kilograms tons ml l litres liters s min h ms seconds minutes "
    "hours days weeks months years percent euro euros eur dollar dollars usd cents pounds degrees kmh mph watts volts"
).split()

_PLAIN, _NUMBER, _UNIT, _NAME = range(4)
# Stands for a window that is not searched for.
_NOTHING = np.iinfo(np.uint64).max
# Word pairs compared at a time, to bound memory.
_CELLS = 1 << 20
# Windows of documents are held against so many bits of the items' codes before the join.
_MARK_BITS = 22


def _byte_table() -> np.ndarray:
    """Lower-case letters and digits as they are, other ASCII as spaces."""
    table = np.arange(256, dtype=np.uint8)
    for b in range(128):
        table[b] = ord(chr(b).lower()) if chr(b).isalnum() else 32
    return table


class Templates:
    """Turns texts into template words."""

    def __init__(self) -> None:
        self.hasher = Hasher()
        self._lower = _byte_table()
        self._stop = np.isin(np.arange(256), list(b".!?:\n\r"))
        text = " ".join(UNITS).encode()
        self._units = np.sort(self.hasher.words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).code)

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words, the kind of each word, and the kind if words that open a sentence are judged like others."""
        low = self._lower[data]
        if (data == 0xC3).any():
            # The second byte of the Latin capitals À to Þ in UTF-8.
            wide = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
            low[wide] += 0x20
        words = self.hasher.words(low, bounds)
        kind = np.zeros(len(words.code), dtype=np.int8)
        if not len(kind):
            return words, kind, kind
        digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57), dtype=np.int32)))
        kind[digits[words.end] - digits[words.start] == words.end - words.start] = _NUMBER
        after = np.flatnonzero(kind[:-1] == _NUMBER) + 1
        kind[after[np.isin(words.code[after], self._units) & (kind[after] == _PLAIN)]] = _UNIT
        # Capitalised: the first letter alone is a capital, so shouted text keeps its words.
        raised = data != low
        capitals = np.concatenate(([0], np.cumsum(raised, dtype=np.int32)))
        first = words.start + (data[words.start] == 0xC3)
        capital = np.flatnonzero((capitals[words.end] - capitals[words.start] == 1) & raised[first])
        stops = np.concatenate(([0], np.cumsum(self._stop[data], dtype=np.int32)))
        before = np.concatenate(([0], words.end[:-1]))
        opening = stops[words.start[capital]] > stops[before[capital]]
        opening |= np.isin(capital, words.first[:-1])
        wide = kind.copy()
        wide[capital] = _NAME
        kind[capital[~opening]] = _NAME
        return words, kind, wide

    def windows(self, words: Words, kind: np.ndarray, wide: np.ndarray) -> list[np.ndarray]:
        """Codes of the five-word windows by their first word, for each way to read the words."""
        out, ok = [], inside_text(words, GRAM)
        for slots in (np.zeros_like(kind), np.where(kind == _NUMBER, kind, _PLAIN), kind, wide):
            gram = self.hasher.windows(np.where(slots == _PLAIN, words.code, slots.astype(np.uint64)), GRAM)
            # Windows of nothing but placeholders stand in too many texts to tell any apart.
            plain = np.concatenate(([0], np.cumsum(slots == _PLAIN)))
            gram[~ok | (plain[GRAM:] == plain[:-GRAM])] = _NOTHING
            out.append(gram)
        return out

    def parse(self, text: str) -> Text:
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        words, kind, wide = self.read(raw, np.array([0, len(raw)]))
        return Text(words.code, kind, wide, self.windows(words, kind, wide))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the items by reading and place; those that are not searched for have a null code."""
    templates = Templates()
    for batch in batches:
        for row, _, data, bounds in slices(batch.column(1)):
            words, kind, wide = templates.read(data, bounds)
            at = np.flatnonzero(inside_text(words, GRAM))
            of = words.text_of_word()[at]
            ids = [batch.column(i).take(pa.array(of + row)) for i in (0, 2)]
            place = pa.array(at - words.first[of])
            for reading, gram in enumerate(templates.windows(words, kind, wide)):
                code = pa.array(gram[at].view(np.int64), mask=gram[at] == _NOTHING)
                columns = [*ids, pa.array(np.full(len(at), reading)), place, code]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "text_id", "reading", "place", "gram"])


def _searched_windows(items: DataFrame) -> DataFrame:
    """Of every nine windows in a row, that which the fewest items hold; of a shorter item, that of all."""
    span = RUN - GRAM + 1
    shape = "item_id bigint, text_id bigint, reading bigint, place bigint, gram bigint"
    grams = stored(items.withColumn("text_id", F.xxhash64("text")).mapInArrow(_item_windows, shape), "item_windows")
    held = grams.filter("gram is not null").groupBy("gram").agg(F.count("*").alias("held"))
    text = Window.partitionBy("item_id", "text_id", "reading")
    rarest = F.min(F.when(F.col("gram").isNotNull(), F.struct("held", "gram")))
    runs = grams.join(held, "gram", "left").select(
        "item_id",
        "place",
        F.count("*").over(text).alias("windows"),
        rarest.over(text.orderBy("place").rowsBetween(0, span - 1))["gram"].alias("gram"),
    )
    return runs.filter(f"gram is not null and (place = 0 or place <= windows - {span})").select("item_id", "gram").distinct()


def _marks(grams: DataFrame) -> np.ndarray:
    """A bit for each ending of a code, set if a code of ``grams`` ends so; of fixed size for any number of codes."""
    end = F.col("gram").bitwiseAND((1 << _MARK_BITS) - 1)
    # Spark's bitmaps have 4096 bytes, that is 2**15 bits.
    parts = grams.groupBy(F.shiftright(end, 15).alias("part")).agg(F.bitmap_construct_agg(end.bitwiseAND(32767)).alias("bits"))
    marks = np.zeros((1 << (_MARK_BITS - 15), 4096), dtype=np.uint8)
    for row in parts.collect():
        marks[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks.ravel()


def _document_windows(marks: np.ndarray):
    """All windows of the documents but those that no item can have by its marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            for row, after, data, bounds in slices(batch.column(1)):
                words, kind, wide = templates.read(data, bounds)
                of = words.text_of_word() + row
                for gram in templates.windows(words, kind, wide):
                    end = (gram & np.uint64((1 << _MARK_BITS) - 1)).astype(np.int64)
                    take = np.flatnonzero((marks[end >> 3] >> (end & 7).astype(np.uint8) & 1).astype(bool) & (gram != _NOTHING))
                    ids = batch.column(0).take(pa.array(of[take]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(gram[take].view(np.int64))], names=["doc_id", "gram"])

    return run


@dataclass
class Text:
    """A parsed text: lower-case word codes, kinds, kinds with every capitalised word as a name, and windows per reading."""

    code: np.ndarray
    kind: np.ndarray
    wide: np.ndarray
    grams: list[np.ndarray]


def _shifts(doc: Text, item: Text) -> np.ndarray:
    """Places of the item's first word in the document at which some window agrees."""
    found = []
    for ours, theirs in zip(doc.grams, item.grams, strict=True):
        order = np.argsort(theirs, kind="stable")
        left, right = (np.searchsorted(theirs[order], ours, side=side) for side in ("left", "right"))
        count = np.where(ours == _NOTHING, 0, right - left)
        if count.any():
            found.append(np.unique(np.repeat(np.arange(len(ours)), count) - order[ranges(left, count)]))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _stretches(mask: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Runs of true entries in the rows of ``mask``, the longest first: size, row, start."""
    edge = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    size = np.nonzero(edge == -1)[1] - start
    order = np.argsort(-size, kind="stable")[: np.count_nonzero(size >= least)]
    return list(zip(size[order].tolist(), row[order].tolist(), start[order].tolist()))


def _consistent(ours: np.ndarray, theirs: np.ndarray, slot: np.ndarray, loose: np.ndarray) -> tuple[int, int]:
    """Longest part in which slot values map one to one and at most half of the words are loose: size, start."""
    begin, parts = 0, []
    # Per value: its latest partner, the place after that, and the place after the latest other partner.
    forth, back = {}, {}
    for at in np.flatnonzero(slot).tolist():
        a, b = int(ours[at]), int(theirs[at])
        clash = begin
        for seen, value, partner in ((forth, a, b), (back, b, a)):
            known, latest, other = seen.get(value, (partner, 0, 0))
            other = other if known == partner else latest
            seen[value] = partner, at + 1, other
            clash = max(clash, other)
        if clash > begin:
            parts.append((begin, at))
            begin = clash
    best = (0, 0)
    for first, after in [*parts, (begin, len(ours))]:
        excess = np.concatenate(([0], np.cumsum(np.where(loose[first:after], 1, -1))))
        lowest = np.minimum.accumulate(excess[::-1])[::-1]
        size = np.searchsorted(lowest, excess, side="right") - 1 - np.arange(len(excess))
        best = max(best, (int(size.max()), first + int(size.argmax())))
    return best


def _leak(doc: Text, item: Text) -> tuple[int, int]:
    """Words of the longest run that makes a leak, and how many of them differ; zeros if there is none."""
    n, best = len(item.code), (0, 0)
    least, shifts = min(RUN, n), _shifts(doc, item)
    step = max(1, _CELLS // max(1, n))
    for block in range(0, len(shifts), step):
        place = shifts[block : block + step, None] + np.arange(n)
        inside = (place >= 0) & (place < len(doc.code))
        place = np.clip(place, 0, len(doc.code) - 1)
        same = inside & (doc.code[place] == item.code)
        slot = inside & (doc.wide[place] == item.wide) & (item.wide != _PLAIN)
        loose = ~same | ((doc.kind[place] != _PLAIN) & (item.kind != _PLAIN))
        for size, _, _ in _stretches(same, least)[:1]:
            best = max(best, (size, 0))
        for size, row, start in _stretches(same | slot, least):
            if size <= best[0]:
                break
            run = slice(start, start + size)
            if 2 * np.count_nonzero(~loose[row, run]) < least:
                continue
            size, start = _consistent(doc.code[place[row, run]], item.code[run], slot[row, run], loose[row, run])
            if size >= least and size > best[0]:
                start += run.start
                best = size, int(np.count_nonzero(~same[row, start : start + size]))
    return best


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = Templates()
    known: dict[str, Text] = {}
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            doc = templates.parse(batch.column(1)[row].as_py())
            for item in batch.column(2)[row].as_py():
                if len(known) > 10_000:
                    known.clear()
                wanted = known.get(item["text"]) or known.setdefault(item["text"], templates.parse(item["text"]))
                best = _leak(doc, wanted)
                if best[0]:
                    out.append((batch.column(0)[row].as_py(), item["item_id"], *best))
        columns = list(zip(*out)) or [[], [], [], []]
        names = ["doc_id", "item_id", "n_words", "n_changed"]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)


def candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id that share a searched window; no leak is outside of them."""
    wanted = stored(_searched_windows(items), "searched_windows")
    ours = docs.mapInArrow(_document_windows(_marks(wanted)), "doc_id bigint, gram bigint")
    return ours.join(wanted, "gram").select("doc_id", "item_id").distinct()


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  One row per
    document and item: doc_id, item_id, n_words (longest run of template words
    in common), n_changed (slots in it with another value than the item's).
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    items = stored(items.select("item_id", "text").filter("item_id is not null and text is not null").distinct(), "items")
    sides = candidates(docs, items).join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    sides = stored(sides, "candidates")
    shape = "doc_id bigint, item_id bigint, n_words bigint, n_changed bigint"
    found = docs.join(sides, "doc_id").select("doc_id", "text", "items").mapInArrow(_compared, shape)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("n_changed").alias("n_changed"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; columns stay as they are."""
    leaked = stored(benchmark_leaks(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(copied_if_small(leaked), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with every benchmark item found in it."""
    return benchmark_leaks(read_documents(spark, root), read(spark, root, "benchmark"))


ship_by_value(__name__)
