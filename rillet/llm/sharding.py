"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a document belongs to the next
point clockwise from the hash of its key.  A shard takes no more than its even
share; what overflows goes on clockwise to the next shard with room.  So the
row counts of any two shards differ by one at most, while most documents stay
with the shard that plain hashing gives them, and when the number of shards
changes only those near the new points and the overflow move.

The ring has a fixed number of places.  Only the number of documents per place
is gathered; the documents are numbered within their place in parallel.

Odd input: null keys and texts are hashed like any value.  Equal rows share a
place and are numbered one after the other.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import read_documents, small_table, stored

SHARDS = 16
# Points of each shard on the ring.
POINTS = 64
# Places of the ring, as a power of two.
PLACE_BITS = 14


def ring_points(shards: int, points: int = POINTS, bits: int = PLACE_BITS) -> list[tuple[int, int]]:
    """Places of the virtual nodes with their shards, clockwise; of two at one place the lower shard counts."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            owner.setdefault(int.from_bytes(digest, "big") >> (64 - bits), shard)
    return sorted(owner.items())


def deal(counts: dict[int, int], shards: int, points: int = POINTS, bits: int = PLACE_BITS) -> list[tuple[int, int, int, int, int]]:
    """Runs of documents per place: place, first number, number after the last, shard, first slot in the shard."""
    ring = ring_points(shards, points, bits)
    places = [place for place, _ in ring]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    runs, over = [], []

    def give(place: int, first: int, last: int, shard: int) -> int:
        """Hand over what fits and return the first number that does not."""
        fits = min(last - first, room[shard] - filled[shard])
        if fits > 0:
            runs.append((place, first, first + fits, shard, filled[shard]))
            filled[shard] += fits
        return first + max(fits, 0)

    for place in sorted(counts):
        point = bisect_left(places, place) % len(ring)
        first = give(place, 0, counts[place], ring[point][1])
        if first < counts[place]:
            over.append((place, point, first))
    onward = None
    for place, point, first in over:
        while first < counts[place]:
            if onward is None:
                # For each point the next one clockwise whose shard has room.
                onward, free = [0] * len(ring), None
                for i in reversed(range(2 * len(ring))):
                    shard = ring[i % len(ring)][1]
                    free = i % len(ring) if filled[shard] < room[shard] else free
                    onward[i % len(ring)] = free
            shard = ring[onward[point]][1]
            first = give(place, first, counts[place], shard)
            if filled[shard] == room[shard]:
                onward = None
    return runs


def sharded(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with two more columns: shard, and slot, the document's place within the shard from 0 without gaps."""
    spark = docs.sparkSession
    point = F.xxhash64(docs[key])
    place = F.shiftrightunsigned(point, 64 - PLACE_BITS)
    counts = {row["place"]: row["count"] for row in docs.select(place.alias("place")).groupBy("place").count().collect()}
    runs = small_table(spark, deal(counts, shards), "__at bigint, __from bigint, __to bigint, shard int, __slot bigint")
    runs = stored(runs, "ring")
    order = Window.partitionBy("__place").orderBy("__point", "__row")
    placed = docs.withColumns({"__place": place, "__point": point, "__row": _content(docs)})
    placed = placed.withColumn("__number", F.row_number().over(order).cast("long") - 1)
    met = (placed["__place"] == runs["__at"]) & (placed["__number"] >= runs["__from"]) & (placed["__number"] < runs["__to"])
    slot = (runs["__slot"] + placed["__number"] - runs["__from"]).alias("slot")
    return placed.join(runs, met).select(*(placed[x] for x in docs.columns), runs["shard"], slot)


def _content(docs: DataFrame) -> Column:
    """A hash of the whole row, to number documents with equal keys in a fixed order."""
    return F.xxhash64(*docs.columns)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Size, checksum, shard and slot of every document; row counts of the shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    narrow = read_documents(spark, root).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharded(stored(narrow, "sizes"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
