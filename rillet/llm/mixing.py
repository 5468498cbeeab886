"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give t of its s words takes every document t / s times on
average.  The whole part is taken outright.  The fraction left is a copy
probability, and these are rounded to 0 or 1 in pairs: of two documents one
gains as many expected words as the other loses, at random but without bias,
until one of them is decided.  The other goes on to the next pair.  Small
groups are rounded in parallel, their undecided documents meet in the next
level of a tree, and at the end one document per source is left open.  Some
documents of every size wait for this last level; there a choice is turned
round where that brings the source's words nearer to its target.

All randomness comes from hashes, so reruns agree.  Odd input: null and empty
texts have size 0 and are never taken.  The null source is a source like any
other.  Rows equal in doc_id, source and size are decided together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import WORD, copied_if_small, let, read_documents, stored

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# No source is taken more often than this.
MOST_COPIES = 3
# Documents rounded in one group of the tree, on average.
GROUP = 48


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source: source, source_size, documents, target.

    All words are shared out by weight.  A source stops at ``most`` times its
    size and the others share the excess, again by weight.  The table has one
    row per source, so the running sums over it are small.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*map(F.lit, weights))
    rows = totals.withColumn("weight", F.get(given, (F.row_number().over(by_name) - 1) % len(weights)))
    # Sources reach their limit in this order as the common level rises.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    past = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - most * past(F.col("source_size"))) / (F.sum("weight").over(everything) - past(F.col("weight")))
    rows = rows.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") > most * F.col("source_size"))
    rows = rows.withColumn("full", F.min("full").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first_open = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(F.col("weight") * first_open)
    return rows.select("source", "source_size", "documents", F.coalesce(target, F.lit(0.0)).cast("double").alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that looks random but depends on ``of`` only."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _round_pair(state: Column, unit: Column) -> Column:
    """Let the open document of ``state`` and ``unit`` trade expected words until one is decided."""
    a = state["open"]
    up, down = F.least((1 - a["p"]) * a["size"], unit["p"] * unit["size"]), F.least(a["p"] * a["size"], (1 - unit["p"]) * unit["size"])
    gain = F.when(_chance(a["key"], unit["key"], F.lit("pair")) * (up + down) < down, up).otherwise(-down)
    moved = lambda x, words: x.withField("p", F.least(F.lit(1.0), F.greatest(F.lit(0.0), x["p"] + words / x["size"])))
    decided = lambda x: (x["p"] < 1e-9) | (x["p"] > 1 - 1e-9)

    def split(pair: Column) -> Column:
        first, second = pair["a"], pair["b"]
        return F.when(decided(first), F.struct(second.alias("open"), F.concat(state["done"], F.array(first)).alias("done"))).otherwise(
            F.struct(first.alias("open"), F.concat(state["done"], F.array(second)).alias("done"))
        )

    return let(let(gain, lambda g: F.struct(moved(a, g).alias("a"), moved(unit, -g).alias("b"))), split)


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source, text.  One row per different doc_id, source
    and size: those, rows (how many rows of ``docs`` it stands for),
    source_size, target and copies (of each row).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = stored(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = stored(source_targets(units, weights, most), "targets")
    keep = ("source_size", "target")
    share = F.least(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(float(most)))
    joined = units.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    joined = joined.select("doc_id", "source", "size", "rows", *keep, "documents", share.alias("share"))
    whole = F.floor(F.col("share") + 1e-9)
    joined = joined.withColumn("whole", F.when(F.col("size") > 0, whole).otherwise(0)).withColumn("p", F.greatest(F.col("share") - whole, F.lit(0.0)))
    plain = (F.col("size") == 0) | (F.col("p") < 1e-9)
    names = ["doc_id", "source", "size", "rows", *keep]
    settled = [joined.filter(plain).select(*names, F.col("whole").alias("copies"))]
    unit = F.struct(
        F.xxhash64("doc_id", "size").alias("key"), "p", (F.col("size") * F.col("rows")).cast("double").alias("size"), "doc_id", "rows", "whole"
    )
    still_open = joined.filter(~plain).select("source", *keep, "documents", unit.alias("unit"))
    key = F.col("unit.key")
    groups = targets.agg(F.max("documents")).first()[0] or 0
    waits = _chance(key, F.lit("wait")) * F.col("documents") < GROUP
    waiting, still_open = still_open.filter(waits), still_open.filter(~waits)
    level, by = 0, ["source", *keep, "documents"]
    while True:
        level += 1
        groups = -(-groups // GROUP)
        last = groups <= 1
        if last:
            still_open = still_open.unionByName(waiting)
        group = F.lit(0) if last else F.pmod(F.xxhash64(key, F.lit(level)), F.ceil(F.col("documents") / F.lit(GROUP**level)))
        grouped = still_open.groupBy(*by, group.alias("group")).agg(F.sort_array(F.collect_list("unit")).alias("units"))
        kind = grouped.schema["units"].dataType.simpleString()
        start = F.struct(F.get("units", F.lit(0)).alias("open"), F.array().cast(kind).alias("done"))
        rounded = F.aggregate(F.slice("units", 2, F.size("units")), start, _round_pair)
        if last:
            rounded = let(rounded, lambda r: _settle(F.col("units"), F.concat(r["done"], F.array(r["open"]))))
            settled.append(_taken(stored(grouped.select(*by, F.explode(rounded).alias("unit")), "rounded"), names))
            break
        rounded = stored(grouped.select(*by, rounded.alias("r")), "rounded")
        settled.append(_taken(rounded.select(*by, F.explode("r.done").alias("unit")), names))
        still_open = rounded.select(*by, F.col("r.open").alias("unit"))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _settle(before: Column, after: Column) -> Column:
    """Decide what is open, then turn choices round, large documents first, if that brings the sum of words nearer."""
    words = lambda units: F.aggregate(units, F.lit(0.0), lambda total, x: total + x["p"] * x["size"])
    whole = F.transform(after, lambda x: x.withField("p", (_chance(x["key"], F.lit("last")) < x["p"]).cast("double")))
    order = lambda a, b: F.when(a["size"] > b["size"], -1).when(a["size"] < b["size"], 1).when(a["key"] > b["key"], -1).otherwise(1)

    def turn(state: Column, x: Column) -> Column:
        turned = state["short"] + (2 * x["p"] - 1) * x["size"]
        better = F.abs(turned) < F.abs(state["short"])
        chosen = x.withField("p", F.when(better, 1 - x["p"]).otherwise(x["p"]))
        return F.struct(F.when(better, turned).otherwise(state["short"]).alias("short"), F.concat(state["done"], F.array(chosen)).alias("done"))

    def settle(units: Column) -> Column:
        start = F.struct((words(before) - words(units)).alias("short"), F.slice(units, 1, 0).alias("done"))
        return F.aggregate(F.array_sort(units, order), start, turn)["done"]

    return let(whole, settle)


def _taken(units: DataFrame, names: list[str]) -> DataFrame:
    size = (F.col("unit.size") / F.col("unit.rows")).cast("long")
    number = F.col("unit.whole") + F.round("unit.p").cast("long")
    return units.select("unit.doc_id", "source", size.alias("size"), "unit.rows", "source_size", "target", number.alias("copies")).select(*names, "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: each document as often as it is taken; columns stay as they are."""
    taken = copies(docs, weights, most).filter("copies > 0")
    taken = taken.select("doc_id", F.xxhash64("source").alias("source"), "size", "copies")
    taken = copied_if_small(stored(taken.select(*(F.col(x).alias(f"__{x}") for x in taken.columns)), "copies"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    same = docs["doc_id"].eqNullSafe(taken["__doc_id"]) & (F.xxhash64(docs["source"]) == taken["__source"]) & (size == taken["__size"])
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int"))).alias("__copy")
    return docs.join(taken, same).select(*(docs[x] for x in docs.columns), repeated).drop("__copy")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes."""
    taken = copies(read_documents(spark, root))
    each = taken.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return each.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
