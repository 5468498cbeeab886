"""Hard negatives: rows of another label that score nearly as high with an anchor as its own label's best.

A row's score is its inner product with the anchor.  Anchors are the queries;
each is held against all rows, in blocks.  Within a block the anchors of one
cluster share a list of the rows, sorted once by the highest score that the
angle to the cluster's centre allows for any of its members.  Every member walks
this list from the top, in growing steps, and stops when the bound of what is
left is below the worst result it holds: nothing behind can be better.

A first search of a thirty-second of the rows gives each anchor a score that its
results reach at least.  The search of all rows then returns few rows beyond the
results, however many blocks there are.

Components are scaled and rounded down, so scores are whole numbers (exact below
2**53) and ties are real; the smaller ``vec_id`` comes first.  Odd input: rows
without id or label, and vectors with a null or non-finite component, take no
part.  Shorter vectors count as filled up with zeros.  If rows repeat an id, each
is a candidate on its own, but they are never partners of the anchor of that id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import stored
from rillet.session import ship_by_value

# Rows and anchors that one task compares.
BLOCK_ROWS = 200_000
BLOCK_ANCHORS = 100_000
# A block is not made smaller than this for the sake of more tasks.
LEAST_ROWS = 5_000
# Clusters of anchors, and the anchors that their centres are fitted to.
CLUSTERS = 16
SAMPLE = 4_000
# The first search reads one row in so many.
FIRST_PART = 32
# Members that walk a list together, and the first and longest step.
_TOGETHER = 512
_STEPS = 64, 4096


def fit_centres(vectors: np.ndarray, count: int = CLUSTERS, turns: int = 8) -> np.ndarray:
    """Unit vectors that the given ones gather around, by their angles."""
    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors[sizes[:, 0] > 0] / sizes[sizes[:, 0] > 0]
    centres = np.unique(units, axis=0)
    centres = centres[:: max(1, len(centres) // count)][:count]
    for _ in range(turns if len(centres) else 0):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres if len(centres) else np.eye(1, max(1, vectors.shape[1]))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal length."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _angles(vectors: np.ndarray, sizes: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(sizes, 1e-300), -1, 1))


def _first(member: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best entries of each member, the best first."""
    order = np.lexsort((ids, -score, member))
    member = member[order]
    rank = np.arange(len(order)) - np.searchsorted(member, member)
    return order[rank < most]


def walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], order: np.ndarray, bound: np.ndarray, most: int, same: bool):
    """The ``most`` best rows in each score window of each anchor.

    ``order`` lists the rows by falling ``bound``, which times the anchor's size
    is the highest possible score.  Yields, per window, its number and arrays of
    anchor places, scores and row ids.
    """
    low, high = anchors["low"].copy(), anchors["high"]
    n, windows = low.shape
    held = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for _ in range(windows)]
    alive, at, step = np.arange(n), 0, _STEPS[0]
    while at < len(order):
        reach = anchors["size"][alive] * bound[order[at]]
        # Angles are rounded; a little slack keeps the stop safe.
        slack = 1e-6 * anchors["size"][alive] * rows["largest"] + 1e-9
        alive = alive[low[alive].min(axis=1) <= reach + slack]
        if not len(alive):
            break
        part = order[at : at + step]
        score = anchors["vector"][alive] @ rows["vector"][part].T
        fits = (anchors["label"][alive][:, None] == rows["label"][part]) == same
        fits &= anchors["id"][alive][:, None] != rows["id"][part]
        for w in range(windows):
            a, b = np.nonzero(fits & (score >= low[alive, w, None]) & (score <= high[alive, w, None]))
            if not len(a):
                continue
            now = alive[a], score[a, b], rows["id"][part[b]]
            member, value, ids = (np.concatenate(x) for x in zip(held[w], now, strict=True))
            keep = _first(member, value, ids, most)
            held[w] = member, value, ids = member[keep], value[keep], ids[keep]
            full = np.flatnonzero(np.bincount(member, minlength=n) == most)
            last = np.searchsorted(member, full, side="right") - 1
            low[full, w] = np.maximum(low[full, w], value[last])
        at, step = at + step, min(2 * step, _STEPS[1])
    return enumerate(held)


def _search(centres: np.ndarray, most: int, same: bool):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["anchor_id", "place", "score", "vec_id"]
        out = []
        if anchors.num_rows and rows.num_rows:
            ours, theirs = _matrix(anchors["q"], centres.shape[1]), _matrix(rows["q"], centres.shape[1])
            width = max(ours.shape[1], theirs.shape[1], centres.shape[1])
            ours, theirs, middle = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (ours, theirs, centres))
            size, sizes = np.linalg.norm(ours, axis=1), np.linalg.norm(theirs, axis=1)
            left = {"vector": ours, "size": size, "id": anchors["vec_id"].to_numpy(), "label": anchors["label"].to_numpy()}
            left |= {k: np.stack(anchors[k].to_pandas().to_numpy()) for k in ("low", "high")}
            right = {"vector": theirs, "id": rows["vec_id"].to_numpy(), "label": rows["label"].to_numpy(), "largest": sizes.max()}
            nearest = (ours @ middle.T).argmax(axis=1)
            for c in np.unique(nearest):
                members = np.flatnonzero(nearest == c)
                spread = _angles(ours[members], size[members], middle[c]).max()
                bound = sizes * np.cos(np.maximum(_angles(theirs, sizes, middle[c]) - spread, 0))
                order = np.argsort(-bound, kind="stable")
                for start in range(0, len(members), _TOGETHER):
                    some = members[start : start + _TOGETHER]
                    for place, (member, score, ids) in walk({k: v[some] for k, v in left.items()}, right, order, bound, most, same):
                        out.append((left["id"][some][member], np.full(len(ids), place, np.int32), score, ids))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [[], [], [], []]
        types = pa.int64(), pa.int32(), pa.float64(), pa.int64()
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)

    return run


def _best(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, centres: np.ndarray, most: int, same: bool) -> DataFrame:
    """The ``most`` best of ``rows`` for each anchor and score window: anchor_id, place, rank, vec_id, score."""
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n_rows / BLOCK_ROWS), min(tasks, n_rows // LEAST_ROWS))
    parts = max(1, math.ceil(n_anchors / BLOCK_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.select("*", deal(parts).alias("part"), every(blocks).alias("block"))
    right = rows.select("*", deal(blocks).alias("block"), every(parts).alias("part"))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
    found = found.applyInArrow(_search(centres, most, same), "anchor_id bigint, place int, score double, vec_id bigint")
    better = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(better)).filter(F.col("rank") <= most)


def _searched(anchors: DataFrame, rows: DataFrame, n_anchors: int, centres: np.ndarray, most: int, same: bool) -> DataFrame:
    """``_best`` of all rows, after a search of a part of them has raised the lower end of the score windows."""
    part = rows.filter(F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(FIRST_PART)) == 0)
    first = _best(anchors, part, part.count(), n_anchors, centres, most, same)
    reached = first.filter(F.col("rank") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("reached"))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("reached", i)))
    known = anchors.join(reached, anchors.vec_id == reached.anchor_id, "left")
    known = known.select("vec_id", "label", "q", F.when(F.col("reached").isNull(), F.col("low")).otherwise(raised).alias("low"), "high")
    return _best(known, rows, rows.count(), n_anchors, centres, most, same)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the hardest rows of other labels.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on it.
    A negative's score is ``least`` to ``most`` percent of the positive's.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("q"), anchors.alias("anchor")), "vectors")
    chosen = rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("v")).select("vec_id", "v.*")
    chosen = stored(chosen, "anchors")
    rows, n_anchors = rows.drop("anchor"), chosen.count()
    sample = chosen.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("q").toArrow()
    centres = fit_centres(_matrix(sample["q"], max((len(q) for q in sample["q"]), default=1)))

    borders = lambda low, high: (F.array(low).alias("low"), F.array(high).alias("high"))
    endless = borders(F.lit(float("-inf")), F.lit(float("inf")))
    near = _searched(chosen.select("*", *endless), rows, n_anchors, centres, positives, True)
    near = stored(near.select("anchor_id", F.col("rank").alias("p"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = lambda s: s["positive_score"]
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("p", "positive_score"))).alias("held"))
    windows = windows.select(
        "anchor_id",
        F.transform("held", lambda s: F.ceil(least * score(s) / 100).cast("double")).alias("low"),
        F.transform("held", lambda s: F.floor(most * score(s) / 100).cast("double")).alias("high"),
    )
    # An anchor with few rows of its label has fewer windows; the missing ones are empty.
    filled = lambda name, value: F.slice(F.concat(name, F.array_repeat(F.lit(value), positives)), 1, positives).alias(name)
    asking = chosen.join(windows, chosen.vec_id == windows.anchor_id)
    asking = asking.select("vec_id", "label", "q", filled("low", float("inf")), filled("high", float("-inf")))
    hard = _searched(asking, rows, n_anchors, centres, negatives, False)
    hard = hard.select("anchor_id", (F.col("place") + 1).alias("p"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "p"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long"), F.col("negative_score").cast("long")
    )


ship_by_value(__name__)
