"""Quality rules: a decision list learned from labelled documents.

Text statistics are column expressions.  Sequential covering learns the list
on a bounded sample of labelled documents: each rule grows one threshold
condition at a time on two thirds of the rows, is pruned on the rest, and is
taken over if it is precise there; then the rows it covers are set aside and
the next rule is sought.  Counts come from small aggregations, and the result
is one ordered conditional expression that filters the whole corpus in a scan.

Odd input: a null or empty text has zero in all statistics and fails the base
rules.  Labels that are null, repeated or of unknown documents do no harm;
without labels there are no learned rules and the base rules decide alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import WORD, let, read, read_documents, stored

# Labelled documents that the rules are learned from, at most.
SAMPLE = 12_000
# Share of bad documents that a rule must have among the pruning rows it covers, and their least number.
PRECISION = 0.9
LEAST_COVERED = 10
MOST_RULES = 8
MOST_CONDITIONS = 3
_STEPS = 24

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct_words",
)


def _repeated_words(words: Column) -> Column:
    """Number of words that stand in a three-word window which occurs more than once."""

    def covered(places: Column) -> Column:
        """Windows start at ``places``, in order: each adds the words up to the next start, three at most."""
        step = F.transform(places, lambda p, i: F.coalesce(F.least(F.lit(3), F.get(places, i + 1) - p), F.lit(3)))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def twice(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["h"] == x["h"], F.lit(False))
        return F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(placed, lambda w: F.sort_array(F.transform(twice(w), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(places, covered))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3))))
    return F.when(F.size(words) < 4, 0).otherwise(let(hashes, count))


def text_statistics(text: Column) -> Column:
    """A struct of the counts named in ``STATISTICS``."""

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
        counts = lambda words: {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_distinct_words": F.size(F.array_distinct(words)),
        }
        words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
        return let(words, lambda w: F.struct(*(x.cast("long").alias(name) for name, x in counts(w).items())))

    return let(F.coalesce(text, F.lit("")), of)


def base_failed(s: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _shares(s: Column) -> list[Column]:
    """What rules may test: shares that don't depend on a text's length."""
    per = lambda a, b: F.coalesce(s[a] / F.greatest(s[b], F.lit(1)), F.lit(0.0))
    return [
        per("n_symbols", "n_words"),
        per("n_capitals", "word_chars"),
        per("n_repeat_words", "n_words"),
        per("n_dup_lines", "n_lines"),
        per("word_chars", "n_words"),
        per("n_distinct_words", "n_words"),
    ]


Condition = tuple[int, bool, float]  # share, whether it must be at least the bound (else below), bound
Rule = list[Condition]


def _holds(rule: Iterable[Condition], shares: Callable[[int], Column]) -> Column:
    out = F.lit(True)
    for share, least, bound in rule:
        out = out & ((shares(share) >= bound) if least else (shares(share) < bound))
    return out


def learn_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Decision list for low quality from ``labels`` (doc_id, quality: 1 good, 0 bad)."""
    votes = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    votes = stored(votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "labels")
    rated = docs.select("doc_id", "text").join(votes, "doc_id").select("doc_id", "quality", text_statistics(F.col("text")).alias("s"))
    rated = stored(rated, "statistics").filter(~base_failed(F.col("s")))
    rows = rated.select(
        F.array(*_shares(F.col("s"))).alias("x"), (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")
    )
    rows = stored(rows.coalesce(8), "shares")
    shares = lambda i: F.get("x", F.lit(i))
    n = len(_shares(F.struct(*(F.lit(0).alias(x) for x in STATISTICS))))
    ranks = [(i + 0.5) / _STEPS for i in range(_STEPS)]
    cuts = rows.groupBy("bad").agg(*(F.percentile_approx(shares(i), ranks, 1000).alias(f"c{i}") for i in range(n))).collect()
    bounds = [sorted({float(v) for row in cuts for v in row[f"c{i}"]}) for i in range(n)]
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < MOST_RULES:
        rule = _pruned(rows.filter(left & ~F.col("grow")), _grown(rows.filter(left & F.col("grow")), bounds, shares), shares)
        if not rule:
            break
        rules.append(rule)
        left = left & ~_holds(rule, shares)
    return rules


def _place(share: int, bounds: list[float], value: Column) -> Column:
    """How many of the ``bounds`` a value reaches."""
    reached = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= value)
    return F.struct(F.lit(share).alias("share"), F.size(reached).alias("step"))


def _grown(rows: DataFrame, bounds: list[list[float]], shares: Callable[[int], Column]) -> Rule:
    """Add the condition with the largest gain of information until no good document is covered."""
    rule: Rule = []
    while len(rule) < MOST_CONDITIONS:
        placed = F.array(*(_place(i, bound, shares(i)) for i, bound in enumerate(bounds)))
        held = rows.filter(_holds(rule, shares)).select("bad", F.inline(placed)).groupBy("share", "step")
        table = {(r["share"], r["step"]): (r["bad"], r["good"]) for r in held.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
        all_bad, all_good = (sum(v[k] for (share, _), v in table.items() if share == 0) for k in (0, 1))
        if not all_bad or not all_good:
            break
        best: tuple[float, Condition | None] = (0.0, None)
        for share, cuts in enumerate(bounds):
            low = [0, 0]
            for step, bound in enumerate(cuts):
                low = [a + b for a, b in zip(low, table.get((share, step), (0, 0)), strict=True)]
                for least, bad, good in ((False, *low), (True, all_bad - low[0], all_good - low[1])):
                    if bad:
                        gain = bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))
                        best = max(best, (gain, (share, least, bound)), key=lambda x: x[0])
        if best[1] is None or best[0] < 1e-6:
            break
        rule.append(best[1])
    return rule


def _pruned(rows: DataFrame, rule: Rule, shares: Callable[[int], Column]) -> Rule:
    """The shortest beginning of ``rule`` that is as precise as any on other rows; none if that is too imprecise."""
    if not rule:
        return []
    count = lambda k, bad: F.count_if(_holds(rule[:k], shares) & (F.col("bad") == bad))
    sizes = range(1, len(rule) + 1)
    row = rows.agg(*(count(k, bad).alias(f"{k}{bad}") for k in sizes for bad in (True, False))).first()
    worth = {k: (row[f"{k}True"] - row[f"{k}False"]) / max(1, row[f"{k}True"] + row[f"{k}False"]) for k in sizes}
    k = max(sizes, key=lambda k: (worth[k], -k))
    bad, good = row[f"{k}True"], row[f"{k}False"]
    return rule[:k] if bad >= LEAST_COVERED and bad >= PRECISION * (bad + good) else []


def is_kept(statistics: Column, rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression over ``text_statistics``."""

    def verdict(s: Column) -> Column:
        shares = _shares(s)
        out = F.when(base_failed(s), False)
        for rule in rules:
            out = out.when(_holds(rule, shares.__getitem__), False)
        return out.otherwise(True)

    return let(statistics, verdict)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass; columns stay as they are."""
    return docs.filter(is_kept(text_statistics(F.col("text")), learn_rules(docs, labels)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_documents(spark, root)
    rules = learn_rules(docs, read(spark, root, "labels"))
    rated = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return rated.select("doc_id", "s", F.struct(base_failed(F.col("s")).alias("f"), is_kept(F.col("s"), rules).alias("k")).alias("v")).select(
        "doc_id", *(f"s.{name}" for name in STATISTICS[:5]), F.col("v.f").alias("base_failed"), F.col("v.k").alias("kept"), *(f"s.{name}" for name in STATISTICS[5:])
    )
