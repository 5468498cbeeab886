"""Jobs that run user-supplied functions over lines, windows, joined pairs and orders.

Each job has a default function that does what a native operator does too,
such as splitting lines into words or naming orders; tests check it against
that operator.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.format import pair_line, window_label
from rillet.functions.hooks import flat_map, flat_map_with_resource, fold, map_records, per_row
from rillet.plans import activity as A
from rillet.plans import feeds
from rillet.plans.ingest import log_records, order_records, product_file_lines
from rillet.plans.products import MISSING, dimension_from_lines
from rillet.session import prepare, ship_by_value
from rillet.sources.tables import read_table

ship_by_value(__name__)


def split_words(row: dict) -> list[tuple]:
    """Emit (seq, word, 1) for each space-separated word, dropping trailing empty words.

    An empty line is one empty word; a line of only spaces has none.
    """
    value = row["value"]
    if value is None:
        return []
    parts = value.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if value and not value.strip(" "):
        parts = []
    return [(row["seq"], word, 1) for word in parts]


def event_of_line(line: str) -> tuple[int, str, str]:
    """Event time in epoch milliseconds, name and time text of a log line."""
    name, time = line.split(",")[:2]
    at = datetime.strptime(time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(at.timestamp()) * 1000, name, time


def summarize_window(window: DataFrame) -> dict[str, Column]:
    """Label and record count from a window's name, bounds and time texts."""
    return {
        "label": window_label(window["name"], window["window_start"], window["window_end"]),
        "n": F.size(window["times"]).cast("long"),
    }


def user_flat_map_job(spark: SparkSession, root: str, fn=split_words) -> DataFrame:
    prepare(spark)
    lines = read_table(spark, root, "text_lines").select("seq", "value")
    return flat_map(lines, fn, "seq long, word string, n int")


def user_map_function(spark: SparkSession, root: str, fn=event_of_line, fields: str = "ts long, name string, time string") -> DataFrame:
    """Each valid log line as the one record that ``fn`` makes of its text, with the line's seq."""
    lines = log_records(prepare(spark), root).valid_with(F.col("_raw").alias("line")).select("seq", "line")
    return map_records(lines, lambda row: (row["seq"], *fn(row["line"])), f"seq long, {fields}")


def user_window_function(spark: SparkSession, root: str, fn=summarize_window) -> DataFrame:
    """Activity windows with the columns that ``fn`` makes of each."""
    windows = A.window_results(A.audit(log_records(prepare(spark), root).valid))
    return per_row(windows, fn, ["name", "window_start", "times"]).select("name", "window_start", "label", "n", "times")


def describe_pair(pair: DataFrame) -> dict[str, Column]:
    """The text of a joined pair, and which of its records is the earlier one."""
    gap = pair["right_ts"] - pair["left_ts"]
    return {
        "value": pair_line(pair["key"], pair["left_ts"], pair["right_ts"]),
        "first": F.when(gap > 0, "left").when(gap < 0, "right").otherwise("both"),
    }


def user_join_function(spark: SparkSession, root: str, fn=describe_pair) -> DataFrame:
    """Interval-joined pairs with the columns that ``fn`` makes of the two records."""
    return per_row(feeds.interval_pairs(spark, root), fn, ["left_seq", "right_seq"])


class TimeSpan:
    """A user accumulator: how many records a window has, and its first and last event time."""

    @staticmethod
    def create() -> Column:
        return F.expr("named_struct('n', 0L, 'first', cast(null as bigint), 'last', cast(null as bigint))")

    @staticmethod
    def add(acc: Column, ts: Column) -> Column:
        return TimeSpan.merge(acc, F.struct(F.lit(1).cast("long").alias("n"), ts.alias("first"), ts.alias("last")))

    @staticmethod
    def merge(a: Column, b: Column) -> Column:
        n, first, last = a["n"] + b["n"], F.least(a["first"], b["first"]), F.greatest(a["last"], b["last"])
        return F.struct(n.alias("n"), first.alias("first"), last.alias("last"))

    @staticmethod
    def result(acc: Column) -> Column:
        return F.struct(acc["n"].alias("n"), (acc["last"] - acc["first"]).alias("span_ms"))


def user_accumulator(spark: SparkSession, root: str, user=TimeSpan) -> DataFrame:
    """Activity windows reduced by a user accumulator with ``create``, ``add``, ``merge`` and ``result``."""
    kept = A.audit(log_records(prepare(spark), root).valid).where("outcome != 'dropped'")
    windows = ["name", "window_start", "window_end"]
    return fold(kept, windows, F.col("ts"), user.create(), user.add, user.merge, user.result).select(*windows, "result.*")


def name_known_order(row: dict, names: dict[int, str]) -> list[tuple]:
    return [(row["seq"], row["pid"], names.get(row["pid"], MISSING), row["ts"])]


def user_setup_flat_map(spark: SparkSession, root: str, fn=name_known_order, setup=dict) -> DataFrame:
    """Orders through a user function that gets what ``setup`` made of the product file, once per task.

    ``setup`` takes pairs of product and name, those of the products that the
    task's orders can name, so the file may have any size.
    """
    prepare(spark)
    names = dimension_from_lines(product_file_lines(spark, root).valid).select("pid", "pname")
    orders = order_records(spark, root).valid.select("seq", "pid", "ts")
    return flat_map_with_resource(orders, names, "pid", fn, "seq long, pid int, pname string, ts long", setup)


def remember_name(state: tuple | None, update: dict) -> tuple:
    """Handler of product updates: the state is the latest name."""
    return (update["pname"],)


def name_order(state: tuple | None, order: dict) -> tuple:
    """Handler of orders: give the order the name in the state."""
    return (order["seq"], order["pid"], state[0] if state else MISSING, order["ts"])
