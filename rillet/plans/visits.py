"""Page visits from a message topic: decoding, topic-to-topic copy, and visit statistics.

Topic records carry a UTF-8 CSV value ``user,url`` and their own timestamp.
Transport (a live broker, or files with the topic's record layout) is kept
apart from decoding, so the same functions serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.csv import csv_line
from rillet.operators.topk import top_k
from rillet.plans.ingest import visit_records
from rillet.session import prepare
from rillet.sources.tables import read_table

SUFFIX = "_2"
VIEW = "visits"
# Default statement for the view query: visits and distinct urls per user.
DEFAULT_VIEW_SQL = (
    "SELECT user, count(*) AS visits, count(DISTINCT url) AS distinct_urls, "
    "min(ts) AS first_visit, max(ts) AS last_visit FROM visits GROUP BY user"
)


def copy_with_suffix(decoded: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """The rewritten visit: user with ``suffix`` appended, url unchanged, and its CSV line."""
    user = F.concat(F.col("user"), F.lit(suffix))
    return decoded.select(
        "partition", "offset", user.alias("user"), "url", csv_line(user, F.col("url")).alias("value")
    )


def topic_lines(records: DataFrame, start: str = "latest") -> DataFrame:
    """Record values as text lines, no CSV parsing.

    Over stored records, ``earliest`` reads them all and ``latest`` reads none:
    only records added after a live reader starts would follow.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    out = records.select("partition", "offset", F.col("value").cast("string").alias("line"))
    return out if start == "earliest" else out.limit(0)


def per_user_minute(decoded: DataFrame) -> DataFrame:
    w = F.window("ts", "1 minute")
    return decoded.groupBy("user", w.alias("w")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("url").alias("distinct_urls")
    ).select("user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visits", "distinct_urls")


def top_urls(decoded: DataFrame, k: int = 10) -> DataFrame:
    counts = decoded.groupBy(F.to_date("ts").alias("day"), "url").agg(F.count(F.lit(1)).alias("visits"))
    ranked = top_k(counts, ["day"], [F.col("visits").desc(), F.col("url").asc()], k, salt="url")
    return ranked.select("day", F.col("rank").cast("int"), "url", "visits")


def distinct_users_per_hour(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    return decoded.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("user", rsd).cast("double").alias("users_est")
    )


def view_query(spark: SparkSession, decoded: DataFrame, sql: str = DEFAULT_VIEW_SQL, view: str = VIEW) -> DataFrame:
    """Register the decoded visits as a temporary view and run ``sql`` against it."""
    decoded.createOrReplaceTempView(view)
    return spark.sql(sql)


# Table-level queries over visit_topic under ``root``.


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return visit_records(spark, root).valid


def decode_visit_records(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root)


def click_etl(spark: SparkSession, root: str) -> DataFrame:
    return copy_with_suffix(_decoded(spark, root))


def decode_topic_lines(spark: SparkSession, root: str, start: str = "earliest") -> DataFrame:
    prepare(spark)
    return topic_lines(read_table(spark, root, "visit_topic"), start)


def visits_per_user_minute(spark: SparkSession, root: str) -> DataFrame:
    return per_user_minute(_decoded(spark, root))


def top_urls_per_day(spark: SparkSession, root: str) -> DataFrame:
    return top_urls(_decoded(spark, root))


def approx_distinct_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return distinct_users_per_hour(_decoded(spark, root))


def sql_view_query(spark: SparkSession, root: str, sql: str = DEFAULT_VIEW_SQL) -> DataFrame:
    return view_query(spark, _decoded(spark, root), sql)
