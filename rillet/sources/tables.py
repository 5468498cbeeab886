"""Raw inputs as they arrive, each read with a declared schema.

Nothing is inferred from the data: a changed upstream layout fails the read
instead of silently producing other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One received line of a stream: arrival order, wall-clock arrival, raw text.
LINE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival", TimestampType()),
        StructField("value", StringType()),
    ]
)

# A line that one of several inputs received; seq and arrival are common to all of them.
INPUT_LINE_SCHEMA = StructType([*LINE_SCHEMA[:2], StructField("input_id", LongType()), LINE_SCHEMA["value"]])

# One line of a text file, with its 1-based position in the file.
FILE_LINE_SCHEMA = StructType([StructField("line_no", LongType()), StructField("value", StringType())])

# A product table of a database.
DIM_PRODUCT_SCHEMA = StructType([StructField("pid", LongType()), StructField("pname", StringType())])

# Typed lookup requests.
PROBE_SCHEMA = StructType([StructField("pid", LongType()), StructField("payload", StringType())])

# The record layout of a message topic (key, value, topic, partition, offset, timestamp, type).
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "text_lines": LINE_SCHEMA,
    "log_lines": LINE_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "product_lines": LINE_SCHEMA,
    "feed_left": LINE_SCHEMA,
    "feed_right": LINE_SCHEMA,
    "input_lines": INPUT_LINE_SCHEMA,
    "product_file": FILE_LINE_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "probe_rows": PROBE_SCHEMA,
    "visit_topic": TOPIC_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, min_splits: int | None = None) -> DataFrame:
    """Spread a bounded input with fewer partitions than ``min_splits`` before per-row work.

    A Parquet file splits only at row-group borders, so a table kept as a few
    large row groups is scanned by a few tasks, and so is every per-row parse
    that follows.  Such an input is hashed over ``min_splits`` partitions
    (default: the session's ``spark.rillet.inputSplits``) by each row's position in the scan,
    which a re-run task reads again in the same order, so rows land in the
    same partition on a retry; identical rows are spread too.  Without a
    number nothing is shuffled; an input that has as many splits is left
    alone, as is a stream.
    """
    if df.isStreaming:
        return df
    want = min_splits or int(df.sparkSession.conf.get("spark.rillet.inputSplits", "0"))
    if want and df.rdd.getNumPartitions() < want:
        return df.repartition(want, F.monotonically_increasing_id())
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a folder of files as an unbounded stream, files taken oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
