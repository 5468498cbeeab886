"""Topic-to-topic copy of visits as a stream: decode, rewrite the user, encode, insert.

Source and sink are declared tables; the sink is filled by column position.
Each micro-batch writes its copies and its quarantined records into its own
batch folder, so a batch run again after a failure replaces its output and
every input record is copied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.ingest import parse_visit_records
from rillet.plans.visits import copy_with_suffix
from rillet.sources.catalog import TableSpec, declare, insert_by_position
from rillet.sources.tables import TOPIC_SCHEMA
from rillet.sources.topic import STARTS, to_topic_records
from rillet.streaming.sinks import exists, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}
SINK_SCHEMA = "partition int, offset bigint, user string, url string, value string"


def visit_source(path: str, max_files_per_trigger: int | None = None) -> TableSpec:
    """The visit topic as a declared table over files with the topic's record layout."""
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return TableSpec("visit_source", TOPIC_SCHEMA.simpleString(), "parquet", limit, path)


def visit_sink(path: str) -> TableSpec:
    return TableSpec("visit_sink", SINK_SCHEMA, "parquet", {}, path)


OUT_TOPIC = "visits_2"


class ClickCopyBatch:
    """Decode, rewrite and insert one micro-batch; also emit it in the topic layout (no key, CSV bytes)."""

    def __init__(self, sink: TableSpec, quarantine_dir: str, topic_dir: str | None = None, topic: str = OUT_TOPIC):
        self.sink, self.quarantine = sink, quarantine_dir.rstrip("/")
        self.topic_dir, self.topic = topic_dir, topic

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        try:
            parsed = parse_visit_records(records)
            write_batch(parsed.rejected, self.quarantine, batch_id)
            copies = insert_by_position(copy_with_suffix(parsed.valid), self.sink)
            write_batch(copies, self.sink.path, batch_id)
            if self.topic_dir:
                write_batch(to_topic_records(copies, F.col("value"), self.topic), self.topic_dir, batch_id)
        finally:
            records.unpersist()


def click_etl_stream(
    spark: SparkSession,
    source: TableSpec,
    sink: TableSpec,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    topic_dir: str | None = None,
) -> StreamingQuery:
    """Start copying visit records from the source table to the sink table, earliest records first."""
    records = declare(spark, source, streaming=True)
    return (
        records.writeStream.foreachBatch(ClickCopyBatch(sink, quarantine_dir, topic_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_sink(spark: SparkSession, sink: TableSpec) -> DataFrame:
    return read_batches(spark, sink.path).select(*[f.name for f in sink.struct.fields])


def first_offsets(spark: SparkSession, source: TableSpec, folder: str, start: str) -> DataFrame:
    """Per partition the last offset that is not read (partition, skipped), as found when the job first started.

    With 'latest' these are the records present at that moment, with 'earliest'
    there are none.  They are saved in ``folder``; a later start reads them there
    and its own ``start`` has no effect.
    """
    if start not in STARTS:
        raise ValueError(f"start must be one of {STARTS}")
    shape = "partition int, skipped bigint"
    saved = spark.read.schema(shape).parquet(folder) if exists(spark, f"{folder}/_SUCCESS") else None
    if saved is None:
        present = declare(spark, source).groupBy("partition").agg(F.max("offset").alias("skipped"))
        present.where(F.lit(start == "latest")).write.mode("overwrite").parquet(folder)
        saved = spark.read.schema(shape).parquet(folder)
    return saved


def topic_lines_stream(
    spark: SparkSession, source: TableSpec, out_dir: str, checkpoint: str, trigger: dict | None = None, start: str = "earliest"
) -> StreamingQuery:
    """Append topic record values as text lines; read progress lives in the checkpoint.

    ``start`` applies to the first run only: with 'latest' the lines are those of
    records added after it began.  Restarts continue after the last record read.
    A live topic declared with ``sources.topic.kafka_source_options`` has its
    start position in those options.
    """
    records = declare(spark, source, streaming=True)
    if source.format != "kafka":
        known = first_offsets(spark, source, f"{out_dir.rstrip('/')}/_start", start)
        records = records.join(known, "partition", "left").where(F.col("offset") > F.coalesce("skipped", F.lit(-1)))
    lines = records.select("partition", "offset", F.col("value").cast("string").alias("line"))
    return (
        lines.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
