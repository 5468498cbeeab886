"""Orders enriched from a product file as a stream.

The dimension is read once when the job starts and frozen with a reliable
checkpoint, so edits of the file while the job runs change nothing.  It is
bounded by the product catalogue, so it is broadcast to the stream-static
join after a size check; rejected order lines go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.ingest import parse_order_lines
from rillet.plans.products import enrich_with
from rillet.sources.tables import LINE_SCHEMA, read_stream
from rillet.streaming.sinks import write_batch

AVAILABLE_NOW = {"availableNow": True}


class EnrichFromFileBatch:
    def __init__(self, dimension: DataFrame, out_dir: str):
        self.dimension, self.out = dimension, out_dir.rstrip("/")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            parsed = parse_order_lines(lines)
            write_batch(parsed.rejected, f"{self.out}/quarantine", batch_id)
            named = enrich_with(parsed.valid, self.dimension).select("seq", "pid", "pname", "ts")
            write_batch(named, f"{self.out}/orders", batch_id)
        finally:
            lines.unpersist()


def enrich_file_stream(
    spark: SparkSession,
    order_source: str,
    dimension: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start enriching order line files from a dimension frozen before the first batch."""
    frozen = dimension.checkpoint(eager=True)
    lines = read_stream(spark, order_source, LINE_SCHEMA, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(EnrichFromFileBatch(frozen, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
