"""Order enrichment from a changing product dimension, and product upserts, as streams.

Both keep the latest name of every product in a table beside the checkpoint
(``ProductTable``).  The enrichment reads the names of the products that a
micro-batch asks for, puts them before the batch's own updates, and finds each
order's name with the same as-of lookup as the batch job.  That lookup splits
a product with many orders over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.ordered import last_value_before, order_buckets
from rillet.plans.ingest import parse_order_lines, parse_product_lines
from rillet.plans.products import IDLE_MS, connect, enrich_changing, expiring_names, latest_by_key, named_or_missing
from rillet.sources.tables import LINE_SCHEMA, read_stream
from rillet.sources.topic import to_topic_records
from rillet.streaming.sinks import BATCH, read_batches, write_batch
from rillet.streaming.state import carried_rows

AVAILABLE_NOW = {"availableNow": True}


class ProductTable:
    """Latest name per product: the changes of every batch, and the whole table every ``compact_every`` batches.

    Reading it takes one snapshot and the changes after it, however old the
    stream is.  The largest ``seq`` wins, so a batch that is run again changes nothing.
    """

    def __init__(self, folder: str, compact_every: int = 20):
        self.folder, self.compact_every = folder.rstrip("/"), compact_every

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table (pid, pname, seq) as the batches before ``batch_id`` left it."""
        schema = "pid int, pname string, seq long"
        return latest_by_key(carried_rows(spark, f"{self.folder}/changes", f"{self.folder}/snapshots", batch_id, schema))

    def update(self, updates: DataFrame, batch_id: int) -> None:
        write_batch(latest_by_key(updates), f"{self.folder}/changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self.before(updates.sparkSession, batch_id + 1), f"{self.folder}/snapshots", batch_id)


class EnrichChangingBatch:
    """``foreachBatch`` function: an order gets the name received last before it, in this batch or an earlier one."""

    def __init__(self, out_dir: str, compact_every: int = 20):
        self.out = out_dir.rstrip("/")
        self.names = ProductTable(f"{self.out}/names", compact_every)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            start = lines.agg(F.min("seq")).first()[0]
            if start is None:
                return
            orders = parse_order_lines(lines.where("kind = 'order'").drop("kind")).valid
            updates = parse_product_lines(lines.where("kind = 'product'").drop("kind")).valid
            known = self.names.before(lines.sparkSession, batch_id).join(orders.select("pid").distinct(), "pid", "left_semi")
            known = known.select(F.lit(start - 1).cast("long").alias("seq"), "pid", "pname")
            named = enrich_changing(orders, updates.select("seq", "pid", "pname").unionByName(known))
            write_batch(named.select("seq", "pid", "pname", "ts"), f"{self.out}/orders", batch_id)
            self.names.update(updates, batch_id)
        finally:
            lines.unpersist()


def enrich_changing_stream(
    spark: SparkSession,
    order_source: str,
    product_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start enriching orders from the product update stream; read the result with ``read_enriched_orders``."""
    orders = read_stream(spark, order_source, LINE_SCHEMA, max_files_per_trigger).withColumn("kind", F.lit("order"))
    updates = read_stream(spark, product_source, LINE_SCHEMA, max_files_per_trigger).withColumn("kind", F.lit("product"))
    return (
        orders.unionByName(updates)
        .writeStream.foreachBatch(EnrichChangingBatch(out_dir, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_enriched_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/orders").select("seq", "pid", "pname", "ts")


def quarantine_stream(
    spark: SparkSession,
    sources: dict[str, str],
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write rejected order and product lines of the enrichment inputs to a quarantine folder."""
    parsers = {"order_lines": parse_order_lines, "product_lines": parse_product_lines}
    rejected = None
    for name, path in sources.items():
        r = parsers[name](read_stream(spark, path, LINE_SCHEMA, max_files_per_trigger), name).rejected
        rejected = r if rejected is None else rejected.unionByName(r)
    return (
        rejected.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def upsert_products_stream(
    spark: SparkSession,
    product_source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start merging updates into a keyed product table, last update wins; read it with ``current_table``."""
    table = ProductTable(table_dir, compact_every)
    lines = read_stream(spark, product_source, LINE_SCHEMA, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: table.update(parse_product_lines(batch).valid, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


class EnrichExpiringBatch:
    """``foreachBatch`` function: orders get their product's name, and names unused for ``idle_ms`` are given up.

    The table of names keeps when each was last used.  Its snapshots hold only
    names that are still in use, so it does not grow with the age of the stream.
    """

    STATE = "pid int, pname string, seq long, used timestamp"

    def __init__(self, out_dir: str, idle_ms: int = IDLE_MS, compact_every: int = 20):
        self.out, self.idle_ms, self.compact_every = out_dir.rstrip("/"), idle_ms, compact_every

    def names(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Names in use after the batches before ``batch_id``."""
        rows = carried_rows(spark, f"{self.out}/names", f"{self.out}/snapshots", batch_id, self.STATE)
        last = rows.groupBy("pid").agg(F.max_by(F.struct("pname", "seq", "used"), "seq").alias("s")).select("pid", "s.*")
        latest = rows.agg(F.max("used").alias("latest"))
        in_use = F.unix_micros("latest") - F.unix_micros("used") <= self.idle_ms * 1000
        return last.join(F.broadcast(latest)).where(F.col("pname").isNotNull() & in_use).drop("latest")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark, lines = lines.sparkSession, lines.persist()
        records = named = None
        try:
            orders = parse_order_lines(lines.where("kind = 'order'").drop("kind"))
            updates = parse_product_lines(lines.where("kind = 'product'").drop("kind"))
            write_batch(orders.rejected.unionByName(updates.rejected), f"{self.out}/quarantine", batch_id)
            start = lines.agg(F.min("seq")).first()[0]
            if start is None:
                return
            both = connect(orders.valid_with("arrival"), updates.valid_with("arrival"))
            known = self.names(spark, batch_id).join(both.select("pid").distinct(), "pid", "left_semi")
            known = known.select(F.lit("product").alias("kind"), F.lit(start - 1).cast("long").alias("seq"), "pid", "pname", F.col("used").alias("arrival"))
            records = both.unionByName(known, allowMissingColumns=True).persist()
            buckets = order_buckets(records, "seq")
            # The records are complete in memory now, so the lines make room for the named ones.
            lines.unpersist()
            named = expiring_names(records, self.idle_ms, buckets).persist()
            write_batch(named_or_missing(named), f"{self.out}/orders", batch_id)
            last = named.groupBy("pid").agg(F.max_by(F.struct(F.col("known_name").alias("pname"), "seq", F.col("arrival").alias("used")), "seq").alias("s"))
            write_batch(last.select("pid", "s.*"), f"{self.out}/names", batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                write_batch(self.names(spark, batch_id + 1), f"{self.out}/snapshots", batch_id)
        finally:
            for held in (lines, records, named):
                if held is not None:
                    held.unpersist()


def enrich_expiring_stream(
    spark: SparkSession,
    order_source: str,
    product_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    idle_ms: int = IDLE_MS,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start naming orders from the update stream with names that expire; read the result with ``read_enriched_orders``."""
    orders = read_stream(spark, order_source, LINE_SCHEMA, max_files_per_trigger).withColumn("kind", F.lit("order"))
    updates = read_stream(spark, product_source, LINE_SCHEMA, max_files_per_trigger).withColumn("kind", F.lit("product"))
    return (
        orders.unionByName(updates)
        .writeStream.foreachBatch(EnrichExpiringBatch(out_dir, idle_ms, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


class RenameBatch:
    """``foreachBatch`` function: the updates that change their product's name, as a table and as topic records."""

    def __init__(self, out_dir: str, topic: str = "product_names", compact_every: int = 20):
        self.out, self.topic = out_dir.rstrip("/"), topic
        self.names = ProductTable(f"{self.out}/names", compact_every)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            parsed = parse_product_lines(lines)
            write_batch(parsed.rejected, f"{self.out}/quarantine", batch_id)
            start = lines.agg(F.min("seq")).first()[0]
            if start is None:
                return
            updates = parsed.valid.select("seq", "pid", "pname")
            known = self.names.before(lines.sparkSession, batch_id).join(updates.select("pid").distinct(), "pid", "left_semi")
            both = updates.unionByName(known.select(F.lit(start - 1).cast("long").alias("seq"), "pid", "pname"))
            named = last_value_before(both, ["pid"], "seq", F.col("pname"), "old_name").where(F.col("seq") >= start)
            changed = named.where(~F.col("pname").eqNullSafe(F.col("old_name"))).select("seq", "pid", "old_name", F.col("pname").alias("new_name"))
            write_batch(changed, f"{self.out}/changes", batch_id)
            stored = read_batches(lines.sparkSession, f"{self.out}/changes").where(F.col(BATCH) == batch_id).drop(BATCH)
            write_batch(to_topic_records(stored, F.to_json(F.struct(*stored.columns)), self.topic), f"{self.out}/topic", batch_id)
            self.names.update(updates, batch_id)
        finally:
            lines.unpersist()


def publish_renames_stream(
    spark: SparkSession,
    product_source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start publishing each real change of a product's name; read the changes with ``read_renames``."""
    lines = read_stream(spark, product_source, LINE_SCHEMA, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(RenameBatch(out_dir, compact_every=compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_renames(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/changes").select("seq", "pid", "old_name", "new_name")


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table after all batches so far."""
    return ProductTable(table_dir).before(spark, 2**62)
