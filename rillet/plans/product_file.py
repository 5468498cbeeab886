"""Refresh of the product file that jobs load at their start.

The names received on the update stream are merged into the file's.  A new
version is written beside the old ones, loaded again and compared with what it
should hold, and only then marked as complete.  Readers take the newest complete
version, so they see a version whole or not at all, also on object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.ingest import product_file_lines, product_updates
from rillet.plans.products import dimension_from_lines, latest_by_key
from rillet.session import prepare, work_dir
from rillet.sources.dimension import product_file_dimension

# A version with this file in it is complete.
COMPLETE = "_COMPLETE"


def refreshed(file_dim: DataFrame, stream_dim: DataFrame) -> DataFrame:
    """Every product of either side with the stream's name if it has one, and where the name comes from."""
    old = file_dim.select("pid", F.col("pname").alias("_old"))
    new = stream_dim.select("pid", F.col("pname").alias("_new"), F.lit(True).alias("_known"))
    both = old.join(new, "pid", "full_outer")
    return both.select(
        "pid",
        F.when(F.col("_known"), F.col("_new")).otherwise(F.col("_old")).alias("pname"),
        F.when(F.col("_known"), "stream").otherwise("file").alias("origin"),
    )


def product_lines(products: DataFrame) -> DataFrame:
    """One ``pid,pname`` line per product.  An empty name needs a third field, or the comma would end the line."""
    name = F.when(F.col("pname") == "", ",-").otherwise(F.col("pname"))
    return products.select(F.concat_ws(",", F.col("pid").cast("string"), name).alias("value"))


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Versions in ``folder`` and whether they are complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return {}
    found = (s.getPath() for s in fs.listStatus(path(folder)))
    return {int(m[1]): fs.exists(path(p, COMPLETE)) for p in found if (m := re.fullmatch(r"version-([0-9]+)", p.getName()))}


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of the product file, or None."""
    complete = [v for v, done in _versions(spark, folder).items() if done]
    return f"{folder.rstrip('/')}/version-{max(complete):06d}" if complete else None


def publish(products: DataFrame, folder: str) -> str:
    """Write ``products`` (pid, pname; one row per pid) as the next version and return its path.

    Raises if the written file does not give the same pids and names; the
    version then stays incomplete and no reader takes it.
    """
    spark = products.sparkSession
    path = f"{folder.rstrip('/')}/version-{max(_versions(spark, folder), default=0) + 1:06d}"
    product_lines(products).write.text(path)
    loaded = product_file_dimension(spark, path)[0].select("pid", F.col("pname").alias("_loaded"), F.lit(True).alias("_there"))
    pairs = products.select("pid", "pname", F.lit(True).alias("_meant")).join(loaded, "pid", "full_outer")
    same = F.col("_meant").isNotNull() & F.col("_there").isNotNull() & F.col("pname").eqNullSafe(F.col("_loaded"))
    if wrong := pairs.where(~same).count():
        raise ValueError(f"{path}: {wrong} products differ from what was to be written")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop(path, COMPLETE)).close()
    return path


def refresh(file_dim: DataFrame, stream_dim: DataFrame, folder: str) -> DataFrame:
    """Publish the merged products and return them: pid, pname, origin.

    Names with a line break fit on no line.  They go to ``<folder>/unwritable``
    and are neither published nor returned.
    """
    spark = file_dim.sparkSession
    merged = work_dir(spark, "refreshed-products")
    breaks = F.coalesce(F.col("pname").rlike("[\\r\\n]"), F.lit(True))
    refreshed(file_dim, stream_dim).withColumn("unwritable", breaks).write.parquet(merged)
    products = spark.read.parquet(merged)
    products.where("unwritable").drop("unwritable").write.mode("append").parquet(f"{folder.rstrip('/')}/unwritable")
    products = products.where("not unwritable").drop("unwritable")
    publish(products, folder)
    return products


def refresh_product_file(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the stream's product names into the product file and publish the result in ``folder``."""
    prepare(spark)
    file_dim = dimension_from_lines(product_file_lines(spark, root).valid)
    stream_dim = latest_by_key(product_updates(spark, root).valid)
    return refresh(file_dim, stream_dim, folder or work_dir(spark, "product-file"))
