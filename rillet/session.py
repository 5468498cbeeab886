"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import SparkSession

_UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Make time handling deterministic: all texts and windows are read as UTC.

    Adaptive execution stays on so that skewed joins are split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", _UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none (a local test session), a fresh folder is made
    and registered so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rillet-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rillet/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Functions that run inside Python workers (grouped-map and pandas
    functions) are then usable even where the package is not installed on
    the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
