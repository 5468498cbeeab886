"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b; long) with the smallest node it can reach.

    Returns node, label.  Each pass hands the smallest known label to all
    neighbours and then follows labels of labels, so a chain of n nodes needs
    about log n passes.  Every pass is written to the shared work folder.
    Loops and repeated edges change nothing; without edges there are no rows.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = stored(edges.select("a", "b").union(back).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        heard = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("heard"))
        told = labels.join(heard, labels.node == heard.a).select("node", "label", F.least("label", "heard").alias("low"))
        known = labels.select(F.col("node").alias("low"), F.col("label").alias("lower"))
        step = told.join(known, "low").select("node", F.col("lower").alias("label"), (F.col("label") != F.col("lower")).alias("moved"))
        step = stored(step, "labels")
        labels = step.select("node", "label")
        if step.filter("moved").isEmpty():
            return labels
