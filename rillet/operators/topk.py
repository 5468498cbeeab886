"""Top-k rows per group, ranked by a total order.

With ``salt`` the ranking runs in two phases: first within each group split by
a hash of the salt column, then over the at most ``k * salts`` survivors of
the group.  A group with millions of candidates (all keys of one source, all
urls of one day) is thus never sorted in a single task.  Because the order is
total, every global top-k row is also in the top k of its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank: str = "rank",
    salt: str | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Keep rows ranked 1..k in each group, with their rank in column ``rank``."""
    if salt is not None and salts > 1:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(salt)), F.lit(salts)))
        w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
        df = sliced.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_slice", "_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
