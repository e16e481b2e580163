"""Exact top-k per group with ties, without ranking a whole group in one task.

Rows are first ranked inside (group, hash bucket) partitions and only those
ranked <= k there are kept: a row with fewer than k rows strictly above it
in its group has fewer than k above it in its bucket, so no winner is lost.
Only these candidates (at most k x buckets per group, ties aside) are then
ranked per group. The rank is 1 + the number of rows strictly above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order_col: str, k: int, spread_col: str,
          rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows whose descending rank by ``order_col`` within ``group`` is <= k, with that rank."""
    order = F.col(order_col).desc_nulls_last()
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.rank().over(Window.partitionBy(*group, "_bucket").orderBy(order)))
        .filter(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return candidates.withColumn(rank_col, F.rank().over(Window.partitionBy(*group).orderBy(order))).filter(
        F.col(rank_col) <= k
    )
