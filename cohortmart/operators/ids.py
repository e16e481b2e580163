"""Dense, deterministic row numbering without a single-partition window.

Rows are spread over buckets by a hash of their ordering columns; each
bucket is numbered locally (a window per bucket) and shifted by the number
of rows in the buckets before it. Only the per-bucket counts (one row per
bucket, a size fixed by ``buckets``) are brought together, so the work stays
distributed however many rows are numbered, and the same input always gets
the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_ids(df: DataFrame, id_col: str, order_cols: list[str], start, buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... over the rows of ``df``.

    ``order_cols`` must identify rows uniquely for the numbering to be
    deterministic. ``start`` is a Python int or an integral Column. The
    number of buckets defaults to twice the session's shuffle partitions
    (at least 64), so the per-bucket windows spread over the cluster while
    the offsets table stays a few thousand rows.
    """
    if buckets is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(64, 2 * shuffle)
    order = [F.col(c) for c in order_cols]
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    local = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_first() for c in order]))
    )
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # ``buckets`` rows at most: a bounded, broadcastable table.
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (start_col + F.col("_off") + F.col("_rn") - 1).cast("bigint"))
        .drop("_bucket", "_rn", "_off")
    )
