"""Last-write-wins selection per natural key.

For each key with no NULL part, the row that arrived last wins outright: its
values are kept even where NULL, and earlier values are never merged in.
Rows with a NULL key part never conflict and are all kept.

The winner is found with a ``max`` over a struct led by the arrival order, a
hash aggregate that combines map-side before the shuffle, so a key that
arrives many times (every lifeday, every rerun) costs one row per map task,
and no per-key sort or unbounded group is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("requested_at", "pos", "response_id")


def key_complete(keys) -> "F.Column":
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(
    df: DataFrame, keys: list[str], order: tuple[str, ...] = ARRIVAL_ORDER, null_keys: str = "distinct"
) -> DataFrame:
    """One row per complete key (the last arrival) plus every row with a NULL key part.

    With ``null_keys="match"`` a NULL key part is treated as a value like any
    other, so every key, complete or not, keeps only its last arrival.
    """
    complete = key_complete(keys) if null_keys == "distinct" else F.lit(True)
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(c) for c in others])
    winners = (
        df.filter(complete)
        .groupBy(*keys)
        .agg(F.max(packed).alias("_w"))
        .select(*keys, *[F.col("_w")[c].alias(c) for c in (*order, *others)])
    )
    loose = df.filter(~complete)
    return winners.unionByName(loose.select(*winners.columns))
