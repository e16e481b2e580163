"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(`node`, `component`) for every linked node but the smallest of each component,
    which names it. `links` has two integer columns; their order doesn't matter.

    Each round hangs the larger neighbours of every node on its smallest one, and then
    the smaller ones too, so paths shrink to stars in a logarithmic number of rounds.
    Every step groups or joins by one node; no component is gathered in a task.
    """
    one, other = (F.col(c) for c in links.columns)
    edges = staged(links.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).where("a < b").distinct(), "links")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("b", "a")).toDF("v", "u")
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        hung = both.join(low, "v").where("u > v").select(F.col("low").alias("a"), F.col("u").alias("b")).distinct()
        low = hung.groupBy("b").agg(F.min("a").alias("low"))
        upper = hung.join(low, "b").select("low", "a").where("low < a")
        edges = staged(upper.union(low.select("low", "b")).toDF("a", "b").distinct(), "links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
