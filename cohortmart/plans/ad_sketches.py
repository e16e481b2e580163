"""Distinct ads of any span of months from one small sketch per month.

A sketch (HyperLogLog) merges with others without counting an ad twice. With
2**SKETCH_BITS registers its standard error is about 0.4 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start

SKETCH_BITS = 16


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """One sketch of the ads per month, aggregated in the tasks that read the facts."""
    known = facts.filter("ad_id IS NOT NULL AND execution_date IS NOT NULL")
    return known.groupBy(month_start("execution_date").alias("month")).agg(F.hll_sketch_agg("ad_id", SKETCH_BITS).alias("ads"))


def distinct_ads_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct ads from each month to each later one; every span adds one month to the span before it."""
    months = sketches.agg(F.collect_list("month").alias("_months"))
    spans = sketches.join(F.broadcast(months)).withColumn("from_month", F.explode(F.filter("_months", lambda m: m <= F.col("month"))))
    span = Window.partitionBy("from_month").orderBy("month")
    return spans.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(F.hll_union_agg("ads").over(span)).alias("ads_estimate"))
