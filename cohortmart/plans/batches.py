"""Fact batches built from decoded records, before surrogate keys.

A batch has one row per complete natural key (the last arrival, by
``requested_at`` then ``pos``) plus every row whose key has a NULL part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.decode import is_valid_lifeday, usable
from ..operators.latest import latest_per_key

PERFORMANCE_VALUES = ["spend", "impressions", "clicks", "registrations", "ctr", "cr", "cpc"]
COHORT_VALUES = ["players", "payers", "payments", "revenue"]


def name_keys(lod: str) -> list[str]:
    return ["campaign", "ad"] if lod == "a" else ["campaign"]


def performance_rows(decoded: DataFrame, lod: str) -> DataFrame:
    """Every usable record of a grain as a performance row (before dedup)."""
    return usable(decoded, lod).select(
        *name_keys(lod), "execution_date", *PERFORMANCE_VALUES, "response_id", "pos", "requested_at"
    )


def cohort_rows(decoded: DataFrame, lod: str) -> DataFrame:
    """Every usable cohort of a grain with a valid (or NULL) lifeday (before dedup)."""
    return (
        usable(decoded, lod)
        .filter(F.col("has_cohort") & is_valid_lifeday(F.col("lifeday")))
        .select(*name_keys(lod), "execution_date", "lifeday", *COHORT_VALUES, "response_id", "pos", "requested_at")
    )


def performance_batch(decoded: DataFrame, lod: str) -> DataFrame:
    keys = [*name_keys(lod), "execution_date"]
    latest = latest_per_key(performance_rows(decoded, lod), keys)
    return latest.select(*keys, *PERFORMANCE_VALUES, "response_id", "pos")


def cohort_batch(decoded: DataFrame, lod: str) -> DataFrame:
    keys = [*name_keys(lod), "execution_date", "lifeday"]
    latest = latest_per_key(cohort_rows(decoded, lod), keys)
    return latest.select(*keys, *COHORT_VALUES, "response_id", "pos")
