"""Decode landed report records into typed rows.

One output row per landed record. The request log supplies the grain
(``lod``), the requested period and cohort age, and the arrival time. The
request log is small (one row per request attempt), so the planner
broadcasts it from its file statistics and the record table is never
shuffled here; decoding itself is a narrow, whole-stage-codegen projection.

Rules:

* rejected (``reject_reason``; all parsed columns NULL): not a JSON object
  ('not_object'), no ``campaign`` key ('no_campaign'), no ``ad`` key at grain
  ``a`` ('no_ad'), or a name that is neither a string nor null ('bad_name');
* names are kept verbatim; null or "" become NULL;
* numbers and numeric strings convert; whole-number columns round half away
  from zero; money keeps six decimals; dates must be real ``yyyy-MM-dd``;
  a value that is present but does not convert is NULL and sets
  ``bad_value``;
* the cohort comes from ``metrics[0]`` when ``metrics`` is an array whose
  first element is an object; an absent ``metrics`` still gives a cohort row
  (all NULL); ``[]``, ``null``, ``[null]`` or a non-array give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.dates import strict_date
from ..schemas import LIFEDAYS

PARSED_COLUMNS = [
    "response_id", "pos", "lod", "period_from", "period_to", "requested_lifeday", "requested_at",
    "campaign", "ad", "execution_date", "spend", "impressions", "clicks", "registrations",
    "ctr", "cr", "cpc", "has_cohort", "lifeday", "players", "payers", "payments", "revenue",
    "bad_value", "reject_reason",
]

# (output column, JSON path, converter) for the performance part of a record.
_PERFORMANCE_FIELDS = [
    ("execution_date", "$.date", J.to_date),
    ("spend", "$.cost", J.to_money),
    ("impressions", "$.impressions", J.to_whole),
    ("clicks", "$.clicks", J.to_whole),
    ("registrations", "$.registrations", J.to_whole),
    ("ctr", "$.ctr", J.to_double),
    ("cr", "$.cr", J.to_double),
    ("cpc", "$.cpc", J.to_double),
]
_COHORT_FIELDS = [
    ("lifeday", "$.metrics[0].lifeday", lambda t: J.to_whole(t, "smallint")),
    ("players", "$.metrics[0].players", J.to_whole),
    ("payers", "$.metrics[0].payers", J.to_whole),
    ("payments", "$.metrics[0].payments", J.to_whole),
    ("revenue", "$.metrics[0].revenue", J.to_money),
]


def request_context(requests: DataFrame) -> DataFrame:
    """Per response: grain, requested period (as dates), cohort age and arrival time."""
    return requests.select(
        "response_id",
        "source_date",
        "lod",
        strict_date("period_from").alias("period_from"),
        strict_date("period_to").alias("period_to"),
        F.col("lifedays").cast("smallint").alias("requested_lifeday"),
        "requested_at",
    )


_TEXT_FIELDS = [(name, path) for name, path, _ in _PERFORMANCE_FIELDS + _COHORT_FIELDS]
_CONVERTERS = {name: conv for name, _, conv in _PERFORMANCE_FIELDS + _COHORT_FIELDS}


def decode_records(records: DataFrame, requests: DataFrame, lod: str | None = None, tasks: int | None = None) -> DataFrame:
    """Typed rows of the landed records, with request context and flags.

    Besides the published columns the result keeps ``source_date``, the raw
    ``record`` text (for batching and quarantine) and ``seen_campaign`` /
    ``seen_ad``, the names a get-or-create step registers from the record
    (every JSON object's non-empty string name, even when the record is
    rejected for another reason).

    Each stage below is a projection over the previous one, so every JSON
    field is extracted from the variant once and converted once. With
    ``lod`` only records of responses at that grain are decoded (the grain
    comes from the request, so the filter runs before any parsing). ``tasks``
    spreads the records over so many tasks first, for input in few large row groups.
    """
    context = request_context(requests)
    if tasks:
        records = records.repartition(tasks, "response_id", "pos")
    if lod is None:
        base = records.join(context, "response_id", "left")
    else:
        base = records.join(context.filter(F.col("lod") == lod), "response_id", "inner")
    ctx = [c for c in base.columns if c != "record"]

    # 1. Parse once.
    parsed = base.select(*ctx, "record", F.try_parse_json("record").alias("_v"))
    v = F.col("_v")

    # 2. Field texts and the JSON kinds of the structural fields.
    camp, ad = J.field(v, "$.campaign"), J.field(v, "$.ad")
    stage2 = parsed.select(
        *ctx,
        "record",
        (v.isNotNull() & F.ltrim(F.col("record"), F.lit(" \t\r\n")).startswith("{")).alias("_obj"),
        J.kind(camp).alias("_k_campaign"),
        J.kind(ad).alias("_k_ad"),
        J.kind(J.field(v, "$.metrics")).alias("_k_metrics"),
        J.kind(J.field(v, "$.metrics[0]")).alias("_k_first"),
        J.text(v, "$.campaign").alias("_t_campaign"),
        J.text(v, "$.ad").alias("_t_ad"),
        *[J.text(v, path).alias(f"_t_{name}") for name, path in _TEXT_FIELDS],
    )

    # 3. Rejection, cohort presence and converted values.
    at_ad_grain = F.coalesce(F.col("lod") == "a", F.lit(False))
    k_camp, k_ad = F.col("_k_campaign"), F.col("_k_ad")
    string_or_null = ["STRING", "VOID"]
    reason = (
        F.when(~F.col("_obj"), F.lit("not_object"))
        .when(k_camp.isNull(), F.lit("no_campaign"))
        .when(at_ad_grain & k_ad.isNull(), F.lit("no_ad"))
        .when(~k_camp.isin(*string_or_null) | (at_ad_grain & ~k_ad.isin(*string_or_null)), F.lit("bad_name"))
    )
    metrics_absent = F.col("_k_metrics").isNull()
    cohort = metrics_absent | (
        F.col("_k_metrics").startswith("ARRAY") & F.coalesce(F.col("_k_first").startswith("OBJECT"), F.lit(False))
    )
    stage3 = stage2.select(
        *ctx,
        "record",
        reason.alias("reject_reason"),
        cohort.alias("_cohort"),
        (~metrics_absent & cohort).alias("_cohort_read"),
        "_obj", "_k_campaign", "_k_ad", "_t_campaign", "_t_ad",
        *[F.col(f"_t_{name}") for name, _ in _TEXT_FIELDS],
        *[_CONVERTERS[name](F.col(f"_t_{name}")).alias(f"_c_{name}") for name, _ in _TEXT_FIELDS],
    )

    # 4. Published columns.
    ok = F.col("reject_reason").isNull()
    cohort_read = F.col("_cohort_read")
    perf_names = [name for name, _, _ in _PERFORMANCE_FIELDS]
    cohort_names = [name for name, _, _ in _COHORT_FIELDS]
    bad = F.lit(False)
    for name in perf_names:
        bad = bad | (F.col(f"_t_{name}").isNotNull() & F.col(f"_c_{name}").isNull())
    for name in cohort_names:
        bad = bad | (cohort_read & F.col(f"_t_{name}").isNotNull() & F.col(f"_c_{name}").isNull())

    def nonempty(t):
        return F.when(F.col(t) != "", F.col(t))

    not_junk = F.col("_obj")
    return stage3.select(
        "response_id", "pos", "lod", "period_from", "period_to", "requested_lifeday", "requested_at",
        F.when(ok, nonempty("_t_campaign")).alias("campaign"),
        F.when(ok & (F.col("lod") == "a"), nonempty("_t_ad")).alias("ad"),
        *[F.when(ok, F.col(f"_c_{n}")).alias(n) for n in perf_names],
        F.when(ok, F.col("_cohort")).alias("has_cohort"),
        *[F.when(ok & cohort_read, F.col(f"_c_{n}")).alias(n) for n in cohort_names],
        F.when(ok, bad).alias("bad_value"),
        "reject_reason",
        "source_date",
        "record",
        F.when(not_junk & (F.col("_k_campaign") == "STRING"), nonempty("_t_campaign")).alias("seen_campaign"),
        F.when(not_junk & (F.col("lod") == "a") & (F.col("_k_ad") == "STRING"), nonempty("_t_ad")).alias("seen_ad"),
    )


def parsed_view(decoded: DataFrame) -> DataFrame:
    """Only the published columns of the decoded records."""
    return decoded.select(*PARSED_COLUMNS)


def is_valid_lifeday(c: Column) -> Column:
    return c.isNull() | c.isin(*LIFEDAYS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Dead letters: every record skipped by a load or that would fail its batch, with one reason."""
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("bad_value"), F.lit("bad_value"))
        .when(F.col("has_cohort") & ~is_valid_lifeday(F.col("lifeday")), F.lit("bad_lifeday"))
    )
    return (
        decoded.withColumn("_reason", reason)
        .filter(F.col("_reason").isNotNull())
        .select("response_id", "pos", "lod", "period_from", "period_to",
                F.col("_reason").alias("reject_reason"), "record")
    )


def not_rejected(decoded: DataFrame, lod: str | None = None) -> DataFrame:
    """Records that passed the structural checks (they may still hold a bad value)."""
    out = decoded.filter(F.col("reject_reason").isNull())
    if lod is not None:
        out = out.filter(F.col("lod") == lod)
    return out


def usable(decoded: DataFrame, lod: str | None = None) -> DataFrame:
    """Records that a load would use: not rejected, no bad value."""
    out = decoded.filter(F.col("reject_reason").isNull() & ~F.col("bad_value"))
    if lod is not None:
        out = out.filter(F.col("lod") == lod)
    return out
