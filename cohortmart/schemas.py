"""Table specifications of the star schema and of the landed report data.

Each spec carries the Spark schema, the natural key and the column rules the
loaders validate before writing (Parquet enforces none of them itself).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

# Cohort ages (days since acquisition) that the report API serves.
LIFEDAYS = (1, 3, 7, 14)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    natural_key: tuple[str, ...] = ()
    row_id: str | None = None
    # (column, dimension table, dimension id column)
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    non_negative: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()
    amount: str | None = None
    partition_by_month: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


_PERF_MEASURES = (
    _f("spend", MONEY),
    _f("impressions", T.LongType()),
    _f("clicks", T.LongType()),
    _f("registrations", T.LongType()),
    _f("ctr", T.DoubleType()),
    _f("cr", T.DoubleType()),
    _f("cpc", T.DoubleType()),
)
_COHORT_MEASURES = (
    _f("players", T.LongType()),
    _f("payers", T.LongType()),
    _f("payments", T.LongType()),
    _f("revenue", MONEY),
)


def _fact_schema(with_ad: bool, cohort: bool) -> T.StructType:
    fields = [_f("id", T.LongType(), False), _f("campaign_id", T.LongType())]
    if with_ad:
        fields.append(_f("ad_id", T.LongType()))
    fields.append(_f("execution_date", T.DateType()))
    if cohort:
        fields.append(_f("lifeday", T.ShortType()))
        fields.extend(_COHORT_MEASURES)
    else:
        fields.extend(_PERF_MEASURES)
    fields.append(_f("processing_timestamp", T.TimestampType(), False))
    return T.StructType(fields)


CAMPAIGNS = TableSpec(
    name="campaigns",
    schema=T.StructType([_f("campaign_id", T.LongType(), False), _f("campaign_name", T.StringType(), False)]),
    natural_key=("campaign_name",),
    row_id="campaign_id",
)
ADS = TableSpec(
    name="ads",
    schema=T.StructType([_f("ad_id", T.LongType(), False), _f("ad_name", T.StringType(), False)]),
    natural_key=("ad_name",),
    row_id="ad_id",
)

_PERF_NON_NEG = ("spend", "impressions", "clicks", "registrations")
_COHORT_NON_NEG = ("players", "payers", "payments", "revenue")

FACT_CAMPAIGN_PERFORMANCE = TableSpec(
    name="fact_campaign_performance",
    schema=_fact_schema(False, False),
    natural_key=("campaign_id", "execution_date"),
    row_id="id",
    foreign_keys=(("campaign_id", "campaigns", "campaign_id"),),
    non_negative=_PERF_NON_NEG,
    measures=tuple(f.name for f in _PERF_MEASURES),
    amount="spend",
    partition_by_month=True,
)
FACT_CAMPAIGN_AD_PERFORMANCE = TableSpec(
    name="fact_campaign_ad_performance",
    schema=_fact_schema(True, False),
    natural_key=("campaign_id", "ad_id", "execution_date"),
    row_id="id",
    foreign_keys=(("campaign_id", "campaigns", "campaign_id"), ("ad_id", "ads", "ad_id")),
    non_negative=_PERF_NON_NEG,
    measures=tuple(f.name for f in _PERF_MEASURES),
    amount="spend",
    partition_by_month=True,
)
FACT_CAMPAIGN_METRICS = TableSpec(
    name="fact_campaign_metrics",
    schema=_fact_schema(False, True),
    natural_key=("campaign_id", "execution_date", "lifeday"),
    row_id="id",
    foreign_keys=(("campaign_id", "campaigns", "campaign_id"),),
    non_negative=_COHORT_NON_NEG,
    measures=tuple(f.name for f in _COHORT_MEASURES),
    amount="revenue",
    partition_by_month=True,
)
FACT_CAMPAIGN_AD_METRICS = TableSpec(
    name="fact_campaign_ad_metrics",
    schema=_fact_schema(True, True),
    natural_key=("campaign_id", "ad_id", "execution_date", "lifeday"),
    row_id="id",
    foreign_keys=(("campaign_id", "campaigns", "campaign_id"), ("ad_id", "ads", "ad_id")),
    non_negative=_COHORT_NON_NEG,
    measures=tuple(f.name for f in _COHORT_MEASURES),
    amount="revenue",
    partition_by_month=True,
)

DIMENSIONS = (CAMPAIGNS, ADS)
FACTS = (
    FACT_CAMPAIGN_PERFORMANCE,
    FACT_CAMPAIGN_AD_PERFORMANCE,
    FACT_CAMPAIGN_METRICS,
    FACT_CAMPAIGN_AD_METRICS,
)
STAR_SCHEMA = DIMENSIONS + FACTS
SPECS = {s.name: s for s in STAR_SCHEMA}

# The fact tables of each grain: (performance, cohort).
GRAIN_FACTS = {
    "c": (FACT_CAMPAIGN_PERFORMANCE, FACT_CAMPAIGN_METRICS),
    "a": (FACT_CAMPAIGN_AD_PERFORMANCE, FACT_CAMPAIGN_AD_METRICS),
}

REPORT_REQUESTS = T.StructType([
    _f("response_id", T.LongType()),
    _f("source_date", T.DateType()),
    _f("window_days", T.IntegerType()),
    _f("shift_days", T.IntegerType()),
    _f("lod", T.StringType()),
    _f("period_from", T.StringType()),
    _f("period_to", T.StringType()),
    _f("lifedays", T.ShortType()),
    _f("attempt", T.ShortType()),
    _f("requested_at", T.TimestampType()),
    _f("http_status", T.IntegerType()),
    _f("error", T.StringType()),
])
REPORT_RECORDS = T.StructType([
    _f("response_id", T.LongType()),
    _f("pos", T.IntegerType()),
    _f("record", T.StringType()),
])

# When and where the record behind a stored fact row arrived, in order of weight: the row
# gives way only to a later arrival. NULL for rows that come from no record.
ARRIVAL = T.StructType([
    _f("requested_at", T.TimestampType()),
    _f("pos", T.IntegerType()),
    _f("response_id", T.LongType()),
])

_PERIOD = [_f("source_date", T.DateType()), _f("period_from", T.DateType()), _f("period_to", T.DateType())]

# One row per load of a request period; the latest is the period's status.
LOAD_STATUS = TableSpec(
    name="load_status",
    schema=T.StructType([
        *_PERIOD,
        _f("failed_step", T.StringType()),
        *[_f(f"{step}_rows", T.LongType()) for step in ("ad_performance", "ad_metrics", "campaign_performance", "campaign_metrics")],
        _f("loaded_at", T.TimestampType()),
    ]),
)
# The successful responses that each period was loaded from.
LOADED_RESPONSES = TableSpec(name="loaded_responses", schema=T.StructType([*_PERIOD, _f("response_id", T.LongType())]))

# The sums behind the monthly campaign report, by name and type.
REPORT_MEASURES = {"total_spend": "decimal(38,6)", "total_registrations": "bigint"} | {
    f"{m}_{n}": kind for n in LIFEDAYS for m, kind in (("payers", "bigint"), ("players", "bigint"), ("revenue", "decimal(38,6)"))
}
# Per campaign and month (``execution_date`` is its first day): performance rows, sums, and the values in each.
REPORT_TOTALS = TableSpec(
    name="monthly_campaign_totals",
    schema=T.StructType([
        _f("campaign_id", T.LongType()),
        _f("execution_date", T.DateType()),
        _f("row_count", T.LongType()),
        *[_f(m, T.LongType() if kind == "bigint" else T.DecimalType(38, 6)) for m, kind in REPORT_MEASURES.items()],
        *[_f(f"n_{m}", T.LongType()) for m in REPORT_MEASURES],
    ]),
    natural_key=("campaign_id", "execution_date"),
    partition_by_month=True,
)
SPECS |= {s.name: s for s in (LOAD_STATUS, LOADED_RESPONSES, REPORT_TOTALS)}
