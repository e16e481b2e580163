"""The monthly campaign report as sums that fact rows are added to and taken from.

For every campaign and month the totals hold each sum of the report with the number of
values behind it, so that a sum is NULL again once its last value is gone. All
sums are exact decimals or integers: adding what changed gives what a new count of
all facts would. So a load reads only the rows it wrote to bring the report up to date, and a
report of the past is a running sum over the versions of each fact.

A row counts with its ``sign``: 1 for one that is there, -1 for one that it replaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_start
from ..functions.money import effective_spend
from ..operators.decode import usable
from ..operators.latest import key_complete
from ..sources.warehouse import Staged, Warehouse
from .batches import cohort_rows, performance_rows
from .kpi_report import kpi_columns

MEASURES = schemas.REPORT_MEASURES


def _performance() -> dict[str, Column]:
    return {"total_spend": effective_spend(), "total_registrations": F.col("registrations")}


def _cohort() -> dict[str, Column]:
    return {f"{m}_{n}": F.when(F.col("lifeday") == n, F.col(m)) for n in schemas.LIFEDAYS for m in ("payers", "players", "revenue")}


def totals(performance: DataFrame, cohort: DataFrame, groups: list[str]) -> DataFrame:
    """Signed sums and value counts per group and month of two kinds of signed fact rows.

    Cohorts without a campaign or date belong to no row of the report and are left out.
    """
    def values(rows: DataFrame, found: dict[str, Column], counts: bool) -> DataFrame:
        return rows.select(
            *groups, month_start("execution_date").alias("execution_date"), "sign", F.lit(int(counts)).alias("_row"),
            *[found.get(m, F.lit(None)).cast(kind).alias(m) for m, kind in MEASURES.items()])

    both = values(performance, _performance(), True).unionByName(
        values(cohort.filter(key_complete([groups[0], "execution_date"]) & F.col("lifeday").isin(*schemas.LIFEDAYS)), _cohort(), False))
    return both.groupBy(*groups, "execution_date").agg(
        F.sum(F.col("sign") * F.col("_row")).alias("row_count"),
        *[F.sum(F.when(F.col("sign") > 0, F.col(m)).otherwise(-F.col(m))).alias(m) for m in MEASURES],
        *[F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).alias(f"n_{m}") for m in MEASURES])


def added(parts: list[DataFrame], groups: list[str]) -> DataFrame:
    """Totals of the same groups put together."""
    numbers = ["row_count", *MEASURES, *[f"n_{m}" for m in MEASURES]]
    rows = reduce(DataFrame.unionByName, [p.select(*groups, "execution_date", *numbers) for p in parts])
    return rows.groupBy(*groups, "execution_date").agg(*[F.sum(n).alias(n) for n in numbers])


def report(found: DataFrame, *names: str) -> DataFrame:
    """The report's rows (``names``, month and KPIs) from totals."""
    rows = found.filter("row_count > 0").withColumns({m: F.when(F.col(f"n_{m}") > 0, F.col(m)) for m in MEASURES})
    return rows.select(*names, F.col("execution_date").alias("month"), *kpi_columns())


def stored_report(wh: Warehouse, months: list | None = None) -> DataFrame:
    """The monthly campaign report of a warehouse from its totals, sorted by name and month."""
    named = wh.table(schemas.REPORT_TOTALS.name, months=months).join(wh.table("campaigns"), "campaign_id", "left")
    return report(named, "campaign_name").orderBy(F.col("campaign_name").asc_nulls_last(), F.col("month").asc_nulls_last())


def _present(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sign", F.lit(1))


def changed_rows(rows: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Signed rows of what a merge has changed: new rows, and those they replaced."""
    now = F.struct(F.lit(1).alias("sign"), F.struct(*spec.measures).alias("row"))
    before = F.when(F.col("was_updated"), F.struct(F.lit(-1).alias("sign"), F.struct(*[F.col(f"old.{m}") for m in spec.measures]).alias("row")))
    keys = spec.natural_key
    both = rows.filter("was_updated OR was_inserted").select(*keys, F.explode(F.array_compact(F.array(now, before))).alias("_c"))
    return both.select(*keys, "_c.sign", "_c.row.*")


def create_totals(wh: Warehouse) -> None:
    """Count the facts once, if the warehouse has no totals yet."""
    if not wh.exists(schemas.REPORT_TOTALS.name):
        facts = [_present(wh.table(s.name)) for s in schemas.GRAIN_FACTS["c"]]
        wh.replace(schemas.REPORT_TOTALS.name, totals(*facts, ["campaign_id"]))


def stage_totals(wh: Warehouse, staged: list[Staged]) -> list[Staged]:
    """The totals of the months that staged merges of campaign facts touch, to be committed with them."""
    merges = {s.name: s for s in staged}
    changes = [changed_rows(wh.read_staged(merges[s.name]), s) if s.name in merges else _present(wh.table(s.name).limit(0))
               for s in schemas.GRAIN_FACTS["c"]]
    months = sorted({m for s in schemas.GRAIN_FACTS["c"] if s.name in merges for m in merges[s.name].found}, key=str)
    if not months:
        return []
    new = added([wh.table(schemas.REPORT_TOTALS.name, months=months), totals(*changes, ["campaign_id"])], ["campaign_id"])
    return [wh.stage(schemas.REPORT_TOTALS.name, new, "months", months)]


def _versions(rows: DataFrame, keys: list[str], asked: Column) -> DataFrame:
    """Signed rows per asked time: what each key shows from then on, and what that replaces.

    Of the records that arrive between two asked times only the last of a key is ever shown.
    """
    rows = rows.withColumn("seen_at", F.array_min(F.filter(asked, lambda t: t >= F.col("requested_at")))).filter("seen_at IS NOT NULL")
    order = ("requested_at", "pos", "response_id")
    values = [c for c in rows.columns if c not in (*keys, "seen_at", *order)]
    complete = key_complete(keys)
    last = rows.filter(complete).groupBy(*keys, "seen_at").agg(F.max(F.struct(*order, *values)).alias("_last"))
    gone = F.lead("seen_at").over(Window.partitionBy(*keys).orderBy("seen_at"))
    shown = last.select(*keys, "seen_at", gone.alias("_gone"), *[F.col("_last")[v].alias(v) for v in values]).unionByName(
        rows.filter(~complete).select(*keys, "seen_at", F.lit(None).cast("timestamp").alias("_gone"), *values))
    times = F.array_compact(F.array(F.struct(F.col("seen_at").alias("at"), F.lit(1).alias("sign")),
                                    F.when(F.col("_gone").isNotNull(), F.struct(F.col("_gone").alias("at"), F.lit(-1).alias("sign")))))
    return shown.withColumn("_t", F.explode(times)).select(*keys, *values, F.col("_t.at").alias("as_of"), F.col("_t.sign").alias("sign"))


def report_as_of(decoded: DataFrame, times: list) -> DataFrame:
    """The monthly campaign report that the records requested up to each of ``times`` give.

    Facts never enter once per asked time, only when they change; the sums of a campaign's month then run over the times.
    """
    times = sorted(set(times))
    asked = F.array(*[F.lit(t) for t in times]).cast("array<timestamp>")
    rows = usable(decoded, "c")
    changes = totals(
        _versions(performance_rows(rows, "c"), ["campaign", "execution_date"], asked),
        _versions(cohort_rows(rows, "c"), ["campaign", "execution_date", "lifeday"], asked),
        ["campaign", "as_of"])
    group = Window.partitionBy("campaign", "execution_date").orderBy("as_of")
    numbers = ["row_count", *MEASURES, *[f"n_{m}" for m in MEASURES]]
    running = changes.select("campaign", "execution_date", "as_of", F.lead("as_of").over(group).alias("_next"), *[F.sum(n).over(group).alias(n) for n in numbers])
    until = F.filter(asked, lambda t: (t >= F.col("as_of")) & (F.col("_next").isNull() | (t < F.col("_next"))))
    found = running.withColumn("as_of", F.explode(until))
    return report(found.withColumnRenamed("campaign", "campaign_name"), "as_of", "campaign_name")
