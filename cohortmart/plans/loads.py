"""Loading landed records into the star schema.

The project's load walks request periods in order and, per period, runs
steps that each commit or fail on their own: register names, upsert
performance facts, upsert cohort facts (ad grain first, then campaign grain
in a backfill). A step fails, changing nothing, when any of its rows holds a
bad value or (cohort steps) a lifeday outside 1, 3, 7, 14; the rest of that
period is skipped and later periods still run.

Re-expressed set-based: whether a step fails depends only on its own
period's rows, so all periods are evaluated at once (one aggregate per grain
gives every period's first failing step). The rows of steps that commit are
then deduplicated across all periods by last arrival and merged with one month-scoped upsert per fact
table. The result equals running the periods one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import dimensions
from ..operators.decode import is_valid_lifeday, not_rejected
from ..operators.latest import key_complete, latest_per_key
from ..operators.lookup import lookup_ids
from ..operators.merge import touched_months, upsert
from ..session import run_concurrently
from ..sources.warehouse import Staged, Warehouse
from .batches import COHORT_VALUES, PERFORMANCE_VALUES, name_keys

PERIOD = ["source_date", "period_from", "period_to"]

#: What a merge tells of each row it writes; on request also ``old``, the measures that an update replaced.
CHANGES = ("was_updated", "was_inserted")

# Steps of one period, in the order a backfill runs them.
BACKFILL_STEPS = [
    ("ad_dimensions", "a", "dimensions"),
    ("ad_performance", "a", "performance"),
    ("ad_metrics", "a", "metrics"),
    ("campaign_dimension", "c", "dimensions"),
    ("campaign_performance", "c", "performance"),
    ("campaign_metrics", "c", "metrics"),
]


def now_utc() -> datetime:
    """The current instant, time-zone aware so Spark stores it the same whatever the machine's zone."""
    return datetime.now(timezone.utc)


def period_order(requests: DataFrame) -> DataFrame:
    """Each request period with its position in request order (a short table: one row per period)."""
    first = requests.groupBy(*PERIOD).agg(F.min("requested_at").alias("_first"))
    return first.select(
        *PERIOD, F.row_number().over(Window.orderBy("_first", *PERIOD)).alias("period_idx")
    ).select(
        "source_date",
        F.to_date("period_from").alias("period_from"),
        F.to_date("period_to").alias("period_to"),
        "period_idx",
    )


def step_flags(decoded: DataFrame) -> DataFrame:
    """Per period and grain: whether the performance and cohort steps would fail."""
    rows = not_rejected(decoded)
    perf_bad = F.col("bad_value")
    cohort_bad = F.col("has_cohort") & (F.col("bad_value") | ~is_valid_lifeday(F.col("lifeday")))
    return rows.groupBy(*PERIOD, "lod").agg(
        F.max(perf_bad).alias("perf_fails"), F.max(cohort_bad).alias("cohort_fails")
    )


def period_status(decoded: DataFrame, periods: DataFrame, steps: list[tuple[str, str, str]]) -> DataFrame:
    """Per period: the first failing step (or NULL) and the index of the last step that runs."""
    flags = step_flags(decoded)
    out = periods
    for lod in {lod for _, lod, _ in steps}:
        f = flags.filter(F.col("lod") == lod).select(
            *PERIOD, F.col("perf_fails").alias(f"_{lod}_perf"), F.col("cohort_fails").alias(f"_{lod}_cohort")
        )
        out = out.join(f, PERIOD, "left")
    failed = F.lit(None).cast("string")
    failed_idx = F.lit(len(steps))
    for i, (name, lod, kind) in reversed(list(enumerate(steps))):
        if kind == "dimensions":
            continue
        flag = F.coalesce(F.col(f"_{lod}_perf" if kind == "performance" else f"_{lod}_cohort"), F.lit(False))
        failed = F.when(flag, F.lit(name)).otherwise(failed)
        failed_idx = F.when(flag, F.lit(i)).otherwise(failed_idx)
    return out.select(*PERIOD, "period_idx", failed.alias("failed_step"), failed_idx.alias("_failed_idx"))


@dataclass
class LoadResult:
    """What a load has written but not committed, and its status per period."""

    status: DataFrame
    staged: list[Staged]
    load_ts: datetime


def map_ids(batch: DataFrame, lod: str, campaigns: DataFrame, ads: DataFrame | None) -> DataFrame:
    """The batch with surrogate ids for its names."""
    out = lookup_ids(batch, "campaign", campaigns, "campaign_name", "campaign_id")
    if lod == "a":
        out = lookup_ids(out, "ad", ads, "ad_name", "ad_id")
    return out


def _step_rows(decoded: DataFrame, lod: str, kind: str) -> tuple[DataFrame, list[str], list[str]]:
    rows = not_rejected(decoded, lod)
    if kind == "performance":
        keys = [*name_keys(lod), "execution_date"]
        values = PERFORMANCE_VALUES
    else:
        rows = rows.filter(F.col("has_cohort"))
        keys = [*name_keys(lod), "execution_date", "lifeday"]
        values = COHORT_VALUES
    return rows.select(*keys, *values, "response_id", "pos", "requested_at", *PERIOD), keys, values


def _rows_written(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per period: distinct table rows a step writes (complete keys once, NULL-key rows each)."""
    complete = key_complete(keys)
    return rows.groupBy(*PERIOD).agg(
        F.countDistinct(F.when(complete, F.struct(*keys))).alias("_distinct"),
        F.sum(F.when(~complete, 1).otherwise(0)).alias("_loose"),
    ).select(*PERIOD, (F.col("_distinct") + F.col("_loose")).cast("bigint").alias("rows"))


def run_load(
    wh: Warehouse,
    decoded: DataFrame,
    requests: DataFrame,
    steps: list[tuple[str, str, str]],
    load_ts: datetime | None = None,
    periods: DataFrame | None = None,
    keep_old: bool = False,
) -> LoadResult:
    """Apply ``steps`` for every period of ``requests`` (or only of ``periods``, as ``period_order`` gives them).

    Returns per-period status (first failing step and rows written per
    step) and the written fact tables. All periods share one load timestamp.
    With ``keep_old`` the written rows also hold the measures they replaced.
    """
    load_ts = load_ts or now_utc()
    periods = wh.materialize(period_order(requests), "periods") if periods is None else periods
    decoded = decoded.join(F.broadcast(periods), PERIOD, "inner")
    status = wh.materialize(period_status(decoded, periods, steps), "period_status")

    # 1. Dimensions: new names of every period whose dimension step runs.
    name_sets: dict[str, list[DataFrame]] = {"campaigns": [], "ads": []}
    for i, (name, lod, kind) in enumerate(steps):
        if kind != "dimensions":
            continue
        rows = decoded.filter(F.col("lod") == lod).join(
            F.broadcast(status.filter(F.col("_failed_idx") > i).select(*PERIOD)), PERIOD, "left_semi"
        )
        name_sets["campaigns"].append(rows.select(F.col("seen_campaign").alias("name")))
        if lod == "a":
            name_sets["ads"].append(rows.select(F.col("seen_ad").alias("name")))
    known = [d for d in schemas.DIMENSIONS if wh.exists(d.name)]
    staged = run_concurrently([
        lambda d=d: register_names(wh, d, reduce(DataFrame.unionByName, name_sets[d.name])) for d in known if name_sets[d.name]
    ])
    dims = {d.name: wh.table(d.name) for d in known} | {s.name: wh.after(s) for s in staged}

    # 2. Facts: rows of committed steps, deduplicated across periods, one merge
    #    per table; the tables are independent, so their merges run concurrently.
    counts = status.select(*PERIOD, "period_idx", "failed_step", "_failed_idx")
    merges = []
    for i, (name, lod, kind) in enumerate(steps):
        if kind == "dimensions":
            continue
        rows, keys, values = _step_rows(decoded, lod, kind)
        rows = rows.join(
            F.broadcast(status.filter(F.col("_failed_idx") > i).select(*PERIOD)), PERIOD, "left_semi"
        )
        counts = counts.join(_rows_written(rows, keys).withColumnRenamed("rows", f"{name}_rows"), PERIOD, "left")
        spec = schemas.GRAIN_FACTS[lod][0 if kind == "performance" else 1]
        merges.append((spec, map_ids(latest_per_key(rows.drop(*PERIOD), keys), lod, dims["campaigns"], dims.get("ads"))))
    merged = run_concurrently([lambda spec=spec, batch=batch: stage_merge(wh, spec, wh.materialize(batch, f"{spec.name}-batch"), load_ts, keep_old)
                               for spec, batch in merges])
    step_cols = [f"{n}_rows" for n, _, k in steps if k != "dimensions"]
    counts = counts.select(
        *PERIOD, "period_idx", "failed_step", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in step_cols]
    )
    return LoadResult(wh.materialize(counts, "load_status"), staged + [m for m in merged if m is not None], load_ts)


def register_names(wh: Warehouse, dim: schemas.TableSpec, names: DataFrame) -> Staged:
    """The names that a dimension does not hold yet, with new ids, written to be appended."""
    id_col, name_col = dim.columns
    return wh.stage(dim.name, dimensions.register(wh.table(dim.name), names, id_col, name_col, wh.id_floor(dim.name)).filter("is_new"), "append")


def stage_merge(wh: Warehouse, spec: schemas.TableSpec, batch: DataFrame, load_ts: datetime, keep_old: bool = False) -> Staged | None:
    """Merge a stored batch (ids mapped, with its arrival) with the stored months it touches, without changing the table.

    The written rows carry what ``upsert`` tells of each. Returns None for an empty batch.
    """
    batch = batch.select(*spec.natural_key, *spec.measures, *[c for c in schemas.ARRIVAL.fieldNames() if c in batch.columns])
    months = touched_months(batch)
    if not months:
        return None
    stored = wh.table(spec.name, months=months, arrivals=True)
    merged = upsert(stored, batch, spec, load_ts, wh.id_floor(spec.name) + 1, keep_old=keep_old)
    return wh.stage(spec.name, merged, "months", keep=(*CHANGES, *(["old"] if keep_old else [])), found=months)


def merge_into(wh: Warehouse, spec: schemas.TableSpec, batch: DataFrame, load_ts: datetime) -> DataFrame:
    """Upsert a batch into a fact table now; returns the merged months' rows with change flags."""
    staged = stage_merge(wh, spec, batch, load_ts)
    if staged is None:
        empty = wh.table(spec.name).limit(0)
        return empty.withColumn("was_updated", F.lit(False)).withColumn("was_inserted", F.lit(False))
    wh.commit([staged])
    return wh.read_staged(staged)


def load(wh: Warehouse, decoded: DataFrame, requests: DataFrame, steps, load_ts=None) -> LoadResult:
    """Run a load and commit everything it wrote, all tables at once."""
    result = run_load(wh, decoded, requests, steps, load_ts)
    wh.commit(result.staged)
    return result


def table_after_merge(wh: Warehouse, spec: schemas.TableSpec, merged: DataFrame) -> DataFrame:
    """The whole table after a merge, with ``was_updated`` (months outside the merge read as stored)."""
    months = [r["m"] for r in merged.select(F.trunc("execution_date", "month").alias("m")).distinct().collect()]
    rest = wh.table(spec.name, months=months, exclude_months=True).withColumn("was_updated", F.lit(False))
    return rest.unionByName(merged.select(*spec.columns, "was_updated"))


def lost_records(decoded: DataFrame, status: DataFrame) -> DataFrame:
    """Landed records that a backfill with this ``status`` kept out of a table they were due in, and why."""
    return lost_rows(decoded, status).select("response_id", "pos", "table_name", *PERIOD, "reason", "record")


def lost_rows(decoded: DataFrame, status: DataFrame) -> DataFrame:
    """The same records with all their decoded values, ``table_name`` and ``reason``."""
    steps = [name for name, _, _ in BACKFILL_STEPS]
    failed = F.coalesce(F.array_position(F.array(*map(F.lit, steps)), F.col("failed_step")), F.lit(len(steps) + 1))
    due = []
    for step, (_, lod, kind) in enumerate(BACKFILL_STEPS, 1):
        if kind != "dimensions":
            cohort = kind == "metrics"
            target = F.struct(
                F.lit(schemas.GRAIN_FACTS[lod][int(cohort)].name).alias("table_name"),
                F.lit(step).alias("step"), F.lit(cohort).alias("cohort"),
            )
            due.append(F.when((F.col("lod") == lod) & (F.col("has_cohort") | F.lit(not cohort)), target))
    nowhere = F.array(F.lit(None).cast("struct<table_name:string,step:int,cohort:boolean>"))
    rows = decoded.withColumn(
        "_due", F.explode(F.when(F.col("reject_reason").isNotNull(), nowhere).otherwise(F.array_compact(F.array(*due))))
    ).join(status.select(*PERIOD, failed.alias("_failed")), PERIOD, "left")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("_failed") < F.col("_due.step"), F.lit("step_skipped"))
        .when(F.col("bad_value"), F.lit("bad_value"))
        .when(F.col("_due.cohort") & ~is_valid_lifeday(F.col("lifeday")), F.lit("bad_lifeday"))
        .otherwise(F.lit("step_failed"))
    )
    return rows.filter(F.col("reject_reason").isNotNull() | (F.col("_failed") <= F.col("_due.step"))).select(
        *decoded.columns, "_due.table_name", reason.alias("reason")
    )
