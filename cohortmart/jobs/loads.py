"""Jobs that change the star schema: loads, merges, replaces, deletes and DDL.

Each job copies the folder's star-schema tables into a fresh warehouse
under the shared work folder, applies its change there and returns the
result read back from what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import dimensions
from ..operators.latest import key_complete
from ..operators.merge import assign_new_ids, touched_months
from ..operators.validate import store_checked
from ..plans import backfill as backfill_plan
from ..plans import batches, kpi_report, loads, replay, report_totals
from ..sources.warehouse import Warehouse
from .common import decoded, tables, warehouse_from

CAMPAIGN_STEPS = [
    ("campaign_dimension", "c", "dimensions"),
    ("campaign_performance", "c", "performance"),
    ("campaign_metrics", "c", "metrics"),
]
AD_STEPS = [
    ("ad_dimensions", "a", "dimensions"),
    ("ad_performance", "a", "performance"),
    ("ad_metrics", "a", "metrics"),
]


def _load_job(spark, folder, steps, purpose, names=None):
    lods = {lod for _, lod, _ in steps}
    if names is None:
        names = ["campaigns"] + (["ads"] if "a" in lods else [])
        names += [spec.name for lod in sorted(lods) for spec in schemas.GRAIN_FACTS[lod]]
    wh = warehouse_from(spark, folder, purpose, names)
    t = tables(spark, folder)
    rows = decoded(spark, folder, lod=next(iter(lods)) if len(lods) == 1 else None)
    result = loads.load(wh, rows, t.table("report_requests"), steps)
    return wh, result


def load_campaign_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-grain load, batch by batch; returns fact_campaign_performance after the job.

    The per-batch step status is kept in the warehouse (``LoadResult.status``).
    """
    wh, _ = _load_job(spark, folder, CAMPAIGN_STEPS, "load-campaign")
    return wh.table("fact_campaign_performance")


def load_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch (run and period) of the campaign-grain load: first failing step and rows written.

    This is the status table the load records next to the facts, so an
    operator can see which batches were skipped and why.
    """
    _, result = _load_job(spark, folder, CAMPAIGN_STEPS, "load-status")
    return result.status.select(
        "source_date", "period_from", "period_to", "failed_step",
        "campaign_performance_rows", "campaign_metrics_rows",
    )


def load_ad_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-grain load, batch by batch; returns fact_campaign_ad_performance after the job."""
    wh, _ = _load_job(spark, folder, AD_STEPS, "load-ad")
    return wh.table("fact_campaign_ad_performance")


def backfill_run(spark: SparkSession, folder: str) -> DataFrame:
    """Both grains for every requested period; one status row per period."""
    wh = warehouse_from(spark, folder, "backfill")
    t = tables(spark, folder)
    return backfill_plan.backfill(wh, decoded(spark, folder), t.table("report_requests"))


def _backfill_with_losses(spark, folder, purpose):
    """A backfill; returns its warehouse, the lost records with their decoded values, and as a table beside the facts."""
    wh = warehouse_from(spark, folder, purpose)
    requests = tables(spark, folder).table("report_requests")
    rows = decoded(spark, folder, keep_record=True)
    status = backfill_plan.backfill(wh, rows.drop("record"), requests)
    delivered = rows.join(requests.filter("error IS NULL").select("response_id"), "response_id", "left_semi")
    return wh, loads.lost_rows(delivered, status), store_lost_records(wh, delivered, status)


def store_lost_records(wh: Warehouse, delivered: DataFrame, status: DataFrame) -> DataFrame:
    """Keep the records that a load with this status lost, with their text, as table ``lost_records``."""
    lost = loads.lost_records(delivered, status)
    wh.create_table("lost_records", dict(lost.dtypes))
    wh.replace("lost_records", lost)
    return wh.table("lost_records")


def backfill_lost_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run a backfill and list the landed records that did not reach a fact table, from a table beside the facts."""
    return _backfill_with_losses(spark, folder, "backfill-lost")[2]


def replay_lost_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run a backfill, then load the sound records that it lost; returns what became of each lost record."""
    wh, lost, _ = _backfill_with_losses(spark, folder, "replay-lost")
    outcomes = wh.materialize(replay.replay_lost(wh, lost.drop("record", "reason")), "replayed-records")
    wh.create_table("replayed_records", dict(outcomes.dtypes))
    wh.append("replayed_records", outcomes)
    return outcomes


def backfill_resume(spark: SparkSession, folder: str, stopped_after: int | None = None) -> DataFrame:
    """A backfill stopped after ``stopped_after`` committed periods (default: half), then restarted."""
    wh = warehouse_from(spark, folder, "backfill-resume")
    t = tables(spark, folder)
    requests = t.table("report_requests")
    rows = decoded(spark, folder)
    if stopped_after is None:
        stopped_after = loads.period_order(requests).count() // 2
    backfill_plan.backfill(wh, rows, requests, max_periods=stopped_after)
    return backfill_plan.backfill(wh, rows, requests)


def _registered_batch(wh: Warehouse, rows: DataFrame, lod: str) -> tuple[DataFrame, DataFrame]:
    """Register the batch's names, then map them to ids."""
    dims = {}
    for dim_name, id_col, name_col, col in (
        ("campaigns", "campaign_id", "campaign_name", "campaign"),
        ("ads", "ad_id", "ad_name", "ad"),
    ):
        if col not in rows.columns:
            dims[dim_name] = wh.table(dim_name) if wh.exists(dim_name) else None
            continue
        reg = wh.materialize(
            dimensions.register(wh.table(dim_name), rows.select(col), id_col, name_col, wh.id_floor(dim_name)),
            dim_name,
        )
        fresh = reg.filter(F.col("is_new")).select(id_col, name_col)
        if not fresh.isEmpty():
            wh.append(dim_name, fresh)
        dims[dim_name] = reg.select(id_col, name_col)
    return loads.map_ids(rows, lod, dims["campaigns"], dims["ads"]), dims


def _upsert_job(spark, folder, lod, cohort: bool) -> DataFrame:
    return upsert_fact(spark, folder, lod, cohort)[1]


def upsert_fact(spark: SparkSession, folder: str, lod: str, cohort: bool) -> tuple[Warehouse, DataFrame]:
    """Merge the landed batch of one fact table; returns the warehouse and the table after the merge."""
    spec = schemas.GRAIN_FACTS[lod][1 if cohort else 0]
    wh = warehouse_from(spark, folder, f"upsert-{spec.name}", [spec.name, "campaigns", "ads"])
    rows = decoded(spark, folder, lod=lod)
    batch = batches.cohort_batch(rows, lod) if cohort else batches.performance_batch(rows, lod)
    mapped, dims = _registered_batch(wh, batch, lod)
    mapped = store_checked(lambda df: wh.materialize(df, f"{spec.name}-batch"), mapped, spec, dims)
    merged = loads.merge_into(wh, spec, mapped, loads.now_utc())
    return wh, loads.table_after_merge(wh, spec, merged)


def upsert_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, "c", cohort=False)


def upsert_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, "c", cohort=True)


def upsert_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, "a", cohort=False)


def upsert_ad_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, "a", cohort=True)


def append_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing append of the landed campaign performance batch; returns the violations found."""
    spec = schemas.FACT_CAMPAIGN_PERFORMANCE
    wh = warehouse_from(spark, folder, "append-performance", [spec.name, "campaigns"])
    batch = batches.performance_batch(decoded(spark, folder, lod="c"), "c")
    camps = wh.table("campaigns")
    mapped = wh.materialize(loads.map_ids(batch, "c", camps, None), "append-batch")
    keys = list(spec.natural_key)
    complete = key_complete(keys)
    months = touched_months(mapped)
    stored_keys = wh.table(spec.name, months=months).filter(complete).select(*keys).distinct()
    dup_in_batch = mapped.filter(complete).groupBy(*keys).count().filter("count > 1").select(*keys)
    dup_keys = dup_in_batch.unionByName(
        mapped.filter(complete).select(*keys).join(stored_keys, keys, "left_semi")
    ).distinct()
    dup = mapped.join(dup_keys, keys, "left_semi").select(
        F.lit("duplicate_key").alias("violation"), "campaign", "campaign_id", "execution_date"
    )
    fk = mapped.filter(F.col("campaign").isNotNull() & F.col("campaign_id").isNull()).select(
        F.lit("foreign_key").alias("violation"), "campaign", "campaign_id", "execution_date"
    )
    violations = wh.materialize(dup.unionByName(fk), "append-violations")
    if violations.isEmpty():
        rows = assign_new_ids(mapped, wh.id_floor(spec.name) + 1).withColumn(
            "processing_timestamp", F.lit(loads.now_utc()).cast("timestamp")
        )
        wh.append(spec.name, rows)
    return violations


def replace_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed campaign cohort batch, then replace the whole table with it."""
    spec = schemas.FACT_CAMPAIGN_METRICS
    wh = warehouse_from(spark, folder, "replace-metrics", [spec.name, "campaigns"])
    batch = batches.cohort_batch(decoded(spark, folder, lod="c"), "c")
    mapped, dims = _registered_batch(wh, batch, "c")
    mapped = store_checked(lambda df: wh.materialize(df, "replace-batch"), mapped, spec, dims)
    rows = assign_new_ids(mapped, wh.id_floor(spec.name) + 1).withColumn(
        "processing_timestamp", F.lit(loads.now_utc()).cast("timestamp")
    )
    wh.replace(spec.name, rows)
    return wh.table(spec.name)


def dimension_delete_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delete campaigns whose name begins or ends with a space; their facts keep all but the reference."""
    wh = warehouse_from(spark, folder, "delete-campaigns")
    camps = wh.table("campaigns")
    doomed_name = F.col("campaign_name").startswith(" ") | F.col("campaign_name").endswith(" ")
    doomed = wh.materialize(camps.filter(doomed_name).select("campaign_id"), "deleted-campaigns")
    return delete_campaigns(wh, doomed)


def delete_campaigns(wh: Warehouse, doomed: DataFrame) -> DataFrame:
    """Remove campaign ids in ``doomed`` and set the facts' references to NULL; returns the changed fact rows."""
    staged = [wh.stage("campaigns", wh.table("campaigns").join(doomed, "campaign_id", "left_anti"))]
    changes = []
    for spec in schemas.FACTS:
        hit = wh.table(spec.name).join(doomed, "campaign_id", "left_semi")
        changed = wh.materialize(hit.select("id", "campaign_id", "execution_date"), f"{spec.name}-nulled")
        months = touched_months(changed)
        if months:
            rows = wh.table(spec.name, months=months, arrivals=True).join(
                changed.select("id", F.lit(True).alias("_hit")), "id", "left"
            )
            rows = rows.withColumn(
                "campaign_id", F.when(F.col("_hit"), F.lit(None).cast("bigint")).otherwise(F.col("campaign_id"))
            ).drop("_hit")
            staged.append(wh.stage(spec.name, rows, "months"))
        changes.append(changed.select(F.lit(spec.name).alias("table_name"), "id",
                                      F.col("campaign_id").alias("former_campaign_id")))
    wh.commit(staged)
    return reduce(DataFrame.unionByName, changes)


def batch_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact table and month: landed rows that would insert, update or change nothing."""
    t = tables(spark, folder)
    rows = decoded(spark, folder)
    camps, ads = t.table("campaigns"), t.table("ads")
    parts = []
    for lod in ("c", "a"):
        for cohort in (False, True):
            spec = schemas.GRAIN_FACTS[lod][1 if cohort else 0]
            batch = batches.cohort_batch(rows, lod) if cohort else batches.performance_batch(rows, lod)
            mapped = loads.map_ids(batch, lod, camps, ads)
            parts.append(change_outcomes(mapped, t.table(spec.name), spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_outcomes(mapped: DataFrame, stored: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    keys = list(spec.natural_key)
    measures = list(spec.measures)
    s = stored.filter(key_complete(keys)).select(*keys, *[F.col(m).alias(f"_s_{m}") for m in measures],
                                                 F.lit(True).alias("_stored"))
    j = mapped.select(*keys, *measures).join(s, keys, "left")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(m).eqNullSafe(F.col(f"_s_{m}"))
    outcome = (
        F.when(~key_complete(keys) | F.col("_stored").isNull(), F.lit("insert"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return (
        j.select(F.trunc("execution_date", "month").alias("month"), outcome.alias("outcome"), F.col(spec.amount))
        .groupBy("month", "outcome")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(spec.amount).cast("decimal(38,6)").alias("amount"))
        .select(F.lit(spec.name).alias("table_name"), "month", "outcome", "row_count", "amount")
    )


def table_drop(spark: SparkSession, folder: str, table: str = "fact_campaign_ad_metrics") -> DataFrame:
    """Drop one table if it exists; report every star-schema table afterwards."""
    wh = warehouse_from(spark, folder, "drop")
    wh.drop(table)
    wh.drop(table)  # dropping an absent table is a no-op
    rows = []
    for spec in schemas.STAR_SCHEMA:
        exists = wh.exists(spec.name)
        rows.append((spec.name, exists, wh.table(spec.name).count() if exists else None))
    return spark.createDataFrame(rows, "table_name string, exists_after boolean, row_count bigint")


def star_schema_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six tables and the report view if absent; describe the tables' columns."""
    wh = warehouse_from(spark, folder, "schema")
    create_star_schema(wh)
    create_star_schema(wh)
    return describe_tables(wh)


def _stored_fields(wh: Warehouse, spec: schemas.TableSpec) -> list:
    try:
        return wh.spark.read.parquet(wh.location(spec.name)).schema.fields
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spec.schema.fields  # a fact table without rows has no files yet


def describe_tables(wh: Warehouse) -> DataFrame:
    """Columns and types of the star-schema tables as their files hold them; files don't say what may be NULL, the schema does."""
    rows = []
    for spec in schemas.STAR_SCHEMA:
        declared = {f.name: f.nullable for f in spec.schema.fields}
        stored = [f for f in _stored_fields(wh, spec) if f.name in declared]
        rows += [(spec.name, pos, f.name, f.dataType.simpleString(), declared[f.name]) for pos, f in enumerate(stored, start=1)]
    return wh.spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, data_type string, nullable boolean"
    )


def create_star_schema(wh: Warehouse) -> None:
    """Create missing tables (existing ones and their rows are kept) and (re)create the report view."""
    wh.create_missing(schemas.STAR_SCHEMA)
    kpi_report.monthly_campaign_metrics(
        wh.table("fact_campaign_performance"), wh.table("fact_campaign_metrics"), wh.table("campaigns")
    ).createOrReplaceTempView("monthly_campaign_metrics")


DEFAULT_TABLE_QUERY = """
SELECT c.campaign_name, COUNT(*) AS fact_rows, SUM(f.spend) AS stored_spend,
       MIN(f.execution_date) AS first_date, MAX(f.execution_date) AS last_date
FROM fact_campaign_performance f LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
GROUP BY c.campaign_name
"""


def table_query(spark: SparkSession, folder: str, sql: str = DEFAULT_TABLE_QUERY) -> DataFrame:
    """Run SQL over the star-schema tables, registered as temporary views under their names."""
    t = tables(spark, folder)
    for spec in schemas.STAR_SCHEMA:
        t.table(spec.name).createOrReplaceTempView(spec.name)
    return spark.sql(sql)


def query_warehouse(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run SQL over the star schema stored at ``location``, with the monthly report as a view."""
    wh = Warehouse(spark, location)
    for spec in schemas.STAR_SCHEMA:
        wh.table(spec.name).createOrReplaceTempView(spec.name)
    kpi_report.monthly_campaign_metrics(
        wh.table("fact_campaign_performance"), wh.table("fact_campaign_metrics"), wh.table("campaigns")
    ).createOrReplaceTempView("monthly_campaign_metrics")
    return spark.sql(sql)


MONTHS_REPORTED = """
SELECT month, count(*) AS report_rows, count(campaign_name) AS named_rows, sum(total_spend) AS total_spend
FROM monthly_campaign_metrics GROUP BY month
"""


def warehouse_query(spark: SparkSession, folder: str, sql: str = MONTHS_REPORTED) -> DataFrame:
    """Load campaign facts into a warehouse, then query that warehouse by its location alone."""
    wh, _ = _load_job(spark, folder, CAMPAIGN_STEPS, "warehouse-query", [s.name for s in schemas.STAR_SCHEMA])
    return query_warehouse(spark, wh.root, sql)


def incremental_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load campaign facts and bring the stored monthly report up to date from the changed rows alone.

    Facts and report change in one step. Returns the report of the months that the load touched.
    """
    wh = warehouse_from(spark, folder, "report-refresh",
                        ["campaigns", "fact_campaign_performance", "fact_campaign_metrics"])
    report_totals.create_totals(wh)
    result = loads.run_load(wh, decoded(spark, folder, lod="c"), tables(spark, folder).table("report_requests"), CAMPAIGN_STEPS,
                            keep_old=True)
    wh.commit([*result.staged, *report_totals.stage_totals(wh, result.staged)])
    facts = [s for s in result.staged if s.name in ("fact_campaign_performance", "fact_campaign_metrics")]
    months = {m for s in facts for m in touched_months(wh.read_staged(s).filter("was_updated OR was_inserted"))}
    return report_totals.stored_report(wh, sorted(months, key=str))
