"""Jobs over the landed report records (before any load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, dimensions
from ..plans import batches, landed, report_totals, requests_log
from ..plans import schema_drift as drift
from ..session import new_work_dir
from ..sources import report_api
from ..sources.warehouse import Warehouse
from .common import decode_tasks, decoded, tables, warehouse_from


def parse_report_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record, typed and flagged, in arrival order.

    No filter follows the decoding here, so it runs straight into the sort
    without an intermediate copy.
    """
    t = tables(spark, folder)
    rows = decode.decode_records(t.table("report_records"), t.table("report_requests"), tasks=decode_tasks(spark))
    return decode.parsed_view(rows).orderBy("requested_at", "pos", "response_id")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter records with their reason, written to a quarantine table and read back."""
    path = f"{new_work_dir(spark, 'quarantine')}/rejected_records"
    decode.rejected(decoded(spark, folder, keep_record=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return batches.performance_batch(decoded(spark, folder, lod="c"), "c")


def build_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return batches.cohort_batch(decoded(spark, folder, lod="c"), "c")


def build_ad_performance(spark: SparkSession, folder: str) -> DataFrame:
    return batches.performance_batch(decoded(spark, folder, lod="a"), "a")


def build_ad_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return batches.cohort_batch(decoded(spark, folder, lod="a"), "a")


def _dimension_job(spark, folder, dim_name, id_col, name_col, seen_col) -> DataFrame:
    wh = warehouse_from(spark, folder, f"{dim_name}-dimension", [dim_name])
    rows = decoded(spark, folder, lod="a") if seen_col == "seen_ad" else decoded(spark, folder)
    names = rows.select(F.col(seen_col).alias("name"))
    registered = wh.materialize(
        dimensions.register(wh.table(dim_name), names, id_col, name_col, wh.id_floor(dim_name)), dim_name
    )
    wh.append(dim_name, registered.filter(F.col("is_new")).select(id_col, name_col))
    return registered.select(name_col, id_col, "is_new")


def campaign_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Get-or-create campaigns from every landed record; returns the table after the job with is_new."""
    return _dimension_job(spark, folder, "campaigns", "campaign_id", "campaign_name", "seen_campaign")


def ad_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Get-or-create ads from the landed ad-grain records; returns the table after the job with is_new."""
    return _dimension_job(spark, folder, "ads", "ad_id", "ad_name", "seen_ad")


def restated_values(spark: SparkSession, folder: str) -> DataFrame:
    return landed.restated_values(decoded(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.late_records(decoded(spark, folder))


def lifeday_mismatch_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.lifeday_mismatch_records(decoded(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.duplicate_records(tables(spark, folder).table("report_records"))


def new_names_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return landed.new_names_in_batch(decoded(spark, folder), t.table("campaigns"), t.table("ads"))


def approx_top_campaigns_by_records(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Campaign names holding at least ``share`` of the landed records (one pass over the records)."""
    wh = Warehouse(spark, new_work_dir(spark, "name-counts"))
    counts = wh.materialize(landed.campaign_name_counts(tables(spark, folder).table("report_records")), "counts")
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return landed.heavy_hitters(counts, total, share)


def performance_history(spark: SparkSession, folder: str) -> DataFrame:
    return landed.performance_history(decoded(spark, folder))


def report_as_of(spark: SparkSession, folder: str, times: list | None = None) -> DataFrame:
    """The monthly campaign report as it stood at each of ``times``; by default, at the end of each run."""
    if times is None:
        requests = tables(spark, folder).table("report_requests")
        times = [r[0] for r in requests.groupBy("source_date").agg(F.max("requested_at")).select("max(requested_at)").collect()]
    return report_totals.report_as_of(decoded(spark, folder, lod="c"), times)


def record_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the landed records that are new, gone or of another type since the run before."""
    t = tables(spark, folder)
    return drift.schema_drift(t.table("report_records"), t.table("report_requests"))


def report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every expected slice again from the stored responses; returns the records as landed.

    The request log and the slices that never succeeded are written beside them.
    """
    t = tables(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "report-scan"))
    requests = requests_log.typed_periods(t.table("report_requests"))
    expected = requests_log.expected_slices(t.table("report_requests"))
    responses = t.table("report_responses").select("response_id", "first_pos", report_api.elements("body").alias("elements"))
    log, records = report_api.replay_responses(expected, requests, wh.materialize(responses, "responses"))
    log = wh.materialize(log, "report_requests")
    lost = expected.join(log.filter("error IS NULL"), expected.columns, "left_anti")
    wh.materialize(lost, "missing_slices")
    return wh.materialize(records, "report_records")
