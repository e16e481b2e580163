"""One alarm for each report slice that stays without success for some time after its first failure.

The request log is read as a stream in order of request time. Attempts and alarms are
tables that change in one step per micro-batch, so an alarm is raised once, however the log is cut
into batches and wherever the job is stopped. The log is small: a run has a few hundred requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .record_stream import request_stream, run_until_idle

SLICE = ["source_date", "lod", "period_from", "period_to", "lifedays"]
_ATTEMPTS = {"response_id": "bigint", "source_date": "date", "lod": "string", "period_from": "date", "period_to": "date",
             "lifedays": "smallint", "requested_at": "timestamp", "error": "string"}
_ALARMS = {c: _ATTEMPTS[c] for c in SLICE} | {"first_failed_at": "timestamp", "failed_attempts": "int", "last_error": "string"}


def overdue_slices(attempts: DataFrame, wait_minutes: int) -> DataFrame:
    """Slices without a success up to the deadline, if the log has passed it."""
    now = attempts.agg(F.max("requested_at")).first()[0]
    first = F.min(F.when(F.col("error").isNotNull(), F.col("requested_at"))).over(Window.partitionBy(*SLICE))
    deadline = F.col("first_failed_at") + F.make_dt_interval(mins=F.lit(wait_minutes))
    in_time = attempts.withColumn("first_failed_at", first).filter((deadline < F.lit(now)) & (F.col("requested_at") <= deadline))
    found = in_time.groupBy(*SLICE, "first_failed_at").agg(
        F.count("error").cast("int").alias("failed_attempts"), F.max(F.col("error").isNull()).alias("_succeeded"),
        F.max(F.when(F.col("error").isNotNull(), F.struct("requested_at", "response_id", "error")))["error"].alias("last_error"))
    return found.filter("NOT _succeeded").select(*_ALARMS)


def raise_alarms(wh: Warehouse, batch: DataFrame, wait_minutes: int) -> None:
    """Add a batch of attempts and the alarms that are due now and were not raised before."""
    known = wh.table("slice_attempts")
    new = batch.withColumns({c: F.to_date(c) for c in ("period_from", "period_to")}).select(*_ATTEMPTS).join(known, "response_id", "left_anti")
    attempts = wh.stage("slice_attempts", new, "append")
    due = overdue_slices(wh.after(attempts), wait_minutes).join(wh.table("slice_alarms"), SLICE, "left_anti")
    wh.commit([attempts, wh.stage("slice_alarms", due, "append")])


def slice_alarm_stream(
    spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str, wait_minutes: int = 60, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over the landed request log; returns all alarms raised so far."""
    wh.create_table("slice_attempts", _ATTEMPTS)
    wh.create_table("slice_alarms", _ALARMS)
    builder = request_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: raise_alarms(wh, batch, wait_minutes))
    run_until_idle(builder, checkpoint)
    return wh.table("slice_alarms")
