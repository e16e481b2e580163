"""Structured Streaming jobs over landed report records and the request log.

Sources are file streams over a landing folder (Parquet files with the
``report_records`` or ``report_requests`` schema) that keep their progress in
a checkpoint folder, so a stopped job resumes where it left off.

Sinks are ``foreachBatch`` writers that write each micro-batch under its own
``batch_id`` folder with overwrite: if a batch is replayed after a failure,
it rewrites exactly the same folder, so every record lands exactly once.
Readers of these tables see the union of all batch folders.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.decode import decode_records, parsed_view, rejected, usable
from ..session import new_work_dir

BATCH = "batch_id"
STREAM = "stream_id"

_SPEND_COLUMNS = ["campaign", "execution_date", "requested_at", "pos", "response_id", "spend", "clicks", "cpc", "bad_value", "reject_reason"]


def record_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REPORT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def request_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REPORT_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def write_batch(df: DataFrame, table_path: str, batch_id: int, stream: str) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own stream's folder only."""
    df.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}/{STREAM}={stream}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made this checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_until_idle(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; returns the query."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def ingest_records(
    spark: SparkSession,
    landing: str,
    requests: DataFrame,
    parsed_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Decode landed records as they arrive into a parsed table and a quarantine table.

    The request log is a static table joined to each micro-batch. Each
    micro-batch is decoded once into a table of its own, which both outputs are read
    from in splits of bounded size.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, path = decode_records(batch, requests), new_work_dir(spark, "stream-decoded")
        rows.write.parquet(path)
        decoded = spark.read.schema(rows.schema).parquet(path)
        write_batch(parsed_view(decoded), parsed_path, batch_id, stream_id(spark, checkpoint))
        write_batch(rejected(decoded), quarantine_path, batch_id, stream_id(spark, checkpoint))

    builder = record_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle)
    run_until_idle(builder, checkpoint)


def parsed_records(spark: SparkSession, parsed_path: str) -> DataFrame:
    df = spark.read.option("basePath", parsed_path).parquet(f"{parsed_path}/{BATCH}=*")
    return df.drop(BATCH, STREAM)


def daily_spend_stream(
    spark: SparkSession,
    landing: str,
    requests: DataFrame,
    changes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the latest reported spend per (campaign, day) with its number of reports.

    A streaming aggregation in update mode: Spark's state store holds one
    row per key (no watermark, so no record is ever dropped as late); each
    trigger emits the keys it changed, which are appended per batch.

    The records are decoded by a stream of their own, beside the changes: filters and
    aggregates over the decoding itself would repeat it for every column they read.
    """
    records = f"{changes_path}-records"
    decoded = decode_records(record_stream(spark, landing, max_files_per_trigger), requests, "c").select(*_SPEND_COLUMNS)
    run_until_idle(decoded.writeStream.format("parquet").option("path", records), f"{checkpoint}-records")
    rows = usable(spark.readStream.schema(decoded.schema).parquet(records)).filter(F.col("campaign").isNotNull() & F.col("execution_date").isNotNull())
    latest = rows.groupBy("campaign", "execution_date").agg(
        F.max(F.struct("requested_at", "pos", "response_id", "spend", "clicks", "cpc")).alias("_last"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    out = latest.select(
        "campaign", "execution_date",
        F.col("_last.spend").alias("spend"), F.col("_last.clicks").alias("clicks"), F.col("_last.cpc").alias("cpc"),
        "arrivals",
        F.col("_last.response_id").alias("last_response_id"), F.col("_last.pos").alias("last_pos"),
    )
    builder = out.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, changes_path, batch_id, stream_id(spark, checkpoint))
    )
    run_until_idle(builder, checkpoint)


def latest_state(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    """Current state from an update-mode change log: per key, the row emitted by the latest batch."""
    df = spark.read.option("basePath", changes_path).parquet(f"{changes_path}/{BATCH}=*")
    values = [c for c in df.columns if c not in keys and c not in (BATCH, STREAM)]
    packed = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_s")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_s")[c].alias(c) for c in values])


def slice_monitor_stream(
    spark: SparkSession,
    landing: str,
    changes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Per report slice: attempts, success, delivering response and latest error, kept as streaming state."""
    req = request_stream(spark, landing, max_files_per_trigger)
    ok = F.col("error").isNull()
    agg = req.groupBy("source_date", "lod", "period_from", "period_to", "lifedays").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("succeeded"),
        F.max(F.when(ok, F.struct("requested_at", "response_id"))).alias("_ok"),
        F.max(F.when(~ok, F.struct("requested_at", "error"))).alias("_err"),
    )
    out = agg.select(
        "source_date", "lod",
        F.to_date("period_from").alias("period_from"), F.to_date("period_to").alias("period_to"),
        F.col("lifedays").cast("smallint").alias("lifedays"),
        F.col("attempts").cast("int").alias("attempts"), "succeeded",
        F.col("_ok.response_id").alias("response_id"), F.col("_err.error").alias("last_error"),
    )
    builder = out.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, changes_path, batch_id, stream_id(spark, checkpoint))
    )
    run_until_idle(builder, checkpoint)

