"""Analyses of the report request log: slices, retries, periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import PERIOD_DAYS, strict_date
from ..schemas import LIFEDAYS

SLICE = ["source_date", "lod", "period_from", "period_to", "lifedays"]
GRAINS = ("a", "c")


def typed_periods(requests: DataFrame) -> DataFrame:
    return requests.withColumn("period_from", strict_date("period_from")).withColumn(
        "period_to", strict_date("period_to")
    )


def slice_attempts(requests: DataFrame) -> DataFrame:
    """Per slice: attempts, success, the delivering response, the latest failure and time range."""
    ok = F.col("error").isNull()
    return (
        typed_periods(requests)
        .groupBy(*SLICE)
        .agg(
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.max(ok).alias("succeeded"),
            F.max(F.when(ok, F.struct("requested_at", "response_id")))["response_id"].alias("response_id"),
            F.max(F.when(~ok, F.struct("requested_at", "error")))["error"].alias("last_error"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .withColumn("lifedays", F.col("lifedays").cast("smallint"))
    )


def report_slice_status(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Slice summary with the number of records its successful response holds."""
    counts = records.groupBy("response_id").agg(F.count(F.lit(1)).alias("record_count"))
    return (
        slice_attempts(requests)
        .join(counts, "response_id", "left")
        .select(*SLICE, "attempts", "succeeded", "response_id",
                F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
                "last_error", "first_requested_at", "last_requested_at")
    )


def fetch_retry_stats(requests: DataFrame) -> DataFrame:
    """Per run and grain: attempts, failures by kind, recovered and lost slices, time span."""
    failed = F.col("error").isNotNull()
    status = F.col("http_status")
    per_slice = typed_periods(requests).groupBy(*SLICE).agg(
        F.max(F.when(~failed, F.col("requested_at"))).alias("_last_ok"),
        F.min(F.when(failed, F.col("requested_at"))).alias("_first_fail"),
    ).groupBy("source_date", "lod").agg(
        F.count(F.lit(1)).alias("slices"),
        F.sum(F.when(F.col("_first_fail") < F.col("_last_ok"), 1).otherwise(0)).cast("bigint").alias("recovered"),
        F.sum(F.when(F.col("_last_ok").isNull(), 1).otherwise(0)).cast("bigint").alias("lost"),
    )
    counts = requests.groupBy("source_date", "lod").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("failed_attempts"),
        F.sum(F.when(failed & status.isNull(), 1).otherwise(0)).cast("bigint").alias("timeouts"),
        F.sum(F.when(status == 429, 1).otherwise(0)).cast("bigint").alias("throttled"),
        F.sum(F.when(status.between(500, 599), 1).otherwise(0)).cast("bigint").alias("server_errors"),
        F.sum(F.when((status == 200) & failed, 1).otherwise(0)).cast("bigint").alias("bad_bodies"),
        ((F.unix_micros(F.max("requested_at")) - F.unix_micros(F.min("requested_at"))) / 1e6).alias("span_seconds"),
    )
    return counts.join(per_slice, ["source_date", "lod"], "left").select(
        "source_date", "lod", "attempts", "failed_attempts", "slices", "recovered", "lost",
        "timeouts", "throttled", "server_errors", "bad_bodies", "span_seconds",
    )


def date_periods(runs: DataFrame) -> DataFrame:
    """The 7-day request periods of each run (source_date, window_days, shift_days).

    Dates step from source - window - shift by 7 days up to source - shift;
    adjacent dates pair into periods, so a trailing remainder is dropped and
    windows under 7 days give none.
    """
    n = F.floor(F.col("window_days") / PERIOD_DAYS).cast("int")
    start = F.date_sub(F.col("source_date"), F.col("window_days") + F.col("shift_days"))
    idx = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return (
        runs.select("source_date", "window_days", "shift_days").distinct()
        .select("*", F.explode(idx).alias("period_idx"))
        .select(
            "source_date", "window_days", "shift_days", "period_idx",
            F.date_add(start, (F.col("period_idx") - 1) * PERIOD_DAYS).alias("period_from"),
            F.date_add(start, F.col("period_idx") * PERIOD_DAYS).alias("period_to"),
        )
    )


def expected_slices(requests: DataFrame) -> DataFrame:
    """Every slice that the logged runs should fetch: period x grain x lifeday."""
    periods = date_periods(requests).select("source_date", "period_from", "period_to").distinct()
    return periods.select(
        "*", F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("lod")
    ).select("*", F.explode(F.array(*[F.lit(n).cast("smallint") for n in LIFEDAYS])).alias("lifedays"))


def missing_slices(requests: DataFrame) -> DataFrame:
    """Expected slices (every period x grain x lifeday) without a successful attempt."""
    expected = expected_slices(requests)
    attempts = typed_periods(requests).groupBy(*SLICE).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("error").isNull()).alias("_ok"),
        F.max(F.struct("requested_at", "error"))["error"].alias("last_error"),
    ).withColumn("lifedays", F.col("lifedays").cast("smallint"))
    return (
        expected.join(attempts, SLICE, "left")
        .filter(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select(*SLICE, F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"), "last_error")
    )


# Independent DuckDB statements of these analyses (test oracles).
REPORT_SLICE_STATUS_SQL = """
WITH r AS (SELECT response_id, COUNT(*) AS n FROM report_records GROUP BY 1),
s AS (SELECT source_date, lod, CAST(period_from AS DATE) AS period_from, CAST(period_to AS DATE) AS period_to,
        lifedays, CAST(COUNT(*) AS INTEGER) AS attempts, bool_or(error IS NULL) AS succeeded,
        arg_max(response_id, requested_at) FILTER (WHERE error IS NULL) AS response_id,
        arg_max(error, requested_at) FILTER (WHERE error IS NOT NULL) AS last_error,
        MIN(requested_at) AS first_requested_at, MAX(requested_at) AS last_requested_at
      FROM report_requests GROUP BY 1, 2, 3, 4, 5)
SELECT source_date, lod, period_from, period_to, lifedays, attempts, succeeded, s.response_id,
       COALESCE(r.n, 0) AS record_count, last_error, first_requested_at, last_requested_at
FROM s LEFT JOIN r ON r.response_id = s.response_id
"""

FETCH_RETRY_STATS_SQL = """
WITH sl AS (SELECT source_date, lod, period_from, period_to, lifedays,
              MAX(requested_at) FILTER (WHERE error IS NULL) AS last_ok,
              MIN(requested_at) FILTER (WHERE error IS NOT NULL) AS first_fail
            FROM report_requests GROUP BY ALL),
ss AS (SELECT source_date, lod, COUNT(*) AS slices, COUNT(*) FILTER (WHERE first_fail < last_ok) AS recovered,
         COUNT(*) FILTER (WHERE last_ok IS NULL) AS lost FROM sl GROUP BY ALL),
a AS (SELECT source_date, lod, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE error IS NOT NULL) AS failed_attempts,
        COUNT(*) FILTER (WHERE error IS NOT NULL AND http_status IS NULL) AS timeouts,
        COUNT(*) FILTER (WHERE http_status = 429) AS throttled,
        COUNT(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
        COUNT(*) FILTER (WHERE http_status = 200 AND error IS NOT NULL) AS bad_bodies,
        (epoch_us(MAX(requested_at)) - epoch_us(MIN(requested_at))) / 1e6 AS span_seconds
      FROM report_requests GROUP BY ALL)
SELECT source_date, lod, attempts, failed_attempts, slices, recovered, lost, timeouts, throttled,
       server_errors, bad_bodies, span_seconds
FROM a JOIN ss USING (source_date, lod)
"""

DATE_PERIODS_SQL = """
WITH runs AS (SELECT DISTINCT source_date, window_days, shift_days FROM report_requests),
k AS (SELECT *, unnest(range(1, CAST(floor(window_days / 7) AS INTEGER) + 1)) AS period_idx
      FROM runs WHERE window_days >= 7)
SELECT source_date, window_days, shift_days, CAST(period_idx AS INTEGER) AS period_idx,
  CAST(source_date + CAST(period_idx * 7 - 7 - window_days - shift_days AS INTEGER) AS DATE) AS period_from,
  CAST(source_date + CAST(period_idx * 7 - window_days - shift_days AS INTEGER) AS DATE) AS period_to
FROM k
"""

MISSING_SLICES_SQL = f"""
WITH p AS ({DATE_PERIODS_SQL}),
e AS (SELECT DISTINCT source_date, period_from, period_to, lod, CAST(lifedays AS SMALLINT) AS lifedays FROM p,
        (SELECT unnest(['a', 'c']) AS lod), (SELECT unnest([1, 3, 7, 14]) AS lifedays)),
r AS (SELECT source_date, lod, CAST(period_from AS DATE) AS period_from, CAST(period_to AS DATE) AS period_to,
        lifedays, COUNT(*) AS attempts, bool_or(error IS NULL) AS ok, arg_max(error, requested_at) AS last_error
      FROM report_requests GROUP BY 1, 2, 3, 4, 5)
SELECT e.source_date, e.lod, e.period_from, e.period_to, e.lifedays,
       CAST(COALESCE(r.attempts, 0) AS INTEGER) AS attempts, r.last_error
FROM e LEFT JOIN r USING (source_date, lod, period_from, period_to, lifedays)
WHERE NOT COALESCE(r.ok, FALSE)
"""
