"""Distributed scan of the advertising report API (Python data source).

``spark.read.format("report_api")`` fetches every report slice of a run -
each 7-day period of the look-back window, at each grain (``lod``) and
cohort age (``lifedays``) - with one input partition per period by default,
so periods are fetched in parallel by the executors while each period's
slices arrive in a fixed order. Each slice is tried up
to ``attempts`` times with doubling back-off; every attempt becomes one row
(status, error, and on success the response body), so failed slices are
returned as data instead of silently turning into empty reports.

``land_responses`` turns the scanned attempts into the two landed tables
the loads read: the request log (one row per attempt) and the records (one
row per element of each successful JSON-array response, with its position).

Transports (option ``transport``):

* ``http``: GET ``{base_url}?period_from=..&period_to=..&lifedays=..&lod=..``
  with an ``x-api-key`` header read on the executor from the environment
  variable named by ``api_key_env`` (the key never enters the query plan);
* ``files``: responses landed under ``{path}/{lod}/{period_from}_{period_to}_{lifedays}``
  (a file, or a folder of part files that are concatenated). A file with
  suffix ``.attempt{n}.error`` makes attempt ``n`` fail with its content as
  the error, which replays recorded failures.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, StringType

from ..functions.dates import PERIOD_DAYS
from ..schemas import LIFEDAYS

SCAN_SCHEMA = (
    "source_date date, window_days int, shift_days int, lod string, period_from string, period_to string, "
    "lifedays smallint, attempt smallint, requested_at timestamp, http_status int, error string, body string"
)


BAD_BODY = "response body is not a JSON array"
_SPACE = " \t\r\n"


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers are only measured, so their size doesn't matter.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=len, parse_float=len)


def array_elements(body: str | None) -> list[str] | None:
    """The exact text of each element of a JSON array; None if ``body`` isn't one."""

    def skip(at: int) -> int:
        while body[at] in _SPACE:
            at += 1
        return at

    if body is None or not body.strip(_SPACE).startswith("["):
        return None
    elements = []
    try:
        at = skip(body.index("[") + 1)
        while elements or body[at] != "]":
            end = _DECODER.raw_decode(body, at)[1]
            elements.append(body[at:end])
            at = skip(end)
            if body[at] == "]":
                break
            if body[at] != ",":
                return None
            at = skip(at + 1)
    except (ValueError, IndexError, RecursionError):
        return None
    return None if body[at + 1:].strip(_SPACE) else elements


@F.arrow_udf(ArrayType(StringType()))
def elements(bodies: pa.Array) -> pa.Array:
    return pa.array([array_elements(b.as_py()) for b in bodies], pa.list_(pa.string()))


def request_periods(source_date: date, window: int, shift: int = 0) -> list[tuple[str, str]]:
    """The run's 7-day periods as (from, to) strings; a trailing partial period is dropped."""
    start = source_date - timedelta(days=window + shift)
    end = source_date - timedelta(days=shift)
    dates = []
    d = start
    while d <= end and window >= PERIOD_DAYS:
        dates.append(d)
        d += timedelta(days=PERIOD_DAYS)
    return [(a.isoformat(), b.isoformat()) for a, b in zip(dates, dates[1:])]


@dataclass(frozen=True)
class Slice:
    lod: str
    period_from: str
    period_to: str
    lifedays: int


class SlicePartition(InputPartition):
    def __init__(self, slices: list[Slice]):
        super().__init__(slices)
        self.slices = slices


def _transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "files":
        return _FileTransport(options["path"])
    if kind == "http":
        return _HttpTransport(options["base_url"], options.get("api_key_env"), float(options.get("timeout", "10")))
    raise ValueError(f"unknown transport {kind!r}")


class _HttpTransport:
    def __init__(self, base_url: str, api_key_env: str | None, timeout: float):
        self.base_url, self.api_key_env, self.timeout = base_url, api_key_env, timeout

    def fetch(self, s: Slice, attempt: int) -> tuple[int | None, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode(
            {"period_from": s.period_from, "period_to": s.period_to, "lifedays": s.lifedays, "lod": s.lod}
        )
        headers = {}
        if self.api_key_env:
            headers["x-api-key"] = os.environ.get(self.api_key_env, "")
        req = urllib.request.Request(f"{self.base_url}?{query}", headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            raise _Failed(e.code, f"{e.code} {e.reason}") from None
        except Exception as e:
            raise _Failed(None, type(e).__name__) from None


class _FileTransport:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def fetch(self, s: Slice, attempt: int) -> tuple[int | None, str]:
        base = f"{self.path}/{s.lod}/{s.period_from}_{s.period_to}_{s.lifedays}"
        failure = f"{base}.attempt{attempt}.error"
        if os.path.exists(failure):
            with open(failure, encoding="utf-8") as f:
                text = f.read().strip()
            code = text.split(" ", 1)[0]
            raise _Failed(int(code) if code.isdigit() else None, text)
        if os.path.isdir(base):
            parts = sorted(p for p in os.listdir(base) if not p.startswith(("_", ".")))
            body = "".join(open(os.path.join(base, p), encoding="utf-8").read() for p in parts)
            return 200, body
        if os.path.exists(base):
            with open(base, encoding="utf-8") as f:
                return 200, f.read()
        raise _Failed(404, "404 Not Found")


class _Failed(Exception):
    def __init__(self, status: int | None, message: str):
        super().__init__(message)
        self.status, self.message = status, message


class ReportApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.source_date = date.fromisoformat(options["source_date"])
        self.window = int(options.get("window", "365"))
        self.shift = int(options.get("shift", "0"))
        self.lods = options.get("lods", "a,c").split(",")
        self.lifedays = [int(x) for x in options.get("lifedays", ",".join(map(str, LIFEDAYS))).split(",")]

    def partitions(self):
        slices = [
            Slice(lod, pf, pt, n)
            for pf, pt in request_periods(self.source_date, self.window, self.shift)
            for lod in self.lods
            for n in self.lifedays
        ]
        # Default: one partition per period, so a period's slices are fetched
        # in order (grain by grain, cohort age by cohort age) and periods in
        # parallel.
        per = max(1, int(self.options.get("slices_per_partition", str(len(self.lods) * len(self.lifedays)))))
        return [SlicePartition(slices[i:i + per]) for i in range(0, len(slices), per)]

    def read(self, partition: SlicePartition):
        transport = _transport(self.options)
        attempts = int(self.options.get("attempts", "5"))
        backoff = float(self.options.get("backoff_seconds", "1"))
        pause = float(self.options.get("pause_seconds", "0"))
        for s in partition.slices:
            if pause:
                time.sleep(pause)
            for attempt in range(1, attempts + 1):
                at = datetime.now(timezone.utc)
                row = (self.source_date, self.window, self.shift, s.lod, s.period_from, s.period_to,
                       s.lifedays, attempt, at)
                try:
                    status, body = transport.fetch(s, attempt)
                    if array_elements(body) is None:
                        raise _Failed(status, BAD_BODY)
                    yield (*row, status, None, body)
                    break
                except _Failed as failure:
                    yield (*row, failure.status, failure.message, None)
                    if attempt < attempts and backoff:
                        time.sleep(backoff * 2 ** (attempt - 1))


class ReportApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "report_api"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema):
        return ReportApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(ReportApiDataSource)


def land_responses(attempts: DataFrame, first_response_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """(request log, records) from scanned attempts (already written once; see ``fetch_and_land``).

    A body is cut into its elements' exact texts, so an odd record costs no other. A 200 response whose body is not a JSON array counts as a failed
    attempt. Response ids number the attempts in request order; the
    numbering runs over the attempt log only, whose size is bounded by the
    run's slices times the retry limit, never by the report volume.
    """
    key = ["source_date", "lod", "period_from", "period_to", "lifedays", "attempt"]
    parsed = attempts.withColumn("_arr", elements("body"))
    ok_body = F.col("error").isNull() & F.col("_arr").isNotNull()
    parsed = parsed.withColumn(
        "error", F.when(F.col("error").isNull() & ~ok_body, F.lit(BAD_BODY))
        .otherwise(F.col("error"))
    )
    order = Window.orderBy("requested_at", "lod", "period_from", "lifedays", "attempt")
    requests = parsed.select(
        (F.row_number().over(order) + F.lit(first_response_id - 1)).cast("bigint").alias("response_id"),
        "source_date", "window_days", "shift_days", "lod", "period_from", "period_to",
        "lifedays", "attempt", "requested_at", "http_status", "error",
    )
    records = (
        parsed.filter(F.col("error").isNull())
        .select(*key, F.posexplode("_arr").alias("pos", "_element"))
        .join(requests.select("response_id", *key), key)
        .select("response_id", F.col("pos").cast("int").alias("pos"), F.col("_element").alias("record"))
    )
    return requests, records


def fetch_and_land(spark, options: dict, out_dir: str, first_response_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Fetch every slice once, keep the raw attempts, and write the landed tables.

    The scan's output is written before it is split, so each slice is
    fetched exactly once however many tables are derived from it. Returns
    the request log and records as read back from ``out_dir``.
    """
    register(spark)
    raw = f"{out_dir}/attempts"
    spark.read.format("report_api").options(**options).load().write.mode("overwrite").parquet(raw)
    requests, records = land_responses(spark.read.parquet(raw), first_response_id)
    requests.write.mode("overwrite").parquet(f"{out_dir}/report_requests")
    records.write.mode("overwrite").parquet(f"{out_dir}/report_records")
    return spark.read.parquet(f"{out_dir}/report_requests"), spark.read.parquet(f"{out_dir}/report_records")


def replay_responses(expected: DataFrame, requests: DataFrame, bodies: DataFrame, attempts: int = 5) -> tuple[DataFrame, DataFrame]:
    """(request log, records) of a fetch that stored responses answer.

    The n-th request for a slice of ``expected`` gets the slice's n-th stored
    response (by ``response_id``); it is repeated until one succeeds, up to
    ``attempts`` times. ``bodies`` holds the pieces of each response as
    ``response_id``, ``first_pos`` and ``elements`` (NULL for a piece that is
    no JSON array, which makes the whole response fail).
    """
    slice_cols = expected.columns
    whole = bodies.groupBy("response_id").agg(F.min(F.col("elements").isNotNull()).alias("_whole"))
    in_slice = Window.partitionBy(*slice_cols).orderBy("response_id")
    tried = (
        requests.join(expected, slice_cols, "left_semi")
        .select("response_id", *slice_cols, "http_status", F.row_number().over(in_slice).alias("attempt"))
        .filter(F.col("attempt") <= attempts)
        .join(whole, "response_id", "left")
    )
    error = (
        F.when(F.col("http_status").isNull(), F.lit("no answer"))
        .when(F.col("http_status") >= 400, F.concat(F.lit("HTTP "), F.col("http_status")))
        .when(~F.coalesce("_whole", F.lit(False)), F.lit(BAD_BODY))
    )
    tried = tried.withColumn("error", error)
    answered = F.min(F.when(F.col("error").isNull(), F.col("attempt"))).over(Window.partitionBy(*slice_cols))
    log = tried.withColumn("_answered", answered).filter(F.col("_answered").isNull() | (F.col("attempt") <= F.col("_answered")))
    log = log.drop("_answered", "_whole")
    records = bodies.join(log.filter("error IS NULL"), "response_id", "left_semi").select(
        "response_id", "first_pos", F.posexplode("elements").alias("_at", "record")
    )
    return log, records.select("response_id", (F.col("first_pos") + F.col("_at")).cast("int").alias("pos"), "record")
