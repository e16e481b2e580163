"""Command line: run a backfill or print the monthly report.

    python -m cohortmart.cli backfill --landed DIR --warehouse DIR \\
        [--source-date 2025-01-06] [--window 365] [--shift 0] [--seed DIR]
    python -m cohortmart.cli fetch --warehouse DIR --source-date ... --window ... \\
        --transport http --base-url URL --api-key-env NAME
    python -m cohortmart.cli report --warehouse DIR

``backfill`` loads both grains for every request period of the landed
report data (``report_records`` and ``report_requests`` Parquet under
``--landed``), or only the periods of the run given by source date, window
and shift, continuing past failed periods, and prints one status row per
period. Rerunning it resumes: only periods that are new or have new responses are loaded.
Records that reached no table are kept, with the reason, in the table ``lost_records``.
``fetch`` scans the report API for a run and lands its responses first.
The warehouse folder must be reachable by every executor.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import schemas
from .jobs.loads import create_star_schema, query_warehouse, store_lost_records
from .operators.decode import decode_records
from .plans import backfill as backfill_plan
from .plans import kpi_report
from .plans.requests_log import date_periods
from .session import apply_recommended_conf
from .sources import report_api
from .sources.tables import ParquetTables
from .sources.warehouse import Warehouse


def _warehouse(spark, path: str, seed: str | None) -> Warehouse:
    wh = Warehouse(spark, path)
    if seed and not any(wh.exists(s.name) for s in schemas.STAR_SCHEMA):
        wh.load_snapshot(ParquetTables(spark, seed))
    create_star_schema(wh)
    return wh


def run_backfill(spark, wh: Warehouse, records, requests, source_date=None, window=None, shift=0):
    if source_date is not None:
        run = spark.createDataFrame([(source_date, window, shift)], "source_date date, window_days int, shift_days int")
        wanted = date_periods(run).select(
            "source_date", F.date_format("period_from", "yyyy-MM-dd").alias("period_from"),
            F.date_format("period_to", "yyyy-MM-dd").alias("period_to"),
        )
        requests = requests.join(wanted, ["source_date", "period_from", "period_to"], "left_semi")
    decoded = wh.materialize(decode_records(records, requests), "decoded")
    status = backfill_plan.backfill(wh, decoded.drop("record"), requests)
    delivered = requests.filter("error IS NULL").select("response_id")
    store_lost_records(wh, decoded.join(delivered, "response_id", "left_semi"), status)
    return status


def _print(df) -> None:
    """Every row as tab-separated text, a partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if v is None else v for v in row), sep="\t")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortmart")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("backfill")
    b.add_argument("--landed", required=True)
    f = sub.add_parser("fetch")
    f.add_argument("--transport", default="http")
    f.add_argument("--base-url")
    f.add_argument("--api-key-env")
    f.add_argument("--path")
    for p in (b, f):
        p.add_argument("--warehouse", required=True)
        p.add_argument("--seed")
        p.add_argument("--source-date", type=date.fromisoformat)
        p.add_argument("--window", type=int, default=365)
        p.add_argument("--shift", type=int, default=0)
    r = sub.add_parser("report")
    r.add_argument("--warehouse", required=True)
    q = sub.add_parser("query")
    q.add_argument("--warehouse", required=True)
    q.add_argument("sql")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortmart-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "report":
        wh = Warehouse(spark, args.warehouse)
        _print(kpi_report.monthly_campaign_metrics(
            wh.table("fact_campaign_performance"), wh.table("fact_campaign_metrics"), wh.table("campaigns")
        ))
        return
    if args.command == "query":
        _print(query_warehouse(spark, args.warehouse, args.sql))
        return
    wh = _warehouse(spark, args.warehouse, args.seed)
    if args.command == "fetch":
        source_date = args.source_date or date.today()
        options = {"transport": args.transport, "source_date": source_date.isoformat(),
                   "window": str(args.window), "shift": str(args.shift), "pause_seconds": "0.5"}
        for k, v in (("base_url", args.base_url), ("api_key_env", args.api_key_env), ("path", args.path)):
            if v:
                options[k] = v
        requests, records = report_api.fetch_and_land(spark, options, f"{args.warehouse}/_landed/{source_date}")
        status = run_backfill(spark, wh, records, requests)
    else:
        landed = ParquetTables(spark, args.landed)
        status = run_backfill(
            spark, wh, landed.table("report_records"), landed.table("report_requests"),
            args.source_date, args.window, args.shift,
        )
    _print(status.orderBy("source_date", "period_from"))


if __name__ == "__main__":
    main()
