"""Schema changes, replayed records, ad sketches and alarms against plain counts. All rows are made up for the tests."""
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from cohortmart import schemas
from cohortmart.jobs import loads as load_jobs
from cohortmart.jobs import reports
from cohortmart.operators.decode import decode_records
from cohortmart.plans import loads
from cohortmart.plans.schema_drift import schema_drift
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse
from cohortmart.streaming.slice_alarm import raise_alarms, slice_alarm_stream
from tests.fixtures import records_df, requests_df

T0 = datetime(2024, 11, 1, 1)


def test_schema_changes_between_runs(spark):
    runs = [date(2024, 11, d) for d in (1, 2, 5)]
    requests = requests_df(spark, [(i, "c", 1, T0 + timedelta(days=i), "2024-10-01", "2024-10-08", runs[i // 2]) for i in range(6)])
    texts = {0: ['{"a": 1, "m": [{"x": 1}, null]}', '{"a": 1}'], 2: ['{"a": 1, "a": "1"}', "{oops", None], 3: ['{"a": 2.5}'], 5: ['{"a": "t", "m": []}', "[NaN]"]}
    got = schema_drift(records_df(spark, [(r, p, t) for r, ts in texts.items() for p, t in enumerate(ts)]), requests).collect()
    assert {(runs.index(r.source_date), r.path, r.json_type, r.change): (r.records, r.first_response_id) for r in got} == {
        (0, "$", "object", "new"): (2, 0), (0, "$.a", "number", "new"): (2, 0), (0, "$.m", "array", "new"): (1, 0),
        (0, "$.m[]", "object", "new"): (1, 0), (0, "$.m[]", "null", "new"): (1, 0), (0, "$.m[].x", "number", "new"): (1, 0),
        (1, "$.a", "string", "new"): (1, 2), (1, "$", "invalid", "new"): (2, 2), (1, "$.m", "array", "gone"): (1, 0),
        (1, "$.m[]", "object", "gone"): (1, 0), (1, "$.m[]", "null", "gone"): (1, 0), (1, "$.m[].x", "number", "gone"): (1, 0),
        (2, "$.a", "number", "gone"): (1, 3), (2, "$.m", "array", "new"): (1, 5)}


def test_a_snapshot_is_copied_without_a_shuffle(spark, sf001):
    wh, name = Warehouse(spark, new_work_dir(spark, "test-snapshot")), schemas.FACT_CAMPAIGN_PERFORMANCE.name
    given = spark.read.parquet(f"{sf001}/{name}.parquet")
    plan = lambda gather: wh._prepare(name, given, gather=gather)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan(True) and "Exchange" not in plan(False)


def test_distinct_ads_of_all_spans(spark, sf01):
    facts = spark.read.parquet(f"{sf01}/fact_campaign_ad_performance.parquet").filter("ad_id IS NOT NULL AND execution_date IS NOT NULL")
    ads = {}
    for r in facts.select("ad_id", F.trunc("execution_date", "month").alias("m")).distinct().collect():
        ads.setdefault(r.m, set()).add(r.ad_id)
    got = {(r.from_month, r.to_month): r.ads_estimate for r in reports.approx_distinct_ads_by_span(spark, sf01).collect()}
    assert set(got) == {(a, b) for a in ads for b in ads if a <= b}
    for (a, b), n in got.items():
        exact = len(set().union(*(s for m, s in ads.items() if a <= m <= b)))
        assert abs(n - exact) <= max(1, 0.02 * exact)


def test_alarms_do_not_depend_on_batches(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    # slice: minutes of its attempts; negative ones failed
    slices = {1: [-1, -5, 61], 3: [-2, -4, 70], 7: [-3, 50], 14: [-10, -75], 20: [-90]}
    log = sorted((abs(m), life, m < 0) for life, ms in slices.items() for m in ms)
    rows = [(i, date(2024, 11, 1), 30, 0, "c", "2024-10-01", "2024-10-08", life, 1, at(m), 200, f"e{i}" if bad else None) for i, (m, life, bad) in enumerate(log)]
    error = {m: f"e{i}" for i, (m, _, _) in enumerate(log)}
    for cuts in ([0, len(rows)], [0, 3, 8, len(rows)]):
        wh = Warehouse(spark, new_work_dir(spark, "test-alarms"))
        landing = f"{wh.root}/landing"
        for a, b in zip(cuts, cuts[1:]):
            batch = spark.createDataFrame(rows[a:b], schemas.REPORT_REQUESTS)
            batch.coalesce(1).write.mode("append").parquet(landing)
            alarms = slice_alarm_stream(spark, wh, landing, f"{wh.root}/checkpoint")
        raise_alarms(wh, batch, 60)  # a batch that is replayed after a stop
        got = {r.lifedays: (r.first_failed_at, r.failed_attempts, r.last_error) for r in wh.table("slice_alarms").collect()}
        assert got == {3: (at(2), 2, error[4]), 14: (at(10), 1, error[10])}
        assert alarms.count() == 2
