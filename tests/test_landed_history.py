"""Landing of response bodies, versions of performance and lost records, on made-up rows."""

from datetime import date, datetime
from decimal import Decimal as D

from cohortmart.operators.decode import decode_records
from cohortmart.plans import loads
from cohortmart.plans.analytics import cohort_revenue_curve
from cohortmart.sources.report_api import BAD_BODY, array_elements, replay_responses

from tests.fixtures import ABSENT, record, records_df, requests_df

PERIOD = ("2024-10-01", "2024-10-08")


def test_elements_keep_their_exact_text():
    body = ' [ {"a": 1.50,\n "a": 2} , null,"\\u00e9é", -1e5 ,[ ] ]\n'
    assert array_elements(body) == ['{"a": 1.50,\n "a": 2}', "null", '"\\u00e9é"', "-1e5", "[ ]"]
    assert array_elements("[" + "9" * 5000 + "]") == ["9" * 5000]
    assert array_elements("[]") == array_elements(" [ ] ") == []
    for bad in (None, "", "{}", "[", "[1", "[1,]", "[,]", "[1 2]", "[1] x", "[NaN]", '["a', "<html>"):
        assert array_elements(bad) is None, bad


def test_replay_repeats_failed_requests(spark):
    expected = spark.createDataFrame([("s",), ("lost",), ("never asked",)], "slice string")
    requests = spark.createDataFrame(
        [(1, "s", 500), (2, "s", 200), (3, "s", 200), (4, "s", 200), (5, "other", 200)]
        + [(10 + i, "lost", None) for i in range(5)] + [(15, "lost", 200)],
        "response_id bigint, slice string, http_status int",
    )
    bodies = spark.createDataFrame(
        [(1, 0, ["a"]), (2, 0, ["b"]), (2, 1, None), (3, 2, ["d", "d"]), (3, 0, ["c", "c"]), (4, 0, ["e"]), (5, 0, ["f"]), (15, 0, ["g"])],
        "response_id bigint, first_pos int, elements array<string>",
    )
    log, records = replay_responses(expected, requests, bodies)
    assert sorted(tuple(r) for r in records.collect()) == [(3, 0, "c"), (3, 1, "c"), (3, 2, "d"), (3, 3, "d")]
    errors = {r["response_id"]: r["error"] for r in log.collect()}
    assert errors == {1: "HTTP 500", 2: BAD_BODY, 3: None} | {10 + i: "no answer" for i in range(5)}


def test_lost_records_name_the_fault(spark):
    requests = requests_df(spark, [(1, "a", 1, datetime(2024, 11, 1), *PERIOD), (2, "c", 1, datetime(2024, 11, 2), *PERIOD)])
    texts = [(1, 0, record()), (1, 1, record(metrics=[{"lifeday": 2}])), (1, 2, record(ad=ABSENT)), (2, 0, record(metrics=[]))]
    rows = decode_records(records_df(spark, texts), requests)
    status = loads.period_status(rows, loads.period_order(requests), loads.BACKFILL_STEPS)
    found = loads.lost_records(rows, status).select("response_id", "pos", "table_name", "reason").collect()
    assert {tuple(r) for r in found} == {
        (1, 0, "fact_campaign_ad_metrics", "step_failed"),
        (1, 1, "fact_campaign_ad_metrics", "bad_lifeday"),
        (1, 2, None, "no_ad"),
        (2, 0, "fact_campaign_performance", "step_skipped"),
    }


def test_revenue_per_acquired_player(spark):
    rows = [(7, date(2024, 10, 1), 1, 2, D(1)), (7, date(2024, 10, 2), 1, 1, D(1)),
            (7, date(2024, 10, 1), 7, 9, D(5)), (7, date(2024, 10, 1), 2, 9, D(99))]
    cohorts = spark.createDataFrame(rows, "campaign_id bigint, execution_date date, lifeday smallint, players bigint, revenue decimal(18,6)")
    names = spark.createDataFrame([(7, "A")], "campaign_id bigint, campaign_name string")
    found = cohort_revenue_curve(cohorts, names).orderBy("lifeday").collect()
    assert [tuple(r) for r in found] == [
        (7, "A", date(2024, 10, 1), 1, 3, D(2), D("0.6667")),
        (7, "A", date(2024, 10, 1), 7, 3, D(5), D("1.6667")),
    ]
