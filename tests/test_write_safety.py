"""Writes that must lose nothing. All rows are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortmart.functions.json_fields import to_double
from cohortmart.jobs import loads, reports
from cohortmart.operators.writer import write_table
from cohortmart.session import new_work_dir
from cohortmart.sources.report_api import land_responses
from cohortmart.sources.warehouse import Warehouse

FACT = "fact_campaign_performance"


def test_row_ids_stay_unique_over_all_kinds_of_writes(spark):
    root = new_work_dir(spark, "ids")
    wh = Warehouse(spark, root)
    for name in ("campaigns", "ads", FACT):
        wh.create(name)
    wh.append("campaigns", spark.createDataFrame([(i, f"c{i}") for i in range(1, 9)], "campaign_id long, campaign_name string"))
    batch = lambda i: spark.createDataFrame([(i, date(2024, 1 + i % 3, 1), 5)], "campaign_id long, execution_date date, clicks long")
    key = ["campaign_id", "execution_date"]
    write_table(wh, FACT, batch(1), "append")
    write_table(wh, FACT, batch(2), "replace")
    write_table(wh, FACT, batch(3), "append")
    write_table(wh, FACT, batch(4), "upsert", upsert_on=key)
    wh = Warehouse(spark, root)
    write_table(wh, FACT, batch(5), "upsert", upsert_on=key)
    write_table(wh, FACT, batch(6), "append")
    ids = [r.id for r in wh.table(FACT).collect()]
    assert len(ids) == len(set(ids)) == 5


def test_one_odd_record_costs_no_other(spark):
    body = '[{"campaign": "a", "cost": 1}, {"x": 1, "x": 2}, null, {"campaign": "b"}]'
    columns = "source_date date, window_days int, shift_days int, lod string, period_from string, period_to string, lifedays int, attempt int, requested_at timestamp, http_status int, error string, body string"
    row = lambda n, body: (date(2024, 1, 1), 7, 0, "c", "2024-01-01", "2024-01-08", 1, n, None, 200, None, body)
    requests, records = land_responses(spark.createDataFrame([row(1, body), row(2, '[{"a": 1'), row(3, '{"a": 1}')], columns))
    assert requests.where("error IS NULL").count() == 1
    assert [r.pos for r in records.orderBy("pos").collect()] == [0, 1, 2, 3]


def test_an_unreadable_catalog_is_no_empty_one(spark, tmp_path):
    (tmp_path / "_catalog").mkdir()
    (tmp_path / "_catalog" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-0"):
        Warehouse(spark, str(tmp_path)).catalog()


def test_only_decimal_numbers_count(spark):
    texts = ["1.5", " -2e3", ".5", "1.5d", "NaN", "Infinity", "1f", ""]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(to_double(F.col("t"))).collect()]
    assert got == [1.5, -2000.0, 0.5, None, None, None, None, None]


def test_backfill_stopped_before_its_first_period(spark, sf001):
    assert loads.backfill_resume(spark, sf001, stopped_after=0).count() > 0


def test_period_summary_keeps_names(spark, tmp_path):
    names = [" a", 'b "c"', "d\ne", "f,\\"]
    day = date(2024, 10, 2)
    spark.createDataFrame(list(enumerate(names)), "campaign_id long, campaign_name string").write.parquet(f"{tmp_path}/campaigns.parquet")
    spark.createDataFrame([(i, i, day, 5, 10) for i in range(4)], "id long, campaign_id long, execution_date date, spend long, registrations long").selectExpr(
        "*", "1L AS impressions", "1L AS clicks", "1d AS ctr", "1d AS cr", "1d AS cpc", "timestamp'2024-11-01' AS processing_timestamp").write.parquet(f"{tmp_path}/{FACT}.parquet")
    spark.createDataFrame([(i, i, day, 14, 5, 1, 1, 2) for i in range(4)], "id long, campaign_id long, execution_date date, lifeday int, players long, payers long, payments long, revenue long").selectExpr(
        "*", "timestamp'2024-11-01' AS processing_timestamp").write.parquet(f"{tmp_path}/fact_campaign_metrics.parquet")
    got = reports.campaign_period_summary(spark, str(tmp_path)).collect()
    assert sorted(r.campaign_name for r in got) == sorted(names)
