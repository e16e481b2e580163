"""The shape of plans that decides how jobs behave on large tables."""

from datetime import datetime

from cohortmart import schemas
from cohortmart.operators.merge import upsert
from cohortmart.plans import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_merge_joins_once(spark, tmp_path):
    spec = schemas.FACT_CAMPAIGN_PERFORMANCE
    stored = spark.createDataFrame([], spec.schema)
    batch = spark.createDataFrame([], spec.schema).selectExpr("*", "1L AS response_id", "1 AS pos")
    stored.write.parquet(f"{tmp_path}/stored")
    batch.write.parquet(f"{tmp_path}/batch")
    plan = _plan(upsert(spark.read.parquet(f"{tmp_path}/stored"), spark.read.parquet(f"{tmp_path}/batch"), spec, datetime(2024, 11, 1), 1))
    assert plan.count("Join FullOuter") == 1


def test_checks_read_each_table_once(spark, tmp_path):
    tables = {}
    for spec in schemas.STAR_SCHEMA:
        spark.createDataFrame([], spec.schema).write.parquet(f"{tmp_path}/{spec.name}")
        tables[spec.name] = spark.read.parquet(f"{tmp_path}/{spec.name}")
    for check, n in ((quality.fact_constraint_check, 6), (quality.kpi_consistency_check, 2), (quality.cohort_monotonicity_check, 2)):
        assert _plan(check(tables)).count("Relation [") == n


def test_cohorts_that_shrink(spark):
    rows = "campaign_id bigint, ad_id bigint, execution_date string, lifeday smallint, payers bigint, payments bigint, revenue int"
    # made-up cohorts: payers shrink on day 7, revenue on day 14; day 1 has fewer payments than payers
    cohorts = spark.createDataFrame(
        [(1, 1, "2024-10-01", 1, 5, 4, 10), (1, 1, "2024-10-01", 7, 4, 9, 10), (1, 1, "2024-10-01", 14, 6, 9, 9),
         (2, 1, "2024-10-01", 1, 3, 3, 3), (None, 1, "2024-10-01", 3, 9, 1, 1)], rows)
    tables = {"fact_campaign_ad_metrics": cohorts, "fact_campaign_metrics": cohorts.drop("ad_id").limit(0)}
    found = quality.cohort_monotonicity_check(tables).select("campaign_id", "ad_id", "check_name", "lifeday").collect()
    assert {tuple(r) for r in found} == {(1, 1, "payments", 1), (1, 1, "payers", 7), (1, 1, "revenue", 14)}
