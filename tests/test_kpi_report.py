from cohortmart.jobs import reports


def test_report_is_registered_as_view(spark, sf01):
    reports.monthly_campaign_metrics(spark, sf01)
    assert spark.catalog.tableExists("monthly_campaign_metrics")


def _kpi_inputs(spark):
    # Made-up performance and cohort rows covering the spend fallback,
    # rounding ties, a missing day 1, a zero divisor and a NULL campaign.
    from datetime import date, datetime
    from decimal import Decimal as D

    from cohortmart import schemas

    ts = datetime(2024, 12, 1)
    ids = {"A": 1, "B": 2, "Z": 3, "C": 4, None: None}
    perf = [
        ("A", date(2024, 10, 1), D("100.50"), 50, 120, 2.01),
        ("A", date(2024, 10, 31), None, 201, 80, 0.5),
        ("A", date(2024, 11, 1), None, 4, 5, None),
        ("B", date(2024, 10, 15), D("50"), 10, 10, 5.0),
        ("Z", date(2024, 10, 15), D("10"), 5, 0, 2.0),
        (None, date(2024, 10, 15), D("8"), 4, 4, 2.0),
    ]
    cohort = [
        ("A", date(2024, 10, 1), 1, 120, 1, D("10.00")),
        ("A", date(2024, 10, 31), 1, 80, 1, D("10.10")),
        ("A", date(2024, 10, 1), 3, 90, 4, D("50.25")),
        ("A", date(2024, 10, 1), 7, 29, 8, D("100.50")),
        ("A", date(2024, 10, 1), 14, 11, 16, D("301.50")),
        ("B", date(2024, 10, 15), 3, 5, 2, D("25")),
        ("C", date(2024, 10, 15), 1, 9, 3, D("9")),
        (None, date(2024, 10, 15), 1, 4, 2, D("6")),
    ]
    p = spark.createDataFrame(
        [(i, ids[c], d, s, 0, cl, r, None, None, cpc, ts) for i, (c, d, s, cl, r, cpc) in enumerate(perf)],
        schemas.FACT_CAMPAIGN_PERFORMANCE.schema,
    )
    m = spark.createDataFrame(
        [(i, ids[c], d, n, pl, pa, 0, rv, ts) for i, (c, d, n, pl, pa, rv) in enumerate(cohort)],
        schemas.FACT_CAMPAIGN_METRICS.schema,
    )
    camps = spark.createDataFrame([(v, k) for k, v in ids.items() if k], schemas.CAMPAIGNS.schema)
    return p, m, camps


def test_report_plan_scans_each_fact_once(spark, sf01):
    df = reports.monthly_campaign_metrics(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("fact_campaign_metrics.parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
