"""Sketches and models against exact or brute-force versions on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmart.functions.dates import month_start
from cohortmart.functions.money import effective_spend
from cohortmart.jobs import landed, reports
from cohortmart.plans import models
from cohortmart.sources.tables import ParquetTables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return ParquetTables(spark, sf01)


def test_distinct_ads_within_bounds(spark, sf01, t):
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_ads_monthly(spark, sf01).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in t.table("fact_campaign_ad_performance")
        .filter(F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull())
        .groupBy("campaign_id", month_start("execution_date")).agg(F.countDistinct("ad_id")).collect()
    }
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.2 * exact[k] + 2 for k in exact)


def test_cpc_quantiles_are_values_of_the_right_rank(spark, sf01, t):
    got = {(r["campaign_id"], r["month"]): r for r in reports.approx_cpc_quantiles(spark, sf01).collect()}
    perf = t.table("fact_campaign_performance").filter(
        F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull() & (F.col("clicks") > 0)
    ).select("campaign_id", month_start("execution_date").alias("month"),
             (effective_spend().cast("double") / F.col("clicks")).alias("v")).filter(F.col("v").isNotNull())
    groups = {}
    for r in perf.collect():
        groups.setdefault((r["campaign_id"], r["month"]), []).append(r["v"])
    assert set(groups) == set(got)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["value_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (k, col)


def test_heavy_hitters(spark, sf01):
    import json

    got = {r["campaign"]: r["count_estimate"] for r in landed.approx_top_campaigns_by_records(spark, sf01).collect()}
    counts = {}
    for r in spark.read.parquet(f"{sf01}/report_records.parquet").select("record").toLocalIterator():
        try:
            obj = json.loads(r["record"])
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("campaign"), str) and obj["campaign"]:
            counts[obj["campaign"]] = counts.get(obj["campaign"], 0) + 1
    n = sum(counts.values())
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_retention_fit_matches_brute_force(spark, sf01, t):
    got = {r["campaign_id"]: r for r in reports.retention_curve_fit(spark, sf01).collect()}
    sums = {}
    for r in t.table("fact_campaign_metrics").filter(
        F.col("campaign_id").isNotNull() & F.col("lifeday").isin(1, 3, 7, 14)
    ).groupBy("campaign_id", "lifeday").agg(F.sum("players").alias("p")).collect():
        sums.setdefault(r["campaign_id"], {})[r["lifeday"]] = r["p"]
    grid = np.linspace(0, 10, 1_000_001)
    checked = 0
    for cid, p in sums.items():
        present = [n for n in (3, 7, 14) if p.get(n) is not None]
        if not p.get(1) or len(present) < 2:
            assert cid not in got
            continue
        sse = sum((p[n] / p[1] - np.power(float(n), -grid)) ** 2 for n in present)
        best = float(grid[int(np.argmin(sse))])
        assert got[cid]["points"] == len(present)
        assert abs(got[cid]["decay"] - best) < 2e-5 and got[cid]["sse"] <= float(sse.min()) + 1e-12
        checked += 1
    assert checked > 0


def test_roas_forecast_is_least_squares(spark, sf01):
    rows = reports.roas_d14_forecast(spark, sf01).collect()
    train = [(r["roas_d3"], r["actual_roas_d14"]) for r in rows if r["is_training"]]
    b, a = np.polyfit([x for x, _ in train], [y for _, y in train], 1)
    for r in rows:
        assert math.isclose(r["predicted_roas_d14"], a + b * r["roas_d3"], rel_tol=1e-9, abs_tol=1e-9)
    assert all(str(r["month"]) <= "2024-09-01" for r in rows if r["is_training"])


def test_payer_model_beats_majority_on_held_out(spark, t):
    scores, accuracy, auc = models.payer_propensity_model(
        t.table("fact_campaign_ad_performance"), t.table("fact_campaign_ad_metrics")
    )
    held = scores.filter(F.col("role") == "held_out")
    positive = held.agg(F.avg(F.col("paid_by_d14").cast("double"))).first()[0]
    assert accuracy >= max(positive, 1 - positive)
    assert auc > 0.7
    assert scores.filter(F.col("payer_probability").isNull()).count() == 0


def test_segments_cover_every_campaign(spark, sf01, t):
    seg = reports.campaign_kpi_segments(spark, sf01).collect()
    camps = {r[0] for r in t.table("fact_campaign_performance").select("campaign_id").distinct().collect() if r[0]}
    assert {r["campaign_id"] for r in seg} == camps
    assert len({r["segment"] for r in seg if r["segment"] is not None}) >= 2
