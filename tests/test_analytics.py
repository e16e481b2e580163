"""Analytics against brute-force versions on made-up rows."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from cohortmart import schemas
from cohortmart.plans import analytics


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
def test_top_k_keeps_ties_at_the_cut(spark, buckets):
    # 30 made-up campaigns in one month; spends repeat so that ranks tie around the cut
    spends = [D(100 - (i // 3) * 5) for i in range(30)]
    ts = datetime(2024, 11, 1)
    perf = spark.createDataFrame(
        [(i, i + 1, date(2024, 10, 1 + i % 28), s, None, None, None, None, None, None, ts) for i, s in enumerate(spends)]
        + [(99, None, date(2024, 10, 2), D("500"), None, None, None, None, None, None, ts)],
        schemas.FACT_CAMPAIGN_PERFORMANCE.schema,
    )
    camps = spark.createDataFrame([(i + 1, f"c{i}") for i in range(30)], schemas.CAMPAIGNS.schema)
    got = {(r["campaign_id"], r["spend_rank"]) for r in
           analytics.top_campaigns_by_spend(perf, camps, top=10, buckets=buckets).collect()}
    expected = set()
    for i, s in enumerate(spends):
        rank = 1 + sum(1 for t in spends if t > s)
        if rank <= 10:
            expected.add((i + 1, rank))
    assert got == expected and len(got) == 12


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_pareto_matches_brute_force(spark, buckets):
    # made-up spends with ties, two months
    ts = datetime(2024, 11, 1)
    rows, spends = [], {}
    for m in (9, 10):
        for i in range(40):
            s = D((i * 7919 % 50) + 1) * (2 if m == 10 else 1)
            rows.append((len(rows), i + 1, date(2024, m, 1 + i % 28), s, None, None, None, None, None, None, ts))
            spends.setdefault(m, {})[i + 1] = s
    perf = spark.createDataFrame(rows, schemas.FACT_CAMPAIGN_PERFORMANCE.schema)
    got = {(r["month"].month, r["campaign_id"]): (r["spend_position"], r["cum_share"])
           for r in analytics.spend_share_pareto(perf, buckets=buckets).collect()}
    expected = {}
    for m, by_c in spends.items():
        order = sorted(by_c.items(), key=lambda kv: (-kv[1], kv[0]))
        total = sum(by_c.values())
        run = D(0)
        for pos, (c, s) in enumerate(order, start=1):
            if run < D("0.8") * total:
                expected[(m, c)] = (pos, float(run + s) / float(total))
            run += s
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-12
