"""The set-based campaign load against a row-by-row, period-by-period simulation."""

from collections import Counter

from cohortmart.jobs import loads as load_jobs
from cohortmart.jobs.common import decoded
from cohortmart.sources.tables import ParquetTables

PERF = ["spend", "impressions", "clicks", "registrations", "ctr", "cr", "cpc"]
COHORT = ["players", "payers", "payments", "revenue"]


def simulate(rows, requests, camp_names, perf, cohort):
    """rows: decoded lod-c records; perf/cohort: lists of stored rows as dicts keyed by name."""
    order = {}
    for r in requests:
        k = (r["source_date"], r["period_from"], r["period_to"])
        order[k] = min(order.get(k, r["requested_at"]), r["requested_at"])
    periods = sorted(order, key=lambda k: (order[k], k))
    names = set(camp_names)
    by_period = {}
    for r in rows:
        by_period.setdefault((r["source_date"], str(r["period_from"]), str(r["period_to"])), []).append(r)
    perf_idx = {(p["campaign"], p["execution_date"]): p for p in perf if p["campaign"] and p["execution_date"]}
    coh_idx = {(c["campaign"], c["execution_date"], c["lifeday"]): c for c in cohort
               if c["campaign"] and c["execution_date"] and c["lifeday"] is not None}
    for k in periods:
        batch = sorted(by_period.get(k, []), key=lambda r: (r["requested_at"], r["pos"], r["response_id"]))
        names |= {r["seen_campaign"] for r in batch if r["seen_campaign"]}
        ok = [r for r in batch if r["reject_reason"] is None]
        if any(r["bad_value"] for r in ok):
            continue
        for r in ok:
            row = {"campaign": r["campaign"], "execution_date": r["execution_date"], **{m: r[m] for m in PERF}}
            key = (row["campaign"], row["execution_date"])
            if None in key:
                perf.append(row)
            elif key in perf_idx:
                perf_idx[key].update(row)
            else:
                perf.append(row)
                perf_idx[key] = row
        coh = [r for r in ok if r["has_cohort"]]
        if any(r["bad_value"] or (r["lifeday"] is not None and r["lifeday"] not in (1, 3, 7, 14)) for r in coh):
            continue
        for r in coh:
            row = {"campaign": r["campaign"], "execution_date": r["execution_date"], "lifeday": r["lifeday"],
                   **{m: r[m] for m in COHORT}}
            key = (row["campaign"], row["execution_date"], row["lifeday"])
            if None in key:
                cohort.append(row)
            elif key in coh_idx:
                coh_idx[key].update(row)
            else:
                cohort.append(row)
                coh_idx[key] = row
    return names, perf, cohort


def _named(table, names):
    return [{**{k: v for k, v in r.asDict().items() if k not in ("id", "campaign_id", "processing_timestamp")},
             "campaign": names.get(r["campaign_id"])} for r in table.collect()]


def test_campaign_load_matches_simulation(spark, sf01):
    t = ParquetTables(spark, sf01)
    camps = {r["campaign_id"]: r["campaign_name"] for r in t.table("campaigns").collect()}
    perf0 = _named(t.table("fact_campaign_performance"), camps)
    coh0 = _named(t.table("fact_campaign_metrics"), camps)
    rows = decoded(spark, sf01, lod="c").collect()
    names, perf, cohort = simulate(rows, t.table("report_requests").collect(), camps.values(), perf0, coh0)

    wh, _ = load_jobs._load_job(spark, sf01, load_jobs.CAMPAIGN_STEPS, "load-check")
    after = {r["campaign_id"]: r["campaign_name"] for r in wh.table("campaigns").collect()}
    assert set(after.values()) == names
    # existing ids never change
    assert all(after[i] == n for i, n in camps.items())

    def bag(rows, cols):
        return Counter(tuple(r[c] for c in cols) for r in rows)

    pcols = ["campaign", "execution_date", *PERF]
    ccols = ["campaign", "execution_date", "lifeday", *COHORT]
    assert bag(_named(wh.table("fact_campaign_performance"), after), pcols) == bag(perf, pcols)
    assert bag(_named(wh.table("fact_campaign_metrics"), after), ccols) == bag(cohort, ccols)


def simulate_backfill(rows, requests, facts):
    """Both grains, steps in backfill order; facts: name -> list of stored rows keyed by names.

    Returns per-period status {period: (failed_step, rows written per fact step)} and the facts.
    """
    steps = [("ad_performance", "a", False), ("ad_metrics", "a", True),
             ("campaign_performance", "c", False), ("campaign_metrics", "c", True)]
    table = {"ad_performance": "fact_campaign_ad_performance", "ad_metrics": "fact_campaign_ad_metrics",
             "campaign_performance": "fact_campaign_performance", "campaign_metrics": "fact_campaign_metrics"}
    order = {}
    for r in requests:
        k = (r["source_date"], r["period_from"], r["period_to"])
        order[k] = min(order.get(k, r["requested_at"]), r["requested_at"])
    periods = sorted(order, key=lambda k: (order[k], k))
    by_period = {}
    for r in rows:
        by_period.setdefault((r["source_date"], str(r["period_from"]), str(r["period_to"])), []).append(r)
    index = {}
    for name, (lod, cohort) in {s: (l, c) for s, l, c in steps}.items():
        keys = ["campaign"] + (["ad"] if lod == "a" else []) + ["execution_date"] + (["lifeday"] if cohort else [])
        index[name] = (keys, {tuple(r[k] for k in keys): r for r in facts[table[name]]
                              if all(r[k] is not None for k in keys)})
    status = {}
    for k in periods:
        batch = sorted(by_period.get(k, []), key=lambda r: (r["requested_at"], r["pos"], r["response_id"]))
        written = {}
        failed = None
        for name, lod, cohort in steps:
            ok = [r for r in batch if r["reject_reason"] is None and r["lod"] == lod and (r["has_cohort"] or not cohort)]
            if any(r["bad_value"] or (cohort and r["lifeday"] is not None and r["lifeday"] not in (1, 3, 7, 14))
                   for r in ok):
                failed = name
                break
            keys, idx = index[name]
            cols = COHORT if cohort else PERF
            touched, loose = set(), 0
            for r in ok:
                row = {**{c: r[c] for c in keys}, **{m: r[m] for m in cols}}
                key = tuple(row[c] for c in keys)
                if None in key:
                    facts[table[name]].append(row)
                    loose += 1
                elif key in idx:
                    idx[key].update(row)
                    touched.add(key)
                else:
                    facts[table[name]].append(row)
                    idx[key] = row
                    touched.add(key)
            written[name] = len(touched) + loose
        status[k] = (failed, tuple(written.get(n, 0) for n, _, _ in steps))
    return status, facts
