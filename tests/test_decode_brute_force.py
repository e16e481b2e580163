"""Spark record decoding against a plain-Python reading of the same rules, on every landed record."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from cohortmart.jobs.landed import parse_report_records

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
BAD = object()


def _number(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return BAD
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return BAD
        return d if d.is_finite() else BAD
    return BAD


def _money(v):
    if v is None:
        return None
    d = _number(v)
    if d is BAD:
        return BAD
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 12 else BAD


def _whole(v, bits=64):
    if v is None:
        return None
    d = _number(v)
    if d is BAD:
        return BAD
    n = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else BAD


def _double(v):
    if v is None:
        return None
    d = _number(v)
    return BAD if d is BAD else float(d)


def _date(v):
    if v is None:
        return None
    if not isinstance(v, str) or not DATE.match(v):
        return BAD
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return BAD


PERF = [("execution_date", "date", _date), ("spend", "cost", _money), ("impressions", "impressions", _whole),
        ("clicks", "clicks", _whole), ("registrations", "registrations", _whole), ("ctr", "ctr", _double),
        ("cr", "cr", _double), ("cpc", "cpc", _double)]
COHORT = [("lifeday", "lifeday", lambda v: _whole(v, 16)), ("players", "players", _whole),
          ("payers", "payers", _whole), ("payments", "payments", _whole), ("revenue", "revenue", _money)]


def decode_one(text, lod):
    out = {k: None for k, _, _ in PERF + COHORT}
    out.update(campaign=None, ad=None, has_cohort=None, bad_value=None, reject_reason=None)
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        out["reject_reason"] = "not_object"
        return out
    if "campaign" not in obj:
        out["reject_reason"] = "no_campaign"
        return out
    if lod == "a" and "ad" not in obj:
        out["reject_reason"] = "no_ad"
        return out
    names_ok = [obj["campaign"]] + ([obj["ad"]] if lod == "a" else [])
    if any(n is not None and not isinstance(n, str) for n in names_ok):
        out["reject_reason"] = "bad_name"
        return out
    out["campaign"] = obj["campaign"] or None
    out["ad"] = (obj.get("ad") or None) if lod == "a" else None
    bad = False
    for col, key, conv in PERF:
        v = conv(obj.get(key))
        bad |= v is BAD
        out[col] = None if v is BAD else v
    m = obj.get("metrics", BAD)
    if m is BAD:
        out["has_cohort"] = True
    elif isinstance(m, list) and m and isinstance(m[0], dict):
        out["has_cohort"] = True
        for col, key, conv in COHORT:
            v = conv(m[0].get(key))
            bad |= v is BAD
            out[col] = None if v is BAD else v
    else:
        out["has_cohort"] = False
    out["bad_value"] = bad
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decoding_matches_plain_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {(r["response_id"], r["pos"]): r.asDict() for r in parse_report_records(spark, folder).collect()}
    lods = {r["response_id"]: r["lod"] for r in spark.read.parquet(f"{folder}/report_requests.parquet").collect()}
    texts = spark.read.parquet(f"{folder}/report_records.parquet").collect()
    assert len(got) == len({(r["response_id"], r["pos"]) for r in texts})
    mismatches = []
    for r in texts:
        want = decode_one(r["record"], lods.get(r["response_id"]))
        have = got[(r["response_id"], r["pos"])]
        for col, v in want.items():
            h = have[col]
            same = (h == v) or (isinstance(v, float) and h is not None and math.isclose(h, v, rel_tol=1e-15))
            if not same:
                mismatches.append((r["response_id"], r["pos"], col, v, h, r["record"][:200]))
    assert not mismatches, mismatches[:10]
