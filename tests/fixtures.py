"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime

from cohortmart import schemas

BASE_RECORD = {
    "campaign": "A", "ad": "X", "date": "2024-10-01", "cost": 100.50,
    "impressions": 1000, "clicks": 50, "registrations": 20, "ctr": 0.05, "cr": 0.4, "cpc": 2.01,
    "metrics": [{"lifeday": 1, "players": 20, "payers": 2, "payments": 3, "revenue": 10.00}],
}

_ABSENT = object()


def record(**changes) -> str:
    """The base record as JSON text with fields changed (``_ABSENT`` removes a key)."""
    r = dict(BASE_RECORD)
    for k, v in changes.items():
        if v is _ABSENT:
            r.pop(k, None)
        else:
            r[k] = v
    return json.dumps(r)


ABSENT = _ABSENT


def requests_df(spark, rows):
    """rows: (response_id, lod, lifedays, requested_at, period_from, period_to[, source_date])."""
    out = []
    for r in rows:
        rid, lod, lifedays, at, pf, pt = r[:6]
        src = r[6] if len(r) > 6 else date(2024, 11, 1)
        out.append((rid, src, 30, 0, lod, pf, pt, lifedays, 1, at, 200, None))
    return spark.createDataFrame(out, schemas.REPORT_REQUESTS)


def records_df(spark, rows):
    """rows: (response_id, pos, record_text)."""
    return spark.createDataFrame(rows, schemas.REPORT_RECORDS)


T0 = datetime(2024, 11, 1, 1, 0, 0)
