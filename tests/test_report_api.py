"""The report API scan with a file transport replaying made-up responses and failures."""

import json
import os
import tempfile


from cohortmart.operators.decode import decode_records
from cohortmart.plans import batches
from cohortmart.session import new_work_dir
from cohortmart.sources import report_api


def _landed_responses():
    """Response files for a 14-day run ending 2025-05-01 at grain a, lifedays 1 and 3 (made-up data)."""
    root = tempfile.mkdtemp(prefix="report-api-")
    os.makedirs(f"{root}/a")

    def body(cost):
        return json.dumps([{"campaign": "A", "ad": "X", "date": "2025-04-18", "cost": cost,
                            "metrics": [{"lifeday": 1, "players": 3}]}])

    # period 1, lifeday 1: fine; lifeday 3: fails twice, then answers
    open(f"{root}/a/2025-04-17_2025-04-24_1", "w").write(body(40))
    open(f"{root}/a/2025-04-17_2025-04-24_3", "w").write(body(30))
    for n in (1, 2):
        open(f"{root}/a/2025-04-17_2025-04-24_3.attempt{n}.error", "w").write("503 Service Unavailable")
    # period 2, lifeday 1: body is not JSON; lifeday 3: never answers (no file -> 404)
    open(f"{root}/a/2025-04-24_2025-05-01_1", "w").write("<html>oops</html>")
    return root


def test_scan_retries_and_reports_failures(spark):
    path = _landed_responses()
    opts = {"transport": "files", "path": path, "source_date": "2025-05-01", "window": "14",
            "lods": "a", "lifedays": "1,3", "attempts": "5", "backoff_seconds": "0"}
    requests, records = report_api.fetch_and_land(spark, opts, new_work_dir(spark, "api"))
    att = {(r["period_from"], r["lifedays"]): [] for r in requests.collect()}
    for r in requests.orderBy("attempt").collect():
        att[(r["period_from"], r["lifedays"])].append((r["attempt"], r["http_status"], r["error"]))
    assert att[("2025-04-17", 1)] == [(1, 200, None)]
    assert [a[2] for a in att[("2025-04-17", 3)]] == ["503 Service Unavailable"] * 2 + [None]
    assert att[("2025-04-24", 1)] == [(n, 200, "response body is not a JSON array") for n in range(1, 6)]
    assert [a[:2] for a in att[("2025-04-24", 3)]] == [(n, 404) for n in range(1, 6)]
    assert records.count() == 2
    ids = [r["response_id"] for r in requests.orderBy("requested_at", "period_from", "lifedays", "attempt").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)

    # the landed tables feed the loads directly: one key, the last arrival (lifeday 3 response) wins
    decoded = decode_records(records, requests)
    perf = batches.performance_batch(decoded, "a").collect()
    assert len(perf) == 1 and float(perf[0]["spend"]) == 30.0
    assert batches.cohort_batch(decoded, "a").count() == 1
