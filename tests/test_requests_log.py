from datetime import date

from cohortmart.plans.requests_log import date_periods


def test_periods(spark):
    runs = spark.createDataFrame(
        [(date(2025, 5, 1), w, s) for w, s in [(7, 0), (14, 2), (10, 0), (6, 0), (0, 0), (-1, 0), (365, 0)]],
        "source_date date, window_days int, shift_days int",
    )
    got = {}
    for r in date_periods(runs).collect():
        got.setdefault((r["window_days"], r["shift_days"]), []).append(
            (r["period_idx"], str(r["period_from"]), str(r["period_to"])))
    assert got[(7, 0)] == [(1, "2025-04-24", "2025-05-01")]
    assert sorted(got[(14, 2)]) == [(1, "2025-04-15", "2025-04-22"), (2, "2025-04-22", "2025-04-29")]
    assert got[(10, 0)] == [(1, "2025-04-21", "2025-04-28")]
    assert (6, 0) not in got and (0, 0) not in got and (-1, 0) not in got
    year = sorted(got[(365, 0)])
    assert len(year) == 52 and year[0][1] == "2024-05-01" and year[-1][2] == "2025-04-30"
