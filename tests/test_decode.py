"""Record decoding rules, on hand-built records (made up for the tests)."""

from decimal import Decimal

import pytest

from cohortmart.operators.decode import decode_records, rejected
from tests.fixtures import ABSENT, T0, record, records_df, requests_df


@pytest.fixture(scope="module")
def decoded(spark):
    cases = {
        1: record(),
        2: record(campaign=None),
        3: record(campaign=""),
        4: record(campaign=" A"),
        5: record(campaign=ABSENT),
        6: record(ad=None),
        7: record(ad=ABSENT),
        8: record(date=ABSENT),
        9: record(cost=ABSENT),
        10: record(metrics=ABSENT),
        11: record(metrics=[{}]),
        12: record(metrics=[]),
        13: record(metrics=None),
        14: record(metrics=[None]),
        15: record(metrics={"lifeday": 1}),
        16: record(metrics=[{"lifeday": 3, "players": 9}, {"lifeday": 7}]),
        17: record(clicks="12"),
        18: record(clicks=2.5),
        19: record(date="2024-02-30"),
        20: record(metrics=[{"lifeday": 5}]),
        21: "null",
        22: "42",
        23: record(campaign=7),
        24: record(extra_field={"x": 1}),
        25: record(cost="1.2345678"),
        26: record(clicks=-2.5),
        27: record(impressions=True),
        28: "{not json",
        29: record(ad=12),
    }
    recs = records_df(spark, [(100, pos, text) for pos, text in cases.items()])
    reqs = requests_df(spark, [(100, "a", 1, T0, "2024-09-28", "2024-10-05")])
    return {r["pos"]: r for r in decode_records(recs, reqs).collect()}


def test_base_record(decoded):
    r = decoded[1]
    assert r["reject_reason"] is None and r["bad_value"] is False and r["has_cohort"] is True
    assert (r["campaign"], r["ad"], str(r["execution_date"])) == ("A", "X", "2024-10-01")
    assert r["spend"] == Decimal("100.500000") and r["clicks"] == 50 and r["cpc"] == 2.01
    assert (r["lifeday"], r["players"], r["payers"], r["payments"], r["revenue"]) == (1, 20, 2, 3, Decimal("10"))
    assert (r["lod"], r["requested_lifeday"], str(r["period_from"])) == ("a", 1, "2024-09-28")


def test_names(decoded):
    assert decoded[2]["campaign"] is None and decoded[2]["reject_reason"] is None
    assert decoded[3]["campaign"] is None
    assert decoded[4]["campaign"] == " A"
    assert decoded[6]["ad"] is None and decoded[6]["reject_reason"] is None
    assert decoded[2]["seen_campaign"] is None and decoded[4]["seen_campaign"] == " A"


def test_rejections(decoded):
    assert decoded[5]["reject_reason"] == "no_campaign"
    assert decoded[7]["reject_reason"] == "no_ad"
    assert decoded[21]["reject_reason"] == "not_object"
    assert decoded[22]["reject_reason"] == "not_object"
    assert decoded[28]["reject_reason"] == "not_object"
    assert decoded[23]["reject_reason"] == "bad_name"
    assert decoded[29]["reject_reason"] == "bad_name"
    for pos in (5, 7, 21, 23):
        r = decoded[pos]
        assert r["campaign"] is None and r["spend"] is None and r["has_cohort"] is None
    # a record rejected for its ad still registers its campaign, and vice versa
    assert decoded[7]["seen_campaign"] == "A"
    assert decoded[5]["seen_ad"] == "X"


def test_values(decoded):
    assert decoded[8]["execution_date"] is None and decoded[8]["bad_value"] is False
    assert decoded[9]["spend"] is None and decoded[9]["bad_value"] is False
    assert decoded[17]["clicks"] == 12
    assert decoded[18]["clicks"] == 3
    assert decoded[26]["clicks"] == -3
    assert decoded[19]["execution_date"] is None and decoded[19]["bad_value"] is True
    assert decoded[25]["spend"] == Decimal("1.234568")
    assert decoded[27]["impressions"] is None and decoded[27]["bad_value"] is True
    assert decoded[24]["reject_reason"] is None and decoded[24]["bad_value"] is False


def test_cohort_presence(decoded):
    assert decoded[10]["has_cohort"] is True and decoded[10]["lifeday"] is None
    assert decoded[11]["has_cohort"] is True and decoded[11]["players"] is None
    for pos in (12, 13, 14, 15):
        assert decoded[pos]["has_cohort"] is False, pos
        assert decoded[pos]["lifeday"] is None
    assert (decoded[16]["lifeday"], decoded[16]["players"]) == (3, 9)
    assert decoded[20]["lifeday"] == 5 and decoded[20]["bad_value"] is False


def test_dead_letters(spark, decoded):
    recs = records_df(spark, [(100, 1, record()), (100, 2, record(date="2024-02-30")),
                              (100, 3, record(metrics=[{"lifeday": 5}])), (100, 4, "null"),
                              (100, 5, record(ad=ABSENT))])
    reqs = requests_df(spark, [(100, "a", 1, T0, "2024-09-28", "2024-10-05")])
    out = {r["pos"]: r for r in rejected(decode_records(recs, reqs)).collect()}
    assert {p: r["reject_reason"] for p, r in out.items()} == {
        2: "bad_value", 3: "bad_lifeday", 4: "not_object", 5: "no_ad"}
    assert out[4]["record"] == "null"


def test_grain_c_ignores_ad(spark):
    recs = records_df(spark, [(7, 0, record(ad=ABSENT)), (7, 1, record(ad=5))])
    reqs = requests_df(spark, [(7, "c", 3, T0, "2024-09-28", "2024-10-05")])
    rows = decode_records(recs, reqs).collect()
    assert all(r["reject_reason"] is None and r["ad"] is None for r in rows)
