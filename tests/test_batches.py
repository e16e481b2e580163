"""Last-write-wins batches and dimensions against brute-force versions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortmart.jobs.common import decoded as decoded_job
from cohortmart.operators import dimensions
from cohortmart.plans import batches


@pytest.fixture(scope="module")
def decoded(spark, sf01):
    return decoded_job(spark, sf01)


def _brute_latest(pdf, keys):
    pdf = pdf.sort_values(["requested_at", "pos", "response_id"])
    complete = pdf[keys].notna().all(axis=1)
    winners = pdf[complete].groupby(keys, dropna=False).tail(1)
    return pd.concat([winners, pdf[~complete]])


@pytest.mark.parametrize("lod,cohort", [("c", False), ("c", True), ("a", False), ("a", True)])
def test_latest_matches_brute_force(decoded, lod, cohort):
    rows = batches.cohort_rows(decoded, lod) if cohort else batches.performance_rows(decoded, lod)
    keys = [*batches.name_keys(lod), "execution_date"] + (["lifeday"] if cohort else [])
    expected = _brute_latest(rows.toPandas(), keys)
    got = (batches.cohort_batch(decoded, lod) if cohort else batches.performance_batch(decoded, lod)).toPandas()
    assert len(got) == len(expected)
    assert set(zip(got.response_id, got.pos)) == set(zip(expected.response_id, expected.pos))


def test_batch_keys_unique(decoded):
    b = batches.performance_batch(decoded, "c").filter(F.col("campaign").isNotNull() & F.col("execution_date").isNotNull())
    assert b.count() == b.select("campaign", "execution_date").distinct().count()


def test_register_is_stable_and_idempotent(spark, decoded, sf01):
    from cohortmart.sources.tables import ParquetTables

    dim = ParquetTables(spark, sf01).table("campaigns")
    names = decoded.select("seen_campaign")
    first = dimensions.register(dim, names, "campaign_id", "campaign_name")
    after = first.select("campaign_id", "campaign_name")
    old = {r["campaign_name"]: r["campaign_id"] for r in dim.collect()}
    rows = first.collect()
    assert all(old[r["campaign_name"]] == r["campaign_id"] for r in rows if not r["is_new"])
    new_ids = [r["campaign_id"] for r in rows if r["is_new"]]
    assert len(new_ids) == len(set(new_ids)) and min(new_ids) > max(old.values())
    assert len({r["campaign_name"] for r in rows}) == len(rows)
    expected_new = {r[0] for r in names.collect() if r[0]} - set(old)
    assert {r["campaign_name"] for r in rows if r["is_new"]} == expected_new
    second = dimensions.register(after, names, "campaign_id", "campaign_name")
    assert second.filter("is_new").count() == 0
