"""Upsert, append, replace and delete semantics on small made-up tables."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from cohortmart import schemas
from cohortmart.jobs.loads import delete_campaigns
from cohortmart.operators.merge import upsert
from cohortmart.operators.validate import check_batch
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse

SPEC = schemas.FACT_CAMPAIGN_PERFORMANCE
OLD_TS = datetime(2024, 10, 2)
LOAD_TS = datetime(2024, 11, 5)


def _stored(spark):
    rows = [
        (1, 1, date(2024, 9, 30), D("5"), None, 3, None, None, None, None, OLD_TS),
        (2, 1, date(2024, 10, 1), D("10"), None, 4, None, None, None, None, OLD_TS),
    ]
    return spark.createDataFrame(rows, SPEC.schema)


def _batch(spark, rows):
    """rows: (campaign_id, execution_date, spend, clicks, response_id, pos)."""
    full = [(c, d, s, None, cl, None, None, None, None, rid, pos) for c, d, s, cl, rid, pos in rows]
    return spark.createDataFrame(
        full,
        "campaign_id bigint, execution_date date, spend decimal(18,6), impressions bigint, clicks bigint, "
        "registrations bigint, ctr double, cr double, cpc double, response_id bigint, pos int",
    )


def _merge(spark, rows):
    out = upsert(_stored(spark), _batch(spark, rows), SPEC, LOAD_TS, 100)
    return sorted(out.collect(), key=lambda r: r["id"])


def test_update_keeps_id_and_stamps(spark):
    out = _merge(spark, [(1, date(2024, 10, 1), D("20"), 7, 1, 1)])
    assert len(out) == 2
    sept, octo = out
    assert (sept["spend"], sept["processing_timestamp"], sept["was_updated"]) == (D("5"), OLD_TS, False)
    assert (octo["id"], octo["spend"], octo["clicks"], octo["processing_timestamp"], octo["was_updated"]) == (
        2, D("20"), 7, LOAD_TS, True)


def test_null_overwrites(spark):
    out = _merge(spark, [(1, date(2024, 10, 1), None, None, 1, 1)])
    assert out[1]["spend"] is None and out[1]["clicks"] is None


def test_new_key_and_null_keys_insert(spark):
    out = _merge(spark, [(2, date(2024, 10, 1), D("7"), 1, 1, 1), (None, date(2024, 10, 1), D("7"), 1, 1, 2),
                         (None, date(2024, 10, 1), D("7"), 1, 1, 3)])
    assert len(out) == 5
    new = [r for r in out if r["id"] >= 100]
    assert sorted(r["id"] for r in new) == [100, 101, 102]
    assert all(r["processing_timestamp"] == LOAD_TS and not r["was_updated"] for r in new)


def test_rerun_is_idempotent_for_complete_keys(spark):
    batch = [(1, date(2024, 10, 1), D("20"), 7, 1, 1), (3, date(2024, 10, 2), D("1"), 1, 1, 2)]
    first = upsert(_stored(spark), _batch(spark, batch), SPEC, LOAD_TS, 100).drop("was_updated", "was_inserted")
    second = upsert(first, _batch(spark, batch), SPEC, LOAD_TS, 200).drop("was_updated", "was_inserted")
    assert sorted(first.collect()) == sorted(second.collect())


def test_batch_validation(spark):
    dup = _batch(spark, [(1, date(2024, 10, 1), D("1"), 1, 1, 1), (1, date(2024, 10, 1), D("2"), 1, 1, 2)])
    camps = spark.createDataFrame([(1, "a")], schemas.CAMPAIGNS.schema)
    assert check_batch(dup, SPEC, {"campaigns": camps}) == ["duplicate_key"]
    orphan = _batch(spark, [(9, date(2024, 10, 1), D("1"), 1, 1, 1)])
    assert check_batch(orphan, SPEC, {"campaigns": camps}) == ["foreign_key:campaign_id"]


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-merge"))
    camps = spark.createDataFrame([(1, "one"), (2, "two ")], schemas.CAMPAIGNS.schema)
    wh.replace_many({"campaigns": camps, SPEC.name: _stored(spark)})
    for spec in schemas.FACTS[1:]:
        wh.create(spec.name)
    wh.create("ads")
    return wh


def test_month_scoped_overwrite_keeps_other_months(warehouse):
    wh = warehouse
    merged = upsert(wh.table(SPEC.name, months=[date(2024, 10, 1)]),
                    _batch(wh.spark, [(1, date(2024, 10, 1), D("30"), 1, 1, 1)]), SPEC, LOAD_TS, 100)
    wh.overwrite_months(SPEC.name, merged)
    rows = sorted(wh.table(SPEC.name).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["spend"]) for r in rows] == [(1, D("5")), (2, D("30"))]


def test_replace_and_drop_do_not_delete(warehouse):
    wh = warehouse
    old_location = wh.location(SPEC.name)
    wh.replace(SPEC.name, wh.spark.createDataFrame([], SPEC.schema))
    assert wh.table(SPEC.name).count() == 0
    assert wh.spark.read.parquet(old_location).count() == 2
    assert wh.drop(SPEC.name) and not wh.exists(SPEC.name)
    assert not wh.drop(SPEC.name)
    assert wh.create(SPEC.name) and wh.table(SPEC.name).count() == 0


def test_delete_campaign_nulls_references(warehouse):
    wh = warehouse
    doomed = wh.spark.createDataFrame([(1,)], "campaign_id bigint")
    changed = delete_campaigns(wh, doomed).collect()
    assert sorted((r["table_name"], r["id"], r["former_campaign_id"]) for r in changed) == [
        (SPEC.name, 1, 1), (SPEC.name, 2, 1)]
    rows = wh.table(SPEC.name).collect()
    assert len(rows) == 2 and all(r["campaign_id"] is None for r in rows)
    assert all(r["processing_timestamp"] == OLD_TS for r in rows)
    assert [r["campaign_id"] for r in wh.table("campaigns").collect()] == [2]
    assert wh.id_floor("campaigns") == 2


def test_writer_rules(warehouse):
    from cohortmart.operators.validate import ConstraintViolation
    from cohortmart.operators.writer import write_table

    wh = warehouse
    spark = wh.spark
    rows = spark.createDataFrame(
        [(1, date(2024, 10, 1), D("30")), (1, date(2024, 10, 1), D("20"))],
        "campaign_id bigint, execution_date date, spend decimal(18,6)",
    )
    with pytest.raises(ValueError):
        write_table(wh, SPEC.name, rows, "upsert")
    with pytest.raises(NotImplementedError):
        write_table(wh, SPEC.name, rows, "merge")
    # append: a key already stored, or a campaign that does not exist, refuses the whole batch
    one = spark.createDataFrame([(1, date(2024, 10, 1), D("1"))], "campaign_id bigint, execution_date date, spend decimal(18,6)")
    with pytest.raises(ConstraintViolation):
        write_table(wh, SPEC.name, one, "append")
    nine = spark.createDataFrame([(9, date(2024, 10, 1), D("1"))], "campaign_id bigint, execution_date date, spend decimal(18,6)")
    with pytest.raises(ConstraintViolation):
        write_table(wh, SPEC.name, nine, "append")
    assert wh.table(SPEC.name).count() == 2
    # upsert of only some columns keeps the others
    clicks = spark.createDataFrame([(1, date(2024, 10, 1), 99)], "campaign_id bigint, execution_date date, clicks bigint")
    write_table(wh, SPEC.name, clicks, "upsert", upsert_on=["campaign_id", "execution_date"], load_ts=LOAD_TS)
    octo = [r for r in wh.table(SPEC.name).collect() if r["id"] == 2][0]
    assert (octo["spend"], octo["clicks"], octo["processing_timestamp"]) == (D("10"), 99, LOAD_TS)
    # NULL keys are always inserted
    loose = spark.createDataFrame([(None, date(2024, 10, 1), D("7"))], "campaign_id bigint, execution_date date, spend decimal(18,6)")
    write_table(wh, SPEC.name, loose, "upsert", upsert_on=["campaign_id", "execution_date"])
    write_table(wh, SPEC.name, loose, "upsert", upsert_on=["campaign_id", "execution_date"])
    assert wh.table(SPEC.name).count() == 4
    # replace: the batch becomes the whole table; an empty batch empties it
    two = spark.createDataFrame([(2, date(2024, 10, 1), D("7"))], "campaign_id bigint, execution_date date, spend decimal(18,6)")
    write_table(wh, SPEC.name, two, "replace")
    assert [(r["campaign_id"], r["spend"]) for r in wh.table(SPEC.name).collect()] == [(2, D("7"))]
    write_table(wh, SPEC.name, two.limit(0), "replace")
    assert wh.table(SPEC.name).count() == 0


def test_null_keys_match_mode(spark):
    loose = [(None, date(2024, 10, 1), D("7"), 1, 1, 1)]
    stored = _stored(spark)
    once = upsert(stored, _batch(spark, loose), SPEC, LOAD_TS, 100, null_keys="match").drop("was_updated", "was_inserted")
    twice = upsert(once, _batch(spark, loose), SPEC, LOAD_TS, 200, null_keys="match")
    rows = twice.collect()
    assert len(rows) == 3
    nulls = [r for r in rows if r["campaign_id"] is None]
    assert len(nulls) == 1 and nulls[0]["was_updated"] and nulls[0]["id"] == 100
    distinct = upsert(once, _batch(spark, loose), SPEC, LOAD_TS, 200)
    assert distinct.count() == 4


def test_create_table_from_column_map(warehouse):
    wh = warehouse
    assert wh.create_table("campaign_notes", {"campaign_id": "bigint", "note": "string"})
    assert not wh.create_table("campaign_notes", {"campaign_id": "bigint", "note": "string"})
    wh.append("campaign_notes", wh.spark.createDataFrame([(1, "pause")], "campaign_id bigint, note string"))
    assert [tuple(r) for r in wh.table("campaign_notes").collect()] == [(1, "pause")]
    # a later run (a new Warehouse object) finds the table and its columns from the files
    again = Warehouse(wh.spark, wh.root)
    assert again.table("campaign_notes").columns == ["campaign_id", "note"]
    assert again.drop("campaign_notes") and not again.exists("campaign_notes")
