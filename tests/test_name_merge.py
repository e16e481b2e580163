from datetime import date, datetime
from decimal import Decimal as D

from cohortmart import schemas
from cohortmart.jobs.names import merge_names
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse


def test_spellings_merge_and_facts_follow(spark):
    # made-up names: three spellings of one campaign, two campaigns of their own
    wh = Warehouse(spark, new_work_dir(spark, "names"))
    for spec in schemas.STAR_SCHEMA:
        wh.create(spec.name)
    names = [(1, "Sale"), (2, " sale"), (3, "SALE"), (4, "other"), (5, "sale x")]
    wh.replace("campaigns", spark.createDataFrame(names, "campaign_id bigint, campaign_name string"))
    day, later = date(2024, 10, 1), date(2024, 11, 1)
    facts = [(1, 1, day, 5), (2, 2, day, 9), (3, 3, later, 1), (4, 4, day, 1), (5, 4, day, 2), (6, 2, None, 1), (7, 2, None, 1)]
    spec = schemas.FACT_CAMPAIGN_PERFORMANCE
    rows = [(i, c, d, D(i), None, None, None, None, None, None, datetime(2024, 12, t)) for i, c, d, t in facts]
    wh.replace(spec.name, spark.createDataFrame(rows, spec.schema))

    found = {tuple(r) for r in merge_names(wh).collect()}
    assert found == {(spec.name, i, 1, None, what) for i, what in [(1, "removed"), (2, "moved"), (3, "moved"), (6, "moved"), (7, "moved")]}
    stored = {(r["id"], r["campaign_id"], r["spend"]) for r in wh.table(spec.name).collect()}
    assert stored == {(2, 1, D(2)), (3, 1, D(3)), (4, 4, D(4)), (5, 4, D(5)), (6, 1, D(6)), (7, 1, D(7))}
    assert {r["campaign_id"] for r in wh.table("campaigns").collect()} == {1, 4, 5}
    assert merge_names(wh).count() == 0
