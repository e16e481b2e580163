"""Creating and describing the star schema."""

from cohortmart.jobs import loads
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse


def test_created_tables_are_described_from_their_files(spark):
    wh = Warehouse(spark, new_work_dir(spark, "schema"))
    loads.create_star_schema(wh)
    wh.append("campaigns", spark.createDataFrame([(1, "a")], "campaign_id long, campaign_name string"))  # a made-up row
    loads.create_star_schema(wh)
    assert wh.table("campaigns").count() == 1
    found = {(r.table_name, r.column_position): (r.column_name, r.data_type, r.nullable) for r in loads.describe_tables(wh).collect()}
    assert found["campaigns", 2] == ("campaign_name", "string", False)
    assert found["fact_campaign_ad_metrics", 4] == ("execution_date", "date", True)
    assert found["fact_campaign_performance", 4][0] == "spend"
    assert ("fact_campaign_performance", 12) not in found  # the month of the folders is no column of the table


def test_a_table_stored_with_another_type_shows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    loads.create_star_schema(wh)
    spark.sql("SELECT 1 AS campaign_id, 'a' AS campaign_name").write.mode("overwrite").parquet(f"{tmp_path}/other")
    wh._log([{"table_name": "campaigns", "location": f"{tmp_path}/other"}])
    types = {r.column_name: r.data_type for r in loads.describe_tables(wh).where("table_name = 'campaigns'").collect()}
    assert types["campaign_id"] == "int"
