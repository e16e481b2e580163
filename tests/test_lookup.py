from cohortmart.operators.lookup import lookup_ids


def test_names_map_to_ids(spark):
    # made-up batch: one name holds most rows, one name is unknown, one is NULL
    rows = [("hot", i) for i in range(2000)] + [("cold", 5000), ("unknown", 5001), (None, 5002)]
    batch = spark.createDataFrame(rows, "campaign string, pos int")
    dim = spark.createDataFrame([(1, "hot"), (2, "cold")], "campaign_id bigint, campaign_name string")
    out = lookup_ids(batch, "campaign", dim, "campaign_name", "campaign_id")
    got = dict(out.groupBy("campaign", "campaign_id").count().select("campaign", "campaign_id").collect())
    assert got == {"hot": 1, "cold": 2, "unknown": None, None: None}
    assert out.count() == len(rows)
