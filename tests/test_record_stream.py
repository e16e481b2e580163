"""Streams over landed records decode each record once and take up new files where they stopped."""

import pytest
from fixtures import T0, record, records_df, requests_df

from cohortmart import schemas
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse
from cohortmart.streaming import fact_upsert, record_stream


@pytest.fixture()
def landed(spark):
    """Records are made up for the test: a folder, a way to land three more there, and their requests."""
    folder = new_work_dir(spark, "landing")

    def land(first: int) -> None:
        texts = [record(), record(cost=first + 2.5), "no record"]
        records_df(spark, [(1, first + i, text) for i, text in enumerate(texts)]).write.mode("append").parquet(folder)

    return folder, land, requests_df(spark, [(1, "c", 1, T0, "2024-10-01", "2024-10-07")])


def test_daily_spend_reads_decoded_records(spark, landed):
    folder, land, requests = landed
    changes, checkpoint = f"{folder}-changes", f"{folder}-checkpoint"
    for first in (0, 3):
        land(first)
        record_stream.daily_spend_stream(spark, folder, requests, changes, checkpoint)
    [row] = record_stream.latest_state(spark, changes, ["campaign", "execution_date"]).collect()
    assert (row.arrivals, row.spend, row.last_pos) == (4, 5.5, 4)
    assert spark.read.parquet(f"{changes}-records").count() == 6


def test_ingest_keeps_no_micro_batch_in_memory(spark, landed, monkeypatch):
    folder, land, requests = landed
    sources, write = [], record_stream.write_batch
    monkeypatch.setattr(record_stream, "write_batch", lambda df, *where: (sources.append(df.inputFiles()), write(df, *where)))
    for first in (0, 3):
        land(first)
        record_stream.ingest_records(spark, folder, requests, f"{folder}-parsed", f"{folder}-bad", f"{folder}-checkpoint")
    assert len(sources) == 4 and all("stream-decoded" in file for files in sources for file in files) and all(sources)
    assert record_stream.parsed_records(spark, f"{folder}-parsed").count() == 6
    assert record_stream.parsed_records(spark, f"{folder}-bad").count() == 2


def test_fact_stream_stores_only_what_a_merge_reads(spark, landed, monkeypatch):
    folder, land, requests = landed
    wh, stored = Warehouse(spark, f"{folder}-warehouse"), {}
    wh.create_missing(schemas.STAR_SCHEMA)
    write = wh.materialize
    monkeypatch.setattr(wh, "materialize", lambda df, label: (stored.update({label: set(df.columns)}), write(df, label))[1])
    for first in (0, 3):
        land(first)
        facts = fact_upsert.stream_fact_upsert(spark, wh, folder, requests, f"{folder}-checkpoint")
    assert [r.spend for r in facts.collect()] == [5.5]
    assert not stored["stream-decoded"] & {"record", "players", "payers", "payments", "revenue"}
