"""Shared plumbing of the jobs: inputs, decoded records and warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.decode import decode_records
from ..session import new_work_dir
from ..sources.tables import ParquetTables
from ..sources.warehouse import COMPRESSION, Warehouse


#: Setting with the number of tasks that decode records; by default, as many as read them.
DECODE_TASKS = "spark.cohortmart.decodeTasks"


def decode_tasks(spark: SparkSession) -> int | None:
    return int(spark.conf.get(DECODE_TASKS, "0")) or None


def tables(spark: SparkSession, folder: str) -> ParquetTables:
    return ParquetTables(spark, folder)


def decoded(spark: SparkSession, folder: str, keep_record: bool = False, lod: str | None = None) -> DataFrame:
    """The landed records decoded once and written as a typed Parquet table, read back.

    Writing the decoded rows is what keeps later filters from being pushed
    back into (and repeating) the JSON decoding, and lets every later step
    read only the columns it needs. The raw record text is kept only when
    asked for (dead letters need it; nothing else does). ``lod`` keeps only
    one grain's records.
    """
    t = tables(spark, folder)
    path = f"{new_work_dir(spark, 'decoded')}/records"
    rows = decode_records(t.table("report_records"), t.table("report_requests"), lod, decode_tasks(spark))
    if not keep_record:
        rows = rows.drop("record")
    rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def warehouse_from(spark: SparkSession, folder: str, purpose: str, names=None) -> Warehouse:
    """A fresh warehouse under the shared work folder, holding a copy of the folder's star-schema tables."""
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    wh.load_snapshot(tables(spark, folder), names)
    return wh
