"""How texts reach Python workers, and intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows of text that a Python worker gets at once; the usual 10,000 take hundreds of megabytes with their copies.
TEXT_ROWS = 1000


def text_batches(docs: DataFrame) -> DataFrame:
    """`docs`, after telling its session to hand texts to Python in batches of TEXT_ROWS."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)
    return docs


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back.

    That cuts the lineage, so a lost executor costs only the step at work, and
    the shuffle files behind the table are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
