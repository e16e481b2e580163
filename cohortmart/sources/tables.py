"""Readers for landed report data and stored star-schema tables.

``ParquetTables`` reads a folder holding one ``<name>.parquet`` per table,
the layout in which the report data and a star-schema snapshot are handed
over. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def read_if_exists(reader, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is stored there; any other fault is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class ParquetTables:
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        spec = schemas.SPECS.get(name)
        if spec is not None:
            # Align to the declared types (e.g. SMALLINT lifeday) without
            # reordering or dropping columns a caller might rely on.
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        return df

    def exists(self, name: str) -> bool:
        return read_if_exists(self.spark.read, self.path(name)) is not None


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetTables(spark, folder).table("report_requests")


def report_records(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetTables(spark, folder).table("report_records")
