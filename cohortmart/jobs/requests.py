"""Jobs over the report request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import requests_log
from .common import tables


def report_slice_status(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return requests_log.report_slice_status(t.table("report_requests"), t.table("report_records"))


def fetch_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    return requests_log.fetch_retry_stats(tables(spark, folder).table("report_requests"))


def date_periods(spark: SparkSession, folder: str) -> DataFrame:
    return requests_log.date_periods(tables(spark, folder).table("report_requests"))


def missing_slices(spark: SparkSession, folder: str) -> DataFrame:
    return requests_log.missing_slices(tables(spark, folder).table("report_requests"))
