"""Report jobs over the stored star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..plans import ad_sketches, analytics, kpi_report, models, quality
from ..session import new_work_dir
from ..sources.tables import ParquetTables


def monthly_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship monthly KPI report, also registered as the view ``monthly_campaign_metrics``."""
    t = ParquetTables(spark, folder)
    df = kpi_report.monthly_campaign_metrics(
        t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"), t.table("campaigns")
    )
    df.createOrReplaceTempView("monthly_campaign_metrics")
    return df


def weekly_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = ParquetTables(spark, folder)
    return kpi_report.weekly_campaign_metrics(
        t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"), t.table("campaigns")
    )


def monthly_ad_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = ParquetTables(spark, folder)
    return kpi_report.monthly_ad_metrics(
        t.table("fact_campaign_ad_performance"),
        t.table("fact_campaign_ad_metrics"),
        t.table("campaigns"),
        t.table("ads"),
    )


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_report.monthly_performance(ParquetTables(spark, folder).table("fact_campaign_performance"))


def monthly_lifeday_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_report.monthly_lifeday_totals(ParquetTables(spark, folder).table("fact_campaign_metrics"))


def _t(spark, folder):
    from .common import tables

    return tables(spark, folder)


def daily_campaign_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.daily_campaign_kpis(t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"))


def campaign_period_summary(
    spark: SparkSession, folder: str, first_day: date = date(2024, 10, 1), last_day: date = date(2024, 10, 31)
) -> DataFrame:
    """Per-campaign summary of one period (October 2024 by default), written as CSV with a header."""
    t = _t(spark, folder)
    df = analytics.campaign_period_summary(
        t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"), t.table("campaigns"),
        first_day, last_day,
    )
    path = f"{new_work_dir(spark, 'period-summary')}/campaign_period_summary.csv"
    # Names keep their outer spaces, quotes and line breaks.
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**exact).csv(path)
    return spark.read.schema(df.schema).options(**exact, multiLine=True).csv(path)


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.cohort_payback(t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"))


def campaign_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.campaign_lifetime_summary(
        t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"), t.table("campaigns")
    )


def campaign_vs_ad_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.campaign_vs_ad_reconciliation(
        t.table("fact_campaign_performance"), t.table("fact_campaign_ad_performance")
    )


def top_campaigns_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.top_campaigns_by_spend(t.table("fact_campaign_performance"), t.table("campaigns"))


def top_ads_by_roas(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.top_ads_by_roas(
        t.table("fact_campaign_ad_performance"), t.table("fact_campaign_ad_metrics"), t.table("ads")
    )


def spend_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_running_total(_t(spark, folder).table("fact_campaign_performance"))


def spend_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_rolling_7d(_t(spark, folder).table("fact_campaign_performance"))


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_anomalies(_t(spark, folder).table("fact_campaign_performance"))


def campaign_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.campaign_day_gaps(_t(spark, folder).table("fact_campaign_performance"))


def cohort_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.cohort_coverage_gaps(t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"))


def active_campaigns_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.active_campaigns_daily(t.table("fact_campaign_performance"), t.table("fact_campaign_ad_performance"))


def spend_share_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_share_pareto(_t(spark, folder).table("fact_campaign_performance"))


def ad_reuse_across_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.ad_reuse_across_campaigns(t.table("fact_campaign_ad_performance"), t.table("ads"))


def retention_curve_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.retention_curve_by_month(_t(spark, folder).table("fact_campaign_metrics"))


def monthly_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_spend_change(_t(spark, folder).table("fact_campaign_performance"))


def approx_distinct_ads_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return models.approx_distinct_ads_monthly(_t(spark, folder).table("fact_campaign_ad_performance"))


def approx_distinct_ads_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ads of every span of months, from sketches stored once per month."""
    path = f"{new_work_dir(spark, 'ad-sketches')}/monthly_ads"
    ad_sketches.monthly_sketches(_t(spark, folder).table("fact_campaign_ad_performance")).write.parquet(path)
    return ad_sketches.distinct_ads_by_span(spark.read.parquet(path))


def approx_cpc_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return models.approx_cpc_quantiles(_t(spark, folder).table("fact_campaign_performance"))


def retention_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    return models.retention_curve_fit(_t(spark, folder).table("fact_campaign_metrics"))


def roas_d14_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.roas_d14_forecast(t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"))


def campaign_kpi_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.campaign_kpi_segments(t.table("fact_campaign_performance"), t.table("fact_campaign_metrics"))


def payer_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every ad-day cohort (training, held-out and new) from a logistic payer model."""
    t = _t(spark, folder)
    scores, _, _ = models.payer_propensity_model(
        t.table("fact_campaign_ad_performance"), t.table("fact_campaign_ad_metrics")
    )
    return scores


def _star(spark, folder):
    t = _t(spark, folder)
    return {s.name: t.table(s.name) for s in schemas.STAR_SCHEMA}


def fact_unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_unique_key_check(_star(spark, folder))


def fact_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_foreign_key_check(_star(spark, folder))


def fact_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_constraint_check(_star(spark, folder))


def kpi_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.kpi_consistency_check(_star(spark, folder))


def cohort_monotonicity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cohort_monotonicity_check(_star(spark, folder))


def null_key_inflation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_inflation(_star(spark, folder))


def unused_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unused_dimension_rows(_star(spark, folder))


def processing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.processing_freshness(_star(spark, folder))


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_variant_groups(_star(spark, folder))


def cohort_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    t = ParquetTables(spark, folder)
    return analytics.cohort_revenue_curve(t.table("fact_campaign_metrics"), t.table("campaigns"))
