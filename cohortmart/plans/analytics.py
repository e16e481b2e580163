"""Campaign analytics over the stored star schema.

Grouping is always on (campaign, calendar bucket) or finer, after map-side
partial aggregation. Windows are partitioned per campaign (bounded by the
time span: one row per campaign-day) or per month over per-campaign totals
(bounded by the number of campaigns), never over raw records.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import double_ratio, effective_spend, exact_ratio
from ..operators.topk import top_k
from ..schemas import LIFEDAYS
from . import duck_sql
from .kpi_report import cohort_totals_wide, performance_totals


def _keyed(perf: DataFrame) -> DataFrame:
    return perf.filter(F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull())


def _day(c="execution_date") -> Column:
    """Whole days since 1970-01-01, for calendar-day range frames."""
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def daily_campaign_kpis(perf: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per campaign-day: effective spend, recomputed CTR and CR, CPI and day-7 ROAS."""
    rev7 = (
        cohort.filter((F.col("lifeday") == 7) & F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull())
        .groupBy("campaign_id", "execution_date")
        .agg(F.sum("revenue").alias("_rev7"))
    )
    p = _keyed(perf).select(
        "campaign_id", "execution_date", effective_spend().alias("effective_spend"),
        "impressions", "clicks", "registrations",
    )
    return p.join(rev7, ["campaign_id", "execution_date"], "left").select(
        "campaign_id",
        "execution_date",
        "effective_spend",
        double_ratio("clicks", "impressions").alias("ctr_calc"),
        double_ratio("registrations", "clicks").alias("cr_calc"),
        exact_ratio("effective_spend", "registrations", 4).alias("cpi"),
        exact_ratio("_rev7", "effective_spend", 4).alias("roas_d7"),
    )


def campaign_period_summary(
    perf: DataFrame, cohort: DataFrame, campaigns: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Per campaign for one period: spend, delivery and day-14 payers and revenue (money to 2 places)."""
    in_period = F.col("execution_date").between(F.lit(first_day), F.lit(last_day))
    p = (
        perf.filter(in_period)
        .groupBy("campaign_id")
        .agg(
            F.sum(effective_spend()).alias("_spend"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("registrations").alias("registrations"),
        )
    )
    c = (
        cohort.filter(in_period & (F.col("lifeday") == 14) & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.sum("payers").alias("payers_d14"), F.sum("revenue").alias("_rev14"))
    )
    return (
        p.join(c, "campaign_id", "left")
        .join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
        .select(
            "campaign_name",
            F.round("_spend", 2).cast("decimal(38,2)").alias("spend"),
            "impressions", "clicks", "registrations", "payers_d14",
            F.round("_rev14", 2).cast("decimal(38,2)").alias("revenue_d14"),
        )
    )


def cohort_revenue_curve(cohorts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and acquisition month: revenue per acquired player up to each cohort age.

    Stored revenue accumulates with age, so ages are compared and never added up."""
    sums = cohorts.filter(F.col("lifeday").isin(*LIFEDAYS)).groupBy(
        "campaign_id", month_start("execution_date").alias("month"), "lifeday"
    ).agg(F.sum("players").alias("players"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
    first = F.max(F.when(F.col("lifeday") == 1, F.col("players"))).over(Window.partitionBy("campaign_id", "month"))
    return sums.withColumn("players_d1", first).join(campaigns, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "month", "lifeday", "players_d1", "revenue",
        exact_ratio("revenue", "players_d1", 4).alias("revenue_per_player"),
    )


def cohort_payback(perf: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per campaign-month: the first cohort day whose cumulative revenue covers spend."""
    totals = performance_totals(perf, ["campaign_id"], "month").filter(
        F.col("campaign_id").isNotNull() & F.col("month").isNotNull()
    )
    wide = cohort_totals_wide(cohort, ["campaign_id"], "month")
    j = totals.join(wide, ["campaign_id", "month"], "left")
    s = F.col("total_spend")
    payback = F.lit(None).cast("smallint")
    for n in reversed(LIFEDAYS):
        rev = F.col(f"revenue_{n}")
        payback = F.when(rev.isNotNull() & (rev >= s), F.lit(n).cast("smallint")).otherwise(payback)
    payback = F.when(s.isNotNull() & (s != 0), payback)
    return j.select(
        "campaign_id", "month", s.cast("decimal(38,6)").alias("total_spend"),
        payback.alias("payback_lifeday"),
        exact_ratio("revenue_14", "total_spend", 4).alias("roas_d14"),
    )


def campaign_lifetime_summary(perf: DataFrame, cohort: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One line per campaign over its whole history."""
    p = (
        perf.filter(F.col("execution_date").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.min("execution_date").alias("first_date"),
            F.max("execution_date").alias("last_date"),
            F.countDistinct("execution_date").alias("active_days"),
            F.sum(effective_spend()).alias("total_spend"),
            F.sum("registrations").alias("registrations"),
        )
    )
    c = (
        cohort.filter((F.col("lifeday") == 14) & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.sum("payers").alias("payers_d14"), F.sum("revenue").alias("revenue_d14"))
    )
    return (
        campaigns.select("campaign_id", "campaign_name")
        .join(p, "campaign_id", "left")
        .join(c, "campaign_id", "left")
        .select(
            "campaign_id", "campaign_name", "first_date", "last_date",
            F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
            F.col("total_spend").cast("decimal(38,6)").alias("total_spend"),
            "registrations", "payers_d14",
            F.col("revenue_d14").cast("decimal(38,6)").alias("revenue_d14"),
            exact_ratio("revenue_d14", "total_spend", 4).alias("roas_d14"),
        )
    )


def campaign_vs_ad_reconciliation(perf: DataFrame, ad_perf: DataFrame) -> DataFrame:
    """Campaign-grain spend and registrations next to the sum of the ad-grain rows, per campaign-day."""
    c = _keyed(perf).groupBy("campaign_id", "execution_date").agg(
        F.sum(effective_spend()).alias("campaign_spend"), F.sum("registrations").alias("campaign_registrations"),
        F.lit(True).alias("_c"),
    )
    a = _keyed(ad_perf).groupBy("campaign_id", "execution_date").agg(
        F.sum(effective_spend()).alias("ads_spend"), F.sum("registrations").alias("ads_registrations"),
        F.count(F.lit(1)).alias("ad_rows"),
    )
    return c.join(a, ["campaign_id", "execution_date"], "full_outer").select(
        "campaign_id", "execution_date",
        F.col("campaign_spend").cast("decimal(38,6)").alias("campaign_spend"),
        F.col("ads_spend").cast("decimal(38,6)").alias("ads_spend"),
        (F.col("campaign_spend") - F.col("ads_spend")).cast("decimal(38,6)").alias("spend_gap"),
        "campaign_registrations", "ads_registrations",
        F.coalesce("ad_rows", F.lit(0)).cast("bigint").alias("ad_rows"),
    )


def campaign_month_spend(perf: DataFrame) -> DataFrame:
    """Per (campaign, month), both non-NULL: summed effective spend and registrations."""
    return (
        _keyed(perf)
        .groupBy("campaign_id", month_start("execution_date").alias("month"))
        .agg(F.sum(effective_spend()).alias("spend"), F.sum("registrations").alias("registrations"))
    )


def top_campaigns_by_spend(perf: DataFrame, campaigns: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """Per month, the campaigns ranked within the top ``top`` by spend (ties kept), with their share.

    Exact two-phase top-k (``operators.topk``), so no window holds all
    campaigns of a month; month totals come from a plain aggregate.
    """
    spend = campaign_month_spend(perf).filter(F.col("spend").isNotNull())
    totals = spend.groupBy("month").agg(F.sum("spend").alias("_total"))
    ranked = top_k(spend, ["month"], "spend", top, "campaign_id", "spend_rank", buckets)
    return (
        ranked.join(totals, "month")
        .join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
        .select(
            "month", F.col("spend_rank").cast("int").alias("spend_rank"), "campaign_id", "campaign_name",
            F.col("spend").cast("decimal(38,6)").alias("spend"),
            exact_ratio("spend", "_total", 4).cast("decimal(10,4)").alias("share"),
        )
    )


def top_ads_by_roas(ad_perf: DataFrame, ad_cohort: DataFrame, ads: DataFrame, top: int = 5,
                    min_spend: int = 100) -> DataFrame:
    """Per campaign, the ads with the best lifetime day-7 ROAS among ads with spend >= ``min_spend``."""
    pair = F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull()
    spend = ad_perf.filter(pair).groupBy("campaign_id", "ad_id").agg(F.sum(effective_spend()).alias("spend"))
    rev = (
        ad_cohort.filter(pair & (F.col("lifeday") == 7))
        .groupBy("campaign_id", "ad_id")
        .agg(F.sum("revenue").alias("revenue_d7"))
    )
    scored = (
        spend.join(rev, ["campaign_id", "ad_id"], "inner")
        .filter((F.col("spend") >= min_spend) & F.col("revenue_d7").isNotNull())
        .withColumn("roas_d7", exact_ratio("revenue_d7", "spend", 4))
    )
    ranked = top_k(scored, ["campaign_id"], "roas_d7", top, "ad_id", "roas_rank")
    return ranked.join(ads.select("ad_id", "ad_name"), "ad_id", "left").select(
        "campaign_id", F.col("roas_rank").cast("int").alias("roas_rank"), "ad_id", "ad_name",
        F.col("spend").cast("decimal(38,6)").alias("spend"),
        F.col("revenue_d7").cast("decimal(38,6)").alias("revenue_d7"), "roas_d7",
    )


def spend_running_total(perf: DataFrame) -> DataFrame:
    """Cumulative effective spend and registrations per campaign by report date."""
    w = Window.partitionBy("campaign_id").orderBy(_day()).rangeBetween(Window.unboundedPreceding, 0)
    p = _keyed(perf).select("campaign_id", "execution_date", effective_spend().alias("_s"), "registrations")
    return p.select(
        "campaign_id", "execution_date",
        F.dense_rank().over(Window.partitionBy("campaign_id").orderBy("execution_date")).cast("int").alias("day_number"),
        F.sum("_s").over(w).cast("decimal(38,6)").alias("cum_spend"),
        F.sum("registrations").over(w).alias("cum_registrations"),
    )


def spend_rolling_7d(perf: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling spend and installs per campaign."""
    w = Window.partitionBy("campaign_id").orderBy(_day()).rangeBetween(-6, 0)
    p = _keyed(perf).select("campaign_id", "execution_date", effective_spend().alias("_s"), "registrations")
    out = p.select(
        "campaign_id", "execution_date",
        F.sum("_s").over(w).cast("decimal(38,6)").alias("spend_7d"),
        F.sum("registrations").over(w).alias("registrations_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )
    return out.withColumn("avg_spend_7d", exact_ratio("spend_7d", "7", 6))


def spend_anomalies(perf: DataFrame, history_days: int = 28, min_history: int = 7, factor: int = 3) -> DataFrame:
    """Campaign-days whose spend exceeds ``factor`` x the median of the previous ``history_days`` days."""
    w = Window.partitionBy("campaign_id").orderBy(_day()).rangeBetween(-history_days, -1)
    p = _keyed(perf).select("campaign_id", "execution_date", effective_spend().alias("spend")).filter(
        F.col("spend").isNotNull()
    )
    # At most one value per prior day: the history is bounded by the window length.
    hist = p.withColumn("_h", F.array_sort(F.collect_list("spend").over(w)))
    n = F.size("_h")
    odd_mid = F.element_at("_h", ((n + 1) / 2).cast("int"))
    lo = F.element_at("_h", (n / 2).cast("int"))
    hi = F.element_at("_h", (n / 2 + 1).cast("int"))
    median = F.when(n % 2 == 1, odd_mid.cast("decimal(38,6)")).otherwise(exact_ratio(lo + hi, F.lit(2), 6))
    scored = hist.select(
        "campaign_id", "execution_date", F.col("spend").cast("decimal(38,6)").alias("spend"),
        F.when(n > 0, median).alias("baseline"), n.cast("int").alias("history_days"),
    )
    return scored.filter(
        (F.col("history_days") >= min_history)
        & (F.col("baseline") > 0)
        & (F.col("spend") > F.col("baseline") * factor)
    ).select(
        "campaign_id", "execution_date", "spend", "baseline",
        exact_ratio("spend", "baseline", 4).alias("ratio"), "history_days",
    )


def campaign_day_gaps(perf: DataFrame) -> DataFrame:
    """Runs of missing report dates between a campaign's consecutive dates."""
    days = _keyed(perf).select("campaign_id", "execution_date").distinct()
    nxt = F.lead("execution_date").over(Window.partitionBy("campaign_id").orderBy("execution_date"))
    return (
        days.withColumn("_next", nxt)
        .filter(F.datediff("_next", "execution_date") > 1)
        .select(
            "campaign_id",
            F.date_add("execution_date", 1).alias("gap_from"),
            F.date_sub("_next", 1).alias("gap_to"),
            (F.datediff("_next", "execution_date") - 1).cast("int").alias("missing_days"),
        )
    )


def cohort_coverage_gaps(perf: DataFrame, cohort: DataFrame) -> DataFrame:
    """Campaign-days with delivery whose cohort rows lack some of lifedays 1, 3, 7, 14."""
    present = (
        cohort.filter(F.col("lifeday").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "execution_date")
        .agg(*[F.max(F.col("lifeday") == n).alias(f"_has_{n}") for n in LIFEDAYS])
    )
    days = _keyed(perf).select("campaign_id", "execution_date").distinct()
    missing = F.filter(
        F.array(*[
            F.when(~F.coalesce(F.col(f"_has_{n}"), F.lit(False)), F.lit(n).cast("smallint"))
            for n in LIFEDAYS
        ]),
        lambda x: x.isNotNull(),
    )
    return (
        days.join(present, ["campaign_id", "execution_date"], "left")
        .select("campaign_id", "execution_date", missing.alias("missing"))
        .filter(F.size("missing") > 0)
    )


def active_campaigns_daily(perf: DataFrame, ad_perf: DataFrame) -> DataFrame:
    """Per report date: delivering campaigns and ads, total effective spend and registrations."""
    p = perf.filter(F.col("execution_date").isNotNull()).select(
        "execution_date", "campaign_id", effective_spend().alias("_s"), "registrations"
    )
    c = p.groupBy("execution_date").agg(
        F.countDistinct(F.when(F.col("_s") > 0, F.col("campaign_id"))).alias("active_campaigns"),
        F.sum("_s").alias("spend"),
        F.sum("registrations").alias("registrations"),
    )
    a = (
        ad_perf.filter(F.col("execution_date").isNotNull())
        .select("execution_date", "ad_id", effective_spend().alias("_s"))
        .groupBy("execution_date")
        .agg(F.countDistinct(F.when(F.col("_s") > 0, F.col("ad_id"))).alias("active_ads"))
    )
    return c.join(a, "execution_date", "full_outer").select(
        "execution_date",
        F.coalesce("active_campaigns", F.lit(0)).cast("bigint").alias("active_campaigns"),
        F.coalesce("active_ads", F.lit(0)).cast("bigint").alias("active_ads"),
        F.col("spend").cast("decimal(38,6)").alias("spend"),
        "registrations",
    )


def spend_share_pareto(perf: DataFrame, share: float = 0.8, buckets: int = 64) -> DataFrame:
    """Per month, the smallest set of top-spending campaigns reaching ``share`` of the month's spend.

    The running share needs every campaign of a month in spend order. It is
    computed as a distributed prefix sum: each month's campaigns are split
    into spend ranges (bounds from approximate quantiles; equal spends always
    share a range), running sums are taken inside each range, and each range
    is shifted by the total of the ranges above it (a table of months x
    ``buckets`` rows). The result is exact; no window holds a whole month.
    """
    spend = campaign_month_spend(perf).filter(F.col("spend") > 0).select("month", "campaign_id", "spend")
    qs = [i / buckets for i in range(1, buckets)]
    bound_list = F.percentile_approx("spend", qs, 1000) if qs else F.array().cast("array<decimal(38,6)>")
    bounds = spend.groupBy("month").agg(bound_list.alias("_bounds"), F.sum("spend").alias("_total"))
    ranged = spend.join(bounds, "month").withColumn(
        "_range", F.size(F.filter("_bounds", lambda x: x < F.col("spend")))
    )
    inside = Window.partitionBy("month", "_range").orderBy(F.col("spend").desc(), F.col("campaign_id").asc())
    local = ranged.select(
        "month", "campaign_id", "spend", "_range", "_total",
        F.sum("spend").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_run_in"),
        F.row_number().over(inside).alias("_pos_in"),
    )
    per_range = local.groupBy("month", "_range").agg(F.sum("spend").alias("_s"), F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("month").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "month", "_range",
        F.coalesce(F.sum("_s").over(above), F.lit(0)).alias("_s_above"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n_above"),
    )
    ranked = local.join(offsets, ["month", "_range"]).select(
        "month", "campaign_id", "spend", "_total",
        (F.col("_s_above") + F.col("_run_in")).alias("_run"),
        (F.col("_n_above") + F.col("_pos_in")).alias("spend_position"),
    )
    before = F.col("_run") - F.col("spend")
    return ranked.filter(before < F.col("_total") * F.lit(Decimal(str(share)))).select(
        "month", F.col("spend_position").cast("int").alias("spend_position"), "campaign_id",
        F.col("spend").cast("decimal(38,6)").alias("spend"),
        (F.col("_run").cast("double") / F.col("_total").cast("double")).alias("cum_share"),
    )


def ad_reuse_across_campaigns(ad_perf: DataFrame, ads: DataFrame) -> DataFrame:
    """Ads that serve two or more campaigns, with the campaigns and their combined spend."""
    per_ad = (
        ad_perf.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(
            F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids"),
            F.sum(effective_spend()).alias("spend"),
        )
        .filter(F.size("campaign_ids") >= 2)
    )
    return per_ad.join(ads.select("ad_id", "ad_name"), "ad_id", "left").select(
        "ad_id", "ad_name", F.size("campaign_ids").cast("int").alias("campaigns"), "campaign_ids",
        F.col("spend").cast("decimal(38,6)").alias("spend"),
    )


def retention_curve_by_month(cohort: DataFrame) -> DataFrame:
    """Portfolio players, payers and revenue per acquisition month and lifeday, with retention vs day 1."""
    long = (
        cohort.filter(F.col("lifeday").isin(*LIFEDAYS) & F.col("execution_date").isNotNull())
        .groupBy(month_start("execution_date").alias("month"), "lifeday")
        .agg(F.sum("players").alias("players"), F.sum("payers").alias("payers"),
             F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
    )
    day1 = F.max(F.when(F.col("lifeday") == 1, F.col("players"))).over(Window.partitionBy("month"))
    return long.withColumn("_day1", day1).select(
        "month", "lifeday", "players", "payers", "revenue",
        exact_ratio("players", "_day1", 4).cast("decimal(10,4)").alias("retention"),
    )


def monthly_spend_change(perf: DataFrame) -> DataFrame:
    """Month-over-month change of spend and cost per install per campaign."""
    cur = campaign_month_spend(perf).withColumn("cpi", exact_ratio("spend", "registrations", 4))
    prev = cur.select(
        "campaign_id", F.add_months("month", 1).alias("month"),
        F.col("spend").alias("prev_spend"), F.col("cpi").alias("prev_cpi"),
    )
    return cur.join(prev, ["campaign_id", "month"], "left").select(
        "campaign_id", "month",
        F.col("spend").cast("decimal(38,6)").alias("spend"),
        F.col("prev_spend").cast("decimal(38,6)").alias("prev_spend"),
        (F.col("spend") - F.col("prev_spend")).cast("decimal(38,6)").alias("spend_change"),
        "cpi", "prev_cpi",
    )


# Independent DuckDB statements of these analyses (test oracles).
_E = duck_sql.eff()
_MONTH = "CAST(date_trunc('month', execution_date) AS DATE)"
_KEYED = "campaign_id IS NOT NULL AND execution_date IS NOT NULL"

DAILY_CAMPAIGN_KPIS_SQL = f"""
WITH r7 AS (SELECT campaign_id, execution_date, SUM(revenue) AS rev FROM fact_campaign_metrics
            WHERE lifeday = 7 AND {_KEYED} GROUP BY ALL),
p AS (SELECT campaign_id, execution_date, {_E} AS e, impressions, clicks, registrations
      FROM fact_campaign_performance WHERE {_KEYED})
SELECT p.campaign_id, p.execution_date, p.e AS effective_spend,
  CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr_calc,
  CASE WHEN clicks <> 0 THEN registrations / clicks END AS cr_calc,
  {duck_sql.ratio('p.e', 'registrations', 4)} AS cpi, {duck_sql.ratio('r7.rev', 'p.e', 4)} AS roas_d7
FROM p LEFT JOIN r7 USING (campaign_id, execution_date)
"""

CAMPAIGN_PERIOD_SUMMARY_SQL = f"""
WITH p AS (SELECT campaign_id, SUM({_E}) AS s, CAST(SUM(impressions) AS BIGINT) AS impressions,
             CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(registrations) AS BIGINT) AS registrations
           FROM fact_campaign_performance WHERE execution_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
           GROUP BY ALL),
c AS (SELECT campaign_id, CAST(SUM(payers) AS BIGINT) AS payers_d14, SUM(revenue) AS rev
      FROM fact_campaign_metrics WHERE lifeday = 14 AND campaign_id IS NOT NULL
        AND execution_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' GROUP BY ALL)
SELECT campaigns.campaign_name, {duck_sql.ratio('p.s', '1', 2)} AS spend, impressions, clicks, registrations,
       payers_d14, {duck_sql.ratio('c.rev', '1', 2)} AS revenue_d14
FROM p LEFT JOIN c USING (campaign_id) LEFT JOIN campaigns USING (campaign_id)
"""

COHORT_PAYBACK_SQL = f"""
WITH p AS (SELECT campaign_id, {_MONTH} AS month, SUM({_E}) AS s FROM fact_campaign_performance
           WHERE {_KEYED} GROUP BY ALL),
c AS (SELECT campaign_id, {_MONTH} AS month,
        SUM(revenue) FILTER (WHERE lifeday = 1) AS r1, SUM(revenue) FILTER (WHERE lifeday = 3) AS r3,
        SUM(revenue) FILTER (WHERE lifeday = 7) AS r7, SUM(revenue) FILTER (WHERE lifeday = 14) AS r14
      FROM fact_campaign_metrics WHERE campaign_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, month, s AS total_spend,
  CAST(CASE WHEN s IS NULL OR s = 0 THEN NULL WHEN r1 >= s THEN 1 WHEN r3 >= s THEN 3
            WHEN r7 >= s THEN 7 WHEN r14 >= s THEN 14 END AS SMALLINT) AS payback_lifeday,
  {duck_sql.ratio('r14', 's', 4)} AS roas_d14
FROM p LEFT JOIN c USING (campaign_id, month)
"""

CAMPAIGN_LIFETIME_SUMMARY_SQL = f"""
WITH p AS (SELECT campaign_id, MIN(execution_date) AS first_date, MAX(execution_date) AS last_date,
             COUNT(DISTINCT execution_date) AS active_days, SUM({_E}) AS total_spend,
             CAST(SUM(registrations) AS BIGINT) AS registrations
           FROM fact_campaign_performance WHERE execution_date IS NOT NULL GROUP BY ALL),
c AS (SELECT campaign_id, CAST(SUM(payers) AS BIGINT) AS payers_d14, SUM(revenue) AS revenue_d14
      FROM fact_campaign_metrics WHERE lifeday = 14 GROUP BY ALL)
SELECT campaign_id, campaign_name, first_date, last_date, COALESCE(active_days, 0) AS active_days,
       total_spend, registrations, payers_d14, revenue_d14,
       {duck_sql.ratio('revenue_d14', 'total_spend', 4)} AS roas_d14
FROM campaigns LEFT JOIN p USING (campaign_id) LEFT JOIN c USING (campaign_id)
"""

CAMPAIGN_VS_AD_RECONCILIATION_SQL = f"""
WITH c AS (SELECT campaign_id, execution_date, SUM({_E}) AS cs, CAST(SUM(registrations) AS BIGINT) AS cr
           FROM fact_campaign_performance WHERE {_KEYED} GROUP BY ALL),
a AS (SELECT campaign_id, execution_date, SUM({_E}) AS ads, CAST(SUM(registrations) AS BIGINT) AS ar,
        COUNT(*) AS n FROM fact_campaign_ad_performance WHERE {_KEYED} GROUP BY ALL)
SELECT campaign_id, execution_date, cs AS campaign_spend, ads AS ads_spend, cs - ads AS spend_gap,
       cr AS campaign_registrations, ar AS ads_registrations, COALESCE(n, 0) AS ad_rows
FROM c FULL OUTER JOIN a USING (campaign_id, execution_date)
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
WITH s AS (SELECT {_MONTH} AS month, campaign_id, SUM({_E}) AS spend FROM fact_campaign_performance
           WHERE {_KEYED} GROUP BY ALL HAVING SUM({_E}) IS NOT NULL),
r AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY spend DESC) AS spend_rank,
        SUM(spend) OVER (PARTITION BY month) AS total FROM s)
SELECT month, spend_rank, campaign_id, campaign_name, spend, {duck_sql.ratio('spend', 'total', 4)} AS share
FROM r LEFT JOIN campaigns USING (campaign_id) WHERE spend_rank <= 10
"""

TOP_ADS_BY_ROAS_SQL = f"""
WITH s AS (SELECT campaign_id, ad_id, SUM({_E}) AS spend FROM fact_campaign_ad_performance
           WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL),
r AS (SELECT campaign_id, ad_id, SUM(revenue) AS revenue_d7 FROM fact_campaign_ad_metrics
      WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL AND lifeday = 7 GROUP BY ALL),
j AS (SELECT *, {duck_sql.ratio('revenue_d7', 'spend', 4)} AS roas_d7 FROM s JOIN r USING (campaign_id, ad_id)
      WHERE spend >= 100 AND revenue_d7 IS NOT NULL),
k AS (SELECT *, RANK() OVER (PARTITION BY campaign_id ORDER BY roas_d7 DESC) AS roas_rank FROM j)
SELECT campaign_id, roas_rank, ad_id, ad_name, spend, revenue_d7, roas_d7
FROM k LEFT JOIN ads USING (ad_id) WHERE roas_rank <= 5
"""

SPEND_RUNNING_TOTAL_SQL = f"""
SELECT campaign_id, execution_date,
  CAST(DENSE_RANK() OVER (PARTITION BY campaign_id ORDER BY execution_date) AS INTEGER) AS day_number,
  SUM({_E}) OVER w AS cum_spend, CAST(SUM(registrations) OVER w AS BIGINT) AS cum_registrations
FROM fact_campaign_performance WHERE {_KEYED}
WINDOW w AS (PARTITION BY campaign_id ORDER BY execution_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SPEND_ROLLING_7D_SQL = f"""
WITH w AS (
  SELECT campaign_id, execution_date, SUM({_E}) OVER w AS spend_7d,
    CAST(SUM(registrations) OVER w AS BIGINT) AS registrations_7d, CAST(COUNT(*) OVER w AS INTEGER) AS days_7d
  FROM fact_campaign_performance WHERE {_KEYED}
  WINDOW w AS (PARTITION BY campaign_id ORDER BY execution_date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT *, {duck_sql.ratio('spend_7d', '7', 6)} AS avg_spend_7d FROM w
"""

CAMPAIGN_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT campaign_id, execution_date FROM fact_campaign_performance WHERE {_KEYED}),
n AS (SELECT *, LEAD(execution_date) OVER (PARTITION BY campaign_id ORDER BY execution_date) AS nxt FROM d)
SELECT campaign_id, CAST(execution_date + 1 AS DATE) AS gap_from, CAST(nxt - 1 AS DATE) AS gap_to,
       CAST(nxt - execution_date - 1 AS INTEGER) AS missing_days
FROM n WHERE nxt - execution_date > 1
"""

COHORT_COVERAGE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT campaign_id, execution_date FROM fact_campaign_performance WHERE {_KEYED}),
c AS (SELECT campaign_id, execution_date, LIST(DISTINCT lifeday) AS present FROM fact_campaign_metrics
      WHERE lifeday IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL),
m AS (SELECT d.campaign_id, d.execution_date,
        list_filter([1, 3, 7, 14]::SMALLINT[], lambda x: NOT list_contains(COALESCE(c.present, []), x)) AS missing
      FROM d LEFT JOIN c USING (campaign_id, execution_date))
SELECT * FROM m WHERE len(missing) > 0
"""

ACTIVE_CAMPAIGNS_DAILY_SQL = f"""
WITH c AS (SELECT execution_date, COUNT(DISTINCT campaign_id) FILTER (WHERE {_E} > 0) AS ac,
             SUM({_E}) AS spend, CAST(SUM(registrations) AS BIGINT) AS registrations
           FROM fact_campaign_performance WHERE execution_date IS NOT NULL GROUP BY ALL),
a AS (SELECT execution_date, COUNT(DISTINCT ad_id) FILTER (WHERE {_E} > 0) AS aa
      FROM fact_campaign_ad_performance WHERE execution_date IS NOT NULL GROUP BY ALL)
SELECT execution_date, COALESCE(ac, 0) AS active_campaigns, COALESCE(aa, 0) AS active_ads, spend, registrations
FROM c FULL OUTER JOIN a USING (execution_date)
"""

SPEND_SHARE_PARETO_SQL = f"""
WITH s AS (SELECT {_MONTH} AS month, campaign_id, SUM({_E}) AS spend FROM fact_campaign_performance
           WHERE {_KEYED} GROUP BY ALL HAVING SUM({_E}) > 0),
r AS (SELECT *, ROW_NUMBER() OVER w AS pos, SUM(spend) OVER w AS run,
        SUM(spend) OVER (PARTITION BY month) AS total
      FROM s WINDOW w AS (PARTITION BY month ORDER BY spend DESC, campaign_id ASC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT month, CAST(pos AS INTEGER) AS spend_position, campaign_id, spend,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM r WHERE run - spend < 0.8 * total
"""

AD_REUSE_ACROSS_CAMPAIGNS_SQL = f"""
WITH a AS (SELECT ad_id, list_sort(LIST(DISTINCT campaign_id) FILTER (WHERE campaign_id IS NOT NULL)) AS ids,
             SUM({_E}) AS spend FROM fact_campaign_ad_performance WHERE ad_id IS NOT NULL GROUP BY ALL)
SELECT ad_id, ad_name, CAST(len(ids) AS INTEGER) AS campaigns, ids AS campaign_ids, spend
FROM a LEFT JOIN ads USING (ad_id) WHERE len(ids) >= 2
"""

RETENTION_CURVE_BY_MONTH_SQL = f"""
WITH l AS (SELECT {_MONTH} AS month, lifeday, CAST(SUM(players) AS BIGINT) AS players,
             CAST(SUM(payers) AS BIGINT) AS payers, SUM(revenue) AS revenue
           FROM fact_campaign_metrics WHERE lifeday IN (1, 3, 7, 14) AND execution_date IS NOT NULL GROUP BY ALL),
d AS (SELECT month, players AS p1 FROM l WHERE lifeday = 1)
SELECT l.month, lifeday, players, payers, revenue, {duck_sql.ratio('players', 'd.p1', 4)} AS retention
FROM l LEFT JOIN d USING (month)
"""

MONTHLY_SPEND_CHANGE_SQL = f"""
WITH s AS (SELECT campaign_id, {_MONTH} AS month, SUM({_E}) AS spend, SUM(registrations) AS r
           FROM fact_campaign_performance WHERE {_KEYED} GROUP BY ALL),
k AS (SELECT *, {duck_sql.ratio('spend', 'r', 4)} AS cpi FROM s)
SELECT a.campaign_id, a.month, a.spend, b.spend AS prev_spend, a.spend - b.spend AS spend_change,
       a.cpi, b.cpi AS prev_cpi
FROM k a LEFT JOIN k b ON a.campaign_id = b.campaign_id AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
"""
