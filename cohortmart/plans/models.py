"""Sketches, fits and models over the stored facts.

Sketches use Spark's mergeable aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), so memory per group is fixed and
partial results combine map-side. Model fits reduce the data to per-campaign
or per-cohort features with ordinary aggregates first; only small global
statistics (a handful of numbers) reach the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import effective_spend
from ..schemas import LIFEDAYS
from .kpi_report import cohort_totals_wide, performance_totals


def approx_distinct_ads_monthly(ad_perf: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct delivering ads per campaign-month (HyperLogLog++, relative sd ``rsd``)."""
    return (
        ad_perf.filter(F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull())
        .groupBy("campaign_id", month_start("execution_date").alias("month"))
        .agg(F.approx_count_distinct("ad_id", rsd).cast("bigint").alias("ads_estimate"))
    )


def approx_cpc_quantiles(perf: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily effective cost per click per campaign-month."""
    values = perf.filter(
        F.col("campaign_id").isNotNull() & F.col("execution_date").isNotNull() & (F.col("clicks") > 0)
    ).select(
        "campaign_id", month_start("execution_date").alias("month"),
        (effective_spend().cast("double") / F.col("clicks").cast("double")).alias("cpc"),
    ).filter(F.col("cpc").isNotNull())
    q = values.groupBy("campaign_id", "month").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("cpc", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("campaign_id", "month", "value_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _lifeday_players(cohort: DataFrame) -> DataFrame:
    return (
        cohort.filter(F.col("campaign_id").isNotNull() & F.col("lifeday").isin(*LIFEDAYS))
        .groupBy("campaign_id")
        .agg(*[F.sum(F.when(F.col("lifeday") == n, F.col("players"))).alias(f"p{n}") for n in LIFEDAYS])
    )


def retention_curve_fit(cohort: DataFrame, max_decay: float = 10.0) -> DataFrame:
    """Per campaign, the b in [0, max_decay] minimising sum over n in 3, 7, 14 of (r_n - n^-b)^2.

    r_n = players_n / players_1 over the campaign's whole history. The
    minimum is found by a grid over the whole interval (step 0.01) followed by
    finer grids around the best point (steps 1e-4, 1e-6, 1e-8), all as array
    expressions inside projections (no Python); among equal minima the
    smallest b is kept.
    """
    p = _lifeday_players(cohort)
    later = [3, 7, 14]
    present = [F.col(f"p{n}").isNotNull() for n in later]
    points = sum(F.when(c, 1).otherwise(0) for c in present)
    qualified = p.filter((F.col("p1") > 0) & (points >= 2)).select(
        "campaign_id", points.cast("int").alias("points"),
        *[(F.col(f"p{n}").cast("double") / F.col("p1").cast("double")).alias(f"r{n}") for n in later],
    )

    def sse(b):
        total = F.lit(0.0)
        for n in later:
            r = F.col(f"r{n}")
            total = total + F.when(r.isNotNull(), F.pow(r - F.pow(F.lit(float(n)), -b), 2)).otherwise(0.0)
        return total

    def best_on_grid(lo, step, count):
        grid = F.transform(
            F.sequence(F.lit(0), F.lit(count)),
            lambda k: F.struct(
                sse(F.least(F.greatest(lo + k * step, F.lit(0.0)), F.lit(max_decay))).alias("sse"),
                F.least(F.greatest(lo + k * step, F.lit(0.0)), F.lit(max_decay)).alias("b"),
            ),
        )
        return F.array_min(grid)

    step = 0.01
    best = qualified.withColumn("_best", best_on_grid(F.lit(0.0), F.lit(step), int(round(max_decay / step))))
    for finer in (1e-4, 1e-6, 1e-8):
        best = best.withColumn("_best", best_on_grid(F.col("_best.b") - step, F.lit(finer), int(round(2 * step / finer))))
        step = finer
    return best.select("campaign_id", "points", F.col("_best.b").alias("decay"), F.col("_best.sse").alias("sse"))


def _month_roas(perf: DataFrame, cohort: DataFrame) -> DataFrame:
    totals = performance_totals(perf, ["campaign_id"], "month").filter(
        F.col("campaign_id").isNotNull() & F.col("month").isNotNull()
    )
    wide = cohort_totals_wide(cohort, ["campaign_id"], "month")
    s = F.col("total_spend")
    j = totals.join(wide, ["campaign_id", "month"], "left")
    return j.select(
        "campaign_id", "month",
        F.when(s > 0, F.col("revenue_3").cast("double") / s.cast("double")).alias("x"),
        F.when(s > 0, F.col("revenue_14").cast("double") / s.cast("double")).alias("y"),
    )


def roas_d14_forecast(perf: DataFrame, cohort: DataFrame, train_until: date = date(2024, 9, 1)) -> DataFrame:
    """Day-14 ROAS predicted from day-3 ROAS by a least-squares line fitted on months up to ``train_until``."""
    rows = _month_roas(perf, cohort)
    training = (F.col("month") <= F.lit(train_until)) & F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = rows.filter(training).agg(
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
    ).first()
    if stats["vx"] is None or stats["vx"] == 0:
        slope, intercept = None, None
    else:
        slope = stats["cxy"] / stats["vx"]
        intercept = stats["my"] - slope * stats["mx"]
    predicted = (F.lit(intercept) + F.lit(slope) * F.col("x")) if slope is not None else F.lit(None)
    return rows.filter(F.col("x").isNotNull()).select(
        "campaign_id", "month",
        F.col("x").alias("roas_d3"), F.col("y").alias("actual_roas_d14"),
        predicted.cast("double").alias("predicted_roas_d14"),
        F.coalesce(training, F.lit(False)).alias("is_training"),
    )


def campaign_features(perf: DataFrame, cohort: DataFrame) -> DataFrame:
    """Lifetime CPI, day-7 retention and day-7 ROAS per campaign (doubles; NULL when undefined)."""
    p = (
        perf.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.sum(effective_spend()).alias("s"), F.sum("registrations").alias("r"))
    )
    c = (
        cohort.filter(F.col("campaign_id").isNotNull() & F.col("lifeday").isin(1, 7))
        .groupBy("campaign_id")
        .agg(
            F.sum(F.when(F.col("lifeday") == 1, F.col("players"))).alias("p1"),
            F.sum(F.when(F.col("lifeday") == 7, F.col("players"))).alias("p7"),
            F.sum(F.when(F.col("lifeday") == 7, F.col("revenue"))).alias("rev7"),
        )
    )
    def d(a, b):
        return F.when(F.col(b) > 0, F.col(a).cast("double") / F.col(b).cast("double"))

    return p.join(c, "campaign_id", "left").select(
        "campaign_id", d("s", "r").alias("cpi"), d("p7", "p1").alias("retention_d7"), d("rev7", "s").alias("roas_d7")
    )


def campaign_kpi_segments(perf: DataFrame, cohort: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of campaigns on standardised CPI, day-7 retention and day-7 ROAS.

    Campaigns missing a KPI are left out of the clustering and get segment NULL.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = campaign_features(perf, cohort)
    cols = ["cpi", "retention_d7", "roas_d7"]
    complete = feats.dropna(subset=cols)
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(complete)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = complete.count()
    if n == 0:
        return feats.withColumn("segment", F.lit(None).cast("int"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    segs = model.transform(scaled).select("campaign_id", F.col("segment").cast("int"))
    return feats.join(segs, "campaign_id", "left").select("campaign_id", "segment", *cols)


def cohort_features(ad_perf: DataFrame, ad_cohort: DataFrame) -> DataFrame:
    """Per ad-day cohort: day-1 delivery and cohort measures, and whether it had payers by day 14."""
    key = ["campaign_id", "ad_id", "execution_date"]
    complete = F.col("campaign_id").isNotNull() & F.col("ad_id").isNotNull() & F.col("execution_date").isNotNull()
    c = (
        ad_cohort.filter(complete & F.col("lifeday").isin(1, 14))
        .groupBy(*key)
        .agg(
            F.sum(F.when(F.col("lifeday") == 1, F.col("players"))).alias("players_d1"),
            F.sum(F.when(F.col("lifeday") == 1, F.col("payers"))).alias("payers_d1"),
            F.sum(F.when(F.col("lifeday") == 1, F.col("revenue"))).cast("double").alias("revenue_d1"),
            F.max(F.when(F.col("lifeday") == 14, F.col("payers") > 0)).alias("paid_by_d14"),
            F.max(F.col("lifeday") == 1).alias("_has_d1"),
        )
    )
    p = ad_perf.filter(complete).groupBy(*key).agg(
        F.sum(effective_spend()).cast("double").alias("spend"),
        F.sum("clicks").cast("double").alias("clicks"),
        F.sum("registrations").cast("double").alias("registrations"),
    )
    return p.join(c.filter(F.col("_has_d1")), key, "inner").drop("_has_d1")


PROPENSITY_FEATURES = ["spend", "clicks", "registrations", "players_d1", "payers_d1", "revenue_d1"]


def payer_propensity_model(ad_perf: DataFrame, ad_cohort: DataFrame, train_fraction: float = 0.8, seed: int = 11):
    """Logistic model of P(payers by day 14) from day-1 delivery and cohort measures.

    Cohorts with a known day-14 outcome are split into training and held-out
    rows by a hash of the cohort key; cohorts without a day-14 row yet are
    the new ones to score. Returns (scores, held-out accuracy, held-out AUC).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = cohort_features(ad_perf, ad_cohort).fillna(0.0, subset=PROPENSITY_FEATURES)
    feats = feats.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l_{c}") for c in PROPENSITY_FEATURES]
    )
    bucket = F.pmod(F.xxhash64("campaign_id", "ad_id", "execution_date"), F.lit(100))
    known = F.col("paid_by_d14").isNotNull()
    feats = feats.withColumn(
        "role",
        F.when(~known, F.lit("new")).when(bucket < int(train_fraction * 100), F.lit("train")).otherwise(F.lit("held_out")),
    ).withColumn("label", F.col("paid_by_d14").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in PROPENSITY_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(feats.filter(F.col("role") == "train"))
    scored = model.transform(feats).withColumn("payer_probability", F.element_at(_to_array("probability"), 2))
    held = scored.filter(F.col("role") == "held_out")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held) \
        if not held.isEmpty() else None
    acc_row = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    out = scored.select(
        "campaign_id", "ad_id", "execution_date", "role", "paid_by_d14", "payer_probability",
    )
    return out, acc_row[0], auc


def _to_array(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))
