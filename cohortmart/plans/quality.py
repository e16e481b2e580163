"""Data-quality checks over the stored star schema.

Each check returns the breaking rows; an empty result means the rule holds.
``tables`` is a mapping from table name to DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.dates import month_start
from ..operators.latest import key_complete


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_unique_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Complete natural keys held by two or more rows of a fact table, with their ids."""
    parts = []
    for spec in schemas.FACTS:
        keys = list(spec.natural_key)
        text = [
            F.date_format(k, "yyyy-MM-dd") if k == "execution_date" else F.col(k).cast("string") for k in keys
        ]
        parts.append(
            tables[spec.name].filter(key_complete(keys))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(spec.name).alias("table_name"), F.concat_ws("|", *text).alias("key_value"),
                    "row_count", "ids")
        )
    return _union(parts)


def fact_foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL campaign or ad id matches no dimension row."""
    parts = []
    for spec in schemas.FACTS:
        for col, dim_name, dim_id in spec.foreign_keys:
            ids = tables[dim_name].select(F.col(dim_id).alias(col))
            parts.append(
                tables[spec.name].filter(F.col(col).isNotNull()).join(ids, col, "left_anti").select(
                    F.lit(spec.name).alias("table_name"), "id", F.lit(col).alias("column_name"),
                    F.col(col).alias("missing_id"),
                )
            )
    return _union(parts)


def _findings(df: DataFrame, name: str, columns: list, checks: list[tuple[Column, Column]]) -> DataFrame:
    """One row per table row and check that it fails; ``checks`` holds (failed, struct to report).

    All checks of a table are worked out in one pass over it."""
    failed = F.array_compact(F.array(*[F.when(cond, found) for cond, found in checks]))
    return df.select(F.lit(name).alias("table_name"), *columns, F.explode(failed).alias("_f"))


def fact_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the column rules: lifeday domain, required values, non-negative measures."""
    parts = []
    for spec in schemas.STAR_SCHEMA:
        if spec in schemas.FACTS:
            rules = [(F.col(c).isNull(), "required", c) for c in ("id", "processing_timestamp")]
            rules += [(F.col(c) < 0, "negative", c) for c in spec.non_negative]
            if "lifeday" in spec.columns:
                rules.append((~F.col("lifeday").isin(*schemas.LIFEDAYS), "lifeday", "lifeday"))
        else:
            rules = [(F.col(spec.natural_key[0]).isNull(), "required", spec.natural_key[0])]
        checks = [(c, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for c, rule, col in rules]
        found = _findings(tables[spec.name], spec.name, [F.col(spec.row_id).alias("row_id")], checks)
        parts.append(found.select("table_name", "row_id", "_f.*"))
    return _union(parts)


def kpi_consistency_check(tables: dict[str, DataFrame], abs_tol: float = 0.0001, rel_tol: float = 0.001) -> DataFrame:
    """Performance rows whose stored ctr, cr or cpc disagree with their own counts and spend."""
    checks = []
    for name, num, den in [("ctr", "clicks", "impressions"), ("cr", "registrations", "clicks"), ("cpc", "spend", "clicks")]:
        computed = F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))
        off = F.abs(F.col(name) - computed) > F.lit(abs_tol) + F.lit(rel_tol) * F.abs(computed)
        checks.append((off, F.struct(F.lit(name).alias("check_name"), F.col(name).alias("stored"), computed.alias("computed"))))
    specs = (schemas.FACT_CAMPAIGN_PERFORMANCE, schemas.FACT_CAMPAIGN_AD_PERFORMANCE)
    return _union([_findings(tables[s.name], s.name, ["id"], checks).select("table_name", "id", "_f.*") for s in specs])


def cohort_monotonicity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Cohorts whose cumulative payers or revenue shrink with age, or with fewer payments than payers."""
    parts = []
    for spec in (schemas.FACT_CAMPAIGN_METRICS, schemas.FACT_CAMPAIGN_AD_METRICS):
        cohort = [k for k in spec.natural_key if k != "lifeday"]
        rows = tables[spec.name].filter(key_complete(spec.natural_key))
        w = Window.partitionBy(*cohort).orderBy("lifeday")
        before = F.lag(F.struct("lifeday", "payers", "revenue")).over(w)
        rows = rows.select(*cohort, "lifeday", "payers", "payments", "revenue", before.alias("_before"))
        older = F.col("_before.lifeday") < F.col("lifeday")
        checks = [
            (older & (F.col("payers") < F.col("_before.payers")), F.struct(F.lit("payers").alias("check_name"))),
            (older & (F.col("revenue") < F.col("_before.revenue")), F.struct(F.lit("revenue").alias("check_name"))),
            (F.col("payments") < F.col("payers"), F.struct(F.lit("payments").alias("check_name"))),
        ]
        ad = F.col("ad_id") if "ad_id" in cohort else F.lit(None).cast("bigint")
        found = _findings(rows, spec.name, [*cohort, "lifeday"], checks).distinct()
        parts.append(found.select("table_name", "campaign_id", ad.alias("ad_id"), "execution_date", "_f.check_name", "lifeday"))
    return _union(parts)


def null_key_inflation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and month: rows and amount held by rows whose natural key has a NULL part."""
    parts = []
    for spec in schemas.FACTS:
        loose = ~key_complete(list(spec.natural_key))
        parts.append(
            tables[spec.name]
            .groupBy(month_start("execution_date").alias("month"))
            .agg(
                F.sum(F.when(loose, 1).otherwise(0)).cast("bigint").alias("null_key_rows"),
                F.count(F.lit(1)).alias("all_rows"),
                F.sum(F.when(loose, F.col(spec.amount))).cast("decimal(38,6)").alias("amount"),
            )
            .filter(F.col("null_key_rows") > 0)
            .select(F.lit(spec.name).alias("table_name"), "month", "null_key_rows", "all_rows", "amount")
        )
    return _union(parts)


def unused_dimension_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Campaigns and ads that no fact row references."""
    used_campaigns = _union([tables[s.name].select("campaign_id") for s in schemas.FACTS]).distinct()
    used_ads = _union([tables[s.name].select("ad_id") for s in schemas.FACTS if "ad_id" in s.columns]).distinct()
    camps = tables["campaigns"].join(used_campaigns, "campaign_id", "left_anti").select(
        F.lit("campaign").alias("dimension"), F.col("campaign_id").alias("id"), F.col("campaign_name").alias("name")
    )
    ads = tables["ads"].join(used_ads, "ad_id", "left_anti").select(
        F.lit("ad").alias("dimension"), F.col("ad_id").alias("id"), F.col("ad_name").alias("name")
    )
    return camps.unionByName(ads)


def processing_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and month: rows, first and last write, and days from month end to the last write."""
    parts = []
    for spec in schemas.FACTS:
        agg = tables[spec.name].groupBy(month_start("execution_date").alias("month")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("processing_timestamp").alias("first_processed"),
            F.max("processing_timestamp").alias("last_processed"),
        )
        parts.append(agg.select(
            F.lit(spec.name).alias("table_name"), "month", "row_count", "first_processed", "last_processed",
            # UTC calendar day of the last write, whatever the session time zone
            F.datediff(F.date_from_unix_date(F.floor(F.unix_seconds("last_processed") / 86400).cast("int")),
                       F.last_day("month")).cast("int").alias("lag_days"),
        ))
    return _union(parts)


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Outer white space removed, then Unicode case folding (inner spaces and accents kept)."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def name_variant_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension names that differ only in letter case or surrounding white space."""
    def groups(df, dim, id_col, name_col):
        entries = df.select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).filter(
            F.col("name").isNotNull()
        )
        return (
            entries.withColumn("normal_name", normal_name("name"))
            .groupBy("normal_name")
            .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list(F.struct("id", "name"))).alias("_v"))
            .filter(F.col("variants") >= 2)
            .select(
                F.lit(dim).alias("dimension"), "normal_name", "variants",
                F.transform("_v", lambda e: e["id"]).alias("ids"),
                F.transform("_v", lambda e: e["name"]).alias("names"),
            )
        )

    return groups(tables["campaigns"], "campaign", "campaign_id", "campaign_name").unionByName(
        groups(tables["ads"], "ad", "ad_id", "ad_name")
    )


# Independent DuckDB statements of these checks (test oracles).
def _each_fact(template) -> str:
    return "\nUNION ALL\n".join(template(s) for s in schemas.FACTS)


def _key_text(spec) -> str:
    parts = [f"strftime({k}, '%Y-%m-%d')" if k == "execution_date" else f"CAST({k} AS VARCHAR)"
             for k in spec.natural_key]
    return " || '|' || ".join(parts)


FACT_UNIQUE_KEY_CHECK_SQL = _each_fact(lambda s: f"""
SELECT '{s.name}' AS table_name, {_key_text(s)} AS key_value, COUNT(*) AS row_count, list_sort(LIST(id)) AS ids
FROM {s.name} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in s.natural_key)}
GROUP BY {', '.join(s.natural_key)} HAVING COUNT(*) >= 2""")

FACT_FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS table_name, id, '{col}' AS column_name, {col} AS missing_id FROM {s.name}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {dim_id} FROM {dim})"""
    for s in schemas.FACTS for col, dim, dim_id in s.foreign_keys
)

FACT_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s.name}' AS table_name, id AS row_id, 'lifeday' AS rule, 'lifeday' AS column_name FROM {s.name} "
     f"WHERE lifeday IS NOT NULL AND lifeday NOT IN (1, 3, 7, 14)" for s in schemas.FACTS if "lifeday" in s.columns]
    + [f"SELECT '{s.name}', id, 'required', '{c}' FROM {s.name} WHERE {c} IS NULL"
       for s in schemas.FACTS for c in ("id", "processing_timestamp")]
    + [f"SELECT '{s.name}', id, 'negative', '{c}' FROM {s.name} WHERE {c} < 0"
       for s in schemas.FACTS for c in s.non_negative]
    + [f"SELECT '{d.name}', {d.row_id}, 'required', '{d.natural_key[0]}' FROM {d.name} "
       f"WHERE {d.natural_key[0]} IS NULL" for d in schemas.DIMENSIONS]
)

KPI_CONSISTENCY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, id, '{name}' AS check_name, {name} AS stored,
  CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) AS computed FROM {t}
WHERE {name} IS NOT NULL AND {num} IS NOT NULL AND {den} IS NOT NULL AND {den} <> 0
  AND abs({name} - CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE))
      > 0.0001 + 0.001 * abs(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE))"""
    for t in ("fact_campaign_performance", "fact_campaign_ad_performance")
    for name, num, den in (("ctr", "clicks", "impressions"), ("cr", "registrations", "clicks"), ("cpc", "spend", "clicks"))
)

NULL_KEY_INFLATION_SQL = _each_fact(lambda s: f"""
SELECT '{s.name}' AS table_name, CAST(date_trunc('month', execution_date) AS DATE) AS month,
  COUNT(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in s.natural_key)}) AS null_key_rows,
  COUNT(*) AS all_rows,
  SUM({s.amount}) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in s.natural_key)}) AS amount
FROM {s.name} GROUP BY 2
HAVING COUNT(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in s.natural_key)}) > 0""")

UNUSED_DIMENSION_ROWS_SQL = f"""
SELECT 'campaign' AS dimension, campaign_id AS id, campaign_name AS name FROM campaigns
WHERE campaign_id NOT IN ({' UNION '.join(f'SELECT campaign_id FROM {s.name} WHERE campaign_id IS NOT NULL' for s in schemas.FACTS)})
UNION ALL
SELECT 'ad', ad_id, ad_name FROM ads
WHERE ad_id NOT IN (SELECT ad_id FROM fact_campaign_ad_performance WHERE ad_id IS NOT NULL
                    UNION SELECT ad_id FROM fact_campaign_ad_metrics WHERE ad_id IS NOT NULL)
"""

PROCESSING_FRESHNESS_SQL = _each_fact(lambda s: f"""
SELECT '{s.name}' AS table_name, CAST(date_trunc('month', execution_date) AS DATE) AS month, COUNT(*) AS row_count,
  MIN(processing_timestamp) AS first_processed, MAX(processing_timestamp) AS last_processed,
  CAST(CAST(MAX(processing_timestamp) AS DATE) - last_day(CAST(date_trunc('month', execution_date) AS DATE))
       AS INTEGER) AS lag_days
FROM {s.name} GROUP BY 2""")
