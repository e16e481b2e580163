"""Helpers for the DuckDB statements that state what some queries return.

The statements are independent SQL versions of the queries (used by the
tests as oracles). DuckDB divides decimals as doubles, so ratios are rounded
exactly in integer arithmetic on the operands times 10^6:
round(a / b, p) = sign(a) * sign(b) * ((2 * 10^p * |A| + |B|) // (2 * |B|)) / 10^p.
"""

from __future__ import annotations


def ratio(a: str, b: str, places: int) -> str:
    big_a = f"CAST(({a}) * 1000000 AS HUGEINT)"
    big_b = f"CAST(({b}) * 1000000 AS HUGEINT)"
    q = f"((2 * {10 ** places} * abs({big_a}) + abs({big_b})) // (2 * abs({big_b})))"
    unit = f"CAST(1e-{places} AS DECIMAL({places + 1},{places}))" if places else "1"
    return (
        f"(CASE WHEN {big_b} = 0 THEN NULL ELSE "
        f"CAST(CAST(sign({big_a}) * sign({big_b}) * {q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{places})) END)"
    )


def eff(prefix: str = "") -> str:
    """Effective spend of a fact row."""
    return (
        f"(CASE WHEN {prefix}spend IS NULL THEN CAST({prefix}clicks * {prefix}cpc AS DECIMAL(38,6)) "
        f"ELSE CAST({prefix}spend AS DECIMAL(38,6)) END)"
    )


def kpi_report_sql(perf: str, cohort: str, ids: list[str], bucket: str, bucket_expr: str,
                   names: list[tuple[str, str, str]]) -> str:
    """The KPI report at any grain: ids, bucket expression and (dimension, id, name) joins."""
    id_list = ", ".join(ids)
    join_ids = " AND ".join(f"l.{i} = p.{i}" for i in ids)
    name_cols = ", ".join(f"{d}.{n}" for d, _, n in names)
    name_joins = " ".join(f"LEFT JOIN {d} ON {d}.{i} = p.{i}" for d, i, _ in names)
    order = ", ".join(f"{n} ASC NULLS LAST" for _, _, n in names)

    def lday(n):
        return (f"LEFT JOIN coh l{n} ON " + join_ids.replace("l.", f"l{n}.")
                + f" AND l{n}.bucket = p.bucket AND l{n}.lifeday = {n}")

    return f"""
WITH perf AS (
  SELECT {id_list}, {bucket_expr} AS bucket, SUM({eff()}) AS s, CAST(SUM(registrations) AS BIGINT) AS r
  FROM {perf} GROUP BY ALL
), coh AS (
  SELECT {id_list}, {bucket_expr} AS bucket, lifeday,
         CAST(SUM(payers) AS BIGINT) AS payers, CAST(SUM(players) AS BIGINT) AS players, SUM(revenue) AS revenue
  FROM {cohort} WHERE lifeday IN (1, 3, 7, 14) GROUP BY ALL
)
SELECT {name_cols}, p.bucket AS {bucket},
  {ratio('p.s', '1', 2)} AS total_spend, {ratio('p.s', 'p.r', 2)} AS cpi,
  {ratio('p.s', 'l1.payers', 2)} AS cpp_d1, {ratio('p.s', 'l3.payers', 2)} AS cpp_d3,
  {ratio('p.s', 'l7.payers', 2)} AS cpp_d7, {ratio('p.s', 'l14.payers', 2)} AS cpp_d14,
  {ratio('l1.players', 'l1.players', 2)} AS retention_d1, {ratio('l3.players', 'l1.players', 2)} AS retention_d3,
  {ratio('l7.players', 'l1.players', 2)} AS retention_d7, {ratio('l14.players', 'l1.players', 2)} AS retention_d14,
  {ratio('l1.revenue', 'p.s', 2)} AS roas_d1, {ratio('l3.revenue', 'p.s', 2)} AS roas_d3,
  {ratio('l7.revenue', 'p.s', 2)} AS roas_d7, {ratio('l14.revenue', 'p.s', 2)} AS roas_d14
FROM perf p {name_joins} {lday(1)} {lday(3)} {lday(7)} {lday(14)}
ORDER BY {order}, {bucket} ASC NULLS LAST
"""
