"""Money and ratio expressions.

All KPI ratios are exact decimal quotients rounded half away from zero.
Spark's decimal division keeps only 6 fractional digits once the operand
precision is large, and rounding that 6-digit quotient again to 2 places can
round twice (0.004999995 -> 0.005000 -> 0.01). ``exact_ratio`` avoids this by
rounding in integer arithmetic on unscaled values, so the result never
depends on operand precision, partitioning or session settings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_MONEY = "decimal(38,6)"

# Operands are brought to this many fractional digits before dividing; every
# stored measure has at most six.
_OPERAND_SCALE = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_spend(spend="spend", clicks="clicks", cpc="cpc") -> Column:
    """Spend of a fact row: stored spend, or clicks x cpc when spend is NULL.

    NULL when spend is NULL and either clicks or cpc is NULL; a zero spend
    stays zero. The fallback is evaluated per row, before any summing.
    """
    spend, clicks, cpc = _col(spend), _col(clicks), _col(cpc)
    fallback = (clicks.cast("double") * cpc).cast(SUM_MONEY)
    return F.when(spend.isNull(), fallback).otherwise(spend.cast(SUM_MONEY))


def _unscaled(c: Column) -> Column:
    """The value times 10**6 as an integral decimal (exact for <= 6 decimals)."""
    return (c.cast("decimal(38,6)") * F.lit(10**_OPERAND_SCALE)).cast("decimal(38,0)")


def _floor_divide(x: Column, y: Column) -> Column:
    """Integer quotient of two non-negative integral decimals, y > 0.

    ``x - x % y`` is an exact multiple of ``y``, so the decimal division below
    is exact whatever scale Spark picks for it.
    """
    return ((x - x % y) / y).cast("decimal(38,0)")


def exact_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """SQL text of ``exact_ratio`` for two SQL expressions (e.g. column names)."""
    a = f"CAST(CAST(({numerator}) AS DECIMAL(38,6)) * {10**_OPERAND_SCALE} AS DECIMAL(38,0))"
    b = f"CAST(CAST(({denominator}) AS DECIMAL(38,6)) * {10**_OPERAND_SCALE} AS DECIMAL(38,0))"
    top = f"(CAST(abs({a}) * CAST({2 * 10**places} AS DECIMAL(20,0)) AS DECIMAL(38,0)) + abs({b}))"
    bottom = f"CAST(abs({b}) * CAST(2 AS DECIMAL(1,0)) AS DECIMAL(38,0))"
    q = f"CAST((({top} - {top} % {bottom}) / {bottom}) AS DECIMAL(38,0))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST(1 AS DECIMAL(1,0))" if not places else f"CAST(1E-{places} AS DECIMAL({places + 1},{places}))"
    value = f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{places}))"
    return f"(CASE WHEN {b} <> 0 THEN {value} END)"


def exact_ratio(numerator, denominator, places: int) -> Column:
    """round(numerator / denominator, places), exact, half away from zero.

    Returns DECIMAL(38, places); NULL if an operand is NULL or the
    denominator is zero. Operands are decimals or integers with at most six
    fractional digits, given as Columns or as SQL expressions (strings, for
    example column names); with two strings the whole ratio is one SQL
    expression, which keeps wide reports cheap to build.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(exact_ratio_sql(numerator, denominator, places))
    a = _unscaled(_col(numerator))
    b = _unscaled(_col(denominator))
    abs_a, abs_b = F.abs(a), F.abs(b)
    # round(a/b) = floor((2 * 10^p * |a| + |b|) / (2 * |b|)) / 10^p
    top = (abs_a * F.lit(2 * 10**places).cast("decimal(20,0)")).cast("decimal(38,0)") + abs_b
    bottom = (abs_b * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    q = _floor_divide(top.cast("decimal(38,0)"), bottom)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    value = (signed.cast("decimal(38,0)") * unit).cast(f"decimal(38,{places})")
    return F.when(b != 0, value)


def round_half_up(c, places: int) -> Column:
    """Round a decimal half away from zero to ``places`` digits."""
    return F.round(_col(c).cast("decimal(38,6)"), places).cast(f"decimal(38,{places})")


def double_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL for NULL operands or a zero divisor."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
