"""Constraint checks the Parquet tables do not enforce themselves.

The rules are conditions on the rows of a batch. They are counted in the pass that stores
the batch, so checking it takes no action of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..schemas import LIFEDAYS, TableSpec
from .latest import key_complete


class ConstraintViolation(ValueError):
    """A batch breaks a table rule; nothing was written."""


def flag_violations(batch: DataFrame, spec: TableSpec, dims: dict[str, DataFrame], stored: DataFrame | None = None) -> tuple[DataFrame, dict[str, Column]]:
    """The batch with what its rules need to know, and for each rule the condition of a row that breaks it.

    The rules are a unique key (within the batch and, if given, against ``stored`` rows), references to ``dims`` and the lifeday.
    """
    rows, rules = batch, {}
    keys = [k for k in spec.natural_key if k in batch.columns]
    if keys and len(keys) == len(spec.natural_key):
        # Rows with a NULL key part break no key; their own hash scatters them.
        loose = F.when(~key_complete(keys), F.xxhash64(*batch.columns))
        rows = rows.withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(*keys, loose)))
        rules["duplicate_key"] = key_complete(keys) & (F.col("_same_key") > 1)
        if stored is not None:
            known = stored.filter(key_complete(keys)).select(*keys, F.lit(True).alias("_stored_key")).distinct()
            rows = rows.join(known, keys, "left")
            rules["duplicate_key"] |= F.col("_stored_key").isNotNull()
    for column, dim, dim_id in spec.foreign_keys:
        if dims.get(dim) is not None and column in batch.columns:
            known = dims[dim].select(F.col(dim_id).alias(column), F.lit(True).alias(f"_known_{column}"))
            rows = rows.join(known, column, "left")
            rules[f"foreign_key:{column}"] = F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()
    if "lifeday" in batch.columns:
        rules["lifeday"] = F.col("lifeday").isNotNull() & ~F.col("lifeday").isin(*LIFEDAYS)
    return rows, rules


def _counts(rules: dict[str, Column]) -> list[Column]:
    return [F.sum(F.when(broken, 1).otherwise(0)).alias(name) for name, broken in rules.items()]


def check_batch(batch: DataFrame, spec: TableSpec, dims: dict[str, DataFrame]) -> list[str]:
    """Names of the rules a batch breaks (unique key, foreign keys, lifeday)."""
    rows, rules = flag_violations(batch, spec, dims)
    found = rows.agg(*_counts(rules)).first()
    return [name for name in rules if found[name]]


def store_checked(
    store: Callable[[DataFrame], DataFrame], batch: DataFrame, spec: TableSpec, dims: dict[str, DataFrame],
    stored: DataFrame | None = None, ignore: tuple[str, ...] = (),
) -> DataFrame:
    """What ``store`` makes of the batch; the pass that stores it also counts the rows that break a rule.

    Raises ``ConstraintViolation`` if there are any, before a table has changed.
    """
    rows, rules = flag_violations(batch, spec, dims, stored)
    rules = {name: broken for name, broken in rules.items() if name not in ignore}
    seen = Observation()
    out = store((rows.observe(seen, *_counts(rules)) if rules else rows).select(*batch.columns))
    broken = {name: n for name, n in seen.get.items() if n} if rules else {}
    if broken:
        raise ConstraintViolation(f"{spec.name}: rows of the batch break {broken}; nothing written")
    return out
