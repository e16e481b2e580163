"""Merging campaigns and ads that are stored under several spellings of one name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.latest import key_complete
from ..operators.merge import touched_months
from ..plans.quality import name_variant_groups
from ..sources.warehouse import Warehouse
from .common import warehouse_from


def _moved_facts(wh: Warehouse, spec: schemas.TableSpec, moves: dict[str, DataFrame], months: list | None) -> DataFrame:
    """The table's rows under their surviving ids, with ``_moved``."""
    rows = wh.table(spec.name, months=months, arrivals=True).withColumn("_moved", F.lit(False))
    for id_col, pairs in moves.items():
        if id_col in spec.columns:
            rows = rows.join(pairs.toDF(id_col, "_new"), id_col, "left").withColumns(
                {id_col: F.coalesce("_new", id_col), "_moved": F.col("_moved") | F.col("_new").isNotNull()}
            ).drop("_new")
    return rows


def merge_names(wh: Warehouse) -> DataFrame:
    """Keep the lowest id of each group of spellings and move the facts of the others to it.

    Where a moved row meets others of the same complete key, the last written
    one stays. Returns each fact row moved or removed. All tables change in one step.
    """
    groups = wh.materialize(name_variant_groups({n: wh.table(n) for n in ("campaigns", "ads")}), "name-variants")
    pairs = groups.select("dimension", F.explode(F.slice("ids", F.lit(2), F.size("ids"))).alias("old"), F.col("ids")[0].alias("new"))
    moves = {f"{d}_id": pairs.filter(F.col("dimension") == d).select("old", "new") for d in ("campaign", "ad")}
    changes, staged = [], []
    for spec in schemas.FACTS:
        keys = list(spec.natural_key)
        months = touched_months(_moved_facts(wh, spec, moves, None).filter("_moved"))
        rows = _moved_facts(wh, spec, moves, months)
        complete = rows.filter(key_complete(keys))
        last = (
            complete.join(complete.filter("_moved").select(*keys).distinct(), keys, "left_semi")
            .groupBy(*keys).agg(F.max(F.struct("processing_timestamp", "id")).alias("_last"))
        )
        outcome = F.when(F.col("id") != F.col("_last.id"), F.lit("removed")).when(F.col("_moved"), F.lit("moved"))
        merged = wh.materialize(rows.join(last, keys, "left").select(*spec.columns, *schemas.ARRIVAL.fieldNames(), outcome.alias("outcome")), f"{spec.name}-renamed")
        if months:
            staged.append(wh.stage(spec.name, merged.filter("outcome IS NULL OR outcome = 'moved'"), "months", months))
        ad = F.col("ad_id") if "ad_id" in spec.columns else F.lit(None).cast("bigint")
        changes.append(merged.filter("outcome IS NOT NULL").select(
            F.lit(spec.name).alias("table_name"), "id", "campaign_id", ad.alias("ad_id"), "outcome"
        ))
    for spec in schemas.DIMENSIONS:
        gone = moves[spec.row_id].select(F.col("old").alias(spec.row_id))
        staged.append(wh.stage(spec.name, wh.table(spec.name).join(gone, spec.row_id, "left_anti")))
    wh.commit(staged)
    return reduce(DataFrame.unionByName, changes)


def merge_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return merge_names(warehouse_from(spark, folder, "merge-names"))
