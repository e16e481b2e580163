"""Merging a batch into a stored fact table: upsert, append and replace.

Upsert semantics: a batch row whose natural key has no NULL part and
matches a stored row replaces all of that row's measures (NULLs included)
and keeps its id, unless it came from a later record; every other batch row is inserted
with a new id. Rows with a NULL key part match only the row of the same record.
Inserted and updated rows take the load timestamp; other stored rows are untouched.

Only the months the batch touches are read and rewritten: every fact key
contains the date, so a row never changes month, and the stored table is
partitioned by month. The merge itself is one full outer join on the
natural key between the batch and those months. Every batch row gets a new
id before the join and uses it only if it is inserted, so ids can have gaps.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ARRIVAL, TableSpec
from .ids import with_dense_ids
from .latest import key_complete


def touched_months(batch: DataFrame) -> list:
    """Distinct months of the batch's dates (a short list of partition values)."""
    rows = batch.select(F.trunc("execution_date", "month").alias("m")).distinct().collect()
    return [r["m"] for r in rows]


def _arrival(df: DataFrame) -> DataFrame:
    """``df`` with its arrival as one column, NULL where it is not known."""
    fields = ARRIVAL.fieldNames()
    if not set(fields) <= set(df.columns):
        return df.withColumn("_arrival", F.lit(None).cast(ARRIVAL))
    known = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARRIVAL.fields])
    return df.withColumn("_arrival", F.when(F.col("requested_at").isNotNull(), known))


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    load_ts: datetime,
    id_start: int,
    order: tuple[str, ...] = ("response_id", "pos"),
    keys: list[str] | None = None,
    null_keys: str = "distinct",
    keep_old: bool = False,
) -> DataFrame:
    """Merged rows (stored rows of the touched months plus the batch) and what became of them.

    ``batch`` holds the key, the measures to write and ``order`` columns that
    identify each row (used to number inserted rows deterministically).
    Measures the batch leaves out keep their stored values on update and are
    NULL on insert. ``keys`` defaults to the table's natural key. With
    ``null_keys="match"`` NULL key parts match each other (null-safe
    equality), which makes reloading the same batch fully idempotent.

    Where both sides know their arrival (``ARRIVAL`` columns), a stored row gives way
    only to a later one, and a row with a NULL key part meets the row stored for
    the same record; so records may be merged late, repeatedly and in any order.

    Returns the table's columns, the arrival, ``was_updated`` and ``was_inserted``; with
    ``keep_old`` also ``old``, the measures that an update replaced.
    """
    if null_keys not in ("distinct", "match"):
        raise ValueError("null_keys must be 'distinct' or 'match'")
    keys = list(keys or spec.natural_key)
    measures = [c for c in spec.columns if c not in ("id", "processing_timestamp", *keys)]
    supplied = [m for m in measures if m in batch.columns]

    def record(a: F.Column, b: F.Column) -> list:
        # Tells rows with a NULL key part apart, which also scatters them over the join's tasks.
        loose = ~key_complete(keys) if null_keys == "distinct" else F.lit(False)
        return [F.when(loose, c).otherwise(F.lit(0)).cast("bigint").alias(n) for c, n in ((a, "_record"), (b, "_place"))]

    known = F.col("_arrival").isNotNull()
    s = _arrival(stored).select(
        "id", *keys, *measures, "processing_timestamp", "_arrival",
        *record(F.when(known, F.col("_arrival.response_id")).otherwise(F.col("id")), F.when(known, F.col("_arrival.pos")).otherwise(F.lit(-1))),
    )
    numbered = _arrival(with_dense_ids(batch, "_new_id", list(order), id_start))
    b = numbered.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[(F.col(m) if m in supplied else F.lit(None).cast(spec.schema[m].dataType)).alias(f"_b_{m}") for m in measures],
        "_new_id", F.col("_arrival").alias("_b_arrival"),
        *record(F.when(known, F.col("_arrival.response_id")).otherwise(F.col("_new_id")), F.when(known, F.col("_arrival.pos")).otherwise(F.lit(-2))),
    ).withColumnsRenamed({"_record": "_k_record", "_place": "_k_place"})
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("_record") == F.col("_k_record"), F.col("_place") == F.col("_k_place")]
    joined = s.join(b, reduce(and_, same), "full_outer")
    in_batch, in_stored = F.col("_new_id").isNotNull(), F.col("id").isNotNull()
    later = F.coalesce(F.col("_b_arrival") > F.col("_arrival"), F.lit(True))
    joined = joined.withColumn("_wins", in_batch & (~in_stored | later))
    wins = F.col("_wins")
    return joined.select(
        F.coalesce("id", "_new_id").alias("id"),
        *[F.when(in_stored, F.col(k)).otherwise(F.col(f"_k_{k}")).alias(k) for k in keys],
        *[F.when(wins & F.lit(m in supplied), F.col(f"_b_{m}")).otherwise(F.col(m)).alias(m) for m in measures],
        F.when(wins, F.lit(load_ts).cast("timestamp")).otherwise(F.col("processing_timestamp")).alias("processing_timestamp"),
        *[F.when(wins, F.col("_b_arrival")[c]).otherwise(F.col("_arrival")[c]).alias(c) for c in ARRIVAL.fieldNames()],
        (wins & in_stored).alias("was_updated"),
        (wins & ~in_stored).alias("was_inserted"),
        *([F.when(wins & in_stored, F.struct(*measures)).alias("old")] if keep_old else []),
    )


def assign_new_ids(batch: DataFrame, id_start: int, order: tuple[str, ...] = ("response_id", "pos")) -> DataFrame:
    return with_dense_ids(batch, "id", list(order), id_start)
