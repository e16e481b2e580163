"""One entry point for writing a batch into a warehouse table.

``write_table(wh, name, df, method, upsert_on)`` with method

* ``"append"``: insert every row; the batch fails whole (nothing written)
  if a complete natural key repeats within it or already exists in the
  table, if a foreign key points at no dimension row, or if a lifeday is
  outside 1, 3, 7, 14;
* ``"replace"``: validate the batch the same way (except against the
  stored rows), then make it the whole table; an empty batch empties it;
* ``"upsert"``: merge on the ``upsert_on`` columns (required): matching rows
  get the supplied columns, others keep theirs; rows with a NULL key part
  are always inserted.

New rows get fresh ids; written rows get the load timestamp. An unknown
method raises ``NotImplementedError``; an upsert without keys ``ValueError``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.warehouse import Warehouse
from .ids import with_dense_ids
from .merge import touched_months, upsert
from .validate import store_checked

METHODS = ("append", "replace", "upsert")


def _order_cols(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Columns that number new rows deterministically: arrival position if present, else all columns."""
    if {"response_id", "pos"} <= set(df.columns):
        return df, ["response_id", "pos"]
    # Identical rows tie on the hash; they still get distinct ids, and which
    # of two identical rows gets which id cannot be observed.
    cols = [c for c in df.columns if c != "id"]
    return df.withColumn("_row_hash", F.xxhash64(*cols)), ["_row_hash"]


def write_table(
    wh: Warehouse,
    name: str,
    df: DataFrame,
    method: str = "append",
    upsert_on: list[str] | None = None,
    load_ts: datetime | None = None,
) -> None:
    if method not in METHODS:
        raise NotImplementedError(f"write method {method!r} is not supported; use one of {METHODS}")
    if method == "upsert" and not upsert_on:
        raise ValueError("an upsert needs the key columns to match on (upsert_on)")
    spec = schemas.SPECS[name]
    load_ts = load_ts or datetime.now(timezone.utc)
    dims = {dim: wh.table(dim) for _, dim, _ in spec.foreign_keys if wh.exists(dim)}
    store = lambda rows: wh.materialize(rows, f"{name}-write")

    if method == "upsert":
        batch, order = _order_cols(df)
        batch = store_checked(store, batch, spec, dims, ignore=("duplicate_key",))
        months = touched_months(batch) if "execution_date" in upsert_on else None
        if months == []:
            return
        stored = wh.table(name, months=months, arrivals=True)
        merged = upsert(stored, batch, spec, load_ts, wh.id_floor(name) + 1, tuple(order), keys=list(upsert_on))
        wh.commit([wh.stage(name, merged, "all" if months is None else "months", months)])
        return

    months = touched_months(df) if spec.partition_by_month else None
    rows = store_checked(store, df, spec, dims, wh.table(name, months=months) if method == "append" else None)
    if spec in schemas.FACTS:
        rows, order = _order_cols(rows)
        rows = with_dense_ids(rows.drop("id"), "id", order, wh.id_floor(name) + 1)
        rows = rows.withColumn("processing_timestamp", F.lit(load_ts).cast("timestamp"))
    if method == "append":
        wh.append(name, rows)
    else:
        wh.replace(name, rows)
