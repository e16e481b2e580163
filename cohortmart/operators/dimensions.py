"""Get-or-create maintenance of the campaign and ad dimensions.

Known names keep their ids; every new name gets an id above any id used
before. Names compare exactly (case, surrounding spaces and Unicode form
all matter). New names are found with a distinct (combined map-side, so a
hot name costs one row per task) and an anti join against the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ids import with_dense_ids


def new_names(names: DataFrame, dim: DataFrame, name_col: str) -> DataFrame:
    """Distinct non-NULL, non-empty names of ``names`` (one column) absent from ``dim``."""
    src = names.columns[0]
    cand = names.select(F.col(src).alias(name_col)).filter(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
    return cand.distinct().join(dim.select(name_col), name_col, "left_anti")


def register(dim: DataFrame, names: DataFrame, id_col: str, name_col: str, floor_id: int | None = None) -> DataFrame:
    """The dimension after get-or-create, with ``is_new``.

    ``floor_id`` is the highest id ever issued (for example, including ids of
    deleted rows), by default the current maximum; new ids start above it.
    """
    fresh = new_names(names, dim, name_col)
    start = (dim.agg(F.max(id_col)).first()[0] or 0 if floor_id is None else floor_id) + 1
    numbered = with_dense_ids(fresh, id_col, [name_col], start)
    return dim.select(id_col, name_col, F.lit(False).alias("is_new")).unionByName(
        numbered.select(id_col, name_col, F.lit(True).alias("is_new"))
    )
