"""Names to surrogate ids.

A left join: the planner broadcasts the dimension if its measured size allows.
Otherwise adaptive execution splits the batch side of a name that holds a large
share of the rows, so no task gets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_ids(batch: DataFrame, name_col: str, dim: DataFrame, dim_name_col: str, id_col: str) -> DataFrame:
    """``batch`` with ``id_col`` from ``dim`` (NULL when the name is NULL or unknown)."""
    return batch.join(dim.select(F.col(dim_name_col).alias(name_col), id_col), name_col, "left")
