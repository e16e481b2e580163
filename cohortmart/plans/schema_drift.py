"""Fields of the delivered records that appear, vanish or change their type between runs.

A field is a path with a JSON type: ``$`` is the record, ``$.cost`` a key in it, ``$.metrics[]``
any element of an array. Each task counts the fields of its records per response,
so what is shuffled depends on the number of responses and fields, not of records.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(text)


def record_fields(text: str | None) -> set[tuple[str, str]]:
    """Every path of a record with its types; a record that is no JSON is ``$`` of type invalid."""
    try:
        todo = [("$", json.loads(text or "", parse_constant=_no_number, parse_int=float))]
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", x) for key, x in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", x) for x in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((response, *field) for response, text in zip(*(c.to_pylist() for c in batch.columns)) for field in record_fields(text))
        rows = [[*k, n] for k, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                         ["response_id", "path", "json_type", "records"])


def schema_drift(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Per grain and run, the fields that only this run ('new') or only the run before it ('gone') shows.

    ``records`` and ``first_response_id`` tell how many records of the run that has the field show it, and which response first.
    """
    counts = records.select("response_id", "record").mapInArrow(_count_fields, "response_id long, path string, json_type string, records long")
    field = ["lod", "path", "json_type"]
    fields = counts.join(requests.select("response_id", "source_date", "lod", "requested_at"), "response_id").groupBy("source_date", *field).agg(
        F.sum("records").alias("records"), F.min(F.struct("requested_at", "response_id")).alias("_first"))
    # A few rows per run: the runs of each grain in order, each with the next.
    runs = fields.select("lod", "source_date").distinct().withColumn("_next", F.lead("source_date").over(Window.partitionBy("lod").orderBy("source_date")))
    seen = Window.partitionBy(*field).orderBy("source_date")
    marked = fields.join(runs, ["lod", "source_date"]).withColumns({"_had": F.lag("_next").over(seen), "_has": F.lead("source_date").over(seen)})
    new = F.when(F.col("_had").isNull() | (F.col("_had") != F.col("source_date")), F.struct(F.col("source_date").alias("run"), F.lit("new").alias("change")))
    gone = F.when(F.col("_next").isNotNull() & (F.col("_has").isNull() | (F.col("_has") != F.col("_next"))), F.struct(F.col("_next").alias("run"), F.lit("gone").alias("change")))
    return marked.withColumn("_c", F.explode(F.array_compact(F.array(new, gone)))).select(
        F.col("_c.run").alias("source_date"), *field, F.col("_c.change").alias("change"), "records", F.col("_first.response_id").alias("first_response_id"))
