"""Keep a performance fact table current from the landed-record stream, at campaign or ad grain.

Each micro-batch is merged with the upsert rules: it is reduced to the last
arrival per key, new names are registered, and a stored row gives way only to a
record that arrived later (``requested_at``, then ``pos``). So the final table
equals one merge of the whole input whatever the batching.

Exactly once: names and facts of a micro-batch change in one step, and merging the same
records again changes nothing, not even for rows with a NULL key part. A batch that is
replayed after a stop therefore needs no record of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.decode import decode_records
from ..operators.latest import ARRIVAL_ORDER, latest_per_key
from ..plans.batches import PERFORMANCE_VALUES, name_keys, performance_rows
from ..plans.loads import map_ids, now_utc, register_names, stage_merge
from ..sources.warehouse import Warehouse
from .record_stream import record_stream, run_until_idle


def _needed(lod: str) -> list[str]:
    """What a merge reads of a decoded record; its text and cohort are not stored again."""
    return ["lod", "reject_reason", "bad_value", *name_keys(lod), "execution_date", *PERFORMANCE_VALUES, *ARRIVAL_ORDER]


def merge_micro_batch(wh: Warehouse, batch: DataFrame, requests: DataFrame, lod: str, tasks: int | None = None) -> None:
    """Merge the records of one grain into its performance facts."""
    spec = schemas.GRAIN_FACTS[lod][0]
    decoded = wh.materialize(decode_records(batch, requests, lod, tasks).select(*_needed(lod)), "stream-decoded")
    latest = wh.materialize(latest_per_key(performance_rows(decoded, lod), [*name_keys(lod), "execution_date"]), "stream-latest")
    names = {"campaigns": "campaign", "ads": "ad"}
    staged = {d.name: register_names(wh, d, latest.select(names[d.name])) for d in schemas.DIMENSIONS if names[d.name] in latest.columns}
    dims = {name: wh.after(s) for name, s in staged.items()}
    merged = stage_merge(wh, spec, wh.materialize(map_ids(latest, lod, dims["campaigns"], dims.get("ads")), "stream-batch"), now_utc())
    wh.commit([*staged.values(), *([merged] if merged else [])])


def stream_fact_upsert(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    requests: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    lod: str = "c",
    tasks: int | None = None,
) -> DataFrame:
    """Run the stream until the landed records are all merged; returns the fact table.

    ``tasks`` spreads each micro-batch over so many tasks before it is decoded.
    """
    requests = wh.materialize(requests, "requests")
    builder = record_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: merge_micro_batch(wh, batch, requests, lod, tasks)
    )
    run_until_idle(builder, checkpoint)
    return wh.table(schemas.GRAIN_FACTS[lod][0].name)
