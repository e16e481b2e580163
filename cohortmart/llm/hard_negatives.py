"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of whole numbers, each component x as floor(256 x), so they
are exact. An anchor's positives are its highest-scoring other rows of its own label.
A positive with score p asks for the highest-scoring rows of other labels within
LOW_PERCENT to 100 percent of p. These windows overlap, but their upper limits split
all scores into disjoint slots. Each task keeps the best few rows of each slot
(a combiner), a second step those of all tasks, and one pass from the lowest slot up
joins each slot's rows to those below: the answer of every window.

Anchors go to the tasks in blocks of about ANCHORS, whatever their number; each block
reads the rows twice, for positives and for negatives.

Defined results: rows with a null id, label, vector or component, or a component
that is not finite, take no part. Ties go to the smaller id. Shorter vectors count as
filled up with zeros. Rows that repeat an id count each, but never for the anchor of
that id, which is judged by the least of its rows. A positive score below zero has an
empty window. Scores must stay under 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

SCALE = 256
LOW_PERCENT = 80
ANCHORS = 16384

#: Anchors scored at once in a task, and found rows after which a task keeps only the best.
SLICE, HELD = 512, 1 << 19

_FOUND = "anchor_id long, slot int, score long, vec_id long"


def whole_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """A row of `width` whole numbers for each vector."""
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * SCALE)
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width))
    if len(sizes) and (sizes == width).all():
        return values.reshape(out.shape)
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


class Best:
    """The k best rows of every anchor and slot seen so far; scores under `floor` are no longer wanted."""

    def __init__(self, k: int, n_anchors: int, n_slots: int):
        self.k, self.held, self.parts = k, 0, []
        self.floor = np.full((n_anchors, n_slots + 1), -np.inf)

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        wanted = score >= self.floor[anchor, slot]
        self.parts.append((anchor[wanted], slot[wanted], score[wanted].astype(np.int64), row[wanted]))
        self.held += int(wanted.sum())
        if self.held > HELD:
            self.parts = [(anchor, slot, score, row)] = [self.result()]
            full = np.flatnonzero((anchor[self.k - 1 :] == anchor[: len(anchor) - self.k + 1]) & (slot[self.k - 1 :] == slot[: len(slot) - self.k + 1]))
            self.floor[anchor[full], slot[full]] = score[full + self.k - 1]
            self.held = len(anchor) // 2  # so that what stays does not cause a sort each time

    def result(self) -> tuple[np.ndarray, ...]:
        """Columns anchor, slot, score and id."""
        anchor, slot, score, row = (np.concatenate(c) for c in zip(*self.parts)) if self.parts else (np.zeros(0, np.int64),) * 4
        order = np.lexsort((row, -score, slot, anchor))
        anchor, slot, score, row = anchor[order], slot[order], score[order], row[order]
        first = np.ones(len(anchor), bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])
        start = np.maximum.accumulate(np.where(first, np.arange(len(anchor)), 0))
        keep = np.arange(len(anchor)) - start < self.k
        return anchor[keep], slot[keep], score[keep], row[keep]


def _best_rows(rows: DataFrame, anchors: dict, k: int) -> DataFrame:
    """The k best rows for each anchor and slot: of its own label without `limits`, else of the others.

    `limits` holds each anchor's upper limits from high to low; a score is in slot i if it is within the first i of them only.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        ids, labels, vectors, limits = known["ids"], known["labels"], known["vectors"], known.get("limits")
        best = Best(k, len(ids), 0 if limits is None else limits.shape[1])
        for batch in batches:
            row_ids, row_labels = (np.asarray(batch.column(c)) for c in (0, 1))
            found = whole_vectors(batch.column(2), vectors.shape[1])
            for at in range(0, len(ids), SLICE):
                part = slice(at, at + SLICE)
                scores = vectors[part] @ found.T
                same = labels[part, None] == row_labels
                if limits is None:
                    a, r = np.nonzero(same & (ids[part, None] != row_ids) & (scores >= best.floor[part]))
                    slot = np.zeros(len(a), np.int64)
                else:
                    low = np.ceil(np.nanmin(limits[part], 1) * LOW_PERCENT / 100)
                    a, r = np.nonzero((scores >= low[:, None]) & (scores <= limits[part, :1]) & ~same)
                    slot = (scores[a, r][:, None] <= limits[part][a]).sum(1)
                best.add(a + at, slot, scores[a, r], row_ids[r])
        anchor, slot, score, row = best.result()
        yield pa.RecordBatch.from_arrays([pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(row)], ["anchor_id", "slot", "score", "vec_id"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, _FOUND)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _negatives(rows: DataFrame, block: DataFrame, n_positives: int, k: int) -> DataFrame:
    """The result for one block of anchors."""
    found = block.toArrow()
    vectors = found["embedding"].combine_chunks()
    anchors = {"ids": found["vec_id"].to_numpy(), "labels": found["label"].to_numpy(), "vectors": whole_vectors(vectors, max(np.asarray(vectors.value_lengths()), default=0))}
    positives = staged(_best_rows(rows, anchors, n_positives), "positives")

    # The upper limits of each anchor; anchors without a positive, or with negative ones only, have no window.
    top = positives.where("score >= 0").select("anchor_id", "place", "score").toArrow()
    limits = np.full((len(anchors["ids"]), n_positives), np.nan)
    order = np.argsort(anchors["ids"])
    at = order[np.searchsorted(anchors["ids"], top["anchor_id"].to_numpy(), sorter=order)]
    limits[at, top["place"].to_numpy() - 1] = top["score"].to_numpy()
    use = ~np.isnan(limits[:, 0])
    anchors = {name: values[use] for name, values in (anchors | {"limits": limits}).items()}

    slots = _best_rows(rows, anchors, k).groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "place", "score", "vec_id")).alias("found"))
    of_slot = lambda i: F.array_sort(F.filter("found", lambda x: x.slot == i))
    below = [F.array().cast("array<struct<slot:int,place:int,score:bigint,vec_id:bigint>>")]
    for i in range(n_positives, 0, -1):
        below.append(F.slice(F.concat(of_slot(i), below[-1]), 1, k))
    windows = slots.select("anchor_id", F.array(*reversed(below[1:])).alias("windows"))
    within = lambda x: x.score * 100 >= F.col("positive_score") * LOW_PERCENT
    asked = positives.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("place").alias("place"))
    answers = asked.join(windows, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(F.element_at("windows", F.col("place")), within)).alias("at", "negative"))
    return answers.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: str, n_positives: int = 5, k: int = 5) -> DataFrame:
    """Up to `k` hard negatives for each positive of each anchor.

    `rows` holds `vec_id`, `label` and `embedding`; `is_anchor` is a condition on them. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    anchors = staged(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    n_blocks = -(-anchors.count() // ANCHORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1)))
    done = [staged(_negatives(rows, anchors.where(block == i), n_positives, k), "hard-negatives") for i in range(n_blocks)]
    empty = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, done) if done else empty
