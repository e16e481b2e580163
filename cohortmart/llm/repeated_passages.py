"""Removal of passages that an earlier document holds already, by seed and extend.

A passage repeats if its words stand in the same order in a document with a
smaller id; the shortest one that counts has WINDOW words.

Seeds: of the 5-word runs in each window the one with the least hash is its
anchor (winnowing), so equal windows have equal anchors, and a document has far
fewer anchors than words. Documents meet by the anchors that they share. Extension:
around shared anchors only, all windows on both sides are compared. Windows that
repeat and touch or overlap form one maximal repeat, which is cut.

Groupings keep the smallest and largest document id per hash, so passages in
millions of documents cost one row per task. A null text has no words; a row
without an id is left whole and gives no cause to cut others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .staging import staged
from .words import Words, word_blocks

WINDOW = 13
SEED = 5


def _window_anchors(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows in texts, the windows' anchors, and bounds by text."""
    first, bounds = block.window_starts(WINDOW)
    least = block.all_windows(SEED)
    span = WINDOW - SEED + 1
    have = 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[: max(len(least) - step, 0)], least[step:])
        have += step
    return first, least[first], bounds


def _lists(parts: list[np.ndarray]) -> pa.Array:
    sizes = np.append(0, np.cumsum([len(x) for x in parts])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)))


@F.arrow_udf(ArrayType(LongType()))
def anchors(texts: pa.Array) -> pa.Array:
    """The distinct anchors of each text."""
    found = []
    for block in word_blocks(texts):
        _, values, bounds = _window_anchors(block)
        found += [np.unique(values[bounds[i] : bounds[i + 1]]) for i in range(len(block))]
    return _lists(found)


def _rows(lists: pa.Array, first: int, n: int) -> list[np.ndarray]:
    ends = lists.offsets.to_numpy()[first : first + n + 1]
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@F.arrow_udf(ArrayType(LongType()))
def windows_around(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The distinct windows of each text that have one of its `shared` anchors."""
    found = []
    for block in word_blocks(texts):
        first, values, bounds = _window_anchors(block)
        hashes = block.all_windows(WINDOW)[first]
        for i, own in enumerate(_rows(shared, block.first_row, len(block))):
            part = slice(bounds[i], bounds[i + 1])
            found.append(np.unique(hashes[part][np.isin(values[part], own)]))
    return _lists(found)


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())]))
def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Each text without the words in its `repeated` windows; white space stays."""
    n_words, n_removed, kept = [], [], []
    for block in word_blocks(texts):
        first, bounds = block.window_starts(WINDOW)
        hashes = block.all_windows(WINDOW)[first]
        for i, own in enumerate(_rows(repeated, block.first_row, len(block))):
            n = int(block.starts[i + 1] - block.starts[i])
            raw = block.data[block.offsets[i] : block.offsets[i + 1]]
            removed = 0
            if len(own):
                edges = np.zeros(n + 1, np.int64)
                hit = np.flatnonzero(np.isin(hashes[bounds[i] : bounds[i + 1]], own))
                edges[hit] += 1
                edges[hit + WINDOW] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                removed = int(gone.sum())
                words = block.starts[i] + np.flatnonzero(gone)
                drop = np.zeros(len(raw) + 1, np.int64)
                drop[block.begin[words] - block.offsets[i]] += 1
                drop[block.end[words] - block.offsets[i]] -= 1
                raw = raw[np.cumsum(drop[:-1]) == 0]
            n_words.append(n)
            n_removed.append(removed)
            kept.append(raw.tobytes())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])


def _shared(hashes: DataFrame, repeats: Column) -> DataFrame:
    """By document, the list of its hashes that other documents hold too and where `repeats` is true."""
    held = hashes.groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    return hashes.join(held, "hash").where(repeats).groupBy("doc").agg(F.collect_set("hash").alias("hashes"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeats cut out of `text`, and with `n_words` (before the cut) and `n_removed`."""
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    seeds = staged(_shared(texts.select("doc", F.explode(anchors("text")).alias("hash")), F.lit(True)), "anchors")
    near = texts.join(seeds, "doc").select("doc", F.explode(windows_around("text", "hashes")).alias("hash"))
    repeated = staged(_shared(staged(near, "windows"), F.col("doc") > F.col("low")), "repeats")
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    found = docs.select(*own).join(repeated.toDF("_doc", "_hashes"), F.col(doc_id) == F.col("_doc"), "left")
    whole = found.withColumn("_cut", cut(text, F.coalesce("_hashes", F.array().cast("array<bigint>"))))
    return whole.select(*[F.when(F.col(text).isNotNull(), F.col("_cut.text")).alias(c) if c == text else F.col(c) for c in own], "_cut.n_words", "_cut.n_removed")
