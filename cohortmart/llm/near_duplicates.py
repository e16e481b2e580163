"""Groups of near-duplicate texts by MinHash with tensored banding.

A text is the set of its distinct runs of five words (A-Z taken as a-z); a
shorter text is one run. Texts with a Jaccard similarity of at least 75 % are
linked, and linked texts form groups.

Usual banding computes rows x tables MinHash values. Here two collections of
BANDS bands each are computed, and every pair of a band of the first and one of
the second is a table key: BANDS**2 tables from 2 * BANDS * ROWS values. At a
similarity of 75 % two texts miss each other in all tables with a chance of 0.05 %,
at 85 % with less than one in 100,000.

Texts with equal sets are one class, so copies don't multiply the work. Within a
table key every class is compared with the smallest document id there, which joins up most
groups. Texts whose keys still hold several groups get finer keys, their rarest runs of words.
Under these they first meet the smallest id and one that a hash picks, then all texts that are
still in other groups, which finds every link between them. Every link is confirmed on the full sets.

A null or blank text has an empty set and is linked with nothing. A row without an
id is left alone. Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from .components import connected_components
from .staging import staged
from .words import Words, mix, word_blocks

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 10
ROWS = 2

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of k words, or of its one shorter run, and their bounds by text."""
    counts = np.diff(block.starts)
    first, bounds = block.window_starts(k)
    hashes = block.all_windows(k)[first]
    short = np.flatnonzero((counts > 0) & (counts < k))
    own = [block.all_windows(int(counts[i]))[block.starts[i]] if counts[i] > 1 else mix(block.hashes[block.starts[i] : block.starts[i] + 1])[0] for i in short]
    hashes = np.insert(hashes, bounds[short], np.array(own, np.uint64))
    sizes = np.diff(bounds)
    sizes[short] = 1
    return hashes, np.append(0, np.cumsum(sizes))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in word_blocks(texts, lower=True):
        hashes, bounds = shingles(block)
        for i in range(len(block)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()), StructField("bands", ArrayType(LongType()))]))
def signature(texts: pa.Array) -> pa.Array:
    """Size and 128-bit fingerprint of each text's set, and its bands."""
    sizes, prints, bands = [], [], []
    for block in word_blocks(texts, lower=True):
        hashes, bounds = shingles(block)
        for i in range(len(block)):
            own = np.unique(hashes[bounds[i] : bounds[i + 1]])
            sizes.append(len(own))
            prints.append((own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)))
        values = np.zeros((len(_FACTORS), len(block)), np.uint64)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for j, factor in enumerate(_FACTORS):
                values[j, full] = np.minimum.reduceat(hashes * factor, bounds[full])
        own = np.arange(2 * BANDS, dtype=np.uint64)[:, None]
        for row in values.reshape(2 * BANDS, ROWS, -1).swapaxes(0, 1):
            own = mix(own * np.uint64(31) + row)
        bands.append(own.T)
    flat = np.concatenate(bands) if bands else np.zeros((0, 2 * BANDS), np.uint64)
    prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, 2 * BANDS, dtype=np.int32)), pa.array(np.ascontiguousarray(flat).view(np.int64).ravel()))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), lists], ["n_shingles", "set_a", "set_b", "bands"])


@F.arrow_udf(BooleanType())
def similar(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the full sets of two texts are at least MIN_PERCENT alike."""
    found = []
    for a, b in zip(_sets(one), _sets(other), strict=True):
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(common > 0 and 100 * common >= MIN_PERCENT * (len(a) + len(b) - common))
    return pa.array(found, pa.bool_())


@F.arrow_udf(ArrayType(LongType()))
def runs(texts: pa.Array) -> pa.Array:
    """The set of each text."""
    return pa.array([own.view(np.int64) for own in _sets(texts)], pa.list_(pa.int64()))


def _table_keys(classes: DataFrame) -> DataFrame:
    """The table keys that documents of several classes share, with each of them."""
    first, second = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = classes.select("doc", F.explode(F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))).alias("key"))
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key")


def _alike_in_size(one: str, other: str) -> Column:
    """Whether sets of these sizes can be MIN_PERCENT alike at all."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * MIN_PERCENT


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets are alike."""
    found = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return staged(found.where(similar("text_a", "text_b")).select("a", "b"), "near-links")


def _grouped(keys: DataFrame, members: DataFrame | None) -> DataFrame:
    """The keys with the group each document is in so far."""
    if members is None:
        return keys.withColumn("component", F.col("doc"))
    return keys.join(members.toDF("doc", "_of"), "doc", "left").withColumn("component", F.coalesce("_of", "doc")).drop("_of")


def _pairs_under_keys(keys: DataFrame, sizes: DataFrame, hub: Column) -> DataFrame:
    """Each document with the one that `hub` picks under each of its keys, where their groups differ."""
    hubs = keys.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), hub.alias("hub")).where("_low < _high")
    met = keys.join(hubs, "key").where("component != hub.component").select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b")).distinct()
    return met.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b").where(_alike_in_size("n_a", "n_b")).select("a", "b")


def _within_reach(n: str, place: str, other: str) -> Column:
    """Whether a set of size `n` can be alike to one of size `other` if its first run that both hold is at `place`."""
    return (F.col(n) - F.col(place) + 1) * (100 + MIN_PERCENT) >= (F.col(n) + F.col(other)) * MIN_PERCENT


def _rare_keys(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Finer keys for texts whose table keys still hold several groups: their rarest runs of words, by size.

    Sets are read from their rarest run on, in an order that holds for all texts. The later the first
    run comes that two sets share, the fewer are left to share; how late it may come follows from both
    sizes. So a text first looks up the sizes that others under a run have, and takes a key for each
    of those within reach: large groups of loosely similar texts share few keys.
    """
    mixed = keys.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.count("*").alias("n")).where("_low < _high AND n > 2").select("key")
    open_docs = staged(keys.join(mixed, "key", "left_semi").select("doc", "component").distinct(), "open-texts")
    held = staged(open_docs.join(texts, "doc").select("doc", "component", runs("text").alias("runs")).dropDuplicates(["doc"]), "open-sets")
    each = held.select("doc", "component", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    often = each.groupBy("run").agg(F.count("*").alias("often"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    place = F.row_number().over(Window.partitionBy("doc").orderBy("often", "run"))
    rare = each.join(often, "run").withColumn("place", place).where(F.col("place") <= F.floor(F.col("n") * (100 - MIN_PERCENT) / 100) + 1)
    rare = staged(rare.where("_low < _high").select("run", "doc", "component", "n", "place"), "rare-runs")
    sizes = rare.groupBy("run", F.col("n").alias("size")).agg(F.min("place").alias("first"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    others = (F.col("component") != F.col("_low")) | (F.col("component") != F.col("_high"))
    near = rare.join(sizes, "run").where(_alike_in_size("n", "size") & others & _within_reach("n", "place", "size") & _within_reach("size", "first", "n"))
    key = F.xxhash64("run", F.least("n", "size"), F.greatest("n", "size")).alias("key")
    return staged(near.select(key, "doc", "n", "size"), "rare-keys")


def _pairs_on_rare_runs(keys: DataFrame) -> DataFrame:
    """All pairs of different groups under the same of the `_rare_keys`."""
    one = keys.select("key", "n", "size", F.col("doc").alias("a"), F.col("component").alias("of_a"))
    other = keys.select("key", F.col("size").alias("n"), F.col("n").alias("size"), F.col("doc").alias("b"), F.col("component").alias("of_b"))
    return one.join(other, ["key", "n", "size"]).where("of_a < of_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: its id, `n_shingles`, `component_id` (the smallest id
    of its group) and `kept` (whether that is its own)."""
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    sets = staged(texts.select("doc", signature("text").alias("s")).select("doc", "s.*"), "shingle-sets")
    classes = sets.where("n_shingles > 0 AND doc IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes = staged(classes, "classes")
    keys, sizes = staged(_table_keys(classes), "table-keys"), classes.select("doc", "n_shingles")
    # Rows that repeat an id belong together, whatever their texts.
    same = sets.where("n_shingles > 0 AND doc IS NOT NULL").join(classes.select("set_a", "set_b", F.col("doc").alias("low")), ["set_a", "set_b"])
    members = connected_components(same.where("low < doc").select("low", "doc"))
    own = F.struct("component", "doc")
    lowest, any_one = F.min_by(own, "doc"), F.max_by(own, F.xxhash64("doc", "key"))
    members = connected_components(members.union(_confirmed(_pairs_under_keys(_grouped(keys, members), sizes, lowest), texts)))
    rare = _rare_keys(_grouped(keys, members), texts)
    for hub in (lowest, any_one, None):
        groups = _grouped(rare, members)
        links = _confirmed(_pairs_on_rare_runs(groups) if hub is None else _pairs_under_keys(groups, sizes, hub), texts)
        if not links.isEmpty():
            members = connected_components(members.union(links))
    found = sets.join(members, F.col("doc") == F.col("node"), "left")
    component = F.coalesce("component", "doc")
    return found.select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))
