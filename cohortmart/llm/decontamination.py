"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

Words are runs of characters other than ASCII punctuation, digits up to "/", white
space and controls, with A-Z taken as a-z. Every WINDOW consecutive words of an
item, or all words of a shorter one, are a pattern. Each document is scanned once
and its hits are mapped back to character offsets of the original text.

The patterns go to every task. At most MAX_WORDS item words make one automaton;
a larger benchmark is split by item into several, scanned one after another with
the same result. A null text or item has no words. Repeated items count once.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

WINDOW = 13
MAX_WORDS = 200_000
#: A document is contaminated if at least one in so many of its words is hit.
WORDS_PER_HIT = 20

#: Bytes as they count for matching: letters and digits in lower case, all else of ASCII as a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _plain(text: str | None) -> bytes:
    return (text or "").encode().translate(_PLAIN)


def item_patterns(item: str | None) -> set[str]:
    """An item's windows as one byte per character, with a space around each word."""
    words = _plain(item).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return {f" {' '.join(words[i : i + WINDOW])} " for i in range(max(1, len(words) - WINDOW + 1))} if words else set()


@lru_cache(maxsize=1)
def _automaton(patterns: Broadcast) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for pattern, items in patterns.value.items():
        built.add_word(pattern, (pattern.count(" ") - 1, items))
    built.make_automaton()
    return built


_HITS = StructType([StructField("n_words", LongType()), StructField("hits", ArrayType(IntegerType())), StructField("items", ArrayType(StringType()))])


def _scan(patterns: Broadcast, text: Column) -> Column:
    """Numbers of the words of a text that patterns cover, and the items these come from."""

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(patterns) if patterns.value else None
        out = []
        for text in texts:
            words = _plain(text.as_py()).split(b" ")
            words = [w for w in words if w]
            line = f" {b' '.join(words).decode('latin-1')} "
            found = list(automaton.iter(line)) if words and automaton else []
            hits, items = [], set()
            if found:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                covered = np.zeros(len(words), bool)
                for end, (size, own) in found:
                    last = int(np.searchsorted(gaps, end))
                    covered[last - size : last] = True
                    items.update(own)
                hits = np.flatnonzero(covered).tolist()
            out.append({"n_words": len(words), "hits": hits, "items": sorted(items)})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return scan(text)


@F.arrow_udf(ArrayType(StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())])))
def passages(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Character ranges in the original text from the first to the last word of each run of hits."""
    out = []
    for text, own in zip(texts, hits, strict=True):
        own, found = np.array(own.as_py() or [], np.int64), []
        if len(own):
            raw = np.frombuffer(_plain(text.as_py()), np.uint8)
            inside = np.concatenate([[False], raw != 32, [False]])
            begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
            chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
            runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
            found = [{"begin": int(chars[begin[r[0]]]), "end": int(chars[end[r[-1]]])} for r in runs]
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))


def _pattern_blocks(benchmark: DataFrame, item_id: str, text: str) -> list[Broadcast]:
    """The patterns with their items, in blocks of bounded size."""
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    n = 1 + size // (5 * MAX_WORDS)
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text)
    blocks = []
    for k in range(n):
        patterns: dict[str, tuple[str, ...]] = {}
        for name, item in items.where(F.pmod(F.xxhash64(item_id), F.lit(n)) == k).toLocalIterator():
            for pattern in item_patterns(item):
                patterns[pattern] = (*patterns.get(pattern, ()), name)
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(patterns))
    return blocks


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `n_hit`, `items` (ids as sorted strings), `passages` and `contaminated`."""
    blocks = _pattern_blocks(benchmark, item_id, item_text)
    added = ("n_words", "n_hit", "items", "passages", "contaminated")
    own = [c for c in docs.columns if c not in added]
    names = [f"_scan{k}" for k in range(len(blocks))]
    found = docs.select(*own, *[_scan(b, F.col(text)).alias(n) for b, n in zip(blocks, names, strict=True)])
    merged = lambda field: F.array_sort(F.array_distinct(reduce(F.concat, [F.col(f"{n}.{field}") for n in names])))
    found = found.select(*own, F.col(f"{names[0]}.n_words").alias("n_words"), merged("hits").alias("_hits"), merged("items").alias("items"))
    n_hit = F.size("_hits").cast("long")
    return found.select(*own, "n_words", n_hit.alias("n_hit"), "items", passages(text, "_hits").alias("passages"), ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"))
