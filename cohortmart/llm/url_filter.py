"""Verdicts for URLs from a list of hosts and paths.

A listed entry is a host, a path and a verdict. It fits a URL whose host is that
host or one of its subdomains and whose path starts with that path; the entry with
the longest host and path together wins, then the one with the longer host.

A URL has one possible key (host and path as one text) for each parent domain and
each listed path length. All keys are looked up in a blocked Bloom filter: eight
64-bit words hold all the bits of a key, one in each. What passes goes through an
exact join with the list, which removes false positives. The filter has at most
MAX_BLOCKS blocks of 64 bytes, so its size is bounded for a list of any length; a
list over some 17 million entries only sends more keys to the join.

Defined results: a URL that is null or has no `://` has an empty host and path and
fits nothing; equal URLs get equal verdicts; of entries repeated under one key the
least verdict counts; entries with a null field, or without a host, are left out. An
empty list gives every URL the default. URLs may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 19

#: The seed of Spark's xxhash64.
_SEED = 42


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_filter(keys: DataFrame, column: str = "key") -> np.ndarray:
    """The blocked Bloom filter of a text column; only its blocks reach the driver."""
    n_blocks = 1
    while n_blocks * KEYS_PER_BLOCK < keys.count() and n_blocks < MAX_BLOCKS:
        n_blocks *= 2
    h = F.xxhash64(column)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]
    blocks = keys.groupBy(F.shiftrightunsigned(h, 45).bitwiseAND(n_blocks - 1).alias("block")).agg(*[F.bit_or(b).alias(f"w{i}") for i, b in enumerate(bits)])
    out = np.zeros((n_blocks, WORDS), np.uint64)
    found = blocks.toArrow()
    out[found["block"].to_numpy()] = np.stack([found[f"w{i}"].to_numpy() for i in range(WORDS)], 1).view(np.uint64)
    return out


def may_contain(blocks: np.ndarray, keys: list[str]) -> np.ndarray:
    """Which keys may be in the filter; those that are in it always pass."""
    h = np.fromiter((xxhash.xxh64_intdigest(k.encode(), _SEED) for k in keys), np.uint64, len(keys))
    bits = np.uint64(1) << ((h[:, None] >> (np.uint64(6) * np.arange(WORDS, dtype=np.uint64))) & np.uint64(63))
    return ((blocks[(h >> np.uint64(45)).astype(np.int64) & (len(blocks) - 1)] & bits) == bits).all(1)


def url_keys(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """The keys under which a list can hold a URL: parent domains with beginnings of the path."""
    while host:
        yield from (host + path[:n] for n in lengths if n <= len(path))
        host = host.partition(".")[2]


def judge_urls(urls: DataFrame, listed: DataFrame, column: str = "url", default: str = "allow") -> DataFrame:
    """`urls` with `host`, `path`, `rule` (the entry's host and path, or null) and `verdict`.

    `listed` holds `host`, `path` and `verdict`. Columns of `urls` with those four names are replaced.
    """
    spark = urls.sparkSession
    entries = listed.where("host != '' AND path IS NOT NULL AND verdict IS NOT NULL").groupBy(
        F.concat("host", "path").alias("key"), F.length("host").alias("host_length")).agg(F.min("verdict").alias("verdict"), F.first(F.length("path")).alias("path_length"))
    lengths = spark.sparkContext.broadcast(sorted(r[0] for r in entries.select("path_length").distinct().collect()))
    blocks = spark.sparkContext.broadcast(build_filter(entries))

    @F.arrow_udf("array<string>")
    def possible_keys(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys = [list(url_keys(h, p, lengths.value)) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        passed = iter(may_contain(blocks.value, [k for ks in keys for k in ks]).tolist())
        return pa.array([[k for k in ks if next(passed)] for ks in keys], pa.list_(pa.string()))

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    split = urls.select(*kept, url_host(urls[column]).alias("host"), url_path(urls[column]).alias("path"))
    # Equal hosts and paths share their verdict, so each is looked up once.
    hits = split.select("host", "path").distinct().select("host", "path", F.explode(possible_keys("host", "path")).alias("key")).join(entries, "key")
    fits = (F.col("host").endswith(F.concat(F.lit("."), F.left("key", "host_length"))) | (F.col("host") == F.left("key", "host_length")))
    best = hits.where(fits).groupBy("host", "path").agg(F.max(F.struct(F.length("key"), "host_length", "key", "verdict")).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
