"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is the product of
its letters' vectors, each rotated by its distance from the n-gram's end, so order
matters; a text is the sum of its n-grams, and a language the sum of its texts. A
text has the language whose vector has the highest cosine with its own.

Letters are those of Unicode in lower case; all else counts as a space. Each letter's
vector is drawn when a worker first meets it, from a seed that is the letter itself, so
all workers agree. Profiles are centred on their mean, which takes away what languages
have in common.

All learning texts count. Each task adds up a vector per language, so what is
shuffled and collected grows with the languages, not with the texts. A text that is
null or has no letter gets UNKNOWN and the score 0. Between languages with the same
cosine the first by name wins. Repeated rows count as often as they occur. Texts of
any length are read whole, a bounded number of n-grams at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
DIMENSIONS = 512
GRAM = 3


class Letters:
    """Numbers letters in the order they are met; 0 is the space. `vectors` holds each one's
    vector behind its own last GRAM - 1 values, so that a rotated vector is a plain slice."""

    def __init__(self):
        self.numbers = np.full(0x110000, -1, np.int32)  # by code point; -1: not met yet
        self.vectors, self.met = np.empty((64, DIMENSIONS + GRAM - 1), np.int8), 0
        self._add(" ")

    def _add(self, letter: str) -> int:
        own = np.random.default_rng(ord(letter)).choice(np.array([-1, 1], np.int8), DIMENSIONS)
        if self.met == len(self.vectors):
            self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
        self.vectors[self.met] = np.append(own[1 - GRAM :], own)
        self.numbers[ord(letter)] = self.met
        self.met += 1
        return self.met - 1

    def of(self, text: str) -> np.ndarray:
        """The numbers of a text's characters."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        out = self.numbers[codes]
        if (new := np.unique(codes[out < 0])).size:
            for code in new.tolist():
                low = chr(code).lower()[0] if chr(code).isalpha() else " "
                self.numbers[code] = self.numbers[ord(low)] if self.numbers[ord(low)] >= 0 else self._add(low)
            out = self.numbers[codes]
        return out

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """The vectors of n-grams, each a row of GRAM numbers."""
        out = self.vectors[numbers[:, -1], GRAM - 1 :]
        for k in range(1, GRAM):
            out *= self.vectors[:, GRAM - 1 - k : GRAM - 1 - k + DIMENSIONS][numbers[:, -1 - k]]
        return out


@lru_cache(maxsize=1)
def _letters() -> Letters:
    """The letters met by this worker."""
    return Letters()


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, and whether it has a letter."""
    letters = _letters()
    out, lettered = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        own = letters.of(text.as_py() or "").astype(np.int64)
        own = np.concatenate([[0], own[(own > 0) | (np.append(1, own[:-1]) > 0)], [0]])  # one space for many
        lettered[i] = own.any()
        if lettered[i] and len(own) >= GRAM:
            key = own[: len(own) - GRAM + 1]
            for k in range(1, GRAM):
                key = key << 20 | own[k : len(own) - GRAM + 1 + k]  # there are fewer than 2**20 letters
            found, counts = np.unique(key, return_counts=True)
            for part in range(0, len(found), 4096):
                numbers = found[part : part + 4096, None] >> 20 * np.arange(GRAM)[::-1] & (1 << 20) - 1
                out[i] += counts[part : part + 4096].astype(np.float32) @ letters.grams(numbers).astype(np.float32)
    return out, lettered


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The vector of each language in `docs`; rows without text or language don't count."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                for name, vector in zip(part["lang"].to_pylist(), _unit(text_vectors(part["text"])[0]), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "at": pa.array(range(DIMENSIONS), pa.int32()), "value": total})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    parts = known.mapInArrow(add_up, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = parts.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("v")).select("lang", "v.value").collect()
    return {r.lang: np.array(r.value) for r in sorted(rows, key=lambda r: r.lang)}


def language_of(spark: SparkSession, languages: dict[str, np.ndarray], text: Column | str) -> Column:
    """A struct of `lang` and `score`, which is 1 where a text's vector equals the language's."""
    names = list(languages)
    profiles = _unit(np.array([languages[n] for n in names]).reshape(-1, DIMENSIONS))
    centre = profiles.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS)
    shared = spark.sparkContext.broadcast((names, _unit(profiles - centre).astype(np.float32), centre.astype(np.float32)))

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def find(texts: pa.Array) -> pa.Array:
        names, profiles, centre = shared.value
        langs, scores = [], []
        for first in range(0, len(texts), 500):
            vectors, lettered = text_vectors(texts.slice(first, 500))
            if not names:
                lettered[:] = False
            cosines = _unit(_unit(vectors) - centre) @ profiles.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(1)
            langs += [names[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
            scores.append(np.where(lettered, np.clip((1 + cosines.max(1)) / 2, 0, 1), 0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], ["lang", "score"])

    return find(text)
