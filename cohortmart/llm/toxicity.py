"""Toxicity scores that see through disguised spelling.

A writer hides a word by look-alike characters ("1d10t"), stretched letters
("idiooot") or gaps ("i d i o t", "i.d.i.o.t"). That is a noisy channel: each character stands
for one of a few letters, a run of letters for one or two of them, and a gap between
single characters for a word break or for nothing. `Channel` finds the likeliest original
by Viterbi search over that lattice under a letter-trigram model. A word spelled in
letters alone has one path and stays as it is.

Restored words are looked up in a lexicon of whole words and word beginnings, which
also catch inflected forms. It is learned from labelled texts: of the features that are far
more frequent in toxic ones, each toxic text names the COVER most frequent that it holds, and
those that enough texts name are taken. The score is a logistic function of the summed weights.

All labelled texts count, for the letters, the lexicon and the logistic function; tasks count
their own texts and Spark adds up. What is collected is bounded by LEAST_SHARE and MOST_GRAMS,
however many texts there are. Null and empty texts get the score of a text without findings;
equal texts get equal scores, and texts of any length are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from heapq import nlargest
from itertools import chain
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .staging import staged

COVER = 3
#: A feature must be in so many toxic texts, in such a share of them, and so many times more frequent there.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 3, 1 / 2500, 30
#: Letter trigrams rarer than one in so many count as unseen.
MOST_GRAMS = 1_000_000
#: Words and counts that a task keeps in memory.
KNOWN_WORDS = 500_000
BEGINNINGS = (4, 5, 6)

#: Letters that digits and signs are used for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}

_EDGES = re.compile(r"^[^\w@$!|+€]+|[\W_]+$")
_PLAIN = re.compile(r"(?:([^\W\d_])(?!\1\1))*")
_SINGLE = r"(?:[^\W_]|[@$!|+€])"
_SPACED = re.compile(rf"(?<![^\W_]){_SINGLE}(?:[\s.,*~_-]{{1,3}}{_SINGLE}){{3,}}(?![^\W_])")
#: Part of every match of _SPACED, and quickly searched for.
_MAYBE_SPACED = re.compile(rf"[\s.,*~_-]{_SINGLE}[\s.,*~_-]{{1,3}}{_SINGLE}[\s.,*~_-]")
_GAPS = re.compile(r"[\s.,*~_-]+")


class Channel:
    """Restores words by a model of letters, given the counts of letter trigrams."""

    SWAP = log(0.05)

    def __init__(self, grams: dict[str, int]):
        self.grams, self.starts = Counter(grams), Counter()
        for gram, n in grams.items():
            self.starts[gram[:2]] += n

    def _log(self, before: str, letter: str) -> float:
        return log((self.grams[before + letter] + 0.1) / (self.starts[before] + 5))

    def restore(self, word: str, breaks: bool = False) -> str:
        """The likeliest original of a word or, with `breaks`, of letters that may be several words."""
        paths = {"  ": (0.0, None)}  # the best path to each pair of last letters, as a chain of its parts
        for run in re.finditer(r"(.)\1*", word):
            sign, n = run[1], len(run[0])
            options = [(x * k, self.SWAP * (x != sign) + self.SWAP * (k != n)) for x in LOOK_ALIKES.get(sign, sign) for k in ({1, 2} if n > 2 else {n})]
            if breaks and run.start():
                ended, chain = max(((score + self._log(last, " "), chain) for last, (score, chain) in paths.items()), key=lambda x: x[0])
                paths["  "] = ended, (chain, " ")
            following: dict[str, tuple[float, tuple | None]] = {}
            for last, (score, chain) in paths.items():
                for letters, cost in options:
                    state, total = last, score + cost
                    for x in letters:
                        total += self._log(state, x)
                        state = state[1] + x
                    if state not in following or total > following[state][0]:
                        following[state] = total, (chain, letters)
            paths = following
        chain, parts = max(((score + self._log(last, " "), chain) for last, (score, chain) in paths.items()), key=lambda x: x[0])[1], []
        while chain:
            chain, part = chain
            parts.append(part)
        return "".join(reversed(parts))


def _clean(word: str) -> str:
    """A word in lower case without marks around it."""
    word = word.lower()
    return word if word.isalpha() else _EDGES.sub("", word)


def restored(word: str, channel: Channel) -> str:
    """A word in lower case without marks around it, its disguise undone. Single characters with
    spaces between them may be several words."""
    if " " in word:
        return channel.restore(word.lower().replace(" ", ""), breaks=True) if any(c.isalpha() for c in word) else ""
    word = _clean(word)
    if _PLAIN.fullmatch(word) or not any(c.isalpha() for c in word):
        return word
    return channel.restore(word)


def features(words: str) -> list[str]:
    """The words, and the beginnings of each."""
    found = words.split()
    return found + [word[:n] + "*" for word in found for n in BEGINNINGS if len(word) > n]


def _words(text: str | None) -> list[str]:
    text = text or ""
    words = set(text.split())
    if _MAYBE_SPACED.search(text):
        words.update(_GAPS.sub(" ", x) for x in _SPACED.findall(text))
    return list(words)


class Model(NamedTuple):
    channel: Channel
    weights: dict[str, float]
    slope: float
    base: float


def _finder(channel: Channel, wanted: Collection[str]) -> Callable[[str], list[str]]:
    """A function that gives those features of a word that are among `wanted`."""
    heads = {f[: BEGINNINGS[0]] for f in wanted}

    def found(word: str) -> list[str]:
        low = word.lower()
        if low[: BEGINNINGS[0]] not in heads and low.isalpha() and len(set(low)) > len(low) - 2:
            return []  # letters alone, none stretched: nothing to restore
        return [f for f in features(restored(word, channel)) if f in wanted]

    return found


def _weigher(channel: Channel, weights: dict[str, float]) -> Callable[[str], float]:
    found = _finder(channel, weights)
    return lambda word: max([weights[f] for f in found(word)], default=0.0)


@F.arrow_udf(StringType())
def _word_lines(texts: pa.Array) -> pa.Array:
    """The words of each text, one a line."""
    return pa.array(["\n".join(_words(text.as_py())) for text in texts], pa.string())


def _lines(batch: pa.RecordBatch) -> Iterator[list[str]]:
    return (words.split("\n") if words else [] for words in batch["words"].to_pylist())


def _table(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["key", "n"])


def _letter_trigrams(words: Counter) -> Counter:
    """How often each trigram occurs in those words that are spelled in letters alone."""
    plain = [(f"  {w} ", n) for word, n in words.items() if " " not in word and _PLAIN.fullmatch(w := _clean(word))]
    if not plain:
        return Counter()
    letters = np.frombuffer("".join(w for w, _ in plain).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w, _ in plain])
    inside = np.ones(len(letters), bool)
    inside[np.cumsum(sizes) - 1] = inside[np.cumsum(sizes) - 2] = False  # the next word starts there
    grams, place = np.unique((letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[inside[:-2]], return_inverse=True)
    counts = np.bincount(place, np.repeat([n for _, n in plain], sizes)[inside])
    return Counter({"".join(chr(g >> k & 0x1FFFFF) for k in (42, 21, 0)): int(n) for g, n in zip(grams.tolist(), counts, strict=True)})


def _tally(texts: DataFrame, of_word: Callable[[str], list], taken: Callable[[Iterator], Iterable] = set) -> DataFrame:
    """Count, over all `texts`, what `taken` makes of all that `of_word` gives for the words of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = lru_cache(KNOWN_WORDS)(of_word), Counter()
        for batch in batches:
            for words in _lines(batch):
                found.update(taken(chain.from_iterable(map(known, words))))
            if len(found) > KNOWN_WORDS:
                yield _table(found)
                found.clear()
        yield _table(found)

    return texts.select("words").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _counts(tally: DataFrame, least: float = 0) -> dict[str, int]:
    return {r["key"]: r["n"] for r in tally.where(F.col("n") >= least).collect()}


def _letter_model(texts: DataFrame) -> Channel:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in batches:
            for own in _lines(batch):
                words.update(own)
            if len(words) > KNOWN_WORDS:
                yield _table(_letter_trigrams(words))
                words.clear()
        yield _table(_letter_trigrams(words))

    grams = staged(texts.select("words").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")), "letter-trigrams")
    return Channel(_counts(grams, (grams.agg(F.sum("n")).first()[0] or 0) / MOST_GRAMS))


def _lexicon(toxic: DataFrame, others: DataFrame, n_toxic: int, n_others: int, channel: Channel) -> dict[str, float]:
    """Weights of the chosen features. Only those frequent enough in toxic texts are looked up in the others."""
    least = max(LEAST_TEXTS, n_toxic * LEAST_SHARE)
    counts = _counts(_tally(toxic, lambda word: features(restored(word, channel))), least)
    elsewhere = _counts(_tally(others, _finder(channel, frozenset(counts))))
    ratio = {f: ((n + 0.5) / n_toxic) / ((elsewhere.get(f, 0) + 0.5) / max(1, n_others)) for f, n in counts.items()}
    strong = {f: (counts[f], len(f), f) for f, r in ratio.items() if r >= LEAST_RATIO}
    named = _tally(toxic, _finder(channel, strong), lambda own: nlargest(COVER, set(own), key=strong.get))
    return {f: log(ratio[f]) for f in _counts(named, least)}


def _fitted(toxic: dict[str, int], others: dict[str, int]) -> tuple[float, float]:
    """Logistic regression on summed weights, given how many texts have each sum."""
    sums = np.array([*toxic, *others], float)
    share = np.array([*toxic.values(), *others.values()]) / (sum(toxic.values()) + sum(others.values()))
    marks = np.arange(len(sums)) < len(toxic)
    slope, base = 1.0, 0.0
    for _ in range(300):  # the small penalty keeps separable classes finite
        error = share * (1 / (1 + np.exp(-np.clip(slope * sums + base, -30, 30))) - marks)
        slope -= 0.02 * ((error * sums).sum() + 1e-3 * slope)
        base -= 0.5 * error.sum()
    return slope, base


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from all rows of `docs` that `labels` marks with 0 or 1."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_doc"), (F.col(label) == 1).alias("toxic"))
    found = docs.select(doc_id, text).join(marked.hint("shuffle_hash"), F.col(doc_id) == F.col("_doc"))
    texts = staged(found.select("toxic", _word_lines(text).alias("words")), "labelled-words")
    toxic, others = texts.where("toxic"), texts.where("NOT toxic")
    n_toxic, n_others = toxic.count(), others.count()
    channel = _letter_model(texts)
    weights = _lexicon(toxic, others, n_toxic, n_others, channel) if n_toxic else {}
    if not weights:
        return Model(channel, weights, 1.0, log((n_toxic + 1e-6) / (n_others + 1e-6)))
    weigh = _weigher(channel, weights)
    summed = lambda part: _counts(_tally(part, lambda word: [weigh(word)], lambda own: [f"{sum(own):.2f}"]))
    return Model(channel, weights, *_fitted(summed(toxic), summed(others)))


@lru_cache(maxsize=1)
def _known(shared) -> dict[str, float]:
    """The weights of words seen by this worker."""
    return {}


def toxicity(spark: SparkSession, model: Model, text: Column | str) -> Column:
    """The probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        channel, weights, slope, base = shared.value
        known, weigh, out = _known(shared), _weigher(channel, weights), []
        for text in texts:
            words = _words(text.as_py())
            for w in words:
                if w not in known:
                    known[w] = weigh(w)
            total = sum([known[w] for w in words])
            out.append(1 / (1 + exp(-max(-30.0, min(30.0, slope * total + base)))))
            if len(known) > 1_000_000:
                known.clear()
        return pa.array(out, pa.float64())

    return score(text)
