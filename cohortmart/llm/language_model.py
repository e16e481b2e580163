"""Log-probabilities of texts under a log-bilinear neural language model.

The vocabulary follows the corpus: every word that makes up at least one in SHARE of its
tokens is an item of its own, so there are at most SHARE of them, whatever the size of the
corpus. Rarer words are grouped in items by how often they occur, and words never seen in
learning are one more; in such an item a word has its share of the corpus counts.

The network predicts an item from the CONTEXT items before it: it adds up their vectors,
each weighted by its place, and compares the sum first with the vector of every group of
items, then with those of the items in the group. A softmax over each makes the result a
true probability, and matrix products run over thousands of tokens at a time.

It is trained in numpy by noise-contrastive estimation on all learning texts. Each task
starts from the same weights and learns from its own texts; after each of EPOCHS passes the
tasks' weights are averaged by their numbers of tokens.

Counts of a large vocabulary don't fit in one task. Documents are dealt into blocks;
each block asks for the counts of its distinct words, once each, so a frequent word
costs one row per block. Words are known by 64-bit hashes.

A null or empty text is its end token alone. Repeated rows count as often as they occur.
Texts of any length are read whole. Of equally frequent words the one with the smaller hash comes first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .words import blocks, text_buffers, word_blocks

#: A word is an item of its own from one in SHARE tokens on, and from LEAST occurrences on.
SHARE = 1 << 17
LEAST = 5
CONTEXT = 3
DIMENSIONS = 24
EPOCHS = 1
RATE = 0.1
BATCH = 8192
#: Groups drawn against each batch of tokens in training, and items drawn from each of the tokens' groups.
GROUP_NOISE, ITEM_NOISE = 64, 16
#: Bytes of text in a block of documents, about.
BLOCK_TEXT = 16 << 20
#: Tokens learned from or scored at once, about; a longer text is taken by itself.
SCORED = 1 << 17
#: Stands for the end of a text among the words' hashes.
END = 0x656E64

#: The first items are words that occur 2**k times or more, by k, then unknown words.
UNKNOWN = 40
_INDEXED = "block long, doc long, learn boolean, at array<int>, hash long, n long"


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as places in their block's list of distinct words, and a row for each of those words."""
    task, count = TaskContext.get().partitionId() << 32, 0
    for batch in _gathered(batches):
        for first, stop in blocks(text_buffers(batch["text"])[1], BLOCK_TEXT):
            part = batch.slice(first, stop - first)
            found = [(np.diff(b.starts), b.hashes) for b in word_blocks(part["text"], lower=True)]  # the rest of a block is large
            sizes = np.concatenate([n for n, _ in found]) + 1
            ends = np.cumsum(sizes)
            tokens = np.full(ends[-1], END, np.uint64)
            tokens[np.delete(np.arange(len(tokens)), ends - 1)] = np.concatenate([h for _, h in found])
            distinct, at = np.unique(tokens, return_inverse=True)
            learn = np.repeat(part["learn"].to_numpy(zero_copy_only=False).astype(bool), sizes)
            n = np.bincount(at[learn], minlength=len(distinct))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(at.astype(np.int32)))
            yield _rows(task + count, len(part), doc=part["doc"], learn=part["learn"], at=lists)
            step = 100_000
            for i in range(0, len(distinct), step):
                own = pa.ListArray.from_arrays(pa.array(np.arange(len(distinct[i : i + step]) + 1, dtype=np.int32)), pa.array(np.arange(i, min(i + step, len(distinct)), dtype=np.int32)))
                yield _rows(task + count, len(own), at=own, hash=pa.array(distinct[i : i + step].view(np.int64)), n=pa.array(n[i : i + step]))
            count += 1


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least BLOCK_TEXT bytes, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_TEXT:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _rows(block: int, size: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "doc": pa.int64(), "learn": pa.bool_(), "at": pa.list_(pa.int32()), "hash": pa.int64(), "n": pa.int64()}
    columns["block"] = pa.array(np.full(size, block))
    return pa.RecordBatch.from_arrays([columns[k] if k in columns else pa.nulls(size, t) for k, t in kinds.items()], list(kinds))


class Bilinear(NamedTuple):
    """Vectors of items as context (the last is a text's begin), weights by place, and vectors of
    groups and of items as predictions, whose last value is a bias. Groups are equally long runs of items."""

    context: np.ndarray
    places: np.ndarray
    groups: np.ndarray
    items: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> Bilinear:
        """A network that gives each item its share of `counts` whatever the context."""
        size = math.isqrt(len(counts) - 1) + 1
        padded = np.zeros(-(-len(counts) // size) * size)
        padded[: len(counts)] = counts
        by_group = padded.reshape(-1, size).sum(1)
        biased = lambda share: np.column_stack([np.zeros((len(share), DIMENSIONS)), np.log(np.maximum(share, 1e-12))]).astype(np.float32)
        context = np.random.default_rng(0).normal(0, 0.3, (len(padded) + 1, DIMENSIONS)).astype(np.float32)
        return cls(context, np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT, np.float32), biased(by_group / by_group.sum()), biased(padded / np.maximum(np.repeat(by_group, size), 1e-12)))

    @property
    def group_size(self) -> int:
        return len(self.items) // len(self.groups)

    def hidden(self, before: np.ndarray) -> np.ndarray:
        """What the contexts add up to, and a 1 for the bias."""
        out = np.ones((len(before), DIMENSIONS + 1), np.float32)
        out[:, :-1] = sum(self.context.take(before[:, k], 0) * self.places[k] for k in range(CONTEXT))
        return out

    def log_probabilities(self, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of each item after those before it in its text."""
        hidden, size = self.hidden(contexts(items, starts, len(self.context) - 1)), self.group_size
        group = items // size
        out = _log_shares(hidden, self.groups, group)
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.groups) + 1))
        for g in np.flatnonzero(np.diff(ends)):
            rows = order[ends[g] : ends[g + 1]]
            out[rows] += _log_shares(hidden[rows], self.items[g * size : (g + 1) * size], items[rows] - g * size)
        return out


def _log_shares(hidden: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithms of the softmax over `vectors` at the chosen one of each row."""
    out = np.zeros(len(hidden), np.float32)
    for i in range(0, len(hidden), 8192):
        scores = hidden[i : i + 8192] @ vectors.T
        scores -= scores.max(1, keepdims=True)
        own = scores[np.arange(len(scores)), chosen[i : i + 8192]]
        out[i : i + 8192] = own - np.log(np.exp(scores, out=scores).sum(1))
    return out


def contexts(items: np.ndarray, starts: np.ndarray, begin: int) -> np.ndarray:
    """The CONTEXT items before each token; before a text stands `begin`."""
    place = np.arange(len(items)) - np.repeat(starts[:-1], np.diff(starts))
    out = np.full((len(items), CONTEXT), begin, np.int64)
    for k in range(CONTEXT):
        inside = np.flatnonzero(place > k)
        out[inside, k] = items[inside - k - 1]
    return out


class Trainer:
    """Fits a copy of a network by noise-contrastive estimation: it learns to tell each group and
    item from others drawn by their `counts`, which also drives its scores towards normalised ones."""

    def __init__(self, model: Bilinear, counts: np.ndarray):
        self.model, self.tokens, self.rng = Bilinear(*(w.copy() for w in model)), 0, np.random.default_rng(1)
        self.seen = Bilinear(*(np.ones_like(w) for w in model))
        start = Bilinear.untrained(counts)
        self.log_groups, self.log_items = start.groups[:, -1] + np.float32(math.log(GROUP_NOISE)), start.items[:, -1] + np.float32(math.log(ITEM_NOISE))
        self.sums = np.append(0, np.cumsum(np.append(counts, np.zeros(len(model.items) - len(counts)))))

    def learn(self, items: np.ndarray, starts: np.ndarray) -> None:
        model, size, rng = self.model, self.model.group_size, self.rng
        before = contexts(items, starts, len(model.context) - 1)
        low, high = self.sums[:-1:size], self.sums[size::size]
        for rows in np.array_split(rng.permutation(len(items)), -(-len(items) // BATCH)):
            rows = rows[np.argsort(items[rows])]
            own, target = before.take(rows, 0), items[rows]
            group, hidden = target // size, model.hidden(own)
            drawn = rng.choice(len(low), GROUP_NOISE, p=(high - low) / self.sums[-1])
            true = 1 - _sigmoid(np.einsum("nd,nd->n", hidden, model.groups.take(group, 0)) - self.log_groups[group])
            false = -_sigmoid(hidden @ model.groups[drawn].T - self.log_groups[drawn])
            back = true[:, None] * model.groups.take(group, 0) + false @ model.groups[drawn]
            self._step("groups", np.append(group, drawn), np.concatenate([true[:, None] * hidden, false.T @ hidden]))

            first = np.flatnonzero(np.append(True, np.diff(group)))  # tokens of a group share the items drawn from it
            spots = low[group[first], None] + rng.random((len(first), ITEM_NOISE)) * (high - low)[group[first], None]
            drawn = np.minimum(np.searchsorted(self.sums, spots, "right") - 1, len(model.items) - 1)
            slopes, moves = np.empty((len(first), ITEM_NOISE, DIMENSIONS + 1), np.float32), model.items.take(target, 0)
            true = 1 - _sigmoid(np.einsum("nd,nd->n", hidden, moves) - self.log_items[target])
            moves *= true[:, None]
            for i, (start, stop) in enumerate(zip(first.tolist(), [*first[1:].tolist(), len(rows)], strict=True)):
                vectors, within = model.items[drawn[i]], hidden[start:stop]
                false = -_sigmoid(within @ vectors.T - self.log_items[drawn[i]])
                slopes[i] = false.T @ within
                moves[start:stop] += false @ vectors
            back = (back + moves)[:, :-1]
            self._step("items", np.append(target, drawn), np.concatenate([true[:, None] * hidden, slopes.reshape(-1, DIMENSIONS + 1)]))
            inputs = [model.context.take(own[:, k], 0) for k in range(CONTEXT)]
            self._step("context", own.T.ravel(), np.concatenate([back * place for place in model.places]))
            self._step("places", np.arange(CONTEXT), np.stack([np.einsum("nd,nd->d", x, back) for x in inputs]))
        self.tokens += len(items)

    def _step(self, name: str, at: np.ndarray, slopes: np.ndarray) -> None:
        """Move the rows `at` of a weight along the sums of their slopes, less the more they have moved before."""
        weights, seen = getattr(self.model, name), getattr(self.seen, name)
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(at[order])))
        rows, total = at[order[first]], np.add.reduceat(slopes.take(order, 0), first)
        squares = seen.take(rows, 0) + total**2
        seen[rows] = squares
        weights[rows] += np.float32(RATE) * total / np.sqrt(squares)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _text_slices(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The values of about SCORED tokens of whole texts at a time, and the bounds of the texts among them."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy()
    for first, stop in blocks(offsets, SCORED):
        yield values[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]


#: Words that occur c times, c in item k, are numbered 2 * k, or 2 * k + 1 if c - 1 lies in the item before; others follow on.
_RARE = 2 * UNKNOWN


def _numbers(counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Numbers of words by count, or by rank where that isn't -1."""
    rare = 2 * np.minimum(np.frexp(counts)[1] - 1, UNKNOWN - 1) + (counts & (counts - 1) == 0)
    return np.where(ranks >= 0, _RARE + 1 + ranks, np.where(counts > 0, rare, _RARE)).astype(np.int32)


def _items(numbers: np.ndarray, learning: bool = False) -> np.ndarray:
    """Items of numbered words. In learning a word's own occurrence isn't counted, as in new texts."""
    rare = numbers >> 1
    if learning:
        rare = rare - (numbers & 1)
        rare = np.where(rare < 0, UNKNOWN, rare)
    return np.where(numbers < _RARE, rare, numbers - _RARE + UNKNOWN).astype(np.int64)


def _ranks(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each hash in `frequent`, or -1."""
    if not len(frequent):
        return np.full(len(hashes), -1)
    order = np.argsort(frequent)
    at = order[np.minimum(np.searchsorted(frequent, hashes, sorter=order), len(frequent) - 1)]
    return np.where(frequent[at] == hashes, at, -1)


def _trained(numbered: DataFrame, counts: np.ndarray) -> Bilinear:
    """The network after EPOCHS passes over all learning texts."""
    spark = numbered.sparkSession
    model = Bilinear.untrained(counts)
    texts = numbered.where("learn").select("words").coalesce(4 * spark.sparkContext.defaultParallelism)
    piece = 1024  # weights travel in pieces, so that no task holds those of all tasks

    for _ in range(EPOCHS):
        shared = spark.sparkContext.broadcast((tuple(model), counts))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            weights, counts = shared.value
            trainer = Trainer(Bilinear(*weights), counts)
            for batch in batches:
                for numbers, starts in _text_slices(batch["words"]):
                    trainer.learn(_items(numbers, learning=True), starts)
            if trainer.tokens:
                flat = np.concatenate([w.ravel() for w in trainer.model])
                bounds = np.append(np.arange(0, len(flat), piece), len(flat)).astype(np.int32)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, trainer.tokens)), pa.ListArray.from_arrays(bounds, flat)], ["at", "n", "w"])

        def average(parts: pa.Table) -> pa.Table:
            n, w = parts["n"].to_numpy(), parts["w"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
            return pa.table({"at": parts["at"][:1], "w": pa.array([(n / n.sum()) @ w], pa.list_(pa.float32()))})

        averaged = texts.mapInArrow(learn, "at int, n long, w array<float>").groupBy("at").applyInArrow(average, "at int, w array<float>").toArrow().sort_by("at")
        if len(averaged):
            flat = averaged["w"].combine_chunks().flatten().to_numpy()
            ends = np.cumsum([w.size for w in model])
            model = Bilinear(*(part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), model, strict=True)))
    return model


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: its id, `learn`, `n_tokens` (words and the end), `n_known` (of them
    in learning texts), `train_tokens`, `base_score` (log10 under smoothed word counts) and
    `score` (log10 under the model). Rows where `learn` is true are learned from."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    indexed = staged(texts.mapInArrow(_block_rows, _INDEXED), "word-index")
    asked = indexed.where("hash IS NOT NULL").select("hash", "block", F.col("at")[0].alias("at"), "n")
    counts = staged(asked.groupBy("hash").agg(F.sum("n").alias("c")).where("c > 0"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    least = max(LEAST, -(-total // SHARE))
    frequent = counts.where(F.col("c") >= least).orderBy(F.desc("c"), "hash").toArrow()  # SHARE rows at most
    rare = F.least(F.length(F.bin("c")) - 1, F.lit(UNKNOWN - 1)) * 2 + (F.col("c").bitwiseAND(F.col("c") - 1) == 0).cast("int")
    by_number = np.zeros(_RARE + 1)
    for r in counts.where(F.col("c") < least).groupBy(rare.alias("number")).agg(F.sum("c").alias("c")).collect():
        by_number[r.number] = r.c
    log_sizes = np.log10(np.maximum(by_number[0:_RARE:2] + by_number[1:_RARE:2], 1))  # of the items of rare words
    expected = np.bincount(_items(np.arange(_RARE + 1), learning=True), by_number) + 0.5
    frequencies = np.append(expected, frequent["c"].to_numpy())
    shared = spark.sparkContext.broadcast((frequent["hash"].to_numpy(), log_sizes))

    def number(documents: pa.Table, words: pa.Table) -> pa.Table:
        frequent, log_sizes = shared.value
        at, c, hashes = (words[k].to_numpy() for k in ("at", "c", "hash"))
        numbers, found, base, inside = np.zeros(len(at), np.int32), np.zeros(len(at), bool), np.zeros(len(at)), np.zeros(len(at))
        own = _numbers(c, _ranks(hashes, frequent))
        numbers[at], found[at], base[at] = own, c > 0, np.log10(c + 0.5)
        inside[at] = np.where(own < _RARE, np.log10(np.maximum(c, 1)) - log_sizes[np.minimum(own >> 1, UNKNOWN - 1)], 0)
        lists = documents["at"].combine_chunks()
        parts = [[np.add.reduceat(x[tokens], starts[:-1], dtype=np.float64) for x in (found, base, inside)] for tokens, starts in _text_slices(lists)]
        known, base, inside = (np.concatenate(x) for x in zip(*parts, strict=True))
        first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
        items = pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy() - first), pa.array(numbers[lists.values.to_numpy()[first:last]]))
        n = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        return pa.table({"doc": documents["doc"], "learn": documents["learn"], "n_tokens": n, "n_known": known.astype(np.int64), "base_score": base - n * np.log10(total + 0.5 * (distinct + 1)), "inside": inside, "words": items})

    answers = asked.join(counts, "hash", "left").select("block", "at", "hash", F.coalesce("c", F.lit(0)).alias("c"))
    documents = indexed.where("hash IS NULL").select("block", "doc", "learn", "at")
    numbered = documents.groupBy("block").cogroup(staged(answers, "word-answers").groupBy("block")).applyInArrow(
        number, "doc long, learn boolean, n_tokens long, n_known long, base_score double, inside double, words array<int>")
    numbered = staged(numbered, "numbered-texts")
    model = spark.sparkContext.broadcast(tuple(_trained(numbered, frequencies)))

    @F.arrow_udf("double")
    def log10_probability(words: pa.Array) -> pa.Array:
        network = Bilinear(*model.value)
        parts = [np.add.reduceat(network.log_probabilities(_items(numbers), starts), starts[:-1], dtype=np.float64) for numbers, starts in _text_slices(words)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]) / np.log(10))

    return numbered.select(F.col("doc").alias(doc_id), "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", (log10_probability("words") + F.col("inside")).alias("score"))
