"""SentencePiece encoding and decoding by a lattice of pieces.

A text is cut before each space, and every distinct word is segmented once per
batch: its substrings up to the longest piece's length are joined with the piece
table by hash, the matches are the edges of the word's lattice, and a fold over
the end positions keeps the best path to each (Viterbi). A character without a
piece becomes the pieces of its UTF-8 bytes.

A path's score is the sum of its pieces' log-probabilities. A model trained by
merges has only the rank of each piece; there Zipf's law stands in for the
probability. Its ids decode like any others, but a merge-based encoder can cut
words elsewhere.

Decoding gives back each text exactly, with white space and unknown characters. A
null text has no pieces and decodes to an empty one.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .words import blocks, mix, powers, text_buffers

SPACE = "▁"
#: Stands for that mark where a text itself holds it; no text can hold half a surrogate pair.
_LITERAL = "\ud800"
#: Cost of a character that only byte pieces can spell, beyond the least likely piece.
UNKNOWN_COST = 10.0
#: Words whose pieces a Python worker remembers.
CACHED_WORDS = 150_000
#: Words in one lattice, and bytes of text split into words at a time, about.
WORDS_AT_ONCE = 5_000
TEXT_AT_ONCE = 1 << 20


class Pieces(NamedTuple):
    """A vocabulary: the pieces and log-probabilities by id, and the first of the 256 byte pieces."""

    texts: list[str | None]
    scores: np.ndarray
    first_byte: int


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model file with byte pieces."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    normal = [p.type == p.NORMAL for p in model.pieces]
    scores = np.array([p.score for p in model.pieces], np.float64)
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        scores = -np.log(np.arange(len(scores)) + 1.0)
    first_byte = next(i for i, p in enumerate(model.pieces) if p.type == p.BYTE)
    return Pieces([p.piece if ok else None for p, ok in zip(model.pieces, normal, strict=True)], scores, first_byte)


_BASE = 0xD6E8FEB86659FD93


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash_sums(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(points)), out=sums[1:])
    return sums, powers(pow(_BASE, -1, 2**64), len(points) + 1)


def _by_length(pieces: Pieces) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Piece hashes, sorted, with their ids, by length."""
    out = {}
    for n in sorted({len(t) for t in pieces.texts if t}):
        ids = np.array([i for i, t in enumerate(pieces.texts) if t and len(t) == n], np.int32)
        sums, inverse = _hash_sums(_code_points([pieces.texts[i] for i in ids]))
        at = np.arange(len(ids)) * n
        hashes = (sums[at + n] - sums[at]) * inverse[at]
        order = np.argsort(hashes)
        out[n] = hashes[order], ids[order]
    return out


def segment(words: list[str], pieces: Pieces, tables: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The best path of pieces through each word."""
    points = _code_points(words)
    sizes = np.array([len(w) for w in words])
    sums, inverse = _hash_sums(points)
    start = np.append(0, np.cumsum(sizes))[:-1]
    into = np.arange(len(points)) - np.repeat(start, sizes)  # characters before each one in its word
    edges = np.full((max(tables) + 1, len(points)), -1, np.int32)  # by length and last character
    for n, (hashes, ids) in tables.items():
        last = np.flatnonzero(into >= n - 1)
        first = last - n + 1
        own = (sums[last + 1] - sums[first]) * inverse[first]
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        edges[n, last] = np.where(hashes[at] == own, ids[at], -1)
    scores = np.where(edges >= 0, pieces.scores[edges], -np.inf)
    scores[1] = np.where(edges[1] >= 0, scores[1], pieces.scores.min() - UNKNOWN_COST)
    best, step = np.zeros(len(points)), np.ones(len(points), np.int32)
    order = np.argsort(into, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(into[order])) + 1) if len(order) else []:
        # The first characters of all words, then their second ones, and so on.
        place = int(into[at[0]])
        sizes_here = np.arange(1, min(place + 1, len(edges) - 1) + 1)[:, None]
        before = np.where(sizes_here <= place, best[at - sizes_here], 0)
        totals = scores[sizes_here, at] + before
        choice = np.argmax(totals, axis=0)
        best[at], step[at] = totals[choice, np.arange(len(at))], choice + 1
    ends = np.zeros(len(points), bool)  # of the pieces on the best paths, followed back from the words' ends
    at = start + sizes - 1
    while len(at):
        ends[at] = True
        at = at[step[at] <= into[at]]
        at = at - step[at]
    at = np.flatnonzero(ends)
    ids, counts = edges[step[at], at], np.ones(len(at), np.int64)
    if (unknown := np.flatnonzero(ids < 0)).size:
        spelled = [chr(c).replace(_LITERAL, SPACE).encode() for c in points[at[unknown]]]
        counts[unknown] = [len(x) for x in spelled]
        ids = np.repeat(ids, counts)
        ids[ids < 0] = pieces.first_byte + np.frombuffer(b"".join(spelled), np.uint8)
    total = np.append(0, np.cumsum(counts))[np.append(np.searchsorted(at, start), len(at))].tolist()
    return [ids[a:b] for a, b in zip(total[:-1], total[1:], strict=True)]


class SentencePiece:
    """Encodes and decodes columns with the pieces of a model."""

    def __init__(self, spark: SparkSession, pieces: Pieces, cached_words: int = CACHED_WORDS):
        self._pieces = spark.sparkContext.broadcast(pieces)
        self._cached_words = cached_words

    def encode(self, text: Column | str) -> Column:
        """The piece ids of a text."""
        return _encode_with(self._pieces, self._cached_words)(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that piece ids spell."""
        return _decode_with(self._pieces)(ids)


@lru_cache(maxsize=1)
def _prepared(shared: Broadcast) -> tuple[dict, dict[str, bytes]]:
    """The join tables, and the pieces of words seen by this worker."""
    return _by_length(shared.value), {}


def _encode_with(shared: Broadcast, cached_words: int = CACHED_WORDS):
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        tables, known = _prepared(shared)
        out = []
        for first, stop in blocks(text_buffers(texts)[1], TEXT_AT_ONCE):
            if len(known) > cached_words:
                known.clear()
            lines = [text.split(" ") if text else [] for text in texts.slice(first, stop - first).to_pylist()]
            new = list({w for words in lines for w in words if w not in known})
            for i in range(0, len(new), WORDS_AT_ONCE):
                part = new[i : i + WORDS_AT_ONCE]
                found = segment([SPACE + w.replace(SPACE, _LITERAL) for w in part], shared.value, tables)
                known.update((w, ids.tobytes()) for w, ids in zip(part, found, strict=True))
            out += [b"".join([known[w] for w in words]) for words in lines]
        ends = np.append(0, np.cumsum([len(x) // 4 for x in out])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), np.int32)))

    return encode


def _decode_with(shared: Broadcast):
    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        pieces = shared.value
        spelled = [(t or "").replace(SPACE, " ").encode() for t in pieces.texts]
        spelled[pieces.first_byte : pieces.first_byte + 256] = [bytes([b]) for b in range(256)]
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        texts = [b"".join([spelled[i] for i in flat[a:b].tolist()])[1:].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array(texts, pa.string())

    return decode
