"""Token ids of a corpus in binary files with Elias-Fano document boundaries.

A token file is one array of little-endian ids, of 16 bits if the vocabulary
allows it. Beside it lies an index: the documents' ids and the ends of their
tokens, two rising sequences in Elias-Fano form. That takes about 2 + log2(tokens
per document) bits for a boundary instead of 64, and `EliasFano.select` finds the
i-th one without unpacking the others.

`write_token_files` sorts documents by id over range partitions, each of which
streams its tokens to a file of its own. File names are unique for each attempt
and the manifest lists those of the tasks that succeeded, so a lost executor or a
repeated task leaves no trace in the result. `read_token_files` reads them back.

A null text is empty and gets only the end id. Documents without an id come first;
equal ids stay side by side.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

_POPCOUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """A sequence of integers from 0 on that never falls, as packed low bits and a
    bitmap of the high parts in unary, with the count of ones before every SAMPLE bytes."""

    SAMPLE = 64

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.width, self.low, self.high = n, width, low, high
        ones = np.append(0, np.cumsum(_POPCOUNT[high], dtype=np.int64))
        self.before = ones[:: self.SAMPLE]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        place = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(place[-1]) // 8 + 1 if n else 0, np.uint8)
        np.bitwise_or.at(high, place >> 3, (1 << (place & 7)).astype(np.uint8))
        return cls(n, width, low, high)

    def _lows(self, first: int, stop: int) -> np.ndarray:
        if not self.width:
            return np.zeros(stop - first, np.uint64)
        begin = first * self.width
        bits = np.unpackbits(self.low[begin >> 3 : (stop * self.width + 7) >> 3], bitorder="little")[begin & 7 :][: (stop - first) * self.width]
        return (bits.reshape(-1, self.width).astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        part = np.flatnonzero(np.unpackbits(self.high[block * self.SAMPLE : (block + 1) * self.SAMPLE], bitorder="little"))
        high = block * self.SAMPLE * 8 + int(part[i - self.before[block]]) - i
        return (high << self.width) | int(self._lows(i, i + 1)[0])

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        return (high.astype(np.uint64) << np.uint64(self.width)) | self._lows(0, self.n)

    def write(self, out) -> None:
        out.write(np.array([self.n, self.width, len(self.low), len(self.high)], "<u8").tobytes() + self.low.tobytes() + self.high.tobytes())

    @classmethod
    def read(cls, source) -> EliasFano:
        n, width, low, high = np.frombuffer(source.read(32), "<u8").tolist()
        return cls(n, width, np.frombuffer(source.read(low), np.uint8), np.frombuffer(source.read(high), np.uint8))


class _Spelled(dict):
    """Each character as the characters that stand for its bytes."""

    def __init__(self, byte_level):
        self._byte_level = byte_level

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self._byte_level.pre_tokenize_str(chr(code))[0][0]
        return spelled


class WordEncoder:
    """Encodes whole texts with a tokenizer that cuts at white space, and remembers words.

    `letters_apart` says that the tokenizer also cuts between letters and marks, spells
    bytes as characters and ends each piece alone; then a run of letters goes straight to its
    merge model, which gives the same ids many times faster than a whole encoding.
    """

    REMEMBERED = 1_000_000
    _LETTERS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        apart = self.tokenizer.pre_tokenizer.pre_tokenize_str("ab!") if self.tokenizer.pre_tokenizer else []
        self.letters_apart = [x for x, _ in apart] == ["ab", "!"]
        self._spelled = _Spelled(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self._merge = self.tokenizer.model.tokenize
        self._code = "H" if self.type.itemsize == 2 else "I"
        self._known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        found = self._LETTERS.fullmatch(text) if self.letters_apart else None
        if not found:
            return self._whole(text)
        letters, marks = found.groups()
        if marks:
            if not letters.isascii() and not self.tokenizer.normalizer.normalize_str(letters).isalpha():
                return self._whole(text)  # a combining mark that comes out of a letter stays with the marks after it
            return b"".join([self._remembered(x.encode()) for x in (letters, marks)])
        if not letters.isascii():
            if letters != letters.lower() or not is_normalized("NFC", letters):
                letters = self.tokenizer.normalizer.normalize_str(letters)
            if not letters.isalpha():
                return self._whole(text)
            letters = letters.translate(self._spelled)
        return array(self._code, [t.id for t in self._merge(letters)]).tobytes()

    def _remembered(self, word: bytes) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = self._known[word] = self._ids(word)
        return ids

    def _whole(self, text: str) -> bytes:
        return array(self._code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        known = self._known
        if len(known) > self.REMEMBERED:
            known.clear()
        words = (text or "").encode().lower().split()  # lowers A-Z only
        for word in words:
            if word not in known:
                self._remembered(word)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(tokenizer_file)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


MANIFEST = "shard int, file string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the files and return their manifest; `shard` gives the order of their documents."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        end = np.array([end_id], encode.type).tobytes()
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name, ids, sizes = f"{uuid.uuid4().hex}", [], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                ids += batch["doc"].to_pylist()
                for value in batch["text"]:
                    tokens = encode(value.as_py()) + end
                    sizes.append(len(tokens) // encode.type.itemsize)
                    out.write(tokens)
        known = [i for i in ids if i is not None]
        base = known[0] if known else 0
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(np.array([encode.type.itemsize, len(ids) - len(known)], "<u8").tobytes() + np.array([base], "<i8").tobytes())
            EliasFano.of(np.array([i - base for i in known], np.uint64)).write(out)
            EliasFano.of(np.cumsum(sizes, dtype=np.uint64)).write(out)
        yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "file": name, "n_docs": len(ids), "n_tokens": sum(sizes)}], pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    return staged(rows.repartitionByRange("doc").sortWithinPartitions("doc").mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """For each document in the files: its id, `start` (tokens of all documents before it),
    `n_tokens`, and `ids_crc32` (of its ids as little-endian 32-bit integers)."""
    files, start = [], 0
    for r in manifest.where("n_docs > 0").orderBy("shard").collect():  # one short row per file
        files.append((r.file, start))
        start += r.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{file['file']}.index") as f:
                source = io.BytesIO(f.read())
            size, unknown = np.frombuffer(source.read(16), "<u8").tolist()
            base = int(np.frombuffer(source.read(8), "<i8")[0])
            ids = [None] * unknown + [base + int(i) for i in EliasFano.read(source).all()]
            ends = np.append(0, EliasFano.read(source).all().astype(np.int64))
            with store.open_input_stream(f"{path}/{file['file']}.ids") as f:
                for first in range(0, len(ids), 1000):
                    at = ends[first : first + 1001]
                    tokens = np.frombuffer(f.read(int(at[-1] - at[0]) * size), f"<u{size}").astype("<u4")
                    crc = [zlib.crc32(tokens[a:b]) for a, b in zip(at[:-1] - at[0], at[1:] - at[0], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first : first + 1000], pa.int64()), pa.array(file["start"] + at[:-1]), pa.array(np.diff(at)), pa.array(crc, pa.int64())], [doc_id, "start", "n_tokens", "ids_crc32"])

    spark = manifest.sparkSession
    return spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files))).mapInArrow(read, f"`{doc_id}` long, start long, n_tokens long, ids_crc32 long")
