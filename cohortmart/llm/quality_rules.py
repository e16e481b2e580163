"""Heuristic quality rules for text, compiled from a threshold table into one projection.

`RULES` states what a good text measures. `apply_rules` counts words, symbols,
stop words and lines in one vectorized pass over each text and turns the table
into column expressions over those counts, so the ratios and the verdict are
one Spark projection. Nothing is shuffled.

A null, empty or blank text has no words and fails the least length. Repeated
rows are judged alike. All input columns are kept; measures are added to them
and replace columns of the same names.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .words import Words, mix, word_blocks

#: Very common words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from has he in is it of on or she that the to was with you "
    "au avec dans de des du elle en est et il la le les ne pas pour qui que sur un une "
    "als auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu "
    "al como con del el las lo los no para por se su una y"
).split()

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A text fails the rule `name` if `measure` per `per` (1 if none) lies outside the bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


#: The length and repetition limits that every text must meet.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=20),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
)


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by text and hash: the order, and where a value equals the one before it in the same text."""
    key = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    return order, np.append(np.zeros(min(1, len(key)), bool), key[order[1:]] == key[order[:-1]])


def _repeated_words(block: Words) -> np.ndarray:
    """Words of each text in 3-word windows that it holds twice or more."""
    windows, bounds = block.windows(3)
    row = np.repeat(np.arange(len(block)), np.diff(bounds))
    order, again = _repeats(windows, row)
    twice = order[again | np.append(again[1:], np.zeros(min(1, len(again)), bool))]
    first = twice + (block.starts[:-1] - bounds[:-1])[row[twice]]
    covered = np.zeros(len(block.hashes) + 1, np.int64)
    for i in range(1, 4):
        covered[first + i] = 1
    return np.diff(np.cumsum(covered)[block.starts])


def _lines(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text that hold a word, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(block.data == ord("\n"))
    begin = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    full = np.searchsorted(block.begin, end) > np.searchsorted(block.begin, begin)
    begin, end = begin[full], end[full]
    row = np.searchsorted(block.offsets, begin, "right") - 1
    order, again = _repeats(block.spans(begin, end), row)
    return np.bincount(row, minlength=len(block)), np.bincount(row[order[again]], minlength=len(block))


_STOP_HASHES = np.sort(next(word_blocks(pa.array([" ".join(STOP_WORDS)]))).hashes)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """The MEASURES of each text."""
    out = np.zeros((len(MEASURES), len(texts)), np.int64)
    for block in word_blocks(texts):

        def within(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(marked))[bounds])

        chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))  # bytes that begin a character
        word_chars = np.append(0, np.cumsum(chars[block.end] - chars[block.begin]))
        symbols = np.isin(block.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
        place = np.minimum(np.searchsorted(_STOP_HASHES, block.hashes), len(_STOP_HASHES) - 1)
        out[:, block.first_row : block.first_row + len(block)] = [
            np.diff(block.starts),
            np.diff(word_chars[block.starts]),
            within(symbols, block.offsets),
            within(_STOP_HASHES[place] == block.hashes, block.starts),
            *_lines(block),
            _repeated_words(block),
        ]
    return pa.StructArray.from_arrays([pa.array(x) for x in out], MEASURES)


def broken(rule: Rule) -> Column:
    """Whether a row of measures breaks the rule. Ratios are compared as products, so
    an empty text divides by nothing."""
    value, unit = F.col(rule.measure), F.col(rule.per) if rule.per else F.lit(1)
    bounds = []
    if rule.at_least is not None:
        bounds.append(value < unit * rule.at_least)
    if rule.at_most is not None:
        bounds.append(value > unit * rule.at_most)
    return reduce(or_, bounds)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with its measures, `broken_rules` (names) and `kept` (no rule broken)."""
    own = [c for c in docs.columns if c not in (*MEASURES, "broken_rules", "kept")]
    measured = docs.select(*own, measures(text).alias("_measures")).select(*own, "_measures.*")
    names = F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return measured.withColumn("broken_rules", names).withColumn("kept", F.size("broken_rules") == 0)
