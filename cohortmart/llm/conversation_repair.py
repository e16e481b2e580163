"""Repair of conversations whose turns are lost, empty, repeated, cut off or in the wrong role.

A sound conversation is empty or has an optional system turn and then one or more
pairs of a user and an assistant turn; a role counts by its first letter. A generalised
LR parser reads the turns. Its graph-structured stack has one node for each parser state
after each turn; edits let a turn lead to several states:

    K keep the turn (0)    R give it the role user or assistant (3)
    D delete it (4)        I insert an empty turn of the user or assistant (3)

Blank and repeated turns must go; a cut-off turn that stays costs 3 more. Equal stack
tops merge into the one of least cost, then of least edits as text. A node holds only
its cost, its place in the order of edits and its parent, so a turn takes the same time
and a few bytes however long the conversation is.

Turns of a conversation are ordered by number, then role and text; a null number comes
first. Each task reads its conversations as sorted streams. The turns of one are held up to HELD
bytes in memory, then in the task's own temporary file, until its cheapest repair is known.

Defined results: a null role or text is empty. Turns without a conversation id form one
conversation. An empty table gives an empty result. Extra columns are left out.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD = 1 << 24
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Parser states: at the start, after a system, a user and an assistant turn. A conversation may end in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

_SPACES = " \t\n\v\f\r"
_STOPS = ".!?"
_ARROW = {"string": pa.string(), "long": pa.int64()}


def spoken(state: int) -> str:
    """The only one of user and assistant that may speak next."""
    return "a" if state == USER else "u"


def inserts(state: int) -> Iterator[tuple[int, int, str]]:
    """States within reach by inserted turns, with cost and edits."""
    for n in range(3):
        yield state, n * INSERT, "I" * n
        state = SHIFT[state, spoken(state)]


@lru_cache(1024)
def moves(role: str, must_go: bool, cut_off: bool) -> list[tuple[int, int, int, str]]:
    """What a turn can do to the stack: from state, to state, cost, edits."""
    out = []
    for start in range(4):
        for state, cost, edits in inserts(start):
            out.append((start, state, cost + DELETE, edits + "D"))
            if not must_go:
                cost += CUT_OFF * cut_off
                if (state, role) in SHIFT:
                    out.append((start, SHIFT[state, role], cost, edits + "K"))
                out.append((start, SHIFT[state, spoken(state)], cost + RENAME, edits + "R"))
    return out


class Parser:
    """The graph-structured stack of one conversation."""

    def __init__(self):
        #: For each state on top: cost, rank of its edits among the tops, as text.
        self.tops = {START: (0, 0)}
        #: For each turn: the parent state and edits of each top.
        self.nodes: list[dict[int, tuple[int, str]]] = []

    def read(self, role: str, must_go: bool, cut_off: bool) -> None:
        best: dict[int, tuple[int, int, str, int]] = {}
        for start, state, cost, edits in moves(role, must_go, cut_off):
            if start in self.tops:
                total, rank = self.tops[start]
                found = (total + cost, rank, edits, start)
                if state not in best or found < best[state]:
                    best[state] = found
        # All edits end with their turn, so none begins another's and the first difference decides.
        order = sorted(best, key=lambda s: best[s][1:])
        self.tops = {s: (best[s][0], i) for i, s in enumerate(order)}
        self.nodes.append(_shared(tuple((s, best[s][3], best[s][2]) for s in order)))

    def cheapest(self) -> tuple[int, list[str]]:
        """Cost and edits before and at each turn, then those after the last."""
        ends = [(cost + more, rank, edits, top) for top, (cost, rank) in self.tops.items() for state, more, edits in inserts(top) if state in ENDS]
        cost, _, edits, top = min(ends)
        out = [edits]
        for node in reversed(self.nodes):
            top, edits = node[top]
            out.append(edits)
        return cost, out[::-1]


@lru_cache(4096)
def _shared(node: tuple[tuple[int, int, str], ...]) -> dict[int, tuple[int, str]]:
    """Equal nodes are one object, so that a turn costs a pointer."""
    return {state: (parent, edits) for state, parent, edits in node}


def repaired(edits: list[str], turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that the edits leave or insert."""
    state = START
    for todo in edits:
        for edit in todo:
            if edit == "I":
                new = ("I", ROLES[spoken(state)], "")
            else:
                role, text = next(turns)
                if edit == "D":
                    continue
                new = (edit, role if edit == "K" else ROLES[spoken(state)], text)
            state = SHIFT[state, new[1][:1]]
            yield new


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repair(turns: Iterator[tuple]) -> tuple[dict, Iterator[tuple[str, str, str]]]:
    """Faults and cost of one conversation, given as (id, number, role, text), and its repaired turns."""
    parser, seen, held = Parser(), set(), SpooledTemporaryFile(HELD)
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    numbers, low, high, before = 0, None, None, None
    for _, number, role, text in turns:
        if number is not None and number != high:  # numbers ascend
            numbers, low, high = numbers + 1, number if low is None else low, number
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        before = role[:1]
        last, key = text.rstrip(_SPACES)[-1:], blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if key in seen else "truncated" if last not in _STOPS else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        parser.read(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        pickle.dump((role, text), held)
    cost, edits = parser.cheapest()
    held.seek(0)
    gaps = 0 if low is None else high - low + 1 - numbers
    return {"gaps": gaps, **counts, "cost": cost, "audit": "".join(edits)}, repaired(edits, iter(lambda: pickle.load(held), None))


def _by_conversation(turns: DataFrame, columns: dict[str, str], rows: Callable[[object, dict, Iterator], Iterator[tuple]]) -> DataFrame:
    """What `rows` makes of each conversation's id, findings and repaired turns."""
    batch = lambda found: pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in found], pa.schema({c: _ARROW[kind] for c, kind in columns.items()}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation, stream in groupby(_turns(batches), key=lambda t: t[0]):
            for row in rows(conversation, *repair(stream)):
                out.append(row)
                size += sum(len(x) for x in row if isinstance(x, str)) + 64
                if size > HELD // 4:
                    yield batch(out)
                    out, size = [], 0
        yield batch(out)

    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(read, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I)."""
    return _by_conversation(
        turns, {"conv_id": "long", "turn": "long", "role": "string", "text": "string", "edit": "string"},
        lambda conversation, found, out: ((conversation, i, role, text, edit) for i, (edit, role, text) in enumerate(out)))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first
    fault; illegal counts neighbours that may not follow each other; audit holds the edits' letters in
    order; repaired_sha256 is taken over the repaired turns as `role:text`, joined by newlines.
    """
    def rows(conversation, found, out):
        digest = sha256()
        for i, (_, role, text) in enumerate(out):
            digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
        yield (conversation, *found.values(), digest.hexdigest())

    numbers = dict.fromkeys(("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long")
    return _by_conversation(turns, {**numbers, "audit": "string", "repaired_sha256": "string"}, rows)
