import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from cohortmart.llm import conversation_repair
from cohortmart.llm.conversation_repair import repair_report, repaired_turns

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """Tries every edit of (role, text, must go, cut off): least cost, edits and result."""
    found = []

    def go(at, cost, edits, out, in_a_row):
        initials = "".join(r[:1] or "-" for r, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", initials):
            return
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            found.append((cost, edits, out))
        if in_a_row < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, edits + "I", out + [(role, "")], in_a_row + 1)
        if at < len(turns):
            role, text, must_go, cut_off = turns[at]
            go(at + 1, cost + 4, edits + "D", out, 0)
            if not must_go:
                go(at + 1, cost + 3 * cut_off, edits + "K", out + [(role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 3 + 3 * cut_off, edits + "R", out + [(new, text)], 0)

    go(0, 0, "", [], 0)
    return min(found)


def expected(rows):
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, out = cheapest([(r, x, f in ("blank", "duplicate"), f == "truncated") for (_, r, x), f in zip(rows, faults)])
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations of up to five turns, with all faults; some without numbers."""
    rng = random.Random(2)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", "", None], ["Yes.", "No!", "And then", "Why? ", " \n", "", None, "É."]
    return [(i, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for i in range(250) for _ in range(rng.randrange(1, 6))]


def test_repairs_match_a_search_through_all_edits(spark, conversations):
    table = spark.createDataFrame([(*c, "mine") for c in conversations], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    turns = {}
    for r in sorted(repaired_turns(table).collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for conversation, rows in groupby(conversations, key=lambda c: c[0]):
        found, out = expected(list(rows))
        assert got.pop(conversation) == (*found, sha256("\n".join(map(":".join, out)).encode()).hexdigest())
        assert turns.get(conversation, []) == out
    assert not got


def test_long_conversation_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD", 1 << 12)  # so that turns go to a file
    rows = [(1, i, "user", f"Question {i}?") for i in range(5000)] + [(None, 0, "system", "x" * 100_000 + "."), (None, 1, "user", "Hello.")]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].cost, len(got[1].audit), got[1].illegal) == (7500, 5000, 4999)
    assert (got[None].cost, got[None].audit) == (3, "KKI")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == repaired_turns(empty).count() == 0
