import math
import random

import pytest

from cohortmart.llm import hard_negatives
from cohortmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows):
    sound = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows
             if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in {r[0]: r for r in sorted(sound, key=lambda r: (r[0], r[2]), reverse=True) if r[0] % 10 == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, l == label) for i, v, l in sound if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(-n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(window, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors on a coarse grid, so that many scores tie."""
    rng = random.Random(11)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)], rng.choice([1, 1, 1, 2, 3]), "mine") for i in range(400)]
    rows += [(1000, [0.5] * 6, 9, None), (1010, [-1.0] * 6, 1, None), (1020, [], 1, None), (1030, [1.0, 1.0], 1, None)]
    rows += [(None, [1.0] * 6, 1, None), (1040, None, 1, None), (1050, [1.0] * 6, None, None), (1060, [float("nan")] * 6, 1, None),
             (1070, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, None), (1080, [float("inf")] * 6, 2, None), rows[1], rows[1]]
    return rows


def test_matches_a_search_through_all_rows(spark, rows):
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 10 = 0")
    want = brute_force(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_blocks_of_anchors_and_kept_rows_do_not_change_the_result(spark, rows, monkeypatch):
    best, whole = hard_negatives.Best(2, 3, 1), hard_negatives.Best(2, 3, 1)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows)

    import numpy as np
    found = np.random.default_rng(1).integers(0, [[3], [2], [9], [50]], (4, 900))
    whole.add(*found)
    monkeypatch.setattr(hard_negatives, "HELD", 40)
    for at in range(0, 900, 30):
        best.add(*found[:, at : at + 30])
    assert all((a == b).all() for a, b in zip(best.result(), whole.result())) and best.floor.max() > 0


def test_empty_table_and_no_anchor(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert mine_hard_negatives(table, "vec_id < 0").count() == 0
