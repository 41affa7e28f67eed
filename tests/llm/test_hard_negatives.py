"""Hard negatives against plain loops; all vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kassaflow.llm import hard_negatives as module
from kassaflow.llm.hard_negatives import hard_negatives


def plainly(rows, is_anchor, positives, negatives):
    sound = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = []
    for anchor, (label, vector) in sound.items():
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in sound.items()]
        scored = [(i, other, -score) for score, i, other in sorted(scored)]
        for positive, _, best in [x for x in scored if x[1] == label and x[0] != anchor][:positives]:
            fits = [x for x in scored if x[1] != label and 30 * best <= 100 * x[2] <= 90 * best][:negatives]
            out += [(anchor, positive, rank, i, best, score) for rank, (i, _, score) in enumerate(fits, 1)]
    return sorted(out)


def made_rows(n, width, seed):
    made = random.Random(seed)
    centres = [[made.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = made.choice(centres)
        vector = [0.1 * (c + made.gauss(0, 0.7)) for c in centre]
        rows.append([i, vector, made.randrange(4)])
    for i in range(0, n, 9):  # many equal vectors, some with another label
        rows[i][1] = rows[9][1]
    rows[1][1], rows[2][1], rows[3][2] = None, [math.nan] * width, None
    rows[4][1], rows[5][1], rows[6][1] = [None] + [0.1] * (width - 1), [0.0] * width, [math.inf] + [0.1] * (width - 1)
    rows[7][1], rows[8][1] = rows[10][1][: width // 2], []
    return [tuple(r) for r in rows]


@pytest.fixture()
def found(spark):
    def find(rows, **more):
        frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
        frame = frame.selectExpr("*", "'x' as id", "'y' as score", "0 as cell")
        return sorted(tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 5 == 0, **more).collect())

    return find


@pytest.mark.parametrize("n, width, seed", [(300, 8, 1), (500, 3, 2)])
def test_equals_plain_loops(found, n, width, seed):
    rows = made_rows(n, width, seed)
    assert found(rows) == plainly(rows, lambda i: i % 5 == 0, 5, 10)


def test_groups_slabs_and_steps_change_nothing(found, monkeypatch):
    rows = made_rows(400, 6, 3)
    for name, value in {"GROUP_ANCHORS": 30, "SLAB_ROWS": 100, "SLABS": 2, "CLUSTERS": 5, "MEMBERS": 3, "FIRST_STEP": 2}.items():
        monkeypatch.setattr(module, name, value)
    assert found(rows, positives=3, negatives=4) == plainly(rows, lambda i: i % 5 == 0, 3, 4)


def test_small_and_empty_tables(found):
    assert found([]) == []
    assert found([(1, [1.0], 1)]) == []
    assert found([(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)]) == [(0, 1, 1, 2, 65536, 32768)]
    assert found([(0, None, None)]) == []
