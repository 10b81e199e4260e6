"""Hard negatives against a plain search over all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenlytics.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, every, k=5):
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    out = set()
    for a in (i for i in rows if i % every == 0):
        label, vector = rows[a]
        score = {i: int(v @ vector) for i, (_, v) in rows.items()}
        ranked = sorted((i for i in rows if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:k]:
            fits = [i for i in ranked if rows[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:k])}
    return out


@pytest.mark.parametrize("width", [1, 24])
def test_matches_a_plain_search(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "TILE", 64)
    pick = np.random.default_rng(width)
    centres = pick.normal(size=(3, width))
    rows = [(i, (centres[i % 3] + 0.5 * pick.normal(size=width)).astype("f4").tolist(), int(pick.integers(3))) for i in range(500)]
    rows += [(500 + i, rows[30][1], i % 2) for i in range(120)]  # many equal vectors: ties go to smaller ids
    rows += [(700, [0.0] * width, 1)]
    odd = [(800, None, 1), (801, [float("nan")] * width, 1), (802, [float("inf")] * width, 1), (803, [1.0] * width, None),
           (None, [1.0] * width, 1), (804, [None] * width, 1)]
    every = rows + [rows[10]] + odd
    random.Random(1).shuffle(every)
    table = spark.createDataFrame([(*r, "kept out") for r in every], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _plain(rows, 10)


def test_empty_and_lonely_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    lonely = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, ""), (2, [], 2, "")], SCHEMA)
    assert negatives.hard_negatives(lonely, F.col("vec_id") == 0).count() == 0


def test_segment_ranges_hold_every_wanted_pair():
    pick = np.random.default_rng(5)
    a, b = pick.integers(-200, 200, (40, 50)).astype(float), pick.integers(-200, 200, (90, 50)).astype(float)
    scores = a @ b.T
    low, high = np.full(40, 20_000.0), np.full(40, 400_000.0)
    i, j, got = negatives.near_pairs(a, b, np.ones((40, 90), bool), low, high)
    want = {(x, y) for x, y in zip(*np.nonzero((scores >= 20_000) & (scores <= 400_000)))}
    assert set(zip(i, j)) == want and (got == scores[i, j]).all()
