"""Hard negatives against plain scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cardpulse.llm import hard_negatives as mining


def plain(rows, positives, negatives):
    known = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None:
            if all(x is not None and math.isfinite(x) for x in vector):
                known[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a, (label, vector) in known.items():
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in known.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == label][:positives]:
            fit = [
                i
                for i in order
                if known[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]
            ]
            found |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fit[:negatives])}
    return found


def test_same_as_scoring_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 20))
    rows = [(i, i % 3, (centres[i % 4 % 3] + rng.normal(size=20)).tolist()) for i in range(300)]
    rows += [(i + 300, r[1] if i % 2 else 5, r[2]) for i, r in enumerate(rows[:40])]  # equal vectors
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, [float("nan")] * 20), (530, 1, [None] * 20)]
    rows += [(None, 1, rows[1][2]), (540, 2, [0.0] * 20), (550, 2, [1.0, -0.5]), (560, 2, []), rows[10], rows[11]]
    table = spark.createDataFrame(
        [(*r, 1.0, 0) for r in rows], "vec_id long, label int, embedding array<double>, score double, block int"
    )
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    assert len(got) > 300 and len(set(map(tuple, got))) == len(got)
    assert set(map(tuple, got)) == plain(rows, 4, 6)


def test_bounds_hold():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (200, 24))
    exact = vectors @ vectors[0]
    last = None
    for size in mining.SEGMENTS:
        means, spread = mining.describe(vectors, size)
        about, off = means @ means[0], spread @ spread[0]
        assert (np.abs(exact - about) <= off + 1e-6).all()
        assert last is None or off.sum() < last
        last = off.sum()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mining.hard_negatives(none, F.col("vec_id") % 10 == 0).isEmpty()
