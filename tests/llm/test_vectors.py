"""Vector operators against all cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import near_vectors, nearest
from cardpulse.llm.vectors import unit


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, a large group of near copies, exact copies, odd rows."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(600, 24))
    rows[:150] = rows[0] + rng.normal(scale=0.2, size=(150, 24))
    rows[200:240] = rows[200]
    clean = {i: [float(x) for x in v] for i, v in enumerate(rows)}
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    frame = [*clean.items(), *((1000 + i, v) for i, v in enumerate(odd)), (5, clean[5])]
    schema = "vec_id long, embedding array<double>"
    return clean, spark.createDataFrame(frame, schema).withColumn("id", F.lit(1))


def cosines(clean):
    rows = np.array(list(clean.values()))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    found = rows @ rows.T
    np.fill_diagonal(found, -2)
    return found


def test_links_equal_all_cosines(vectors):
    clean, frame = vectors
    rows = {r["vec_id"]: r for r in near_vectors.near_vectors(frame.filter("vec_id <> 5")).collect()}
    near = cosines(clean) >= 0.9
    near[5] = near[:, 5] = False
    wanted = near.sum(axis=1)
    got = np.array([rows[i]["n_links"] if i != 5 else 0 for i in clean])
    assert (got <= wanted).all() and got.sum() >= 0.98 * wanted.sum() > 10_000
    assert all(rows[i]["component_id"] == 200 for i in range(200, 240))
    for i in range(1000, 1006):
        assert (rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (0, i, True)


def test_links_of_a_large_group(spark):
    """A third of 50,000 vectors are near copies of each other."""
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(50_000, 64)).astype(np.float32)
    rows[::3] = rows[0] + rng.normal(scale=0.25, size=rows[::3].shape)
    ids = pa.array(np.arange(len(rows)))
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float32()))
    frame = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    found = near_vectors.near_vectors(frame).toArrow().sort_by("vec_id")
    group = rows[::3] / np.linalg.norm(rows[::3], axis=1)[:, None]
    wanted = sum(int((group[a : a + 2000] @ group.T >= 0.9).sum()) for a in range(0, len(group), 2000))
    got = found.column("n_links").to_numpy()
    assert 0.99 * (wanted - len(group)) <= got.sum() <= 1.0001 * wanted
    assert set(found.column("component_id").to_numpy()[::3]) == {0}


@pytest.mark.parametrize("total", [50_000, 1_000_000, 10_000_000])
def test_linked_vectors_meet_in_tables_of_any_size(total):
    """Pairs at a cosine of exactly 0.9 share two pivots of an index that large."""
    rng = np.random.default_rng(9)
    count, described = near_vectors.index_size(total)
    pivots = near_vectors.spread(rng.normal(size=(count * 4, 64)), count, 0.7)
    one, other = (unit(rng.normal(size=(4000, 64))) for _ in range(2))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    pairs = [near_vectors.describe(v, pivots, described) for v in (one, 0.9 * one + 0.19**0.5 * other)]
    shared = (pairs[0][:, :, None] == pairs[1][:, None, :]).sum(axis=(1, 2))
    assert np.mean(shared >= 2) >= 0.985


def test_links_where_all_vectors_are_close(spark):
    rows = np.random.default_rng(8).normal(size=(100, 24)) * 0.1 + 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id int, embedding array<double>")
    assert {r["n_links"] for r in near_vectors.near_vectors(frame).collect()} == {99}


def test_nearest_equal_all_cosines(vectors):
    clean, frame = vectors
    rows = nearest.nearest(frame, F.col("vec_id") % 50 == 0, k=5).collect()
    found = cosines(clean)
    hits = 0
    for q in range(0, 600, 50):
        own = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        best = np.lexsort([np.arange(600), -found[q].round(12)])[:5]
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], [found[q][r["vec_id"]] for r in own])
    assert hits >= 0.95 * 60
    assert {r["query_id"] for r in rows} == set(range(0, 600, 50))


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1])], "vec_id int, embedding array<float>")
    assert [r["vec_id"] for r in nearest.nearest(two, F.lit(True)).orderBy("query_id").collect()] == [1, 0]
    assert {r["component_id"] for r in near_vectors.near_vectors(two).collect()} == {0}
    assert near_vectors.near_vectors(two.limit(0)).isEmpty()
    assert nearest.nearest(two.limit(0), F.lit(True)).isEmpty()
