"""Hard negatives for training embeddings: vectors with another label that score
just below an anchor's positives.

Vectors are scored by the inner product of their whole-number components. Each
is described by the mean and the deviation of its segments. The product of two
segments' means, plus or minus the product of their deviations, bounds what the
segments add to the score. Halving the segments tightens the bounds; only pairs
that could still be wanted are halved again, and what is left is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.vectors import matrix
from cardpulse.session import materialize

# Components of a segment, from the coarsest description to the finest.
SEGMENTS = (8, 4, 2)
# Vectors and anchors that meet in one task.
BLOCK = 20_000
# Components from here on could give scores beyond 64 bits.
LARGEST = 1 << 24
ANY_SCORE = 1 << 62


def describe(vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of segments of ``size``, scaled so that their
    products count every component."""
    parts = vectors.reshape(len(vectors), -1, size)
    means = parts.mean(axis=2)
    return means * np.sqrt(size), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def possible(about: np.ndarray, off: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Which scores, known as ``about`` plus or minus ``off``, may be among the
    ``k`` highest from ``low`` to ``high``."""
    least, most = about - off, about + off
    sure = least[(least >= low) & (most <= high)]
    if len(sure) > k:
        low = max(low, np.partition(sure, -k)[-k])
    return (most >= low) & (least <= high)


class Block:
    """Vectors as rows of whole numbers, with the description of their segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.segments = [describe(vectors, size) for size in SEGMENTS]

    def best(
        self, anchor: "Block", nth: int, rows: np.ndarray, ranges: list[tuple[int, int]], k: int
    ) -> list[tuple[int, int, int]]:
        """(range, row, score) of the ``k`` highest scores within each range
        among ``rows``, ties by smaller id."""
        for (means, spread), (own_means, own_spread) in zip(self.segments, anchor.segments):
            about, off = means[rows] @ own_means[nth], spread[rows] @ own_spread[nth]
            off += 1e-9 * (np.abs(about) + off) + 1e-6  # for rounding
            wanted = np.zeros(len(rows), bool)
            for low, high in ranges:
                wanted |= possible(about, off, low, high, k)
            rows = rows[wanted]
        scores = self.vectors[rows] @ anchor.vectors[nth]
        order = np.lexsort([self.ids[rows], -scores])
        rows, scores = rows[order], scores[order]
        found = []
        for i, (low, high) in enumerate(ranges):
            inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
            found += [(i, int(rows[j]), int(scores[j])) for j in inside]
        return found


def _clean(rows: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """id, label and whole-number ``vector`` of the rows that take part, all
    filled up with zeros to one length."""
    number = lambda x: F.floor(x.cast("double") * scale)
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    found = (
        rows.select(
            F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
        )
        .filter("id is not null and label is not null and vector is not null")
        .filter(F.forall("vector", sound))
        .select("id", F.struct("label", F.transform("vector", number).cast("array<int>").alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    found = materialize(found, "whole-vectors")
    longest = found.agg(F.max(F.size("vector"))).first()[0] or 1
    length = -(-longest // SEGMENTS[0]) * SEGMENTS[0]
    zeros = F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))
    return found.withColumn("vector", F.concat("vector", zeros))


def _highest(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int, parts: tuple[int, int]) -> DataFrame:
    """Each anchor's ``k`` highest scores in each of its ``ranges`` (low, high),
    among vectors with its own label or with any other: asking, range, rank,
    id, score. Anchors and vectors meet block by block."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    keys = lambda label: ["anchor_block", "block", *([label] if same_label else [])]
    left = anchors.withColumn("anchor_block", dealt("asking", parts[0])).withColumn("block", every(parts[1]))
    right = vectors.withColumn("block", dealt("id", parts[1])).withColumn("anchor_block", every(parts[0]))
    kind = vectors.schema["id"].dataType.simpleString()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids, labels = right.column("id").to_numpy(), right.column("label").to_numpy()
            block = Block(ids, matrix(right.column("vector")).astype(np.int64))
            asking = Block(left.column("asking").to_numpy(), matrix(left.column("asked")).astype(np.int64))
            own, ranges = left.column("own").to_numpy(), left.column("ranges").to_pylist()
            for n in range(len(left)):
                rows = np.flatnonzero(((labels == own[n]) == same_label) & (ids != asking.ids[n]))
                limits = [(r["low"], r["high"]) for r in ranges[n]]
                found += [(n, *hit) for hit in block.best(asking, n, rows, limits, k)]
        anchor, nth, row, score = zip(*found) if found else ((), (), (), ())
        return pa.table(
            {
                "asking": left.column("asking").take(pa.array(anchor, pa.int64())),
                "range": pa.array(nth, pa.int32()),
                "id": right.column("id").take(pa.array(row, pa.int64())),
                "score": pa.array(score, pa.int64()),
            }
        )

    met = left.groupBy(*keys("own")).cogroup(right.groupBy(*keys("label"))).applyInArrow(
        search, f"asking {kind}, range int, id {kind}, score bigint"
    )
    order = Window.partitionBy("asking", "range").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For every anchor and each of its positives, the highest-scoring vectors
    with another label whose score lies within ``percent`` of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows for which ``is_anchor`` holds; their positives are the
    ``positives`` highest-scoring other vectors of their label. Ties go to the
    smaller id. Scores are inner products of the components times ``scale``,
    rounded down. Left out are rows without id, label or vector, and those with
    a null, non-finite or huge component (2**24 and more when scaled). Of rows
    that share an id only the smallest counts; short vectors end in zeros.
    """
    vectors = _clean(rows, id_column, label_column, vector_column, scale)
    chosen = rows.filter(is_anchor).select(F.col(id_column).alias("id")).distinct()
    anchors = vectors.join(chosen, "id", "left_semi").select(
        F.col("id").alias("asking"), F.col("label").alias("own"), F.col("vector").alias("asked")
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = -(-anchors.count() // BLOCK) or 1, max(cores, -(-vectors.count() // BLOCK))

    span = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = F.array(span(F.lit(-ANY_SCORE), F.lit(ANY_SCORE)))
    near = materialize(_highest(anchors.withColumn("ranges", anything), vectors, True, positives, parts), "positives")
    # Whole scores of which 100 times lies between these percents of the positive's.
    low = F.expr(f"-((-{percent[0]} * score - pmod(-{percent[0]} * score, 100)) div 100)")
    high = F.expr(f"({percent[1]} * score - pmod({percent[1]} * score, 100)) div 100")
    wanted = near.groupBy("asking").agg(
        F.sort_array(F.collect_list(F.struct("rank", span(low, high).alias("span")))).alias("found")
    )
    limited = anchors.join(wanted.select("asking", F.col("found.span").alias("ranges")), "asking")
    far = _highest(limited, vectors, False, negatives, parts)
    pairs = near.select(
        "asking", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return far.join(pairs, ["asking", "range"]).select(
        F.col("asking").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
