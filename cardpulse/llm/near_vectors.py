"""Near-duplicate embeddings through an index of pivot permutations.

Each vector is described by its nearest reference vectors (pivots), nearest
first. An inverted list holds the vectors that have two given pivots in their
description, so vectors that share two pivots or more meet in a list, where
their cosine is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.components import connected_components
from cardpulse.llm.vectors import matrix, unit, usable
from cardpulse.session import materialize

# Fewest pivots in a description, and vectors that a list should hold on average.
DESCRIBED = 6
LIST_SIZE = 300
# The pivots are a sample of the vectors: as many as keep lists at that size.
MOST_PIVOTS = 4096
# Pivots are at least so much less alike than linked vectors are. A large group
# of near copies would otherwise fill its own descriptions with pivots that
# differ only by noise, and its members would share too few.
APART = 0.2
# Vectors drawn for each pivot wanted, as some are too close to another.
DRAWN_EACH = 4
# Vectors of a part of a long list; two parts are compared in one task.
PART = 2000


def spread(drawn: np.ndarray, wanted: int, most: float) -> np.ndarray:
    """Up to ``wanted`` of the drawn vectors, scaled to length one, no two with
    a cosine above ``most``; two in any case, as vectors meet by sharing two."""
    rows = unit(drawn)
    pivots = np.empty((min(wanted, len(rows)), rows.shape[1]))
    found = 0
    for row in rows:
        if found == len(pivots):
            break
        if not found or (pivots[:found] @ row).max() <= most:
            pivots[found] = row
            found += 1
    return pivots[:found] if found > 1 else rows[:2]


def index_size(total: int) -> tuple[int, int]:
    """How many pivots an index of ``total`` vectors has, and how many of them
    a description. Among more pivots, two linked vectors have fewer of their
    nearest in common, so descriptions grow with the logarithm of the pivots."""
    described = DESCRIBED
    while True:
        pivots = int(np.ceil(np.sqrt(total * described * (described - 1) / LIST_SIZE)))
        pivots = min(max(pivots, 12), MOST_PIVOTS)
        if described >= int(np.log2(pivots)):
            return pivots, described
        described += 1


def describe(vectors: np.ndarray, pivots: np.ndarray, described: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    nearness = unit(vectors) @ pivots.T
    return np.argsort(-nearness, axis=1, kind="stable")[:, :described].astype(np.int32)


def compare(
    vectors: np.ndarray, shared: np.ndarray, parts: np.ndarray, copies: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Of the members of a list: how many vectors each is linked with here, and
    the row number of the first member that links reach.

    ``shared`` marks the pivots of each description up to the list's own pair.
    Vectors that share an earlier pair were counted in that pair's list, so
    only those that share exactly two pivots are counted in this one.
    """
    rows = unit(vectors)
    near = rows @ rows.T >= least
    np.fill_diagonal(near, False)
    if parts.min() != parts.max():  # two parts of a long list: each is compared alone elsewhere
        near &= parts[:, None] != parts
    counted = near & (shared @ shared.T == 2)
    root = np.arange(len(rows))
    while True:
        lower = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
        if (lower == root).all():
            return counted @ copies, root
        root = lower


def near_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    least: float = 0.9,
) -> DataFrame:
    """Link vectors with a cosine of at least ``least``: id column, n_links,
    component_id, kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id that links reach, ``kept`` marks the vector that bears it.
    Equal vectors are folded into one first. Vectors that can't be compared
    (see ``usable``) link with nothing. Other columns are ignored.
    """
    spark = rows.sparkSession
    found = materialize(usable(rows, id_column, vector_column), "vectors")
    classes = materialize(
        found.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes"
    )
    wanted, described_by = index_size(classes.count())
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(DRAWN_EACH * wanted)
    drawn = sample.select("vector").toArrow().column("vector")
    pivots = spark.sparkContext.broadcast(
        spread(matrix(drawn), wanted, least - APART) if len(drawn) else np.zeros((0, 0))
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest = describe(matrix(batch.column("vector")), pivots.value, described_by)
            ordered = np.sort(nearest, axis=1)
            choose = list(combinations(range(ordered.shape[1]), 2)) or [(0, 0)]
            one, two = (ordered[:, [c[i] for c in choose]].astype(np.int64) for i in (0, 1))
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())
                )
                for x in (nearest, one * MOST_PIVOTS + two)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *lists], names=["id", "copies", "vector", "nearest", "lists"]
            )

    kind = classes.schema["id"].dataType.simpleString()
    described = classes.select("id", "copies", "vector").mapInArrow(
        index,
        f"id {kind}, copies bigint, vector array<double>, nearest array<int>, lists array<bigint>",
    )
    entries = described.select("id", "copies", "vector", "nearest", F.explode("lists").alias("list"))
    sizes = (
        described.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .filter("count > 1")
        .select("list", F.ceil(F.col("count") / F.lit(PART)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (
        entries.join(sizes, "list")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("first_part", F.least("part", "other"))
        .withColumn("second_part", F.greatest("part", "other"))
        .drop("parts", "other")
    )

    def links(block: pa.Table) -> pa.Table:
        last = block.column("list")[0].as_py() % MOST_PIVOTS
        nearest = matrix(block.column("nearest"))
        shared = np.zeros((len(nearest), last + 1), np.float32)
        row, place = np.nonzero(nearest <= last)
        shared[row, nearest[row, place]] = 1
        order = np.argsort(block.column("id").to_numpy(), kind="stable")
        count, root = compare(
            matrix(block.column("vector"))[order],
            shared[order],
            block.column("part").to_numpy()[order],
            block.column("copies").to_numpy()[order],
            least,
        )
        linked = np.flatnonzero((count > 0) | (root != np.arange(len(root))))
        ids = block.column("id").combine_chunks().take(pa.array(order))
        return pa.table(
            {
                "id": ids.take(pa.array(linked)),
                "links": pa.array(count[linked].astype(np.int64)),
                "root": ids.take(pa.array(root[linked])),
            }
        )

    met = materialize(
        blocks.groupBy("list", "first_part", "second_part").applyInArrow(
            links, f"id {kind}, links bigint, root {kind}"
        ),
        "vector-links",
    )
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    labels = (
        classes.join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    linked = found.join(labels, "vector").select("id", "n_links", "component").distinct()
    component = F.coalesce("component", "id")
    return (
        rows.select(F.col(id_column).alias("id"))
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )
