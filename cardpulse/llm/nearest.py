"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A unit vector is rotated and only the signs of its components are kept. With
one correction scalar per vector, the packed signs estimate its inner product
with any query, and the estimate's error has a known bound. Only vectors whose
bound allows them among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.vectors import matrix, unit, usable
from cardpulse.session import materialize

# Vectors and queries that meet in one task.
BLOCK = 20_000
QUERY_BLOCK = 1_000
# Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 4.0


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every process."""
    noise = np.random.default_rng(size).normal(size=(size, size))
    return np.linalg.qr(noise)[0]


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each one's inner product
    with its own code, which corrects the estimates."""
    turned = unit(vectors) @ rotation(vectors.shape[1]).T
    own = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), own


def estimates(
    queries: np.ndarray, packed: np.ndarray, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each query with each coded vector, and error bounds."""
    size = queries.shape[1]
    turned = (unit(queries) @ rotation(size).T).astype(np.float32)
    signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
    bound = CONFIDENCE * np.sqrt(np.maximum(0, 1 / own**2 - 1) / max(1, size - 1))
    return turned @ signs.T / (np.sqrt(size) * own), bound + 1e-6


def nearest_in_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    packed: np.ndarray,
    own: np.ndarray,
    k: int,
) -> list[tuple[int, int, float]]:
    """(query, vector, cosine) of each query's ``k`` nearest, as row numbers."""
    about, bound = estimates(queries, packed, own)
    rows, asked = unit(vectors), unit(queries)
    found = []
    for q in range(len(queries)):
        others = ids != query_ids[q]
        sure = np.where(others, about[q] - bound, -np.inf)
        limit = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
        chosen = np.flatnonzero(others & (about[q] + bound >= limit))
        # Row sums, so that equal vectors get equal cosines and ties are exact.
        cosine = (rows[chosen] * asked[q]).sum(axis=1)
        best = np.lexsort([ids[chosen], -cosine])[:k]
        found += [(q, chosen[i], float(cosine[i])) for i in best]
    return found


def nearest(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors of every query: query_id, rank, id
    column, score (the cosine in double precision).

    Queries are the rows for which ``is_query`` holds; every vector is a
    candidate but the query's own id. Equal scores go to the smaller id.
    Vectors that can't be compared (see ``usable``) take no part; rows that
    share an id and a vector count once. Queries and vectors meet block by
    block, so no task holds all of either.
    """
    found = usable(rows.filter(F.col(id_column).isNotNull()), id_column, vector_column).distinct()
    asked = rows.filter(is_query).select(F.col(id_column).alias("id")).distinct()
    kind = found.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed, own = codes(matrix(batch.column("vector")))
                bits = pa.array([x.tobytes() for x in packed], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, bits, pa.array(own)], names=["id", "vector", "code", "own"]
                )

    index = materialize(
        found.mapInArrow(encode, f"id {kind}, vector array<double>, code binary, own double"), "codes"
    )
    queries = index.join(asked, "id", "left_semi").select(
        F.col("id").alias("asking"), F.col("vector").alias("asked")
    )
    blocks = -(-index.count() // BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    left = queries.withColumn("query_block", dealt("asking", query_blocks)).withColumn("block", every(blocks))
    right = index.withColumn("block", dealt("id", blocks)).withColumn("query_block", every(query_blocks))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            packed = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint8)
            found = nearest_in_block(
                matrix(queries.column("asked")),
                queries.column("asking").to_numpy(),
                matrix(vectors.column("vector")),
                vectors.column("id").to_numpy(),
                packed.reshape(len(vectors), -1),
                vectors.column("own").to_numpy(),
                k,
            )
        query, row, cosine = zip(*found) if found else ((), (), ())
        return pa.table(
            {
                "query_id": queries.column("asking").take(pa.array(query, pa.int64())),
                "id": vectors.column("id").take(pa.array(row, pa.int64())),
                "score": pa.array(cosine, pa.float64()),
            }
        )

    met = (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
