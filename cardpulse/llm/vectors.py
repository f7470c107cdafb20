"""Embedding columns as clean rows and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The vectors that can be compared: ``id`` and ``vector`` (doubles).

    Left out are null and zero vectors, those with a null or non-finite
    component, rows without an id, and vectors whose length isn't the most
    common one.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = (
        rows.select(F.col(id_column).alias("id"), vector.alias("vector"))
        .filter("id is not null and vector is not null")
        .filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    )
    common = (
        found.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .limit(1)
        .first()
    )
    return found.filter(F.size("vector") == (common["size"] if common else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; by their largest component first, so that no
    square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
