"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.session import new_run_dir, remove_run_dir, store


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (
        both.filter("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), "low")
    return least.unionByName(moved).withColumnRenamed("low", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``) with the smallest
    node they can reach: ``node``, ``component``.

    Alternates two contractions until every component is a star around its
    smallest node, which takes about log2 of a component's diameter in passes.
    Each pass is a shuffle; nodes with very many links only meet aggregates
    and plain joins. A node linked only with itself, or not at all, isn't
    listed. Null ends are ignored.
    """
    spark = links.sparkSession
    now = links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    path, before = None, None
    while True:
        stored = new_run_dir(spark, "components")
        store(now, stored)
        if path:
            remove_run_dir(spark, path)
        path, now = stored, spark.read.parquet(stored)
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = mark
        now = _small_star(_large_star(now))
