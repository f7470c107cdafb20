"""Columns that documents bring along pass the pipeline's filtering stages."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_columns_named_like_verdicts_keep_their_values(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.unionByName(docs.filter("doc_id % 5 = 0").withColumn("doc_id", F.lit(None).cast("long")))
    plain = {n: stage for n, stage in corpus_pipeline.STAGES[:2]}
    extra = {"score": F.lit(7.0), "kept": F.lit("no"), "judged": F.lit(1), "own": F.lit("x"), "row": F.lit(2)}
    marked = docs.withColumns(extra)
    for stage in plain.values():
        wanted = stage(spark, docs, tables)
        got = stage(spark, marked, tables)
        assert got.columns == marked.columns and not got.isEmpty()
        assert got.select(*extra).distinct().count() == 1 and got.first()["score"] == 7.0
        assert got.select(*docs.columns).exceptAll(wanted).isEmpty() and got.count() == wanted.count()
