"""Spark queries against their reference SQL, run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from cardpulse.plans import landing, topics

TABLES = ["payment_log", "output_log", "topic_partitions", "payment_events"]

CASES = [
    ("partition_load", topics.partition_load, topics.PARTITION_LOAD_SQL),
    ("unstable_keys", topics.unstable_keys, topics.UNSTABLE_KEYS_SQL),
    ("order_violations", topics.order_violations, topics.ORDER_VIOLATIONS_SQL),
    ("heavy_hitter_cards", topics.heavy_hitter_cards, topics.HEAVY_HITTERS_SQL),
    ("topic_offset_ranges", topics.topic_offset_ranges, topics.OFFSET_RANGES_SQL),
    ("output_partition_load", topics.output_partition_load, topics.OUTPUT_PARTITION_LOAD_SQL),
    ("repeated_capture_records", topics.repeated_capture_records, topics.REPEATED_RECORDS_SQL),
    ("landing_validation", landing.landing_validation, landing.LANDING_VALIDATION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_root, folder, name, query, sql):
    tables = os.path.join(tables_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(tuple(r) for r in query(spark, tables).collect())
    assert got == expected
