"""Writing keyed records (``key``, ``value`` binary) to a Kafka topic.

The record builders in :mod:`cardpulse.plans.outputs` give the columns a
Kafka sink expects. These writers need the Kafka connector on the
classpath, which this project's test environment does not have; offline
the same records go to Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Batch write of keyed records to a topic (at least once)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def stream_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str, trigger_seconds: int = 10):
    """Continuous write of a stream of keyed records to a topic; progress is
    kept in ``checkpoint`` so a restart resumes where it stopped."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
