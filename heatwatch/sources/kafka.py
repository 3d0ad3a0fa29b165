"""The sensor topic read through Spark's Kafka connector.

Kafka rows are mapped to the message envelope used by every job:
``msg_id = offset * 65536 + partition`` gives each record a unique id that
rises with arrival within a partition, and the broker timestamp becomes
``created_at``.  The connector package must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def envelope(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source columns to the message envelope."""
    return kafka_rows.select(
        (F.col("offset") * F.lit(65536) + F.col("partition")).alias("msg_id"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("created_at"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of a topic, for replay and inspection."""
    rows = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return envelope(rows)


def stream_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Follow a topic as a stream; a new query starts at the latest offset.

    Offsets that the topic no longer holds stop the query instead of being skipped."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return envelope(reader.load())
