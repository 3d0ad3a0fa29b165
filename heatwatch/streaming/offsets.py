"""Which messages of a topic were handled, kept as ranges of offsets.

A topic numbers the messages of each partition one after the other, so however long a stream
runs, what it has handled is one range per partition and another for every gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_SCHEMA = "topic_partition int, first long, last long"
#: Offsets whose gaps are looked for together, so that a busy partition is spread over tasks.
BLOCK = 1 << 16
#: Partition number given to messages without a position, which are told by their id.
NO_PARTITION = -1


def _position() -> tuple[Column, Column]:
    placed = F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
    partition = F.when(placed, F.col("kafka_partition")).otherwise(NO_PARTITION).cast("int")
    return partition, F.when(placed, F.col("kafka_offset")).otherwise(F.col("msg_id"))


def unhandled(messages: DataFrame, handled: DataFrame) -> DataFrame:
    """Messages whose offset lies in none of the ``handled`` ranges."""
    partition, offset = _position()
    placed = messages.withColumn("_partition", partition).withColumn("_offset", offset)
    inside = (F.col("_partition") == F.col("topic_partition")) & F.col("_offset").between(F.col("first"), F.col("last"))
    return placed.join(handled, inside, "left_anti").drop("_partition", "_offset")


def ranges_of(messages: DataFrame) -> DataFrame:
    """Ranges of the messages' offsets, cut at the borders of blocks."""
    partition, offset = _position()
    places = messages.select(partition.alias("topic_partition"), offset.alias("at")).where("at is not null").distinct()
    places = places.withColumn("block", F.floor(F.col("at") / BLOCK))
    order = Window.partitionBy("topic_partition", "block").orderBy("at")
    runs = places.withColumn("run", F.col("at") - F.row_number().over(order))
    return runs.groupBy("topic_partition", "block", "run").agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("block", "run")


def merged(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    order = Window.partitionBy("topic_partition").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", F.when(F.col("first") - 1 <= before, 0).otherwise(1))
    runs = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("topic_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
