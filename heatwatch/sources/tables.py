"""Stored tables in a lake folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location

#: Files per event date at most; a date's rows are dealt over as many tasks.
DATE_FILES = 8


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Lake:
    """The stored tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def payloads(self, name: str, *keys: str) -> DataFrame:
        """A table whose rows are costly to check, over enough tasks to check them.

        A table of so few row groups that most cores would idle is dealt out by ``keys``.  Others stay as
        they are stored, so that no unchecked payload is shuffled.
        """
        table = getattr(self, name)
        few = 4 * table.rdd.getNumPartitions() <= self.spark.sparkContext.defaultParallelism
        return table.repartition(*keys) if few else table

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)


def save(table: DataFrame, name: str, by_date: bool = False) -> DataFrame:
    """Write a table to a fresh location in the shared folder, and return what was written.

    With ``by_date`` it is partitioned by the date of ``recorded_at``.
    """
    spark, out = table.sparkSession, table
    path = fresh_location(spark, name)
    if by_date:
        out = table.withColumn("event_date", F.to_date("recorded_at"))
        out = out.repartition("event_date", F.pmod(F.xxhash64("id"), F.lit(DATE_FILES)))
    writer = out.write.partitionBy("event_date") if by_date else out.write
    writer.parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*table.columns)


def save_records(records: DataFrame, name: str) -> DataFrame:
    """Write the ``record`` column as JSON lines, and return the records."""
    stored = save(records, name)
    stored.select("record").write.text(fresh_location(records.sparkSession, f"{name}-lines"))
    return stored
