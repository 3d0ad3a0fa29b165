"""Copy tables of an existing relational database through Spark's JDBC source.

Large tables are read in parallel slices of their numeric id column so that
no single connection streams a whole table.  The JDBC driver of the database
must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Id column used to slice each table of the heat monitoring schema.
SLICE_COLUMNS = {
    "buildings": "building_id",
    "sensor_points": "id",
    "sensor_enriched_events": "id",
    "building_heat_summary": "id",
    "building_heat_alert": "id",
}


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict,
                        num_partitions: int = 64) -> DataFrame:
    column = SLICE_COLUMNS.get(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if column is None:
        return reader.load()
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties).load().first()
    )
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"] + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
