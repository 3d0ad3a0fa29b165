"""Table schemas and column lists of the heat monitoring data model.

Geometry is plain Spark data: a point is ``struct<x double, y double>`` with x
the longitude and y the latitude; a polygon is ``array<array<point>>`` of
closed rings, the shell first and holes after it.  All timestamps are UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
POLYGON = ArrayType(ArrayType(POINT))

BUILDINGS = StructType(
    [
        StructField("building_id", LongType(), False),
        StructField("building_name", StringType(), False),
        StructField("function", StringType()),
        StructField("geom", POLYGON, False),
    ]
)

# One record of the sensor topic as the consumer receives it.
MESSAGES = StructType(
    [
        StructField("msg_id", LongType(), False),
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("created_at", TimestampType(), False),
    ]
)

# One line of a dropped JSON Lines file.
FILE_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

READING_COLUMNS = ["id", "sensor_id", "temperature", "humidity", "recorded_at", "geom", "created_at"]

ENRICHED_COLUMNS = [
    "sensor_point_id",
    "building_id",
    "sensor_id",
    "temperature",
    "humidity",
    "recorded_at",
    "point_geom",
    "created_at",
]

SUMMARY_COLUMNS = [
    "building_id",
    "building_name",
    "window_start",
    "window_end",
    "avg_temperature",
    "max_temperature",
    "created_at",
    "updated_at",
]

ALERT_COLUMNS = [
    "building_id",
    "building_name",
    "window_start",
    "window_end",
    "avg_temperature",
    "alert_level",
    "created_at",
]

# The names of the stored tables.
TABLES = (
    "buildings",
    "sensor_messages",
    "sensor_files",
    "sensor_points",
    "sensor_enriched_events",
    "building_heat_summary",
    "building_heat_alert",
)

# Processing outcomes of a message, in the order the checks run.
OUTCOMES = ("empty", "non_json", "missing_key", "bad_value", "unmatched", "processed")
REJECTED_OUTCOMES = ("empty", "non_json", "missing_key", "bad_value")

ALERT_LEVEL = "HIGH_HEAT"
DEFAULT_THRESHOLD = 35.0
WINDOW_MINUTES = 10
