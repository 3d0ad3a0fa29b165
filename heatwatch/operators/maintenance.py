"""Upkeep of the stored tables: dimension checks, appends, orphans and stale names.

Parquet folders cannot be updated in place, so every change is expressed as
a new table built with joins (anti joins for "not already there", semi joins
for "still has a parent") and written to a fresh location by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.geometry import envelope, is_finite, valid_polygon
from ..schemas import READING_COLUMNS


def load_buildings(buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the dimension into usable buildings and those with invalid geometry.

    Names and functions are kept verbatim.
    """
    flagged = buildings.select("building_id", "building_name", "function", "geom").withColumn(
        "_ok", valid_polygon(F.col("geom"))
    )
    return flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok")


def buildings_from_corners(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buildings given by two corners (``xmin``, ``ymin``, ``xmax``, ``ymax``) as polygons, and the records that span no rectangle.

    All four values must be finite, and the second corner lie above and to the right of the first.
    """
    corners = [F.col(side) for side in ("xmin", "ymin", "xmax", "ymax")]
    xmin, ymin, xmax, ymax = corners
    usable = (xmin < xmax) & (ymin < ymax)
    for value in corners:
        usable = usable & is_finite(value)
    flagged = records.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    polygons = flagged.filter("_ok").select("building_id", "building_name", "function", envelope(*corners).alias("geom"))
    return polygons, flagged.filter(~F.col("_ok")).drop("_ok")


def building_duplicates(buildings: DataFrame) -> DataFrame:
    """Buildings equal in name, function and geometry to one with a lower id.

    Rows are partitioned on the three values themselves (a null function
    equals null), so each group of copies meets in one place; groups are a
    handful of rows.
    """
    same = Window.partitionBy("building_name", "function", "geom")
    return (
        buildings.select("building_id", F.min("building_id").over(same).alias("duplicate_of"))
        .filter(F.col("building_id") != F.col("duplicate_of"))
    )


def orphans(
    buildings: DataFrame,
    points: DataFrame,
    enriched: DataFrame,
    summary: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Every child row with its orphan status: ``building``, ``point`` or null (kept)."""
    known_b = buildings.select("building_id").distinct().withColumn("_b", F.lit(True))
    known_p = points.select(F.col("id").alias("sensor_point_id")).distinct().withColumn("_p", F.lit(True))
    e = (
        enriched.select("id", "building_id", "sensor_point_id")
        .join(known_b, "building_id", "left")
        .join(known_p, "sensor_point_id", "left")
        .select(
            F.lit("sensor_enriched_events").alias("table_name"),
            "id",
            F.when(F.col("_b").isNull(), F.lit("building")).when(F.col("_p").isNull(), F.lit("point")).alias("orphan"),
        )
    )

    def by_building(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", "building_id").join(known_b, "building_id", "left").select(
            F.lit(name).alias("table_name"), "id", F.when(F.col("_b").isNull(), F.lit("building")).alias("orphan")
        )

    return e.unionByName(by_building(summary, "building_heat_summary")).unionByName(
        by_building(alerts, "building_heat_alert")
    )


def prune(child: DataFrame, status: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Kept and removed rows of one child table, given ``orphans`` output."""
    mine = status.filter(F.col("table_name") == table_name).select("id", "orphan")
    tagged = child.join(mine, "id", "left")
    return tagged.filter(F.col("orphan").isNull()).drop("orphan"), tagged.filter(F.col("orphan").isNotNull())


def stale_names(summary: DataFrame, alerts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Summary and alert rows whose stored name differs from the current one (verbatim)."""
    current = buildings.select("building_id", F.col("building_name").alias("current_name"))

    def one(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("id", "building_id", F.col("building_name").alias("stored_name"))
            .join(current, "building_id")
            .filter(F.col("stored_name") != F.col("current_name"))
            .select(F.lit(name).alias("table_name"), "id", "building_id", "stored_name", "current_name")
        )

    return one(summary, "building_heat_summary").unionByName(one(alerts, "building_heat_alert"))


def with_current_names(table: DataFrame, buildings: DataFrame) -> DataFrame:
    """The table with ``building_name`` taken from the dimension where the building still exists."""
    current = buildings.select("building_id", F.col("building_name").alias("_current"))
    return (
        table.join(current, "building_id", "left")
        .withColumn("building_name", F.coalesce("_current", "building_name"))
        .select(*table.columns)
    )


def unenriched_points(points: DataFrame, enriched: DataFrame) -> DataFrame:
    """Stored points with no enriched row."""
    return points.select(*READING_COLUMNS).join(
        enriched.select(F.col("sensor_point_id").alias("id")), "id", "left_anti"
    )


def append_points(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """The point table after appending readings whose id is not stored yet."""
    new = readings.select(*READING_COLUMNS).join(stored.select("id"), "id", "left_anti")
    return stored.select(*READING_COLUMNS).unionByName(new)
