"""Read-side reports over the stored tables: lists, top-k, lookups and JSON export.

Top-k reports use ``orderBy(...).limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own best ``n`` rows and only
those are merged, so no full sort or shuffle of the table happens.  Per
building top-k uses ``row_number`` filtered to ``<= n``, planned with a
``WindowGroupLimit`` that trims each group before the shuffle.  Lookups of a
list of keys are semi joins, so a long key list is joined, not looped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW_FIELDS = ["window_start", "window_end", "avg_temperature", "max_temperature"]


def building_list(buildings: DataFrame) -> DataFrame:
    """All buildings by id, without geometry."""
    return buildings.select("building_id", "building_name", "function").orderBy("building_id")


def _top(df: DataFrame, order: list, n: int, cols: list) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # The limit keeps the order only as long as nothing reshuffles; the
    # position is computed over the n kept rows, a single small partition.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def building_status(summary: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest summaries overall (not one per building)."""
    cols = ["building_id", "building_name", "window_start", "window_end", "avg_temperature", "max_temperature"]
    return _top(summary, [F.col("window_start").desc(), F.col("building_id").asc()], n, cols)


def recent_alerts(alerts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently written alerts, newest first; ties by id, newest first."""
    cols = ["building_id", "building_name", "window_start", "window_end", "avg_temperature", "alert_level", "created_at"]
    return _top(alerts, [F.col("created_at").desc(), F.col("id").desc()], n, cols)


def building_history(summary: DataFrame, building_id: int, n: int = 20) -> DataFrame:
    """One building's ``n`` newest windows; the filter reaches the Parquet scan."""
    one = summary.filter(F.col("building_id") == F.lit(building_id))
    return _top(one, [F.col("window_start").desc()], n, WINDOW_FIELDS)


def history_all(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest windows of every building, numbered within the building."""
    w = Window.partitionBy("building_id").orderBy(F.col("window_start").desc())
    return (
        summary.select("building_id", *WINDOW_FIELDS)
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("building_id", "position", *WINDOW_FIELDS)
    )


def building_detail(summary: DataFrame, ids: DataFrame, n: int = 20) -> DataFrame:
    """Requested buildings with their newest windows as a list, newest first; empty for unknown ids.

    ``ids`` has a ``building_id`` column.  Each list holds at most ``n``
    small structs, so collecting it per building is bounded.
    """
    wanted = ids.select("building_id").distinct()
    recent = history_all(summary.join(wanted, "building_id", "left_semi"), n)
    lists = recent.groupBy("building_id").agg(
        F.sort_array(F.collect_list(F.struct("position", *WINDOW_FIELDS))).alias("_w")
    )
    window_type = "array<struct<window_start:timestamp,window_end:timestamp,avg_temperature:double,max_temperature:double>>"
    return wanted.join(lists, "building_id", "left").select(
        "building_id",
        F.coalesce(
            F.transform("_w", lambda w: F.struct(*[w[c].alias(c) for c in WINDOW_FIELDS])),
            F.array().cast(window_type),
        ).alias("recent_windows"),
    )


def json_records(df: DataFrame, key_cols: list, fields: list) -> DataFrame:
    """``key_cols`` plus ``record``: the named fields as one JSON object.

    Nulls are written as ``null``; timestamps as ISO 8601 with a UTC offset.
    """
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return df.select(*key_cols, F.to_json(F.struct(*fields), opts).alias("record"))


def lookup(table: DataFrame, keys: DataFrame, on: list) -> DataFrame:
    """Rows of ``table`` whose key is in the list ``keys`` (repeats in the list count once)."""
    return table.join(keys.select(*on).distinct(), on, "left_semi")


def reading_lookup(points: DataFrame, enriched: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored points by id, with the building each was matched to (null if none)."""
    found = lookup(points, ids.select(F.col("id")), ["id"])
    matches = enriched.select(F.col("sensor_point_id").alias("id"), "building_id")
    return found.join(matches, "id", "left")


def building_readings(enriched: DataFrame, building_id: int, start, end) -> DataFrame:
    """One building's enriched readings with ``start <= recorded_at < end``."""
    return enriched.filter(
        (F.col("building_id") == F.lit(building_id))
        & (F.col("recorded_at") >= F.lit(start))
        & (F.col("recorded_at") < F.lit(end))
    ).select("sensor_point_id", "sensor_id", "temperature", "humidity", "recorded_at")
