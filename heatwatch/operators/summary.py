"""Per-building temperature summaries over 10-minute event-time windows.

A summary is a plain grouped aggregate on ``(building_id, window_start)``:
Spark plans it as a partial aggregate before the shuffle and a final one
after, so a busy building or window is reduced map-side and never gathered
into one task.  There is no watermark: a reading of any age lands in its own
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timewindows import window_end, window_start
from ..schemas import ALERT_LEVEL, DEFAULT_THRESHOLD, SUMMARY_COLUMNS, WINDOW_MINUTES


def with_window(readings: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    return readings.withColumn("window_start", window_start(F.col("recorded_at"), minutes))


def building_names(buildings: DataFrame) -> DataFrame:
    return buildings.select("building_id", "building_name")


def window_aggregates(enriched: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``building_id, window_start, avg_temperature, max_temperature, created_at, updated_at``.

    Every reading counts once; a NaN temperature makes both statistics NaN.
    """
    return (
        with_window(enriched.select("building_id", "temperature", "recorded_at", "created_at"), minutes)
        .groupBy("building_id", "window_start")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min("created_at").alias("created_at"),
            F.max("created_at").alias("updated_at"),
        )
    )


def window_summary(enriched: DataFrame, buildings: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Summaries of enriched readings, named from the building dimension.

    Readings of buildings missing from the dimension give no row.
    """
    agg = window_aggregates(enriched, minutes)
    return agg.join(building_names(buildings), "building_id").select(
        "building_id",
        "building_name",
        "window_start",
        window_end(F.col("window_start"), minutes).alias("window_end"),
        "avg_temperature",
        "max_temperature",
        "created_at",
        "updated_at",
    )


def hot(avg, threshold: float):
    """Strictly above the threshold; Spark orders NaN above every number, so NaN is hot and null is not."""
    return avg > F.lit(float(threshold))


def hot_windows(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows whose average is above the threshold, labelled with the alert level."""
    return summary.filter(hot(F.col("avg_temperature"), threshold)).select(
        "building_id",
        "building_name",
        "window_start",
        "window_end",
        "avg_temperature",
        F.lit(ALERT_LEVEL).alias("alert_level"),
    )


def latest_windows(summary: DataFrame) -> DataFrame:
    """Each building's newest window and that window's average (null kept)."""
    return summary.groupBy("building_id").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("avg_temperature", "window_start").alias("avg_temperature"),
    )


def refresh(
    stored: DataFrame,
    history: DataFrame,
    new_readings: DataFrame,
    buildings: DataFrame,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Merge new readings into a stored summary table.

    Only windows the new readings touch are recomputed, from the stored
    readings of those windows (``history``) plus the new ones; the history is
    narrowed to the touched keys with a semi join, so the recomputation reads
    only the affected windows' rows.  A new reading already in the history
    (same building, window and ``sensor_point_id``) counts once, so applying the same readings
    twice gives the same table.  ``updated_at`` is the newest ``created_at``
    of the new readings; ``created_at`` is kept from the stored row.
    """
    cols = ["sensor_point_id", "building_id", "temperature", "recorded_at", "created_at"]
    fresh = with_window(new_readings.select(*cols), minutes)
    touched = fresh.groupBy("building_id", "window_start").agg(
        F.min("created_at").alias("_new_first"), F.max("created_at").alias("_new_last")
    )
    old = with_window(history.select(*cols), minutes).join(
        touched.select("building_id", "window_start"), ["building_id", "window_start"], "left_semi"
    )
    same = ["building_id", "window_start", "sensor_point_id"]
    new_only = fresh.join(old.select(*same), same, "left_anti")
    recomputed = (
        old.unionByName(new_only)
        .groupBy("building_id", "window_start")
        .agg(F.avg("temperature").alias("avg_temperature"), F.max("temperature").alias("max_temperature"))
        .join(touched, ["building_id", "window_start"])
        .join(building_names(buildings), "building_id")
    )
    kept = stored.join(
        touched.select("building_id", "window_start"), ["building_id", "window_start"], "left_anti"
    ).select(*SUMMARY_COLUMNS)
    stored_created = stored.select("building_id", "window_start", F.col("created_at").alias("_stored_created"))
    changed = recomputed.join(stored_created, ["building_id", "window_start"], "left").select(
        "building_id",
        "building_name",
        "window_start",
        window_end(F.col("window_start"), minutes).alias("window_end"),
        "avg_temperature",
        "max_temperature",
        F.coalesce("_stored_created", "_new_first").alias("created_at"),
        F.col("_new_last").alias("updated_at"),
    )
    return kept.unionByName(changed)


def differs(a, b):
    """More than 1e-9 relative apart, or exactly one side null; equal infinities and two NaN agree."""
    one_null = a.isNull() != b.isNull()
    endless = (F.abs(a) == float("inf")) | (F.abs(b) == float("inf"))
    gap = endless | (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return F.when(one_null, True).when(a.isNull(), False).when(a == b, False).when(
        F.isnan(a) | F.isnan(b), True).otherwise(F.coalesce(gap, F.lit(True)))


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """A stored summary table after fresh rows replace those of the same building and window."""
    keys = ["building_id", "window_start"]
    kept = stored.join(fresh.select(*keys), keys, "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(fresh.select(*SUMMARY_COLUMNS))


def drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys where a stored summary disagrees with a recomputed one."""
    s = stored.select("building_id", "window_start", F.col("avg_temperature").alias("stored_avg"),
                      F.col("max_temperature").alias("stored_max"), F.lit(True).alias("_s"))
    c = computed.select("building_id", "window_start", F.col("avg_temperature").alias("computed_avg"),
                        F.col("max_temperature").alias("computed_max"), F.lit(True).alias("_c"))
    joined = s.join(c, ["building_id", "window_start"], "full_outer")
    status = (
        F.when(F.col("_c").isNull(), F.lit("stored_only"))
        .when(F.col("_s").isNull(), F.lit("computed_only"))
        .when(differs(F.col("stored_avg"), F.col("computed_avg"))
              | differs(F.col("stored_max"), F.col("computed_max")), F.lit("different"))
    )
    return joined.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "building_id", "window_start", "status", "stored_avg", "stored_max", "computed_avg", "computed_max"
    )
