"""Reports on hot windows: episodes of heat, single hot sensors and days.

All three reduce the readings to sums by building and window first, before any
shuffle by building, so a busy building costs no more than its number of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timewindows import window_micros
from ..schemas import DEFAULT_THRESHOLD, WINDOW_MINUTES
from ..session import materialize
from .summary import building_names, hot, with_window

_DAY = 24 * 60


def heat_episodes(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Longest runs of hot windows of one building without a gap, with their length and peaks.

    Runs are found within each building's day. Only runs that touch midnight can
    go on in another day, and these few rows are then joined per building. So
    no task sorts a building's whole history. NaN is hot, and higher than any number.
    """
    step = window_micros(minutes)
    start = F.unix_micros("window_start")
    windows = summary.where(hot(F.col("avg_temperature"), threshold)).select(
        "building_id",
        "building_name",
        start.alias("start"),
        F.floor(start / window_micros(_DAY)).alias("day"),
        F.lit(1).cast("long").alias("windows"),
        F.col("avg_temperature").alias("peak_avg_temperature"),
        "max_temperature",
    )

    def joined(rows: DataFrame, *part: str) -> DataFrame:
        """Join rows that follow each other without a gap within each part."""
        order = Window.partitionBy(*part).orderBy("start")
        before = F.coalesce(F.sum("windows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (
            rows.withColumn("run", F.col("start") - before * step)
            .groupBy(*part, "run")
            .agg(
                F.first("building_name").alias("building_name"),
                F.min("start").alias("start"),
                F.sum("windows").alias("windows"),
                F.max("peak_avg_temperature").alias("peak_avg_temperature"),
                F.max("max_temperature").alias("max_temperature"),
            )
            .drop("run")
        )

    end = F.col("start") + F.col("windows") * step
    midnight = (F.col("start") % window_micros(_DAY) == 0) | (end % window_micros(_DAY) == 0)
    daily = joined(windows, "building_id", "day").drop("day")
    runs = daily.where(~midnight).unionByName(joined(daily.where(midnight), "building_id"))
    return runs.select(
        "building_id",
        F.timestamp_micros("start").alias("episode_start"),
        "building_name",
        F.timestamp_micros(end).alias("episode_end"),
        "windows",
        "peak_avg_temperature",
        "max_temperature",
    )


def _by_sensor(enriched: DataFrame, minutes: int) -> DataFrame:
    """Number, sum and maximum of the readings of each building, window and sensor."""
    return with_window(enriched, minutes).groupBy("building_id", "window_start", "sensor_id").agg(
        F.count("*").alias("readings"), F.sum("temperature").alias("total"), F.max("temperature").alias("highest")
    )


def single_sensor_heat(
    enriched: DataFrame, threshold: float = DEFAULT_THRESHOLD, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Hot windows that are not hot without one of their sensors, a row for each such sensor.

    The mean of the other sensors adds up the sums before and after the
    sensor's own. Nothing is subtracted, so the sensor's own NaN, infinite or huge
    readings leave no trace in it. It is null if there are no others.
    """
    window = Window.partitionBy("building_id", "window_start")
    # Two running sums from both ends; a frame that reaches to the end would be summed anew for every row.
    before, after = (
        window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("sensor_id"), F.desc("sensor_id"))
    )

    def others(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0)) + F.coalesce(F.sum(name).over(after), F.lit(0))

    compared = _by_sensor(enriched, minutes).withColumns({
        "avg_temperature": F.sum("total").over(window) / F.sum("readings").over(window),
        "avg_without": F.try_divide(others("total"), others("readings")),
    })
    cool = F.col("avg_without").isNull() | ~hot(F.col("avg_without"), threshold)
    return compared.where(hot(F.col("avg_temperature"), threshold) & cool).select(
        "building_id",
        "window_start",
        "sensor_id",
        "readings",
        "avg_temperature",
        (F.col("total") / F.col("readings")).alias("sensor_avg"),
        "avg_without",
    )


def daily_report(
    enriched: DataFrame, buildings: DataFrame, threshold: float = DEFAULT_THRESHOLD, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Readings, sensors, temperatures, hot and silent windows of each building and UTC day with a reading.

    The readings are read once and reduced to sums by window and sensor; all
    figures come from these. The average counts each reading once.
    """
    sums = materialize(_by_sensor(enriched, minutes))
    key = ["building_id", F.to_date("window_start").alias("day")]
    sensors = sums.groupBy(*key).agg(F.count_distinct("sensor_id").alias("sensors"))
    windows = sums.groupBy("building_id", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.max("highest").alias("highest")
    )
    days = windows.groupBy(*key).agg(
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("avg_temperature"),
        F.max("highest").alias("max_temperature"),
        F.count_if(hot(F.col("total") / F.col("readings"), threshold)).alias("hot_windows"),
        (F.lit(_DAY // minutes) - F.count("*")).alias("silent_windows"),
    )
    return days.join(sensors, ["building_id", "day"]).join(building_names(buildings), "building_id").select(
        "building_id", "day", "building_name", "readings", "sensors", "avg_temperature", "max_temperature",
        "hot_windows", "silent_windows",
    )
