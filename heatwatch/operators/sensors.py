"""Sensors over time and place: outages, withdrawn sensors and hot areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import is_finite
from ..schemas import DEFAULT_THRESHOLD
from ..session import materialize
from . import spatial
from .summary import with_window

#: Width of the cells of the heat map, as a part of a degree.
CELLS_PER_DEGREE = 256


def outages(readings: DataFrame, messages: DataFrame, index: spatial.SpatialIndex, silence_seconds: int = 12 * 3600) -> DataFrame:
    """Times in which a sensor sent nothing for longer than ``silence_seconds``, and its building before.

    Arrivals (``created_at``) count.  A sensor that is silent up to the newest message has an outage without an end.

    Arrivals are first reduced to the first and last of each stretch of ``silence_seconds``, since no
    outage fits into one.  So a busy sensor's readings are never sorted in one task.
    """
    span = silence_seconds * 1_000_000
    at = F.unix_micros("created_at")
    stretches = readings.where("created_at is not null").groupBy("sensor_id", (at - F.pmod(at, F.lit(span))).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(F.struct(at.alias("at"), "id", "geom")).alias("last")
    )
    newest = messages.agg(F.max(at).alias("at")).first()["at"]
    until = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    silent = stretches.withColumn("until", until).withColumn(
        "micros", F.coalesce("until", F.lit(newest).cast("long")) - F.col("last.at")
    ).where(F.col("micros") > span)
    return spatial.match_points(silent.withColumn("geom", F.col("last.geom")), index).select(
        "sensor_id",
        F.timestamp_micros("last.at").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        (F.col("micros") / 1e6).alias("silent_seconds"),
        F.get("inside_ids", F.lit(0)).alias("building_id"),
    )


def withdrawn(sensor_ids: list[str]):
    """Whether a row comes from one of the sensors, compared to the letter."""
    return F.coalesce(F.col("sensor_id").isin(sensor_ids), F.lit(False))


def windows_without(enriched: DataFrame, sensor_ids: list[str]) -> DataFrame:
    """Windows that hold readings of the sensors, with the figures of their other readings.

    ``remaining`` counts those; without any, ``average`` and ``maximum`` are null.
    """
    gone = withdrawn(sensor_ids)
    rest = F.when(~gone, F.col("temperature"))
    return with_window(enriched).groupBy("building_id", "window_start").agg(
        F.max(gone).alias("touched"), F.count_if(~gone).alias("remaining"), F.avg(rest).alias("average"), F.max(rest).alias("maximum")
    ).where("touched").drop("touched")


def corrected_summary(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored summaries with the figures of ``windows_without``; windows without readings go."""
    hit = F.col("remaining").isNotNull()
    return stored.join(touched, ["building_id", "window_start"], "left").where(~hit | (F.col("remaining") > 0)).select(
        *(column for column in stored.columns if column not in ("avg_temperature", "max_temperature", "updated_at")),
        F.when(hit, F.col("average")).otherwise(F.col("avg_temperature")).alias("avg_temperature"),
        F.when(hit, F.col("maximum")).otherwise(F.col("max_temperature")).alias("max_temperature"),
        F.when(hit, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*stored.columns)


def corrected_alerts(stored: DataFrame, touched: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored alerts without those whose window is no longer hot."""
    cooled = touched.where((F.col("remaining") == 0) | ~F.coalesce(F.col("average") > threshold, F.lit(False)))
    return stored.join(cooled.select("building_id", "window_start"), ["building_id", "window_start"], "left_anti").select(*stored.columns)


def heat_islands(readings: DataFrame) -> DataFrame:
    """Average temperature of each map cell, and how far it and its neighbours stand out (Getis-Ord Gi*).

    The score is null where the neighbourhood is the whole map, or all cells are equally warm.
    """
    x, y = F.col("geom.x"), F.col("geom.y")
    placed = readings.where(is_finite(F.col("temperature")) & x.between(-180, 180) & y.between(-90, 90))
    cells = materialize(
        placed.groupBy(F.floor(x * CELLS_PER_DEGREE).alias("cell_x"), F.floor(y * CELLS_PER_DEGREE).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
    )
    n, mean, spread = cells.agg(F.count(F.lit(1)), F.avg("avg_temperature"), F.stddev_pop("avg_temperature")).first()
    # Every cell sends its deviation to its neighbours and itself.  Only cells that have readings are kept.
    step = F.explode(F.array(*(F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx in (-1, 0, 1) for dy in (-1, 0, 1))))
    own = (F.col("step.x") == 0) & (F.col("step.y") == 0)
    around = cells.withColumn("step", step).groupBy(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")
    ).agg(
        F.max(F.when(own, F.col("readings"))).alias("readings"),
        F.max(F.when(own, F.col("avg_temperature"))).alias("avg_temperature"),
        F.sum(F.col("avg_temperature") - F.lit(mean)).alias("above"),
        F.count(F.lit(1)).alias("k"),
    ).where("readings is not null")
    scored = F.lit(bool(n > 1 and spread >= 1e-9)) & (F.col("k") < n)
    score = F.col("above") / (F.lit(spread) * F.sqrt(F.col("k") * (n - F.col("k")) / F.lit(float(max(n - 1, 1)))))
    return around.select("cell_x", "cell_y", "readings", "avg_temperature", F.when(scored, score).alias("score"))
