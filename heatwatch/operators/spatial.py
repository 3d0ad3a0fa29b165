"""Point-in-building matching with a grid index.

Spark has no spatial join, and a bare geometric predicate plans as a nested
loop.  Instead each building is expanded to the grid cells its bounding box
covers, and each cell keeps one row: the array of its candidate buildings,
sorted by id, with their boxes and flattened edges.  A point is looked up by
its own cell (an equi-join), and the exact even-odd test runs only against
that cell's candidates.

* A point has exactly one cell per grid level, so no pair is produced twice
  and the lowest matching building is simply the first passing candidate:
  no aggregation and no second shuffle on the point side.
* The index is broadcast only when its measured size is below a bound;
  otherwise both sides are shuffled on the cell key, and adaptive execution
  splits cells that many points share.
* A building that would cover more than ``max_cells`` cells is indexed on a
  coarser level (cells 16 times wider per level) instead of being capped, so
  large footprints stay exact without exploding the index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as geo
from ..session import materialize

LEVEL_FACTOR = 16
DEFAULT_MAX_CELLS = 256
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass
class SpatialIndex:
    """Grid cells of the buildings: ``level, cx, cy, candidates``."""

    cells: DataFrame
    cell_size: float
    levels: list[int]
    broadcast: bool


def prepared_buildings(buildings: DataFrame) -> DataFrame:
    """Buildings with their bounding box and flat edge list."""
    return buildings.select(
        "building_id",
        geo.bounds(F.col("geom")).alias("box"),
        geo.edges(F.col("geom")).alias("edges"),
    )


def choose_cell_size(prepared: DataFrame) -> float:
    """A power-of-two cell width near the typical building extent.

    Computed from an approximate percentile of building widths: one scalar
    comes back to the driver.
    """
    extent = F.greatest(F.col("box.xmax") - F.col("box.xmin"), F.col("box.ymax") - F.col("box.ymin"))
    row = (
        prepared.filter(geo.is_finite(extent) & (extent > 0))
        .agg(F.percentile_approx(extent, 0.75).alias("p"))
        .first()
    )
    typical = row["p"] if row and row["p"] else 1.0 / 512
    return 2.0 ** round(math.log2(typical))


def _cell(v: Column, size: Column) -> Column:
    """Number of the cell that holds a coordinate.

    Null beyond 1e15 cells from the origin, where no building has cells.
    """
    scaled = v / size
    return F.when(geo.is_finite(scaled) & (F.abs(scaled) < F.lit(1e15)), F.floor(scaled))


def build_index(
    buildings: DataFrame,
    cell_size: float | None = None,
    max_cells: int = DEFAULT_MAX_CELLS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> SpatialIndex:
    """Build the grid index of a building dimension.

    Buildings with a non-finite box can contain no point and are left out.
    """
    prepared = prepared_buildings(buildings).filter(
        geo.is_finite(F.col("box.xmin")) & geo.is_finite(F.col("box.xmax"))
        & geo.is_finite(F.col("box.ymin")) & geo.is_finite(F.col("box.ymax"))
    )
    size = cell_size or choose_cell_size(prepared)

    # The lowest level on which a building covers few enough cells each way and
    # lies within 2**49 cells of the origin, so that cell numbers are exact.
    each_way = max(1.0, math.sqrt(max_cells) - 2)
    half = F.greatest(F.col("box.xmax") / 2 - F.col("box.xmin") / 2, F.col("box.ymax") / 2 - F.col("box.ymin") / 2)
    far = F.greatest(*[F.abs(F.col(f"box.{side}")) for side in ("xmin", "xmax", "ymin", "ymax")])
    needed = F.greatest(half / (each_way / 2), far / 2.0**49, F.lit(size)) / size
    level = F.ceil(F.log(needed) / math.log(LEVEL_FACTOR) - 1e-9).cast("int")
    leveled = prepared.withColumn("level", level).withColumn(
        "csize", F.lit(size) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("level"))
    )
    exploded = leveled.select(
        "level",
        F.explode(F.sequence(F.floor(F.col("box.xmin") / F.col("csize")), F.floor(F.col("box.xmax") / F.col("csize")))).alias("cx"),
        F.col("box.ymin").alias("_ymin"),
        F.col("box.ymax").alias("_ymax"),
        "csize",
        F.struct("building_id", "box", "edges").alias("b"),
    ).select(
        "level",
        "cx",
        F.explode(F.sequence(F.floor(F.col("_ymin") / F.col("csize")), F.floor(F.col("_ymax") / F.col("csize")))).alias("cy"),
        "b",
    )
    # The index is computed once into the shared checkpoint folder: its size
    # check below and every join that probes it then read the stored cells.
    cells = materialize(
        exploded.groupBy("level", "cx", "cy").agg(F.array_sort(F.collect_list("b")).alias("candidates"))
    )

    stats = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size("candidates")).alias("entries"),
        F.sum(F.aggregate("candidates", F.lit(0), lambda acc, b: acc + F.size(b["edges"]))).alias("edges"),
        F.collect_set("level").alias("levels"),
    ).first()
    n = stats["n"] or 0
    # Rough in-memory size: cell key, per-candidate box and id, 32 bytes per edge.
    est = n * 48 + (stats["entries"] or 0) * 80 + (stats["edges"] or 0) * 40
    levels = sorted(stats["levels"] or [])
    return SpatialIndex(cells=cells, cell_size=size, levels=levels, broadcast=est <= broadcast_bytes)


def with_candidates(points: DataFrame, index: SpatialIndex, x: Column, y: Column) -> DataFrame:
    """Add ``candidates``: the sorted candidate buildings of the point's cells (empty if none)."""
    out = points
    parts = []
    for lvl in index.levels:
        csize = index.cell_size * LEVEL_FACTOR ** lvl
        lvl_cells = index.cells.filter(F.col("level") == lvl).select(
            F.col("cx").alias(f"_cx{lvl}"), F.col("cy").alias(f"_cy{lvl}"), F.col("candidates").alias(f"_cand{lvl}")
        )
        if index.broadcast:
            lvl_cells = F.broadcast(lvl_cells)
        out = out.withColumn(f"_px{lvl}", _cell(x, F.lit(csize))).withColumn(f"_py{lvl}", _cell(y, F.lit(csize)))
        out = out.join(
            lvl_cells,
            (F.col(f"_px{lvl}") == F.col(f"_cx{lvl}")) & (F.col(f"_py{lvl}") == F.col(f"_cy{lvl}")),
            "left",
        ).drop(f"_px{lvl}", f"_py{lvl}", f"_cx{lvl}", f"_cy{lvl}")
        parts.append(F.coalesce(F.col(f"_cand{lvl}"), F.array()))
    if not parts:
        empty = F.array().cast("array<struct<building_id:bigint,box:struct<xmin:double,ymin:double,xmax:double,ymax:double>,edges:array<struct<x1:double,y1:double,x2:double,y2:double>>>>")
        return out.withColumn("candidates", empty)
    merged = parts[0] if len(parts) == 1 else F.array_sort(F.concat(*parts))
    return out.withColumn("candidates", merged).drop(*[f"_cand{lvl}" for lvl in index.levels])


def containing_ids(x: Column, y: Column) -> Column:
    """Ids (ascending) of the candidate buildings that strictly contain the point."""
    inside = F.filter(
        F.col("candidates"),
        lambda b: geo.in_open_box(b["box"], x, y) & geo.strictly_inside(b["edges"], x, y),
    )
    return F.transform(inside, lambda b: b["building_id"])


def boundary_ids(x: Column, y: Column) -> Column:
    """Ids of the candidate buildings whose outline passes through the point."""
    on = F.filter(
        F.col("candidates"),
        lambda b: geo.in_closed_box(b["box"], x, y) & geo.on_boundary(b["edges"], x, y),
    )
    return F.transform(on, lambda b: b["building_id"])


def match_points(points: DataFrame, index: SpatialIndex, geom_col: str = "geom") -> DataFrame:
    """Add ``inside_ids``: all buildings strictly containing each point, ascending."""
    x, y = F.col(f"{geom_col}.x"), F.col(f"{geom_col}.y")
    return with_candidates(points, index, x, y).withColumn("inside_ids", containing_ids(x, y)).drop("candidates")


def enrich(readings: DataFrame, index: SpatialIndex) -> DataFrame:
    """Readings inside at least one building, each given the lowest such building id."""
    return enriched_of(match_points(readings, index))


def enriched_of(matched: DataFrame) -> DataFrame:
    """Enriched rows from readings already matched (``inside_ids``)."""
    return matched.filter(F.size("inside_ids") > 0).select(
        F.col("id").alias("sensor_point_id"),
        F.get(F.col("inside_ids"), 0).alias("building_id"),
        "sensor_id",
        "temperature",
        "humidity",
        "recorded_at",
        F.col("geom").alias("point_geom"),
        "created_at",
    )


def point_building_pairs(readings: DataFrame, index: SpatialIndex) -> DataFrame:
    """Every (reading, building) pair with the reading strictly inside the building."""
    return match_points(readings, index).select("id", F.explode("inside_ids").alias("building_id"))


def unmatched(readings: DataFrame, index: SpatialIndex) -> DataFrame:
    """Readings inside no building, with their own columns."""
    return match_points(readings, index).filter(F.size("inside_ids") == 0).drop("inside_ids")


def overlaps(readings: DataFrame, index: SpatialIndex) -> DataFrame:
    """Readings inside two or more buildings, with all of them and the one assigned."""
    return (
        match_points(readings, index)
        .filter(F.size("inside_ids") >= 2)
        .select("id", F.array_distinct("inside_ids").alias("building_ids"), F.get(F.col("inside_ids"), 0).alias("building_id"))
    )


def boundary_pairs(readings: DataFrame, index: SpatialIndex) -> DataFrame:
    """(reading, building) pairs with the reading exactly on the building's outline."""
    x, y = F.col("geom.x"), F.col("geom.y")
    with_c = with_candidates(readings, index, x, y)
    with_ids = with_c.select(
        "id",
        boundary_ids(x, y).alias("on_ids"),
        containing_ids(x, y).alias("inside_ids"),
    ).filter(F.size("on_ids") > 0)
    return with_ids.select(
        "id",
        F.explode(F.array_distinct("on_ids")).alias("building_id"),
        "inside_ids",
    ).select(
        "id",
        "building_id",
        F.exists("inside_ids", lambda b: b != F.col("building_id")).alias("matched_elsewhere"),
    )


def insert_missing(stored: DataFrame, enriched: DataFrame) -> DataFrame:
    """The enriched table after inserting the points that it does not hold yet."""
    known = stored.select("sensor_point_id")
    return stored.select(*_ENRICHED).unionByName(enriched.join(known, "sensor_point_id", "left_anti").select(*_ENRICHED))


def backfill(points: DataFrame, enriched: DataFrame, index: SpatialIndex) -> DataFrame:
    """Match stored points that have no enriched row yet; earlier rows stay as they are.

    New rows take ``created_at`` from the run's stamp.
    """
    existing = enriched.select(*_ENRICHED)
    pending = points.join(enriched.select("sensor_point_id").withColumnRenamed("sensor_point_id", "id"), "id", "left_anti")
    new_rows = enrich(pending, index).withColumn("created_at", F.current_timestamp())
    return existing.unionByName(new_rows.select(*_ENRICHED))


def drift(enriched: DataFrame, index: SpatialIndex) -> DataFrame:
    """Stored matches that the current buildings would no longer give."""
    x, y = F.col("point_geom.x"), F.col("point_geom.y")
    current = with_candidates(enriched.select("sensor_point_id", "building_id", "point_geom"), index, x, y).select(
        "sensor_point_id",
        F.col("building_id").alias("stored_building_id"),
        F.get(containing_ids(x, y), 0).alias("current_building_id"),
    )
    return current.filter(~F.col("stored_building_id").eqNullSafe(F.col("current_building_id")))


_ENRICHED = [
    "sensor_point_id",
    "building_id",
    "sensor_id",
    "temperature",
    "humidity",
    "recorded_at",
    "point_geom",
    "created_at",
]


def with_outcome(checks: DataFrame, index: SpatialIndex, accepted: str = "accepted") -> DataFrame:
    """Turn the ``accepted`` outcome into ``processed`` (inside a building) or ``unmatched``."""
    matched = match_points(checks, index)
    found = F.size("inside_ids") > 0
    outcome = F.when(
        F.col("outcome") == accepted, F.when(found, F.lit("processed")).otherwise(F.lit("unmatched"))
    ).otherwise(F.col("outcome"))
    return matched.withColumn("outcome", outcome).drop("inside_ids")
