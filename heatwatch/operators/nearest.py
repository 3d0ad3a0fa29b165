"""The nearest building of points that lie in none.

The buildings form a tree: they are ordered along a curve that keeps neighbours
together, and 16 consecutive ones share a node, 16 nodes a node of the next level, up to
a single one. A node knows the box around its buildings and the box around one corner of
each. All points go down the tree together, a level at a time. On each level, a
point keeps the nodes whose box is no farther than some corner is for certain. So no
building that could be the nearest is left out, a point meets only a few of them, and
crowded or scattered buildings cost the same. Readings from one place are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import geometry as geo
from ..session import materialize
from .spatial import SpatialIndex, prepared_buildings, unmatched

FANOUT = 16

#: Distances that differ by less count as equal; the lowest id then decides.
TOLERANCE = 1e-9

#: Places that one task takes down the tree. Their rows are few bytes, but the search takes long.
TASK_PLACES = 2_000

#: Up to this many nodes or buildings are broadcast; more are looked up by a shuffled join.
BROADCAST_ROWS = 200_000


def _spread(value: Column) -> Column:
    """Put a zero bit before each of the lowest 16 bits."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return value


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """Number rows from 0 in the order of a column, without a sort in one task."""
    dealt = materialize(
        rows.repartitionByRange(order, "building_id").sortWithinPartitions(order, "building_id")
        .withColumn("_at", F.monotonically_increasing_id())
    )
    task = F.shiftright("_at", 33)
    counts = dealt.groupBy(task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("_task", (before - F.col("_first")).alias("_shift"))
    joined = dealt.join(F.broadcast(counts), task == F.col("_task"))
    return joined.withColumn("number", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _around(*boxes: str) -> list[Column]:
    """The boxes around all boxes of a group."""
    return [
        F.struct(*[
            (F.min if side.endswith("min") else F.max)(f"{box}.{side}").alias(side) for side in ("xmin", "ymin", "xmax", "ymax")
        ]).alias(box)
        for box in boxes
    ]


def build_tree(buildings: DataFrame, fanout: int = FANOUT) -> tuple[DataFrame, list[DataFrame]]:
    """The buildings with their node, and the nodes of each level from the lowest to the single top node."""
    corner = F.col("geom")[0][0]
    rows = prepared_buildings(buildings).join(buildings.select("building_id", corner.alias("c")), "building_id")
    frame = rows.agg(*[f(f"c.{axis}").alias(f"{name}{axis}") for name, f in (("min", F.min), ("max", F.max)) for axis in "xy"]).first()

    def place(axis: str) -> Column:
        """Position of a corner among all, from 0 to 65535."""
        low, high = (F.lit((frame[name + axis] or 0.0) / 2) for name in ("min", "max"))
        share = F.coalesce(F.try_divide(F.col(f"c.{axis}") / 2 - low, high - low), F.lit(0.0))
        return F.floor(share * 65535).cast("long")

    curve = _spread(place("x")).bitwiseOR(F.shiftleft(_spread(place("y")), 1))
    corners = F.struct(*[F.col(f"c.{side[0]}").alias(side) for side in ("xmin", "ymin", "xmax", "ymax")])
    rows = rows.select("building_id", "box", "edges", curve.alias("curve"), corners.alias("corners"))
    leaves = materialize(_numbered(rows, "curve").withColumn("parent", F.floor(F.col("number") / fanout)))
    levels, below = [], leaves
    while not levels or levels[-1].count() > 1:
        nodes = below.groupBy(F.col("parent").alias("node")).agg(*_around("box", "corners"))
        levels.append(materialize(nodes.withColumn("parent", F.floor(F.col("node") / fanout))))
        below = levels[-1]
    return leaves, levels


def _least(box: Column, x: Column, y: Column) -> Column:
    """Distance from a point to a box, zero inside it."""
    return F.hypot(
        F.greatest(box["xmin"] - x, x - box["xmax"], F.lit(0.0)), F.greatest(box["ymin"] - y, y - box["ymax"], F.lit(0.0))
    )


def _most(box: Column, x: Column, y: Column) -> Column:
    """Distance from a point to the farthest place in a box."""
    return F.hypot(
        F.greatest(F.abs(x - box["xmin"]), F.abs(x - box["xmax"])), F.greatest(F.abs(y - box["ymin"]), F.abs(y - box["ymax"]))
    )


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def nearest_of_places(places: DataFrame, buildings: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The nearest building of each place (``x``, ``y``, finite) and its distance to the building's outline."""
    leaves, levels = build_tree(buildings, fanout)
    x, y = F.col("x"), F.col("y")
    # Room for rounding, so that it never drops the nearest building.
    reach = F.col("sure") * (1 + 1e-12) + 2 * TOLERANCE

    def closest(found: DataFrame) -> DataFrame:
        """Of all nodes met by a place, those that may hold its nearest building."""
        node = F.struct("node", _least(F.col("box"), x, y).alias("least")).alias("met")
        met = found.select("x", "y", node, _most(F.col("corners"), x, y).alias("most"))
        kept = met.groupBy("x", "y").agg(F.collect_list("met").alias("met"), F.min("most").alias("sure"))
        return kept.select("x", "y", "sure", F.explode(F.filter("met", lambda node: node["least"] <= reach)).alias("met")).select(
            "x", "y", "sure", F.col("met.node").alias("parent")
        )

    # A fixed number of tasks, since by their size all places would be joined into one.
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, places.count() // TASK_PLACES)
    open_nodes = places.repartition(tasks, "x", "y").withColumn("parent", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        open_nodes = closest(open_nodes.select("x", "y", "parent").join(_small(nodes), "parent"))
    met = open_nodes.join(_small(leaves), "parent").where(_least(F.col("box"), x, y) <= reach)
    met = met.select("x", "y", F.struct(geo.outline_distance(F.col("edges"), x, y).alias("distance"), "building_id").alias("met"))
    near = met.groupBy("x", "y").agg(F.collect_list("met").alias("met"))
    least = F.array_min("met")["distance"]
    ties = F.filter("met", lambda building: building["distance"] <= least + TOLERANCE)
    best = F.array_min(F.transform(ties, lambda building: F.struct(building["building_id"], building["distance"])))
    return near.select("x", "y", best.alias("best")).select(
        "x", "y", F.col("best.building_id").alias("building_id"),
        F.when(F.col("best.distance") < TOLERANCE, 0.0).otherwise(F.col("best.distance")).alias("distance"),
    )


def nearest_building(points: DataFrame, buildings: DataFrame, index: SpatialIndex) -> DataFrame:
    """The nearest building of every point inside none, and the distance to its outline.

    ``buildings`` are the usable ones that ``index`` was built of. Points without two finite
    coordinates have no row, nor has any point if there is no building. Of buildings equally far to
    within ``TOLERANCE``, the lowest id counts; a smaller distance is zero.
    """
    x, y = F.col("geom.x"), F.col("geom.y")
    outside = unmatched(points, index).where(geo.is_finite(x) & geo.is_finite(y)).select("id", x.alias("x"), y.alias("y"))
    outside = materialize(outside)
    found = materialize(nearest_of_places(materialize(outside.select("x", "y").distinct()), buildings))
    return outside.join(_small(found), ["x", "y"]).select("id", "building_id", "distance")
