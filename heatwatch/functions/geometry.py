"""Planar geometry on plain Spark columns.

A polygon is ``array<array<struct<x,y>>>``: closed rings, shell first, holes
after.  Containment uses the even-odd rule over all rings, so holes need no
special case, and a point on any edge or vertex is *not* inside.  All tests
compare doubles with no division, so a point that lies exactly on an edge is
recognised as such whenever the coordinates are exact binary fractions.

For an edge (x1, y1) -> (x2, y2) and a point (px, py) let
``cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)``.

* The point lies on the edge when ``cross = 0`` and it lies in the edge's
  closed bounding box.
* A ray from the point towards +x crosses the edge when the edge straddles
  the ray (``(y1 > py) != (y2 > py)``) and ``(cross > 0) = (y2 > y1)``.  An
  odd number of crossings means inside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edges(geom: Column) -> Column:
    """All ring edges of a polygon as one flat ``array<struct<x1,y1,x2,y2>>``."""

    def ring_edges(ring: Column) -> Column:
        return F.when(F.size(ring) >= 2, F.transform(
            F.sequence(F.lit(1), F.size(ring) - 1),
            lambda i: F.struct(
                ring[i - 1]["x"].alias("x1"),
                ring[i - 1]["y"].alias("y1"),
                ring[i]["x"].alias("x2"),
                ring[i]["y"].alias("y2"),
            ),
        )).otherwise(F.array())

    return F.flatten(F.transform(geom, ring_edges))


def bounds(geom: Column) -> Column:
    """``struct<xmin,ymin,xmax,ymax>`` of all vertices of a polygon."""
    pts = F.flatten(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """The point lies on the closed segment ``e``."""
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def on_boundary(edge_list: Column, px: Column, py: Column) -> Column:
    """The point lies on some edge of the polygon (any ring, shell or hole)."""
    return F.exists(edge_list, lambda e: on_edge(e, px, py))


def crossings(edge_list: Column, px: Column, py: Column) -> Column:
    """Number of edges a ray from the point towards +x crosses."""
    return F.size(
        F.filter(
            edge_list,
            lambda e: ((e["y1"] > py) != (e["y2"] > py)) & ((_cross(e, px, py) > 0) == (e["y2"] > e["y1"])),
        )
    )


def strictly_inside(edge_list: Column, px: Column, py: Column) -> Column:
    """Even-odd containment that excludes the boundary."""
    return ~on_boundary(edge_list, px, py) & ((crossings(edge_list, px, py) % 2) == 1)


def in_open_box(box: Column, px: Column, py: Column) -> Column:
    """Strictly inside a bounding box; a cheap prefilter for ``strictly_inside``.

    NaN and infinite coordinates never pass.
    """
    return (px > box["xmin"]) & (px < box["xmax"]) & (py > box["ymin"]) & (py < box["ymax"])


def in_closed_box(box: Column, px: Column, py: Column) -> Column:
    """Inside or on a bounding box; the prefilter for boundary tests."""
    return (px >= box["xmin"]) & (px <= box["xmax"]) & (py >= box["ymin"]) & (py <= box["ymax"])


def outline_distance(edge_list: Column, px: Column, py: Column) -> Column:
    """Shortest distance from a point to any edge of the polygon."""

    def to_edge(e: Column) -> Column:
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        along = F.coalesce(F.try_divide((px - e["x1"]) * dx + (py - e["y1"]) * dy, dx * dx + dy * dy), F.lit(0.0))
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        return F.hypot(px - e["x1"] - share * dx, py - e["y1"] - share * dy)

    return F.array_min(F.transform(edge_list, to_edge))


def envelope(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """The rectangle between two corners: one closed ring from the lower left corner, up first."""
    corners = ((xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin))
    return F.array(F.array(*[F.struct(x.alias("x"), y.alias("y")) for x, y in corners]))


def is_finite(v: Column) -> Column:
    """Neither NaN nor infinite (Spark orders NaN above every number)."""
    return (v > F.lit(float("-inf"))) & (v < F.lit(float("inf")))


def valid_polygon(geom: Column) -> Column:
    """A usable polygon: at least one ring; every ring has at least four points,
    ends where it starts, has at least three distinct points and only finite
    coordinates."""

    def ring_ok(ring: Column) -> Column:
        n = F.size(ring)
        return (
            ring.isNotNull()
            & (n >= 4)
            & F.forall(ring, lambda p: p.isNotNull() & is_finite(p["x"]) & is_finite(p["y"]))
            & (ring[0]["x"] == ring[n - 1]["x"])
            & (ring[0]["y"] == ring[n - 1]["y"])
            & (F.size(F.array_distinct(ring)) >= 3)
        )

    return F.coalesce(geom.isNotNull() & (F.size(geom) >= 1) & F.forall(geom, ring_ok), F.lit(False))
