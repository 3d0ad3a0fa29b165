"""The nearest building against a comparison with every building."""

from __future__ import annotations

import math
import random

import pyarrow.parquet as pq
import pytest

import brute
from heatwatch.operators import maintenance, nearest, spatial
from heatwatch.plans import batch

POLYGON = "array<array<struct<x:double,y:double>>>"


def to_edge(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    share = min(1.0, max(0.0, ((x - a[0]) * dx + (y - a[1]) * dy) / length)) if length else 0.0
    return math.hypot(x - a[0] - share * dx, y - a[1] - share * dy)


def compared_with_all(x, y, outlines):
    """Lowest id within 1e-9 of the least distance, and its distance."""
    found = [(min(to_edge(x, y, a, b) for ring in rings for a, b in zip(ring, ring[1:])), i) for i, rings in outlines]
    least = min(found)[0]
    building, distance = min((i, d) for d, i in found if d <= least + 1e-9)
    return building, 0.0 if distance < 1e-9 else distance


def square(x, y, size, hole=False):
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return [ring] + ([[(x + size * (0.25 + px * 0.5), y + size * (0.25 + py * 0.5)) for px, py in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]] if hole else [])


def check(spark, outlines, places, fanout=4):
    buildings = spark.createDataFrame([(i, str(i), None, [[*ring] for ring in rings]) for i, rings in outlines],
                                      f"building_id long, building_name string, function string, geom {POLYGON}")
    points = spark.createDataFrame(places, "x double, y double").repartition(3)
    got = {(row.x, row.y): (row.building_id, row.distance) for row in nearest.nearest_of_places(points, buildings, fanout).collect()}
    assert len(got) == len(places)
    for place in places:
        building, distance = compared_with_all(*place, outlines)
        assert got[place][0] == building and got[place][1] == pytest.approx(distance, rel=1e-9, abs=1e-12)


def test_scattered_crowded_and_far_away(spark):
    rnd = random.Random(5)
    outlines = [(i, square(rnd.uniform(0, 50), rnd.uniform(0, 50), rnd.choice([0.5, 1, 20]), i % 3 == 0)) for i in range(150)]
    outlines += [(i, square(30.0, 30.0, 1.0)) for i in range(200, 260)]
    outlines += [(300, square(-4000.0, 8000.0, 3.0)), (301, square(1e6, 1e6, 1.0))]
    places = [(rnd.uniform(-60, 110), rnd.uniform(-60, 110)) for _ in range(150)]
    places += [(30.0, 30.5), (29.5, 30.5), (999.0, 10.0), (-1e7, 3.0), (1e15, 1e15), (0.0, 0.0)]
    check(spark, outlines, places)


def test_ties_take_the_lowest_id(spark):
    outlines = [(7, square(2.0, 0.0, 1.0)), (3, square(-1.0, 0.0, 1.0)), (5, square(0.5, 1.5, 1.0))]
    check(spark, outlines, [(1.0, 0.5), (0.0, 0.5), (1.0, 1.5)])


def test_stored_points(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    usable = {row[0] for row in maintenance.load_buildings(spark.read.parquet(f"{folder}/buildings.parquet"))[0].select("building_id").collect()}
    buildings = [b for b in pq.read_table(f"{folder}/buildings.parquet").to_pylist() if b["building_id"] in usable]
    outlines = [(b["building_id"], [[(p["x"], p["y"]) for p in ring] for ring in b["geom"]]) for b in buildings]
    boxed = [(b["building_id"], b["geom"], brute.box(b["geom"])) for b in buildings]
    points = [p for p in pq.read_table(f"{folder}/sensor_points.parquet", columns=["id", "geom"]).to_pylist()
              if math.isfinite(p["geom"]["x"]) and math.isfinite(p["geom"]["y"]) and not brute.containing(p["geom"]["x"], p["geom"]["y"], boxed)]
    got = {row[0]: tuple(row[1:]) for row in batch.nearest_building(spark, folder).collect()}
    assert got.keys() == {p["id"] for p in points} and got
    known = {}
    for p in points:
        place = p["geom"]["x"], p["geom"]["y"]
        known[place] = known.get(place) or compared_with_all(*place, outlines)
        assert got[p["id"]] == (known[place][0], pytest.approx(known[place][1], rel=1e-9, abs=1e-12))


def test_without_buildings_or_points(spark):
    none = spark.createDataFrame([], f"building_id long, building_name string, function string, geom {POLYGON}")
    points = spark.createDataFrame([(1, (0.0, 0.0)), (2, None), (3, (float("nan"), 1.0))], "id long, geom struct<x:double,y:double>")
    assert nearest.nearest_building(points, none, spatial.build_index(none)).count() == 0
    one = spark.createDataFrame([(4, "a", None, square(1.0, 0.0, 1.0))], none.schema)
    assert [tuple(row) for row in nearest.nearest_building(points, one, spatial.build_index(one)).collect()] == [(1, 4, 1.0)]


def test_few_bytes_of_places_are_searched_by_many_tasks(spark):
    places = spark.range(4000).selectExpr("id / 64.0D as x", "id % 64 / 8.0D as y")
    square = "array(array({})) as geom".format(
        ", ".join(f"named_struct('x', id + {x}D, 'y', id + {y}D)" for x, y in ((0, 0), (0, 1), (1, 1), (1, 0), (0, 0)))
    )
    found = nearest.nearest_of_places(places, spark.range(50).selectExpr("id as building_id", square))
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
