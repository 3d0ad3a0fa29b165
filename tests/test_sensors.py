"""Outages, hot areas, withdrawn sensors and the rebuild from stored points against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from heatwatch.operators import maintenance, sensors, spatial
from heatwatch.plans import batch

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)
POINT = "id long, sensor_id string, temperature double, geom struct<x:double,y:double>, created_at timestamp"


def plain(rows, keys):
    return {tuple(row[:keys]): tuple(row[keys:]) for row in rows}


def test_outages(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    buildings = spark.createDataFrame([(9, [ring])], "building_id long, geom array<array<struct<x:double,y:double>>>")
    draw, rows = random.Random(6), []
    for name in ("a", "A", "a ", None):
        at = START
        for _ in range(60):
            at += dt.timedelta(seconds=draw.choice([0, 1, 1799, 3599, 3600, 3600.000001, 5000, 90000]))
            rows.append((len(rows), name, 20.0, (draw.choice([0.5, 2.0]), 0.5), at))
    newest = max(row[4] for row in rows) + dt.timedelta(hours=1)
    draw.shuffle(rows)
    want, by_sensor = {}, defaultdict(list)
    for i, name, _, place, at in rows:
        by_sensor[name].append((at, i, 9 if place[0] < 1 else None))
    for name, seen in by_sensor.items():
        seen.sort(key=lambda row: row[:2])
        for (at, _, building), until in zip(seen, [row[0] for row in seen[1:]] + [None]):
            seconds = ((until or newest) - at).total_seconds()
            if seconds > 3600:
                want[name, at] = (until, pytest.approx(seconds), building)
    messages = spark.createDataFrame([(newest,), (None,)], "created_at timestamp")
    found = sensors.outages(spark.createDataFrame(rows, POINT), messages, spatial.build_index(buildings), 3600).collect()
    utc = [[v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in row] for row in found]
    assert len(found) == len(want) > 20 and plain(utc, 2) == want


@pytest.mark.parametrize("added", [0.0, 1000.0])
def test_heat_islands(spark, added):
    draw = random.Random(8)
    rows = [(i, "s", draw.uniform(10, 40), (draw.uniform(-3, 3) / 256, draw.uniform(0, 9) / 256), None) for i in range(60)]
    cells = defaultdict(list)
    for row in rows:
        cells[math.floor(row[3][0] * 256), math.floor(row[3][1] * 256)].append(row[2])
    means = {cell: sum(values) / len(values) for cell, values in cells.items()}
    n, mean = len(means), sum(means.values()) / len(means)
    spread = math.sqrt(sum((value - mean) ** 2 for value in means.values()) / n)
    odd = [(90, "s", math.nan, (0.0, 0.0), None), (91, "s", 20.0, (math.nan, 0.0), None), (92, "s", 20.0, (181.0, 0.0), None)]
    table = spark.createDataFrame([(*row[:2], row[2] + added, *row[3:]) for row in rows + odd], POINT)
    got = plain(sensors.heat_islands(table).collect(), 2)
    assert got.keys() == means.keys()
    for (x, y), value in means.items():
        near = [means[x + dx, y + dy] for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (x + dx, y + dy) in means]
        k = len(near)
        score = (sum(near) - k * mean) / (spread * math.sqrt(k * (n - k) / (n - 1)))
        assert got[x, y] == (len(cells[x, y]), pytest.approx(value + added), pytest.approx(score, abs=1e-8))


def test_heat_islands_without_contrast(spark):
    assert sensors.heat_islands(spark.createDataFrame([], POINT)).count() == 0
    same = spark.createDataFrame([(i, "s", 20.0, (float(i), 0.0), None) for i in range(4)], POINT)
    assert [row.score for row in sensors.heat_islands(same).collect()] == [None] * 4


def test_retraction(spark):
    at = [START + dt.timedelta(minutes=10 * n) for n in range(6)]
    enriched = [  # building 1; one window each
        ("bad", 90.0, at[0]), ("ok", 30.0, at[0]), ("ok", 34.0, at[0]),  # cools down
        ("bad", 50.0, at[1]),  # nothing remains
        ("bad", 20.0, at[2]), ("ok", math.nan, at[2]),  # stays hot
        ("BAD", 50.0, at[3]), (None, 40.0, at[3]),  # untouched
        ("bad", 0.0, at[5]), ("ok", 36.0, at[5]),  # without a summary
    ]
    table = spark.createDataFrame([(1, *row) for row in enriched], "building_id long, sensor_id string, temperature double, recorded_at timestamp")
    touched = sensors.windows_without(table, ["bad", "unknown"])
    columns = "building_id long, window_start timestamp, building_name string, avg_temperature double, max_temperature double, updated_at timestamp"
    stored = spark.createDataFrame([(b, start, "old", 77.0, 78.0, START) for b, start in [*((1, t) for t in at[:5]), (2, at[0])]], columns)
    got = {(row.building_id, row.window_start.replace(tzinfo=UTC)): row for row in sensors.corrected_summary(stored, touched).collect()}
    assert got.keys() == {(1, at[0]), (1, at[2]), (1, at[3]), (1, at[4]), (2, at[0])}
    assert got[1, at[0]][2:5] == ("old", 32.0, 34.0) and got[1, at[0]].updated_at.replace(tzinfo=UTC) > START
    assert math.isnan(got[1, at[2]].avg_temperature) and math.isnan(got[1, at[2]].max_temperature)
    assert all(got[key][3:5] == (77.0, 78.0) for key in [(1, at[3]), (1, at[4]), (2, at[0])])
    alerts = sensors.corrected_alerts(stored, touched).collect()
    assert {(row[0], row[1].replace(tzinfo=UTC)) for row in alerts} == got.keys() - {(1, at[0])}
    nothing = sensors.windows_without(table, ["unknown"])
    assert sensors.corrected_summary(stored, nothing).exceptAll(stored).isEmpty()


def test_retraction_and_rebuild_of_stored_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{folder}/building_heat_summary.parquet")
    assert 0 < batch.sensor_retraction(spark, folder).count() <= stored.count()
    usable, _ = maintenance.load_buildings(spark.read.parquet(f"{folder}/buildings.parquet"))
    ids = {row[0] for row in usable.select("building_id").collect()}
    outlines = [(b["building_id"], b["geom"], brute.box(b["geom"])) for b in pq.read_table(f"{folder}/buildings.parquet").to_pylist() if b["building_id"] in ids]
    rows = []
    for p in pq.read_table(f"{folder}/sensor_points.parquet").to_pylist():
        found = brute.containing(p["geom"]["x"], p["geom"]["y"], outlines)
        if found:
            rows.append((p["id"], found[0], p["temperature"], p["recorded_at"].replace(tzinfo=UTC), p["created_at"].replace(tzinfo=UTC)))
    want = brute.latched(rows)
    got = {(r.building_id, r.window_start.replace(tzinfo=UTC)): r for r in batch.archive_rebuild(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, (average, _, point) in want.items():
        assert got[key].last_point_id == point and got[key].avg_temperature == pytest.approx(average, nan_ok=True)
