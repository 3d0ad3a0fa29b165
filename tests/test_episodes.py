"""Episodes, single hot sensors, daily figures and buildings from corners against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import brute
from heatwatch.operators import episodes, maintenance, summary
from heatwatch.plans import batch

UTC = dt.timezone.utc
STEP = dt.timedelta(minutes=10)
SCHEMA = "building_id long, sensor_id string, temperature double, recorded_at timestamp, created_at timestamp"


def is_hot(value):
    return math.isnan(value) or value > 35


def near(a, b):
    """Equal up to the order in which numbers were added."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def same(got, want):
    got = {tuple(row[: len(next(iter(want)))]): tuple(row[len(next(iter(want))) :]) for row in got}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert len(got[key]) == len(values) and all(map(near, got[key], values)), (key, got[key], values)


@pytest.fixture(scope="module")
def readings():
    """Readings made up for the test: three nights, runs over midnight, one outlying sensor, odd temperatures."""
    rnd, rows = random.Random(4), []
    for building in (1, 2, 3):
        for n in range(3 * 144):
            start = dt.datetime(2026, 3, 1, tzinfo=UTC) + n * STEP
            if rnd.random() < 0.1:
                continue
            warm = building == 1 or math.sin(n / 20) > 0
            for _ in range(rnd.randrange(1, 4)):
                value = rnd.choice([36.0, 35.5, 37.25]) if warm else rnd.choice([20.0, 35.0, 30.5])
                value = rnd.choice([math.nan, math.inf, -math.inf, 1e300, 85.0]) if rnd.random() < 0.03 else value
                rows.append((building, rnd.choice(["a", "A", "b ", "b"]), value, start + rnd.random() * 0.999 * STEP, start))
    return rows


@pytest.fixture(scope="module")
def enriched(spark, readings):
    return spark.createDataFrame(readings, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def windows(readings):
    found = defaultdict(list)
    for building, sensor, value, at, _ in readings:
        found[building, brute.window_start(at)].append((sensor, value))
    return found


@pytest.fixture(scope="module")
def buildings(spark):
    return spark.createDataFrame([(1, "one"), (2, "two"), (3, None)], "building_id long, building_name string")


def mean(values):
    return sum(values) / len(values)


def highest(values):
    return math.nan if any(map(math.isnan, values)) else max(values)


def test_heat_episodes(enriched, buildings, windows):
    names, want, before = {1: "one", 2: "two", 3: None}, {}, None
    hot = {key: [v for _, v in rows] for key, rows in windows.items() if is_hot(mean([v for _, v in rows]))}
    for building, start in sorted(hot):
        if before != (building, start - STEP):
            first = building, start
            want[first] = []
        want[first].append((mean(hot[building, start]), highest(hot[building, start])))
        before = building, start
    assert any(start.date() != (start + (len(run) - 1) * STEP).date() for (_, start), run in want.items())
    want = {
        (b, start.replace(tzinfo=None)): (names[b], (start + len(run) * STEP).replace(tzinfo=None), len(run), highest([a for a, _ in run]), highest([m for _, m in run]))
        for (b, start), run in want.items()
    }
    same(episodes.heat_episodes(summary.window_summary(enriched, buildings)).collect(), want)


def test_single_sensor_heat(enriched, windows):
    want = {}
    for (building, start), rows in windows.items():
        if not is_hot(mean([v for _, v in rows])):
            continue
        for sensor in {s for s, _ in rows}:
            own, others = [v for s, v in rows if s == sensor], [v for s, v in rows if s != sensor]
            if not others or not is_hot(mean(others)):
                want[building, start.replace(tzinfo=None), sensor] = (
                    len(own), mean([v for _, v in rows]), mean(own), mean(others) if others else None
                )
    assert any(value[3] is not None for value in want.values())
    same(episodes.single_sensor_heat(enriched).collect(), want)


def test_daily_report(enriched, buildings, windows):
    names, days = {1: "one", 2: "two", 3: None}, defaultdict(list)
    for (building, start), rows in windows.items():
        days[building, start.date()].append(rows)
    want = {
        key: (
            names[key[0]], sum(map(len, rows)), len({s for window in rows for s, _ in window}),
            mean([v for window in rows for _, v in window]), highest([v for window in rows for _, v in window]),
            sum(is_hot(mean([v for _, v in window])) for window in rows), 144 - len(rows),
        )
        for key, rows in days.items()
    }
    same(episodes.daily_report(enriched, buildings).collect(), want)


def test_jobs_agree_with_the_windows_of_the_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hot = batch.hot_windows(spark, folder).count()
    runs = batch.heat_episodes(spark, folder).collect()
    assert sum(run.windows for run in runs) == hot > 0
    days = batch.building_daily_report(spark, folder).collect()
    assert sum(day.hot_windows for day in days) == hot
    assert sum(day.readings for day in days) == batch.enriched_readings(spark, folder).count()
    assert batch.single_sensor_heat(spark, folder).count() > 0


def test_buildings_from_corners(spark):
    nan, inf = math.nan, math.inf
    usable = [(1, "a", None, 0.5, -1.0, 2.0, 3.0), (2, "a", "x", 0.5, -1.0, 2.0, 3.0)]
    unusable = [(3, "line", "x", 0.0, 0.0, 0.0, 1.0), (4, "turned", None, 1.0, 0.0, 0.0, 1.0), (5, "n", None, 0.0, 0.0, nan, 1.0),
                (6, "i", None, -inf, 0.0, 1.0, 1.0), (7, "null", None, None, 0.0, 1.0, 1.0)]
    records = spark.createDataFrame(usable + unusable, "building_id long, building_name string, function string, xmin double, ymin double, xmax double, ymax double")
    ring = [(0.5, -1.0), (0.5, 3.0), (2.0, 3.0), (2.0, -1.0), (0.5, -1.0)]
    got = {row[0]: (row[1], row[2], [[tuple(p) for p in r] for r in row[3]]) for row in batch.load_corner_buildings(records).collect()}
    assert got == {1: ("a", None, [ring]), 2: ("a", "x", [ring])}
    kept, aside = maintenance.buildings_from_corners(records)
    assert {row[0] for row in aside.collect()} == {3, 4, 5, 6, 7}
    assert maintenance.load_buildings(kept)[0].count() == 2
