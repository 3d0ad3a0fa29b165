"""The alert rule continued from part to part equals one pass over all readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import brute
from heatwatch.operators import alerts

UTC = dt.timezone.utc
SCHEMA = "sensor_point_id long, building_id long, temperature double, recorded_at timestamp, created_at timestamp"


@pytest.fixture(scope="module")
def readings():
    """Made-up readings: most in order, some late, one building far ahead in time."""
    draw, rows = random.Random(3), []
    start = dt.datetime(2026, 2, 23, tzinfo=UTC)
    for i in range(600):
        at = start + dt.timedelta(minutes=i // 4 - draw.choice([0, 0, 0, 25]))
        if i == 200:
            at = dt.datetime(9999, 12, 1, tzinfo=UTC)
        rows.append((i * 65536, i % 3 if i != 200 else 2, draw.uniform(25, 45), at, start + dt.timedelta(seconds=i)))
    return rows


@pytest.mark.parametrize("cuts", [(150, 151, 400), (0, 300, 600)])
def test_parts_equal_one_pass(spark, readings, cuts):
    buildings = spark.createDataFrame([(b, f"house {b}") for b in range(3)], "building_id long, building_name string")
    state, got = None, {}
    for begin, end in zip((0, *cuts), (*cuts, len(readings))):
        part = spark.createDataFrame(readings[begin:end], SCHEMA)
        fired = alerts.latched_alerts(part, buildings, chunk_ids=1 << 20, state=state)
        for r in fired.collect():
            got[r.building_id, r.window_start.replace(tzinfo=UTC)] = (r.avg_temperature, r.last_point_id)
        rows = alerts.alert_state(part, state).collect()
        state = spark.createDataFrame(rows, alerts.STATE_SCHEMA)
    want = brute.latched(readings)
    assert got.keys() == want.keys()
    for key, (average, _, pid) in want.items():
        assert got[key] == (pytest.approx(average, rel=1e-9), pid)
