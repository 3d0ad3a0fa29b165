"""Stored-table jobs without a SQL restatement, checked by brute force or exact round trips."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

import brute
from heatwatch.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _buildings(folder):
    rows = pq.read_table(f"{folder}/buildings.parquet").to_pylist()
    return [(b["building_id"], b["geom"], brute.box(b["geom"])) for b in rows]


def test_enrichment_drift(spark, folder):
    buildings = _buildings(folder)
    stored = pq.read_table(f"{folder}/sensor_enriched_events.parquet").to_pylist()
    want = {}
    for r in stored:
        ids = brute.containing(r["point_geom"]["x"], r["point_geom"]["y"], buildings)
        current = ids[0] if ids else None
        if current != r["building_id"]:
            want[r["sensor_point_id"]] = (r["building_id"], current)
    got = {r["sensor_point_id"]: (r["stored_building_id"], r["current_building_id"])
           for r in batch.enrichment_drift(spark, folder).collect()}
    assert got == want


def test_enrichment_backfill(spark, folder):
    buildings = _buildings(folder)
    stored = pq.read_table(f"{folder}/sensor_enriched_events.parquet").to_pylist()
    points = pq.read_table(f"{folder}/sensor_points.parquet").to_pylist()
    have = {r["sensor_point_id"]: r["building_id"] for r in stored}
    want = dict(have)
    for p in points:
        if p["id"] not in have:
            ids = brute.containing(p["geom"]["x"], p["geom"]["y"], buildings)
            if ids:
                want[p["id"]] = ids[0]
    got = {r["sensor_point_id"]: r["building_id"] for r in batch.enrichment_backfill(spark, folder).collect()}
    assert got == want


def test_load_buildings_keeps_usable_geometry(spark, folder):
    rows = pq.read_table(f"{folder}/buildings.parquet").to_pylist()

    def usable(geom):
        if not geom:
            return False
        for ring in geom:
            if ring is None or len(ring) < 4 or any(p is None for p in ring):
                return False
            if any(not (math.isfinite(p["x"]) and math.isfinite(p["y"])) for p in ring):
                return False
            if (ring[0]["x"], ring[0]["y"]) != (ring[-1]["x"], ring[-1]["y"]):
                return False
            if len({(p["x"], p["y"]) for p in ring}) < 3:
                return False
        return True

    got = {r["building_id"] for r in batch.load_buildings(spark, folder).collect()}
    assert got == {r["building_id"] for r in rows if usable(r["geom"])}


def _parse_ts(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_json_exports_round_trip(spark, folder):
    rows = {r["position"]: r for r in batch.recent_alerts(spark, folder).collect()}
    records = {r["position"]: json.loads(r["record"]) for r in batch.recent_alerts_json(spark, folder).collect()}
    assert set(rows) == set(records)
    for pos, rec in records.items():
        assert list(rec) == ["building_id", "building_name", "window_start", "window_end", "avg_temperature",
                             "alert_level", "created_at"]
        row = rows[pos]
        assert rec["building_id"] == row["building_id"] and rec["building_name"] == row["building_name"]
        assert _parse_ts(rec["window_start"]) == row["window_start"]
        assert _parse_ts(rec["created_at"]) == row["created_at"]

    detail = {r["building_id"]: r["recent_windows"] for r in batch.building_detail(spark, folder).collect()}
    for r in batch.building_detail_json(spark, folder).collect():
        rec = json.loads(r["record"])
        windows = detail[rec["building_id"]]
        assert len(rec["recent_windows"]) == len(windows)
        for a, b in zip(rec["recent_windows"], windows):
            assert _parse_ts(a["window_start"]) == b["window_start"]
            assert a["avg_temperature"] == b["avg_temperature"] or (
                a["avg_temperature"] in (None, "NaN") and (b["avg_temperature"] is None or math.isnan(b["avg_temperature"]))
            )


def test_building_detail_lists(spark, folder):
    summary = pq.read_table(f"{folder}/building_heat_summary.parquet").to_pylist()
    per = {}
    for r in summary:
        per.setdefault(r["building_id"], []).append(r["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None))
    got = {r["building_id"]: [w["window_start"] for w in r["recent_windows"]]
           for r in batch.building_detail(spark, folder).collect()}
    for bid, starts in got.items():
        assert starts == sorted(per.get(bid, []), reverse=True)[:20]
    unknown = [b for b in got if b not in per]
    assert unknown and all(got[b] == [] for b in unknown)
