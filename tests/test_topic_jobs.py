"""Topic jobs checked against the single-process restatement in ``brute``.

Each job runs over the whole tables of a data folder: the clean small scale
and the ``odd`` folder with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

import brute
from heatwatch.plans import batch

FOLDERS = ["sf0.01", "odd"]


def _utc(v):
    """Aware datetimes to naive UTC, the form collected rows carry."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b):
    a, b = _utc(a), _utc(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


class Model:
    """Oracle results for one folder."""

    def __init__(self, folder: str):
        msgs = pq.read_table(f"{folder}/sensor_messages.parquet").to_pylist()
        seen = {}
        for m in msgs:
            seen.setdefault(m["msg_id"], m)
        self.messages = seen
        raw_b = pq.read_table(f"{folder}/buildings.parquet").to_pylist()
        self.buildings = [(b["building_id"], b["geom"], brute.box(b["geom"])) for b in raw_b]
        self.names = {b["building_id"]: b["building_name"] for b in raw_b}
        self.checks = {i: brute.check(m["msg_value"]) for i, m in seen.items()}
        self.readings = {}
        for i, (outcome, _, f) in self.checks.items():
            if outcome == "accepted":
                self.readings[i] = dict(f, created_at=seen[i]["created_at"])
        self.inside = {i: brute.containing(r["longitude"], r["latitude"], self.buildings) for i, r in self.readings.items()}
        self.lines = pq.read_table(f"{folder}/sensor_files.parquet").to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Model(folder)


def test_ingest_readings(spark, case):
    folder, model = case
    got = {r["id"]: r for r in batch.ingest_readings(spark, folder).collect()}
    assert set(got) == set(model.readings)
    for i, want in model.readings.items():
        row = got[i]
        assert row["sensor_id"] == want["sensor_id"]
        assert _same(row["recorded_at"], want["recorded_at"])
        assert _same(row["created_at"], want["created_at"])
        assert _same(row["temperature"], want["temperature"])
        assert _same(row["humidity"], want["humidity"])
        assert _same(row["geom"]["x"], want["longitude"]) and _same(row["geom"]["y"], want["latitude"])


def test_message_outcomes(spark, case):
    folder, model = case
    got = {r["id"]: (r["outcome"], r["detail"]) for r in batch.message_outcomes(spark, folder).collect()}
    want = {}
    for i, (outcome, detail, _) in model.checks.items():
        if outcome == "accepted":
            outcome = "processed" if model.inside[i] else "unmatched"
        want[i] = (outcome, detail)
    assert got == want


def test_outcome_counts_sum_to_messages(spark, case):
    folder, model = case
    rows = {r["outcome"]: r["messages"] for r in batch.outcome_counts(spark, folder).collect()}
    assert set(rows) == {"empty", "non_json", "missing_key", "bad_value", "unmatched", "processed"}
    assert sum(rows.values()) == len(model.messages)


def test_points_and_enrichment(spark, case):
    folder, model = case
    pairs = {(r["id"], r["building_id"]) for r in batch.points_in_buildings(spark, folder).collect()}
    assert pairs == {(i, b) for i, ids in model.inside.items() for b in ids}
    enriched = {r["sensor_point_id"]: r["building_id"] for r in batch.enriched_readings(spark, folder).collect()}
    assert enriched == {i: ids[0] for i, ids in model.inside.items() if ids}
    unmatched = {r["id"] for r in batch.unmatched_readings(spark, folder).collect()}
    assert unmatched == {i for i, ids in model.inside.items() if not ids}
    overlaps = {r["id"]: (list(r["building_ids"]), r["building_id"]) for r in batch.overlap_readings(spark, folder).collect()}
    assert overlaps == {i: (sorted(set(ids)), ids[0]) for i, ids in model.inside.items() if len(ids) > 1}


def test_boundary_readings(spark, case):
    folder, model = case
    got = {(r["id"], r["building_id"]): r["matched_elsewhere"] for r in batch.boundary_readings(spark, folder).collect()}
    want = {}
    for i, r in model.readings.items():
        x, y = r["longitude"], r["latitude"]
        for bid, geom, bb in model.buildings:
            if bb[0] <= x <= bb[2] and bb[1] <= y <= bb[3] and brute.on_outline(x, y, geom):
                want[(i, bid)] = any(b != bid for b in model.inside[i])
    assert got == want


def test_heat_alerts_and_summary(spark, case):
    folder, model = case
    rows = [
        (i, ids[0], r["temperature"], r["recorded_at"], r["created_at"])
        for i, r in model.readings.items()
        for ids in [model.inside[i]]
        if ids
    ]
    want = brute.latched(rows)
    want = {(b, _utc(w)): v for (b, w), v in want.items()}
    got = {(r["building_id"], r["window_start"]): r for r in batch.heat_alerts(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (avg, created, pid) in want.items():
        row = got[key]
        assert _same(row["avg_temperature"], avg)
        assert _same(row["created_at"], created) and row["last_point_id"] == pid
        assert row["alert_level"] == "HIGH_HEAT" and row["building_name"] == model.names[key[0]]

    sums = {}
    for _, b, t, rec, created in rows:
        k = (b, _utc(brute.window_start(rec)))
        s = sums.setdefault(k, [0.0, 0, -math.inf, created, created])
        s[0] += t
        s[1] += 1
        s[2] = t if math.isnan(t) or math.isnan(s[2]) or t > s[2] else s[2]
        s[3], s[4] = min(s[3], created), max(s[4], created)
    summary = {(r["building_id"], r["window_start"]): r for r in batch.window_summary(spark, folder).collect()}
    assert set(summary) == set(sums)
    for k, (total, n, mx, first, last) in sums.items():
        row = summary[k]
        assert _same(row["avg_temperature"], total / n)
        assert _same(row["max_temperature"], float("nan") if math.isnan(total) else mx)
        assert (row["created_at"], row["updated_at"]) == (_utc(first), _utc(last))


def test_file_lines(spark, case):
    folder, model = case
    lines = {}
    for row in model.lines:
        lines.setdefault((row["file_name"], row["line_no"]), row["line"])
    want = {}
    for key, line in lines.items():
        outcome, detail, f = brute.check(line.encode("utf-8"))
        if outcome == "accepted":
            outcome = "processed" if brute.containing(f["longitude"], f["latitude"], model.buildings) else "unmatched"
        want[key] = (outcome, detail)
    got = {(r["file_name"], r["line_no"]): (r["outcome"], r["detail"]) for r in batch.file_line_outcomes(spark, folder).collect()}
    assert got == want
    accepted = {(r["file_name"], r["line_no"]) for r in batch.ingest_json_files(spark, folder).collect()}
    assert accepted == {k for k, v in want.items() if v[0] in ("processed", "unmatched")}
