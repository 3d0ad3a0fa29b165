"""Reports, lookups and upkeep jobs against the same rules in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from heatwatch.plans import batch

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def plain(value):
    """Values in a form that compares: time zones and struct types aside, NaN equal to itself."""
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(plain(v) for v in value)
    return value


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(df, want, columns=None):
    """Whether a result has exactly the wanted rows, given as dicts or tuples."""
    columns = columns or df.columns
    got = Counter(plain(tuple(row)) for row in df.select(*columns).collect())
    assert got == Counter(plain(tuple(w[c] for c in columns) if isinstance(w, dict) else w) for w in want)
    assert got


def numbered(rows, n):
    return [r | {"position": i + 1} for i, r in enumerate(sorted(rows, key=lambda r: r["window_start"], reverse=True)[:n])]


def test_buildings(spark, folder):
    rows = table(folder, "buildings")
    same(batch.building_list(spark, folder), rows)
    groups = defaultdict(list)
    for b in rows:
        groups[b["building_name"], b["function"], repr(b["geom"])].append(b["building_id"])
    want = [(b, min(ids)) for ids in groups.values() for b in ids if b != min(ids)]
    assert sorted(map(tuple, batch.building_duplicates(spark, folder).collect())) == sorted(want)


def test_stored_windows(spark, folder):
    per = defaultdict(list)
    for r in table(folder, "building_heat_summary"):
        per[r["building_id"]].append(r)
    same(batch.latest_windows(spark, folder), [max(rows, key=lambda r: r["window_start"]) for rows in per.values()])
    same(batch.building_history_all(spark, folder), [r for rows in per.values() for r in numbered(rows, 20)])
    same(batch.building_history(spark, folder, building_id=1, n=5), numbered(per[1], 5))
    hot = [
        r | {"alert_level": "HIGH_HEAT"} for rows in per.values() for r in rows
        if r["avg_temperature"] is not None and (math.isnan(r["avg_temperature"]) or r["avg_temperature"] > 35)
    ]
    same(batch.stored_hot_windows(spark, folder), hot)
    keys = {(r["building_id"], r["window_start"]) for r in hot}
    alerts = [a for a in table(folder, "building_heat_alert") if (a["building_id"], a["window_start"]) in keys]
    same(batch.alert_lookup(spark, folder), alerts)


def test_lookups_by_key(spark, folder):
    rows = table(folder, "building_heat_summary")[:3]
    keys = [(r["building_id"], r["window_start"]) for r in rows]
    asked = spark.createDataFrame([*keys, keys[0], (-1, keys[0][1])], "building_id long, window_start timestamp")
    same(batch.window_lookup(spark, folder, keys=asked), rows)
    building = {r["sensor_point_id"]: r["building_id"] for r in table(folder, "sensor_enriched_events")}
    points = table(folder, "sensor_points")
    asked = spark.createDataFrame([(p["id"],) for p in points[:50]] * 2 + [(-1,)], "id long")
    same(batch.reading_lookup(spark, folder, ids=asked), [p | {"building_id": building.get(p["id"])} for p in points[:50]])
    same(batch.unenriched_points(spark, folder), [p for p in points if p["id"] not in building])


def test_readings_in_a_half_open_range(spark, folder):
    mine = sorted((r for r in table(folder, "sensor_enriched_events") if r["building_id"] == 1), key=lambda r: r["recorded_at"])
    start, end = mine[2]["recorded_at"], mine[-3]["recorded_at"]
    got = batch.building_readings(spark, folder, building_id=1, start=start, end=end)
    same(got, [r for r in mine if start <= r["recorded_at"] < end])


def test_topic_reports(spark, folder):
    messages = table(folder, "sensor_messages")
    copies = Counter(m["msg_id"] for m in messages)
    same(batch.message_redeliveries(spark, folder), [(i, n) for i, n in copies.items() if n > 1])

    parts, payloads, replay = defaultdict(list), defaultdict(set), {}
    for m in messages:
        parts[m["kafka_partition"]].append(m)
        if m["msg_value"]:
            payloads[m["msg_value"]].add(m["msg_id"])
        try:
            value = None if m["msg_value"] is None else m["msg_value"].decode("utf-8")
        except UnicodeDecodeError:
            value = None
        try:
            is_json = value is not None and (json.loads(value), True)[1]
        except ValueError:
            is_json = False
        key = m["msg_key"].decode("utf-8") if m["msg_key"] else None
        replay[m["kafka_partition"], m["kafka_offset"]] = (key, value, is_json)
    progress = []
    for number, rows in parts.items():
        offsets = {m["kafka_offset"] for m in rows}
        first, last = min(offsets), max(offsets)
        newest = max(m["created_at"] for m in rows)
        progress.append((number, len(offsets), first, last, last - first + 1 - len(offsets), last + 1, newest))
    same(batch.partition_progress(spark, folder), progress)
    same(batch.resent_payloads(spark, folder), [(i, min(ids), len(ids)) for ids in payloads.values() if len(ids) > 1 for i in ids])
    same(batch.topic_replay(spark, folder), [key + row for key, row in replay.items()])


def test_purge_and_names(spark, folder):
    names = {b["building_id"]: b["building_name"] for b in table(folder, "buildings")}
    points = {p["id"] for p in table(folder, "sensor_points")}
    orphans, stale = [], []
    for name in ("sensor_enriched_events", "building_heat_summary", "building_heat_alert"):
        for r in table(folder, name):
            gone = "building" if r["building_id"] not in names else None
            if name == "sensor_enriched_events":
                gone = gone or ("point" if r["sensor_point_id"] not in points else None)
            elif gone is None and r["building_name"] != names[r["building_id"]]:
                stale.append((name, r["id"], r["building_id"], r["building_name"], names[r["building_id"]]))
            orphans.append((name, r["id"], gone))
    same(batch.cascade_purge(spark, folder), orphans)
    same(batch.name_refresh(spark, folder), stale)


def test_recheck_of_chosen_windows(spark, folder):
    names = {b["building_id"]: b["building_name"] for b in table(folder, "buildings")}
    want = {(a["building_id"], a["window_start"]): a for a in table(folder, "building_heat_alert")}
    windows = table(folder, "building_heat_summary")[:400]
    for r in windows:
        average = r["avg_temperature"]
        if r["building_id"] in names and average is not None and not average <= 35:
            fired = {"building_name": names[r["building_id"]], "alert_level": "HIGH_HEAT"}
            want[r["building_id"], r["window_start"]] = r | fired
    keys = [(r["building_id"], r["window_start"]) for r in windows]
    asked = spark.createDataFrame(keys + keys[:9], "building_id long, window_start timestamp")
    got = batch.alert_recheck(spark, folder, keys=asked)
    same(got, want.values(), ["building_id", "building_name", "window_start", "window_end", "avg_temperature", "alert_level"])


@pytest.fixture(scope="module")
def enriched(folder):
    """The topic's readings with the building that holds them, in arrival order."""
    buildings = [(b["building_id"], b["geom"], brute.box(b["geom"])) for b in table(folder, "buildings")]
    found = []
    for m in {m["msg_id"]: m for m in table(folder, "sensor_messages")}.values():
        outcome, _, reading = brute.check(m["msg_value"])
        inside = outcome == "accepted" and brute.containing(reading["longitude"], reading["latitude"], buildings)
        if inside:
            found.append((m["msg_id"], inside[0], reading["temperature"], reading["recorded_at"], m["created_at"]))
    return sorted(found)


def test_late_readings(spark, folder, enriched):
    newest, late = {}, []
    for pid, building, _, recorded, _ in enriched:
        window = brute.window_start(recorded)
        if building in newest and newest[building] > window:
            late.append((pid, building, window, newest[building]))
        newest[building] = max(window, newest.get(building, window))
    same(batch.late_readings(spark, folder), late)


def test_alerts_merge_into_the_stored_table(spark, folder, enriched):
    fired = brute.latched(enriched)
    names = {b["building_id"]: b["building_name"] for b in table(folder, "buildings")}
    want = {(a["building_id"], a["window_start"]): a for a in table(folder, "building_heat_alert")}
    for (building, start), (average, created, _) in fired.items():
        want[building, start] = {
            "building_id": building, "building_name": names[building], "window_start": start,
            "window_end": start + dt.timedelta(minutes=10), "avg_temperature": average, "alert_level": "HIGH_HEAT",
            "created_at": created,
        }
    same(batch.alert_upsert(spark, folder), want.values())

    windows = defaultdict(list)
    for _, building, temperature, recorded, _ in enriched:
        windows[building, brute.window_start(recorded)].append(temperature)
    final = {key: math.fsum(values) / len(values) for key, values in windows.items()}
    same(batch.missed_hot_windows(spark, folder), [(*k, a) for k, a in final.items() if not a <= 35 and k not in fired])
    same(batch.stale_alerts(spark, folder), [(*k, fired[k][0], final[k]) for k in fired if final[k] <= 35])


def test_refresh_recomputes_touched_windows(spark, folder, enriched):
    names = {b["building_id"]: b["building_name"] for b in table(folder, "buildings")}
    want = {(r["building_id"], r["window_start"]): r for r in table(folder, "building_heat_summary")}
    readings, arrivals = defaultdict(dict), defaultdict(list)
    for r in table(folder, "sensor_enriched_events"):
        readings[r["building_id"], brute.window_start(r["recorded_at"])][r["sensor_point_id"]] = r["temperature"]
    for pid, building, temperature, recorded, created in enriched:
        key = building, brute.window_start(recorded)
        readings[key][pid] = temperature
        arrivals[key].append(created)
    for key, created in arrivals.items():
        values = readings[key].values()
        want[key] = {
            "building_id": key[0], "building_name": names[key[0]], "window_start": key[1],
            "window_end": key[1] + dt.timedelta(minutes=10), "avg_temperature": math.fsum(values) / len(values),
            "max_temperature": max(values, key=lambda v: (math.isnan(v), v)), "updated_at": max(created),
            "created_at": want[key]["created_at"] if key in want else min(created),
        }
    same(batch.summary_refresh(spark, folder), want.values())


def test_catch_up_run_continues_the_alert_rule(spark, folder, tmp_path):
    paths = batch.run_heat_monitor_batch(spark, folder, str(tmp_path / "run"))
    rows = spark.read.parquet(paths["enriched"]).select("sensor_point_id", "building_id", "temperature", "recorded_at", "created_at")
    readings = [tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in row) for row in rows.collect()]
    old = {r["sensor_point_id"] for r in table(folder, "sensor_enriched_events")}
    known = {b["building_id"] for b in table(folder, "buildings")}
    want = {(a["building_id"], a["window_start"]): a["avg_temperature"] for a in table(folder, "building_heat_alert")}
    fired = brute.latched([r for r in readings if r[1] in known])
    new = {key: average for key, (average, _, pid) in fired.items() if pid not in old}
    assert new
    same(spark.read.parquet(paths["alerts"]), [(*key, a) for key, a in (want | new).items()], ["building_id", "window_start", "avg_temperature"])
    assert spark.read.parquet(paths["quarantine"]).count() > 0
