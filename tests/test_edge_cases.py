"""Hand-built rows for the cases the rules single out: outlines, holes, overlaps, odd payloads,
late and future readings, cooling windows and NaN.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

import brute
from heatwatch.functions.payload import clean_text, validate
from heatwatch.operators import alerts, ingest, spatial, summary
from heatwatch.schemas import BUILDINGS, MESSAGES


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


# Building 1: square 0..4 with a hole 1..2; building 2 overlaps it on 3..6; building 3 a triangle.
GEOMS = {
    1: [ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)), ring((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))],
    2: [ring((3, 3), (6, 3), (6, 6), (3, 6), (3, 3))],
    3: [ring((10, 0), (14, 0), (12, 4), (10, 0))],
}

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def payload(sensor, minutes, x, y, temp, hum=50.0, **extra):
    doc = {"sensor_id": sensor, "timestamp": (T0 + dt.timedelta(minutes=minutes)).isoformat().replace("+00:00", "Z"),
           "latitude": y, "longitude": x, "temperature": temp, "humidity": hum}
    doc.update(extra)
    return json.dumps(doc).encode()


RAW = [
    payload("a", 0, 0.5, 0.5, 40.0),                 # inside 1
    payload("a", 1, 1.5, 1.5, 99.0),                 # in the hole: unmatched
    payload("a", 2, 3.5, 3.5, 30.0),                 # overlap 1 and 2: building 1
    payload("a", 3, 4.0, 2.0, 50.0),                 # on 1's outline: unmatched
    payload("a", 4, 3.0, 3.5, 36.0),                 # on 2's outline, inside 1: building 1
    payload("b", 5, 12.0, 1.0, float("nan")),        # NaN temperature in 3
    payload("b", 20, 12.0, 1.0, 20.0),               # later window in 3
    payload("b", 6, 12.0, 2.0, 90.0),                # late for 3: corrects its window only
    payload("c", 15, 0.5, 3.5, 36.0),                # newer window for 1
    payload("c", 16, 0.5, 3.5, 30.0),                # cools it to 33
    payload("c", 60 * 24 * 20, 0.6, 0.6, 20.0),      # far future for 1
    payload("c", 17, 0.5, 3.5, 80.0),                # now late for 1: no alert
    b"", b"   \t", None, b"{'sensor_id': 1}", b'{"sensor_id": "x"} trailing', b"[1, 2]",
    b'{"sensor_id": "x", "timestamp": "2026-03-02T12:00:00Z", "latitude": "1", "longitude": 1,'
    b' "temperature": "36,5", "humidity": 1}',
    b'{"sensor_id": null, "timestamp": "2026-03-02T12:00:00Z", "latitude": 1, "longitude": 1, "temperature": 1}',
    b'{"sensor_id": "x", "timestamp": "2026-02-30T12:00:00Z", "latitude": 1, "longitude": 1,'
    b' "temperature": true, "humidity": "NaN"}',
    b'{"sensor_id": "\xff\x66", "timestamp": "2026-03-02 12:00:00+07:00", "latitude": 0.5, "longitude": 0.5,'
    b' "temperature": 1, "temperature": 45.5, "humidity": null}',
    b'{"sensor_id": "d", "timestamp": "2026-03-02T12:00:00.123456+02", "latitude": "0.5", "longitude": 0.25,'
    b' "temperature": " 1_0 ", "humidity": 1e1}',
]


@pytest.fixture(scope="module")
def frames(spark):
    msgs = [(i * 65536, 0, i, None, raw, T0 + dt.timedelta(seconds=i)) for i, raw in enumerate(RAW)]
    msgs.append(msgs[0])  # a redelivered envelope
    messages = spark.createDataFrame(msgs, MESSAGES)
    buildings = spark.createDataFrame([(b, f"B{b}", None, g) for b, g in GEOMS.items()], BUILDINGS)
    return messages, buildings


def test_outcomes_match_rules(spark, frames):
    messages, buildings = frames
    index = spatial.build_index(buildings)
    got = {r["id"]: (r["outcome"], r["detail"]) for r in
           spatial.with_outcome(ingest.message_checks(messages), index).select("id", "outcome", "detail").collect()}
    blds = [(b, g, brute.box(g)) for b, g in GEOMS.items()]
    want = {}
    for i, raw in enumerate(RAW):
        outcome, detail, f = brute.check(raw)
        if outcome == "accepted":
            outcome = "processed" if brute.containing(f["longitude"], f["latitude"], blds) else "unmatched"
        want[i * 65536] = (outcome, detail)
    assert got == want
    assert got[65536][0] == "unmatched" and got[3 * 65536][0] == "unmatched"


def test_alerts_follow_arrival(spark, frames):
    messages, buildings = frames
    index = spatial.build_index(buildings)
    enriched = spatial.enrich(ingest.accepted_readings(messages), index)
    rows = [(r["sensor_point_id"], r["building_id"], r["temperature"], r["recorded_at"].replace(tzinfo=dt.timezone.utc),
             r["created_at"]) for r in enriched.collect()]
    assert {r[0]: r[1] for r in rows}[2 * 65536] == 1
    want = brute.latched(rows)
    for chunk_ids in (65536, 1 << 20, 1 << 40):
        got = {(r["building_id"], r["window_start"].replace(tzinfo=dt.timezone.utc)): r["avg_temperature"]
               for r in alerts.latched_alerts(enriched, buildings, chunk_ids=chunk_ids).collect()}
        assert set(got) == set(want)
        for k, (avg, _, _) in want.items():
            assert (math.isnan(avg) and math.isnan(got[k])) or abs(got[k] - avg) < 1e-9
    hot = {(r["building_id"]) for r in summary.hot_windows(summary.window_summary(enriched, buildings)).collect()}
    assert 3 in hot  # the NaN window


def test_chunk_size_does_not_change_alerts(spark, data_dir):
    from heatwatch.sources.tables import Lake

    lake = Lake(spark, f"{data_dir}/sf0.01")
    key = ["building_id", "window_start"]
    results = []
    for chunk_ids in (1 << 16, 1 << 22, 1 << 40):
        rows = alerts.latched_alerts(lake.sensor_enriched_events, lake.buildings, chunk_ids=chunk_ids).collect()
        results.append({tuple(r[k] for k in key): (r["last_point_id"], r["created_at"]) for r in rows})
    assert results[0] == results[1] == results[2]


def test_iso_timestamps(spark):
    from heatwatch.functions.payload import iso_timestamp

    utc = dt.timezone.utc
    cases = [
        ("2026-03-02T12:00:00Z", dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=utc)),
        ("2026-03-02 12:00:00", dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=utc)),
        ("2026-03-02T12:00:05.5", dt.datetime(2026, 3, 2, 12, 0, 5, 500000, tzinfo=utc)),
        ("2026-03-02T12:00:05.123456789Z", dt.datetime(2026, 3, 2, 12, 0, 5, 123456, tzinfo=utc)),
        ("2026-03-02T12:00:00+07", dt.datetime(2026, 3, 2, 5, 0, 0, tzinfo=utc)),
        ("2026-03-02T12:00:00.25-05:30", dt.datetime(2026, 3, 2, 17, 30, 0, 250000, tzinfo=utc)),
        ("2024-02-29T23:59:59Z", dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=utc)),
        ("2026-02-29T00:00:00Z", None),
        ("2026-03-02T12:00:60Z", None),
        ("2026-03-02T24:00:00Z", None),
        ("2026-03-02T12:00:00+7", None),
        ("2026-03-02T12:00:00.Z", None),
        ("2026-3-02T12:00:00Z", None),
        ("2026-03-02", None),
        (" 2026-03-02T12:00:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", iso_timestamp(F.col("t")).alias("ts")).collect()}
    for i, (_, want) in enumerate(cases):
        value = got[i].replace(tzinfo=utc) if got[i] is not None else None
        assert value == want, cases[i][0]


def test_file_readings_numbered_in_file_and_line_order(spark):
    # Made-up readings from three upload files, given out of order and spread over partitions.
    files = ["gw-b/0002.jsonl", "gw-a/0001.jsonl", "gw-a/0010.jsonl"]
    rows = []
    for f, count in zip(files, (7, 30, 1)):
        for line in range(count, 0, -1):
            rows.append((f, line, f"{f}:{line}", 20.0 + line, None, T0, {"x": 0.0, "y": 0.0}))
    schema = (
        "file_name string, line_no long, sensor_id string, temperature double, humidity double, "
        "recorded_at timestamp, geom struct<x:double,y:double>"
    )
    readings = spark.createDataFrame(rows, schema).repartition(5)
    stamp = dt.datetime(2026, 3, 3, 0, 0, 0)
    got = {r["sensor_id"]: r["id"] for r in
           ingest.number_file_readings(readings, 1000, created_at=F.lit(stamp)).collect()}
    ordered = sorted((f, line) for f, line, *_ in rows)
    want = {f"{f}:{line}": 1000 + i for i, (f, line) in enumerate(ordered)}
    assert got == want


def test_text_after_the_document_and_numbers_json_lacks(spark):
    # Made-up payloads; Python's own parser says which are JSON.
    whole = '{"sensor_id":"a","timestamp":"2026-03-02T00:00:00Z","latitude":1,"longitude":2,"temperature":%s,"humidity":null}'
    texts = [whole % "3" + end for end in ("", " ", "] junk", "]", '] {"a":1}', "} x")]
    texts += [whole % value for value in ("+Infinity", "Infinity", "-Infinity", "NaN", "INF", "+INF", '"+Infinity"', "[1]", '"]"')]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: r.c.outcome != "non_json" for r in validate(rows, "text").collect()}

    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert found == {n: is_json(text) for n, text in enumerate(texts)}


def test_replacement_character_in_detail(spark):
    rows = spark.createDataFrame([(b"\xef\xbf\xbd bad \xff text",)], "raw binary").select(clean_text(F.col("raw")).alias("text"))
    assert validate(rows, "text").first().c.detail == "� bad  text"


def test_very_wide_and_far_buildings_match(spark):
    def square(x, size):
        return [[(x, x), (x + size, x), (x + size, x + size), (x, x + size), (x, x)]]

    shapes = [(i, square(-1e-3, 1e-3)) for i in range(20, 40)] + [(1, square(0.0, 1e8)), (2, square(0.0, 1e12)), (3, square(1e15, 4.0)), (4, square(-1e300, 1e300))]
    buildings = spark.createDataFrame(shapes, "building_id long, geom array<array<struct<x:double,y:double>>>")
    points = spark.createDataFrame([(1, (5.0, 5.0)), (2, (1e9, 1e9)), (3, (1e15 + 2, 1e15 + 2)), (4, (-1e200, -5.0)), (5, (-5e-4, -5e-4))], "id long, geom struct<x:double,y:double>")
    found = {r.id: r.inside_ids for r in spatial.match_points(points, spatial.build_index(buildings)).collect()}
    assert found == {1: [1, 2], 2: [2], 3: [3], 4: [4], 5: [4, *range(20, 40)]}


def test_file_ids_of_many_wide_rows_are_consecutive(spark):
    rows = spark.range(300_000).select(
        F.concat(F.lit("f"), F.col("id") % 7).alias("file_name"), F.col("id").alias("line_no"), F.repeat(F.lit("s"), F.lit(300)).alias("sensor_id"),
        F.lit(1.0).alias("temperature"), F.lit(None).cast("double").alias("humidity"), F.current_timestamp().alias("recorded_at"),
        F.struct(F.lit(1.0).alias("x"), F.lit(1.0).alias("y")).alias("geom"),
    )
    numbered = ingest.number_file_readings(rows, 10)
    assert numbered.agg(F.count("*"), F.min("id"), F.max("id"), F.count_distinct("id")).first()[:] == (300_000, 10, 300_009, 300_000)


def test_equal_infinities_agree(spark):
    inf = float("inf")
    pairs = spark.createDataFrame([(inf, inf), (inf, -inf), (None, 1.0), (None, None), (float("nan"), float("nan")), (1.0, 1.0 + 1e-12)], "a double, b double")
    assert [r[0] for r in pairs.select(summary.differs(F.col("a"), F.col("b"))).collect()] == [False, True, True, False, False, False]
