"""Straightforward single-process restatements of the jobs, used as test oracles.

They follow the rules row by row in plain Python (``json.loads``, ``float``,
exact rational geometry, a sequential alert loop) and share no code with the
Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from fractions import Fraction

REQUIRED = ("sensor_id", "timestamp", "latitude", "longitude", "temperature", "humidity")
NUMERIC = ("latitude", "longitude", "temperature", "humidity")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}(?::\d{2})?)?$")


def iso(value):
    if not isinstance(value, str):
        return None
    m = ISO.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone in (None, "Z"):
        off = dt.timedelta(0)
    else:
        sign = -1 if zone[0] == "-" else 1
        hh = int(zone[1:3])
        mm = int(zone[4:6]) if len(zone) > 3 else 0
        off = sign * dt.timedelta(hours=hh, minutes=mm)
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=dt.timezone(off))
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc)


def check(raw: bytes | None):
    """(outcome, detail, fields) for one payload; outcome 'accepted' when valid."""
    if raw is None:
        return "empty", None, None
    text = raw.decode("utf-8", errors="ignore")
    if text.strip() == "":
        return "empty", None, None
    try:
        doc = json.loads(text)
    except ValueError:
        return "non_json", text[:100], None
    if not isinstance(doc, dict):
        return "bad_value", None, None
    for key in ("sensor_id", "timestamp"):
        if key not in doc:
            return "missing_key", key, None
    values = {}
    for key in NUMERIC:
        if key not in doc:
            return "missing_key", key, None
        try:
            values[key] = float(doc[key])
        except (TypeError, ValueError):
            return "bad_value", None, None
    ts = iso(doc["timestamp"])
    if doc["sensor_id"] is None or ts is None:
        return "bad_value", None, None
    sid = doc["sensor_id"]
    if not isinstance(sid, str):
        sid = json.dumps(sid, separators=(",", ":"))
    return "accepted", None, dict(values, sensor_id=sid, recorded_at=ts)


def _edges(geom):
    for ring in geom:
        for a, b in zip(ring, ring[1:]):
            yield (Fraction(a["x"]), Fraction(a["y"]), Fraction(b["x"]), Fraction(b["y"]))


def inside(x, y, geom) -> bool:
    """Strictly inside by the even-odd rule over all rings, exactly; boundary excluded."""
    if x is None or y is None or not (math.isfinite(x) and math.isfinite(y)):
        return False
    px, py = Fraction(x), Fraction(y)
    crossings = 0
    for x1, y1, x2, y2 in _edges(geom):
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return False
        if (y1 > py) != (y2 > py):
            # x of the edge at height py, compared exactly
            xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if xi > px:
                crossings += 1
    return crossings % 2 == 1


def on_outline(x, y, geom) -> bool:
    if x is None or y is None or not (math.isfinite(x) and math.isfinite(y)):
        return False
    px, py = Fraction(x), Fraction(y)
    for x1, y1, x2, y2 in _edges(geom):
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def box(geom):
    xs = [p["x"] for r in geom for p in r]
    ys = [p["y"] for r in geom for p in r]
    return min(xs), min(ys), max(xs), max(ys)


def containing(x, y, buildings):
    """Ids of buildings strictly containing (x, y), ascending."""
    out = []
    for bid, geom, bb in buildings:
        if x is None or y is None or not (bb[0] <= x <= bb[2] and bb[1] <= y <= bb[3]):
            continue
        if inside(x, y, geom):
            out.append(bid)
    return sorted(out)


def window_start(ts: dt.datetime) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % 600_000_000)


def latched(rows, threshold=35.0):
    """rows: (pid, building_id, temperature, recorded_at, created_at). Returns {(b, ws): (avg, created_at, pid)}."""
    state = {}
    alerts = {}
    for pid, b, temp, rec, created in sorted(rows, key=lambda r: r[0]):
        ws = window_start(rec)
        latest, total, n = state.get(b, (None, 0.0, 0))
        if latest is None or ws > latest:
            latest, total, n = ws, 0.0, 0
        if ws == latest:
            total, n = total + temp, n + 1
        state[b] = (latest, total, n)
        a = total / n
        if math.isnan(a) or a > threshold:
            alerts[(b, latest)] = (a, created, pid)
    return alerts
