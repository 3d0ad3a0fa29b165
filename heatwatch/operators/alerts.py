"""Latched heat alerts and the checks around them.

The alert rule depends on arrival order.  Readings are taken per building in
ascending point id.  After each reading, ``latest`` is the newest window the
building has seen so far, and the reading checks the running average of
that window's readings; above the threshold it writes (or overwrites) the
alert of ``(building, latest)``.  Nothing withdraws an alert: a window that
cools keeps its last hot average, and a late reading (one whose own window is
older than ``latest``) never touches its own window's alert, though it
re-checks ``latest``.

Distributed form
----------------
A per-building sort over all of a building's history would put a busy
building (one sensor can send a tenth of all traffic) into one task.  The
rule is instead computed as a two-level prefix scan:

1. Readings are cut into id-range chunks; ``(building_id, chunk)`` is the
   partition key of every window function, so a hot building is spread over
   as many tasks as it has chunks.
2. Per ``(building, chunk)`` the largest window is aggregated; a running
   maximum over the chunks of a building (a table of at most
   buildings x chunks rows) gives each chunk the ``latest`` it starts with.
3. Inside a chunk, ``latest`` is the running maximum seeded with that value.
4. Readings whose window equals their ``latest`` feed the running sum and
   count of ``(building, latest)``; per ``(building, chunk, latest)`` totals
   give, by a second small running sum, the sum and count carried into each
   chunk.
5. Rows whose running average is above the threshold are hot; the last one
   per ``(building, latest)`` (``max_by`` on the point id, a partial
   aggregate) is the alert.

Every step is a DataFrame window or aggregate that Catalyst plans itself.

The rule can go on from where an earlier run ended.  All it needs is ``alert_state``: each
building's newest window with the sum and count of its readings.  The state takes part in both
running totals as a chunk before all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timewindows import window_end, window_start
from ..schemas import ALERT_COLUMNS, ALERT_LEVEL, DEFAULT_THRESHOLD, WINDOW_MINUTES
from .summary import differs, hot

DEFAULT_CHUNK_IDS = 1 << 24
STATE_SCHEMA = "building_id long, latest timestamp, total double, n long"

# Number of the chunk that stands for the state of earlier runs; chunks of ids lie above it.
_EARLIER = -(1 << 62)

_PRECEDING = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _chunked(enriched: DataFrame, chunk_ids: int, minutes: int) -> DataFrame:
    """Readings with ``window_start`` and an id-range ``chunk`` number.

    A chunk is a fixed span of point ids, so it is computed row by row with
    no pass over the data.  For topic ids (``offset * 65536 + partition``)
    the default span is 256 offsets of every partition.
    """
    rows = enriched.select(
        F.col("sensor_point_id").alias("pid"),
        "building_id",
        "temperature",
        "created_at",
        window_start(F.col("recorded_at"), minutes).alias("ws"),
    )
    return rows.withColumn("chunk", F.floor(F.col("pid") / F.lit(int(chunk_ids))).cast("long"))


def with_latest(
    enriched: DataFrame,
    chunk_ids: int = DEFAULT_CHUNK_IDS,
    minutes: int = WINDOW_MINUTES,
    state: DataFrame | None = None,
) -> DataFrame:
    """Readings with ``ws`` (own window), ``latest`` (newest window so far,
    this row included) and ``before`` (newest window among earlier rows,
    null for the first), in the chunked layout described above."""
    rows = _chunked(enriched, chunk_ids, minutes)
    per_chunk = rows.groupBy("building_id", "chunk").agg(F.max("ws").alias("_chunk_max"))
    if state is not None:
        per_chunk = per_chunk.unionByName(
            state.select("building_id", F.lit(_EARLIER).alias("chunk"), F.col("latest").alias("_chunk_max"))
        )
    carry = per_chunk.select(
        "building_id",
        "chunk",
        F.max("_chunk_max").over(
            Window.partitionBy("building_id").orderBy("chunk").rowsBetween(*_PRECEDING)
        ).alias("_carry"),
    )
    in_chunk = Window.partitionBy("building_id", "chunk").orderBy("pid")
    joined = rows.join(carry, ["building_id", "chunk"])
    earlier = F.max("ws").over(in_chunk.rowsBetween(*_PRECEDING))
    before = F.greatest(F.col("_carry"), earlier)
    return (
        joined.withColumn("before", before)
        .withColumn("latest", F.greatest(F.col("before"), F.col("ws")))
        .drop("_carry")
    )


def latched_alerts(
    enriched: DataFrame,
    buildings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    chunk_ids: int = DEFAULT_CHUNK_IDS,
    minutes: int = WINDOW_MINUTES,
    state: DataFrame | None = None,
) -> DataFrame:
    """The alert table the rule leaves after all enriched readings.

    With the ``state`` that earlier readings left, these are the alerts that the
    new readings write or overwrite.

    Columns ``ALERT_COLUMNS`` plus ``last_point_id``, the reading that last
    wrote the alert.  Readings of buildings missing from the dimension are
    left out.
    """
    known = enriched.join(buildings.select("building_id"), "building_id", "left_semi")
    rows = with_latest(known, chunk_ids, minutes, state)
    counted = rows.withColumn("_is_cur", F.col("ws") == F.col("latest")).withColumn(
        "_t", F.when(F.col("_is_cur"), F.col("temperature"))
    )
    # Per (building, latest, chunk): sum and count of current-window rows.
    # Every chunk holding a row of the segment gets a row, late-only chunks
    # with zero counts, so each chunk finds its carried totals by equality.
    part = counted.groupBy("building_id", "latest", "chunk").agg(
        F.sum("_t").alias("_psum"), F.count("_t").alias("_pcnt")
    )
    if state is not None:
        part = part.unionByName(
            state.select(
                "building_id", "latest", F.lit(_EARLIER).alias("chunk"),
                F.col("total").alias("_psum"), F.col("n").alias("_pcnt"),
            )
        )
    across = Window.partitionBy("building_id", "latest").orderBy("chunk").rowsBetween(*_PRECEDING)
    carried = part.select(
        "building_id",
        "latest",
        "chunk",
        F.sum("_psum").over(across).alias("_csum"),
        F.sum("_pcnt").over(across).alias("_ccnt"),
    )
    seg = Window.partitionBy("building_id", "chunk", "latest").orderBy("pid").rowsBetween(*_UP_TO_HERE)
    running = counted.withColumn("_rsum", F.sum("_t").over(seg)).withColumn("_rcnt", F.count("_t").over(seg))
    n = F.coalesce(F.col("_ccnt"), F.lit(0)) + F.col("_rcnt")
    totals = running.join(carried, ["building_id", "latest", "chunk"]).select(
        "building_id",
        "latest",
        "pid",
        "created_at",
        ((F.coalesce("_csum", F.lit(0.0)) + F.coalesce("_rsum", F.lit(0.0))) / n).alias("_avg"),
        n.alias("_n"),
    )
    fired = totals.filter((F.col("_n") > 0) & hot(F.col("_avg"), threshold))
    last = fired.groupBy("building_id", F.col("latest").alias("window_start")).agg(
        F.max_by(F.struct("_avg", "created_at"), "pid").alias("_w"),
        F.max("pid").alias("last_point_id"),
    )
    return last.join(buildings.select("building_id", "building_name"), "building_id").select(
        "building_id",
        "building_name",
        "window_start",
        window_end(F.col("window_start"), minutes).alias("window_end"),
        F.col("_w._avg").alias("avg_temperature"),
        F.lit(ALERT_LEVEL).alias("alert_level"),
        F.col("_w.created_at").alias("created_at"),
        "last_point_id",
    )


def alert_state(enriched: DataFrame, state: DataFrame | None = None, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """What the rule has to know of all readings so far: one row per building.

    Readings of a building's newest window always arrive while it is the newest, so their
    plain sum and count are the running ones.
    """
    windows = enriched.groupBy("building_id", window_start(F.col("recorded_at"), minutes).alias("latest")).agg(
        F.sum("temperature").alias("total"), F.count("temperature").alias("n")
    )
    return state_of_windows(windows, state)


def state_of_windows(windows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """``alert_state`` of readings that are already summed by building and window (``STATE_SCHEMA``)."""
    if state is not None:
        windows = windows.unionByName(state).groupBy("building_id", "latest").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
    newest = windows.groupBy("building_id").agg(F.max(F.struct("latest", "total", "n")).alias("_newest"))
    return newest.select("building_id", "_newest.*")


def late_readings(enriched: DataFrame, chunk_ids: int = DEFAULT_CHUNK_IDS, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Readings whose building already saw a newer window among earlier readings."""
    rows = with_latest(enriched, chunk_ids, minutes)
    return rows.filter(F.col("before") > F.col("ws")).select(
        F.col("pid").alias("sensor_point_id"),
        "building_id",
        F.col("ws").alias("window_start"),
        F.col("before").alias("newest_window_start"),
    )


def merge(stored: DataFrame, fired: DataFrame) -> DataFrame:
    """Upsert fired alerts into a stored alert table, one row per ``(building_id, window_start)``.

    A fired alert replaces every column of the stored row, ``created_at``
    included; other stored rows stay as they are.
    """
    kept = stored.join(
        fired.select("building_id", "window_start"), ["building_id", "window_start"], "left_anti"
    )
    return kept.select(*ALERT_COLUMNS).unionByName(fired.select(*ALERT_COLUMNS))


def recheck(
    stored_alerts: DataFrame,
    summary: DataFrame,
    buildings: DataFrame,
    keys: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    stamp=None,
) -> DataFrame:
    """Check chosen ``(building_id, window_start)`` keys against stored summaries and upsert their alerts."""
    chosen = keys.select("building_id", "window_start").distinct()
    fired = (
        summary.join(chosen, ["building_id", "window_start"], "left_semi")
        .filter(hot(F.col("avg_temperature"), threshold))
        .select("building_id", "window_start", "window_end", "avg_temperature")
        .join(buildings.select("building_id", "building_name"), "building_id")
        .select(
            "building_id",
            "building_name",
            "window_start",
            "window_end",
            "avg_temperature",
            F.lit(ALERT_LEVEL).alias("alert_level"),
            (stamp if stamp is not None else F.current_timestamp()).alias("created_at"),
        )
    )
    return merge(stored_alerts, fired)


def missed_hot_windows(hot_windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Hot windows the latched rule never alerted."""
    return hot_windows.join(alerts.select("building_id", "window_start"), ["building_id", "window_start"], "left_anti").select(
        "building_id", "window_start", "avg_temperature"
    )


def stale_alerts(alerts: DataFrame, summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts whose window's final average is no longer above the threshold."""
    final = summary.select("building_id", "window_start", F.col("avg_temperature").alias("final_avg"))
    return (
        alerts.select("building_id", "window_start", F.col("avg_temperature").alias("alert_avg"))
        .join(final, ["building_id", "window_start"])
        .filter(~F.coalesce(hot(F.col("final_avg"), threshold), F.lit(False)))
    )


def drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys where the stored alert table and recomputed alerts disagree."""
    s = stored.select("building_id", "window_start", F.col("avg_temperature").alias("stored_avg"), F.lit(True).alias("_s"))
    c = computed.select("building_id", "window_start", F.col("avg_temperature").alias("computed_avg"), F.lit(True).alias("_c"))
    status = (
        F.when(F.col("_c").isNull(), F.lit("stored_only"))
        .when(F.col("_s").isNull(), F.lit("computed_only"))
        .when(differs(F.col("stored_avg"), F.col("computed_avg")), F.lit("different"))
    )
    return (
        s.join(c, ["building_id", "window_start"], "full_outer")
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select("building_id", "window_start", "status", "stored_avg", "computed_avg")
    )
