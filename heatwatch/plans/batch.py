"""Batch jobs over a folder of stored tables.

Each function takes a session and the folder that holds the tables (one
Parquet dataset per table name) and returns a DataFrame.  Stored tables are
only read: a job that changes one writes the new version to a fresh location in
the session's shared checkpoint folder, and returns the rows it is named for
from what it wrote.  Jobs that match readings build the grid index first.
``run_heat_monitor_batch`` is the catch-up run that writes all maintained
tables to a given folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, episodes, ingest, maintenance, nearest, reports, sensors, spatial, summary, topic
from ..schemas import DEFAULT_THRESHOLD, OUTCOMES, READING_COLUMNS, SUMMARY_COLUMNS
from ..session import fresh_location, materialize, prepare
from ..sources.tables import Lake, save, save_records

# ---------------------------------------------------------------- inputs


def _lake(spark: SparkSession, base_dir: str) -> Lake:
    prepare(spark)
    return Lake(spark, base_dir)


def _index(lake: Lake) -> spatial.SpatialIndex:
    usable, _ = maintenance.load_buildings(lake.buildings)
    return spatial.build_index(usable)


def _readings(lake: Lake) -> DataFrame:
    return ingest.accepted_readings(lake.payloads("sensor_messages", "msg_id"))


def _enriched(lake: Lake, reuse: bool = False) -> DataFrame:
    """Enriched readings of the topic; with ``reuse`` they are computed once
    into the checkpoint folder, for jobs that read them several times."""
    enriched = spatial.enrich(_readings(lake), _index(lake))
    return materialize(enriched) if reuse else enriched


def _summary(lake: Lake) -> DataFrame:
    return summary.window_summary(_enriched(lake), lake.buildings)


def _alerts(lake: Lake, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return alerts.latched_alerts(_enriched(lake, reuse=True), lake.buildings, threshold)


# ---------------------------------------------------------------- ingest


def ingest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings of the topic, one per message id.

    Writes the point table with the readings it did not hold yet, by event
    date, and the quarantine of rejected messages.
    """
    lake = _lake(spark, base_dir)
    log = save(ingest.message_log(lake.payloads("sensor_messages", "msg_id")), "message-log")
    readings = log.filter(F.col("outcome") == ingest.ACCEPTED).select(*READING_COLUMNS)
    save(log.filter(F.col("outcome") != ingest.ACCEPTED).select(*ingest.QUARANTINE_COLUMNS), "rejected-messages")
    save(maintenance.append_points(lake.sensor_points, readings), "sensor-points", by_date=True)
    return readings


def message_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message's outcome: a rejection reason, or unmatched / processed after matching."""
    lake = _lake(spark, base_dir)
    return spatial.with_outcome(ingest.message_checks(lake.payloads("sensor_messages", "msg_id")), _index(lake)).select(
        "id", "outcome", "detail"
    )


def rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of rejected messages with raw bytes and reason, as written."""
    return save(ingest.rejected_messages(_lake(spark, base_dir).payloads("sensor_messages", "msg_id")), "rejected-messages")


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct messages per outcome; all six outcomes are listed."""
    outcomes = message_outcomes(spark, base_dir)
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(counts, "outcome", "left").select("outcome", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def future_dated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings dated after their own arrival."""
    return ingest.future_dated(_readings(_lake(spark, base_dir)))


def ingest_json_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings of dropped JSON Lines files, one per file line.

    Writes the point table with these readings under new ids, which rise in
    file and line order, and the quarantine of rejected lines.
    """
    lake = _lake(spark, base_dir)
    readings = save(ingest.accepted_file_readings(lake.payloads("sensor_files", "file_name", "line_no")), "file-readings")
    save(ingest.rejected_lines(lake.payloads("sensor_files", "file_name", "line_no")), "rejected-lines")
    last = lake.sensor_points.agg(F.max("id")).first()[0] or 0
    numbered = ingest.number_file_readings(readings, last + 1)
    save(lake.sensor_points.select(*READING_COLUMNS).unionByName(numbered), "sensor-points", by_date=True)
    return readings


def file_line_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file line's outcome, as for topic messages."""
    lake = _lake(spark, base_dir)
    return spatial.with_outcome(ingest.line_checks(lake.payloads("sensor_files", "file_name", "line_no")), _index(lake)).select(
        "file_name", "line_no", "outcome", "detail"
    )


def topic_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record of the topic decoded for inspection."""
    return topic.replay(_lake(spark, base_dir).sensor_messages)


def message_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes delivered more than once."""
    return topic.redeliveries(_lake(spark, base_dir).sensor_messages)


def resent_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload bytes that arrived under more than one message id."""
    return topic.resent_payloads(_lake(spark, base_dir).sensor_messages)


def partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition offsets, gaps and resume point."""
    return topic.partition_progress(_lake(spark, base_dir).sensor_messages)


def archive_points_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored point table after appending the topic's new accepted readings, written by event date."""
    lake = _lake(spark, base_dir)
    return save(maintenance.append_points(lake.sensor_points, _readings(lake)), "sensor-points", by_date=True)


# ---------------------------------------------------------------- buildings and matching


def load_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings whose geometry is usable, as written; the others go to a quarantine table."""
    usable, invalid = maintenance.load_buildings(_lake(spark, base_dir).buildings)
    save(invalid, "invalid-buildings")
    return save(usable, "buildings")


def load_corner_buildings(records: DataFrame) -> DataFrame:
    """Buildings given by two corners as polygons, as written; records without a rectangle go to a quarantine table."""
    usable, invalid = maintenance.buildings_from_corners(records)
    save(invalid, "invalid-corner-buildings")
    return save(usable, "buildings")


def building_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """All buildings by id, without geometry."""
    return reports.building_list(_lake(spark, base_dir).buildings)


def building_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings loaded more than once under different ids."""
    return maintenance.building_duplicates(_lake(spark, base_dir).buildings)


def points_in_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (reading, building) pair with the reading strictly inside."""
    lake = _lake(spark, base_dir)
    return spatial.point_building_pairs(_readings(lake), _index(lake))


def enriched_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the lowest id of the buildings containing them.

    Writes the enriched table with the points it did not hold yet.
    """
    lake = _lake(spark, base_dir)
    enriched = save(_enriched(lake), "enriched-readings")
    save(spatial.insert_missing(lake.sensor_enriched_events, enriched), "sensor-enriched-events")
    return enriched


def unmatched_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings inside no building."""
    lake = _lake(spark, base_dir)
    return spatial.unmatched(_readings(lake), _index(lake))


def boundary_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(reading, building) pairs with the reading on the building's outline."""
    lake = _lake(spark, base_dir)
    return spatial.boundary_pairs(_readings(lake), _index(lake))


def overlap_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings inside two or more buildings."""
    lake = _lake(spark, base_dir)
    return spatial.overlaps(_readings(lake), _index(lake))


def enrichment_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table after matching stored points that have no match yet."""
    lake = _lake(spark, base_dir)
    filled = spatial.backfill(lake.sensor_points, lake.sensor_enriched_events, _index(lake))
    return save(filled, "sensor-enriched-events")


def unenriched_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored points with no building match yet."""
    lake = _lake(spark, base_dir)
    return maintenance.unenriched_points(lake.sensor_points, lake.sensor_enriched_events)


def enrichment_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches the current buildings would no longer give."""
    lake = _lake(spark, base_dir)
    return spatial.drift(lake.sensor_enriched_events, _index(lake))


def cascade_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan status of every enriched, summary and alert row.

    Writes the three tables without their orphans, and the removed rows aside.
    """
    lake = _lake(spark, base_dir)
    tables = {
        "sensor_enriched_events": lake.sensor_enriched_events,
        "building_heat_summary": lake.building_heat_summary,
        "building_heat_alert": lake.building_heat_alert,
    }
    status = save(maintenance.orphans(lake.buildings, lake.sensor_points, *tables.values()), "orphans")
    for name, table in tables.items():
        kept, removed = maintenance.prune(table, status, name)
        save(kept, f"{name}-kept")
        save(removed, f"{name}-removed")
    return status


def nearest_building(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest building of every stored point inside none, and its distance."""
    lake = _lake(spark, base_dir)
    usable, _ = maintenance.load_buildings(lake.buildings)
    return nearest.nearest_building(lake.sensor_points, usable, spatial.build_index(usable))


# ---------------------------------------------------------------- summaries


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average and maximum per building and 10-minute window of the topic's readings.

    Writes the summary table with these rows in place of those of the same windows.
    """
    lake = _lake(spark, base_dir)
    rows = save(_summary(lake), "window-summary")
    save(summary.upsert(lake.building_heat_summary, rows), "building-heat-summary")
    return rows


def archive_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild of the summary table from the stored enriched events, as written."""
    lake = _lake(spark, base_dir)
    return save(summary.window_summary(lake.sensor_enriched_events, lake.buildings), "building-heat-summary")


def summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored summary table after merging the topic's enriched readings, as written."""
    lake = _lake(spark, base_dir)
    merged = summary.refresh(
        lake.building_heat_summary, lake.sensor_enriched_events, _enriched(lake, reuse=True), lake.buildings
    )
    return save(merged, "building-heat-summary")


def latest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each building's newest stored window."""
    return summary.latest_windows(_lake(spark, base_dir).building_heat_summary)


def hot_windows(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows of the topic's readings whose final average is above the threshold."""
    return summary.hot_windows(_summary(_lake(spark, base_dir)), threshold)


def heat_episodes(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Consecutive hot windows of the topic's readings as episodes with start, end and peaks."""
    return episodes.heat_episodes(_summary(_lake(spark, base_dir)), threshold)


def single_sensor_heat(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hot windows of the topic's readings that are not hot without one of their sensors."""
    return episodes.single_sensor_heat(_enriched(_lake(spark, base_dir)), threshold)


def building_daily_report(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Figures of each building and day over the topic's readings."""
    lake = _lake(spark, base_dir)
    return episodes.daily_report(_enriched(lake), lake.buildings, threshold)


def stored_hot_windows(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored summary windows above the threshold."""
    return summary.hot_windows(_lake(spark, base_dir).building_heat_summary, threshold)


def summary_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summaries that disagree with a rebuild from the stored enriched events."""
    lake = _lake(spark, base_dir)
    rebuilt = summary.window_summary(lake.sensor_enriched_events, lake.buildings)
    return summary.drift(lake.building_heat_summary, rebuilt)


def name_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summary and alert rows whose building name is stale; writes both tables with current names."""
    lake = _lake(spark, base_dir)
    save(maintenance.with_current_names(lake.building_heat_summary, lake.buildings), "building-heat-summary")
    save(maintenance.with_current_names(lake.building_heat_alert, lake.buildings), "building-heat-alert")
    return maintenance.stale_names(lake.building_heat_summary, lake.building_heat_alert, lake.buildings)


# ---------------------------------------------------------------- alerts


def heat_alerts(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Latched alerts over the topic's enriched readings in arrival order.

    Writes the alert table with these alerts merged in.
    """
    lake = _lake(spark, base_dir)
    fired = save(_alerts(lake, threshold), "heat-alerts")
    save(alerts.merge(lake.building_heat_alert, fired), "building-heat-alert")
    return fired


def archive_heat_alerts(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Latched alerts replayed over the stored enriched events."""
    lake = _lake(spark, base_dir)
    return alerts.latched_alerts(lake.sensor_enriched_events, lake.buildings, threshold)


def alert_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored alert table after merging the alerts fired by the topic, as written."""
    lake = _lake(spark, base_dir)
    return save(alerts.merge(lake.building_heat_alert, _alerts(lake)), "building-heat-alert")


def missed_hot_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot windows the latched rule never alerted."""
    lake = _lake(spark, base_dir)
    enriched = _enriched(lake, reuse=True)
    hot = summary.hot_windows(summary.window_summary(enriched, lake.buildings))
    return alerts.missed_hot_windows(hot, alerts.latched_alerts(enriched, lake.buildings))


def stale_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts whose window cooled to or below the threshold afterwards."""
    lake = _lake(spark, base_dir)
    enriched = _enriched(lake, reuse=True)
    return alerts.stale_alerts(
        alerts.latched_alerts(enriched, lake.buildings), summary.window_summary(enriched, lake.buildings)
    )


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrive after their building already has a newer window."""
    return alerts.late_readings(_enriched(_lake(spark, base_dir), reuse=True))


def alert_recheck(
    spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD, keys: DataFrame | None = None
) -> DataFrame:
    """The alert table after re-checking some stored windows, as written.

    ``keys`` has ``building_id`` and ``window_start``; by default they are
    each building's newest window.
    """
    lake = _lake(spark, base_dir)
    keys = keys or summary.latest_windows(lake.building_heat_summary)
    checked = alerts.recheck(lake.building_heat_alert, lake.building_heat_summary, lake.buildings, keys, threshold)
    return save(checked, "building-heat-alert")


def alert_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored alerts that disagree with a replay over the stored enriched events."""
    lake = _lake(spark, base_dir)
    return alerts.drift(lake.building_heat_alert, alerts.latched_alerts(lake.sensor_enriched_events, lake.buildings))


# ---------------------------------------------------------------- reports


def building_status(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The n newest stored summaries overall."""
    return reports.building_status(_lake(spark, base_dir).building_heat_summary, n)


def building_status_json(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The status rows as JSON records, also written as a file of JSON lines."""
    rows = building_status(spark, base_dir, n)
    records = reports.json_records(rows, ["position"], [c for c in rows.columns if c != "position"])
    return save_records(records, "building-status-json")


def recent_alerts(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The n most recently written stored alerts."""
    return reports.recent_alerts(_lake(spark, base_dir).building_heat_alert, n)


def recent_alerts_json(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The recent alerts as JSON records, also written as a file of JSON lines."""
    rows = recent_alerts(spark, base_dir, n)
    records = reports.json_records(rows, ["position"], [c for c in rows.columns if c != "position"])
    return save_records(records, "recent-alerts-json")


def building_history(spark: SparkSession, base_dir: str, building_id: int = 1, n: int = 20) -> DataFrame:
    """One building's n newest stored windows (the main hospital by default)."""
    return reports.building_history(_lake(spark, base_dir).building_heat_summary, building_id, n)


def building_history_all(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n newest stored windows of every building."""
    return reports.history_all(_lake(spark, base_dir).building_heat_summary, n)


def _detail_ids(lake: Lake) -> DataFrame:
    """Every building known to the dimension or the summaries, plus an id known to neither."""
    ids = lake.buildings.select("building_id").unionByName(lake.building_heat_summary.select("building_id"))
    unknown = ids.agg((F.max("building_id") + 1).alias("building_id"))
    return ids.unionByName(unknown)


def building_detail(spark: SparkSession, base_dir: str, n: int = 20, ids: DataFrame | None = None) -> DataFrame:
    """Nested detail of the buildings in ``ids`` (``building_id``); by default of all known ones and an unknown id."""
    lake = _lake(spark, base_dir)
    return reports.building_detail(lake.building_heat_summary, ids or _detail_ids(lake), n)


def building_detail_json(spark: SparkSession, base_dir: str, n: int = 20, ids: DataFrame | None = None) -> DataFrame:
    """The nested building detail as JSON records, also written as JSON lines."""
    rows = building_detail(spark, base_dir, n, ids)
    records = reports.json_records(rows, ["building_id"], ["building_id", "recent_windows"])
    return save_records(records, "building-detail-json")


def window_lookup(spark: SparkSession, base_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Stored summaries of chosen windows (``building_id``, ``window_start``); by default those the stored alerts name."""
    lake = _lake(spark, base_dir)
    cols = ["building_id", "window_start", "id", "building_name", "window_end", "avg_temperature",
            "max_temperature", "created_at", "updated_at"]
    keys = keys or lake.building_heat_alert.select("building_id", "window_start")
    return reports.lookup(lake.building_heat_summary, keys, ["building_id", "window_start"]).select(*cols)


def alert_lookup(spark: SparkSession, base_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Stored alerts of chosen windows; by default of every stored summary window above the threshold."""
    lake = _lake(spark, base_dir)
    cols = ["building_id", "window_start", "id", "building_name", "window_end", "avg_temperature",
            "alert_level", "created_at"]
    keys = keys or summary.hot_windows(lake.building_heat_summary)
    return reports.lookup(lake.building_heat_alert, keys, ["building_id", "window_start"]).select(*cols)


def reading_lookup(spark: SparkSession, base_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Stored points by ``id`` with their building; by default those the stored enriched events name."""
    lake = _lake(spark, base_dir)
    ids = ids or lake.sensor_enriched_events.select(F.col("sensor_point_id").alias("id"))
    return reports.reading_lookup(lake.sensor_points, lake.sensor_enriched_events, ids)


def building_readings(
    spark: SparkSession,
    base_dir: str,
    building_id: int = 1,
    start: dt.datetime = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """One building's stored enriched readings in a half-open time range."""
    return reports.building_readings(_lake(spark, base_dir).sensor_enriched_events, building_id, start, end)


# ---------------------------------------------------------------- sensors and corrections


def sensor_outages(spark: SparkSession, base_dir: str, silence_seconds: int = 12 * 3600) -> DataFrame:
    """When sensors of the topic fell silent, for how long, and in which building."""
    lake = _lake(spark, base_dir)
    return sensors.outages(_readings(lake), lake.sensor_messages, _index(lake), silence_seconds)


def heat_islands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the topic's readings are significantly hotter or cooler than elsewhere."""
    return sensors.heat_islands(_readings(_lake(spark, base_dir)))


def sensor_retraction(
    spark: SparkSession, base_dir: str, sensor_ids: tuple[str, ...] = ("SN-CTR-0001",), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The summary table after withdrawing all readings of faulty sensors.

    Writes the point and enriched tables without these readings, and the corrected summaries and alerts.
    """
    lake, ids = _lake(spark, base_dir), list(sensor_ids)
    save(lake.sensor_points.where(~sensors.withdrawn(ids)), "sensor-points", by_date=True)
    save(lake.sensor_enriched_events.where(~sensors.withdrawn(ids)), "sensor-enriched-events")
    touched = materialize(sensors.windows_without(lake.sensor_enriched_events, ids))
    save(sensors.corrected_alerts(lake.building_heat_alert, touched, threshold), "building-heat-alert")
    return save(sensors.corrected_summary(lake.building_heat_summary, touched), "building-heat-summary").select(*SUMMARY_COLUMNS)


def archive_rebuild(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The alert table after matching all stored points anew, as when outlines of buildings changed.

    Writes the enriched, summary and alert tables that follow from these matches.
    """
    lake = _lake(spark, base_dir)
    enriched = save(spatial.enrich(lake.sensor_points, _index(lake)), "sensor-enriched-events")
    save(summary.window_summary(enriched, lake.buildings), "building-heat-summary")
    return save(alerts.latched_alerts(enriched, lake.buildings, threshold), "building-heat-alert")


# ---------------------------------------------------------------- catch-up run


def run_heat_monitor_batch(
    spark: SparkSession, base_dir: str, out_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> dict[str, str]:
    """Process the topic's messages against the stored tables and write the four tables anew.

    * points: stored points plus new accepted readings (ids not stored yet),
      partitioned by event date;
    * enriched: stored matches plus matches of the new readings;
    * summary: stored rows, with the windows the new readings touch
      recomputed from all stored and new readings;
    * alerts: the latched rule over the new enriched readings in id order,
      continued from the state that the stored ones left (new ids lie above
      stored ones); the alerts they write are merged into the stored table.
    Rejected messages go to a quarantine table.  Every table is written to
    its own folder under ``out_dir``; the stored inputs are only read.
    """
    lake = _lake(spark, base_dir)
    index = _index(lake)
    log = save(ingest.message_log(lake.payloads("sensor_messages", "msg_id")), "message-log")
    accepted = log.filter(F.col("outcome") == ingest.ACCEPTED).select(*READING_COLUMNS)
    new_points = accepted.join(lake.sensor_points.select("id"), "id", "left_anti")
    paths = {name: f"{out_dir}/{name}" for name in ("points", "enriched", "summary", "alerts", "quarantine")}

    points = maintenance.append_points(lake.sensor_points, new_points)
    points.withColumn("event_date", F.to_date("recorded_at")).write.partitionBy("event_date").parquet(paths["points"])
    log.filter(F.col("outcome") != ingest.ACCEPTED).select(*ingest.QUARANTINE_COLUMNS).write.parquet(paths["quarantine"])

    stored_enriched = lake.sensor_enriched_events.select(*spatial._ENRICHED)
    new_enriched = spatial.enrich(new_points, index)
    fresh_enriched = materialize(new_enriched.join(stored_enriched.select("sensor_point_id"), "sensor_point_id", "left_anti"))
    stored_enriched.unionByName(fresh_enriched).write.parquet(paths["enriched"])

    summary.refresh(lake.building_heat_summary, lake.sensor_enriched_events, fresh_enriched, lake.buildings).write.parquet(
        paths["summary"]
    )

    fired = alerts.latched_alerts(fresh_enriched, lake.buildings, threshold, state=alerts.alert_state(stored_enriched))
    alerts.merge(lake.building_heat_alert, fired).write.parquet(paths["alerts"])
    return paths


def heat_monitor_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert table after a catch-up run, written under the shared checkpoint folder."""
    paths = run_heat_monitor_batch(spark, base_dir, fresh_location(spark, "heat-monitor-batch"))
    return spark.read.parquet(paths["alerts"])
