"""Tables that the jobs write, read back from the shared folder."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import maintenance, spatial, summary
from heatwatch.plans import batch
from heatwatch.session import checkpoint_root


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def written(spark, name):
    """The newest table written under a name, and its folder."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    path = max((p for p in root.glob(f"{name}-*") if len(p.name) == len(name) + 13), key=lambda p: p.stat().st_mtime_ns)
    return spark.read.parquet(str(path)) if not name.endswith("lines") else spark.read.text(str(path)), path


def read(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet")


def test_ingest_appends_points_by_date_and_keeps_rejects(spark, tables):
    readings = batch.ingest_readings(spark, tables)
    points, path = written(spark, "sensor-points")
    assert any(p.name.startswith("event_date=") for p in path.iterdir())
    stored = read(spark, tables, "sensor_points")
    new = readings.join(stored.select("id"), "id", "left_anti").count()
    assert points.count() == stored.count() + new and new > 0
    assert maintenance.append_points(points, readings).count() == points.count()
    rejects, _ = written(spark, "rejected-messages")
    messages = read(spark, tables, "sensor_messages").select("msg_id").distinct().count()
    assert rejects.count() + readings.count() == messages and rejects.filter("outcome IS NULL").count() == 0
    assert batch.rejected_messages(spark, tables).exceptAll(rejects.select(*rejects.columns)).count() == 0


def test_file_readings_get_ids_above_the_stored_ones(spark, tables):
    readings = batch.ingest_json_files(spark, tables)
    points, _ = written(spark, "sensor-points")
    last = read(spark, tables, "sensor_points").agg(F.max("id")).first()[0]
    new = [r.id for r in points.filter(F.col("id") > last).select("id").collect()]
    assert sorted(new) == list(range(last + 1, last + 1 + readings.count()))
    assert written(spark, "rejected-lines")[0].count() > 0


def test_enriched_table_takes_each_point_once(spark, tables):
    enriched = batch.enriched_readings(spark, tables)
    table, _ = written(spark, "sensor-enriched-events")
    assert spatial.insert_missing(table, enriched).count() == table.count() >= enriched.count() > 0


def test_summary_and_alert_tables_hold_the_new_rows(spark, tables):
    rows = batch.window_summary(spark, tables)
    table, _ = written(spark, "building-heat-summary")
    assert rows.exceptAll(table.select(*rows.columns)).count() == 0
    assert summary.upsert(table, rows).count() == table.count()
    assert table.groupBy("building_id", "window_start").count().filter("count > 1").join(rows, ["building_id", "window_start"]).count() == 0
    fired = batch.heat_alerts(spark, tables)
    merged, _ = written(spark, "building-heat-alert")
    assert fired.drop("last_point_id").exceptAll(merged).count() == 0


def test_purge_writes_kept_and_removed_rows(spark, tables):
    status = batch.cascade_purge(spark, tables)
    for name in ("sensor_enriched_events", "building_heat_summary", "building_heat_alert"):
        kept, removed = written(spark, f"{name}-kept")[0], written(spark, f"{name}-removed")[0]
        mine = status.filter(F.col("table_name") == name)
        assert removed.select("id").distinct().count() == mine.filter("orphan IS NOT NULL").select("id").distinct().count()
        assert kept.columns == read(spark, tables, name).columns
        buildings = read(spark, tables, "buildings").select("building_id")
        assert kept.join(buildings, "building_id", "left_anti").filter("building_id IS NOT NULL").count() == 0


def test_names_are_current_and_records_are_lines(spark, tables):
    assert batch.name_refresh(spark, tables).count() > 0
    renamed, _ = written(spark, "building-heat-summary")
    current = read(spark, tables, "buildings").select("building_id", F.col("building_name").alias("current"))
    assert renamed.join(current, "building_id").filter("building_name <> current").count() == 0
    records = batch.building_status_json(spark, tables)
    assert {r.record for r in records.collect()} == {r.value for r in written(spark, "building-status-json-lines")[0].collect()}


def test_key_lists(spark, tables):
    ids = spark.createDataFrame([(1,), (1,), (-5,)], "building_id long")
    assert sorted(r.building_id for r in batch.building_detail(spark, tables, ids=ids).collect()) == [-5, 1]
    keys = read(spark, tables, "building_heat_summary").filter("id IS NOT NULL").select("building_id", "window_start").limit(2)
    assert batch.window_lookup(spark, tables, keys=keys).count() >= 1
