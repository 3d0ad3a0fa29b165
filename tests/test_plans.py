"""Plan checks: the grid join is an equi-join, no batch job calls Python, scans are pruned."""

from __future__ import annotations

import pytest

from heatwatch.plans import batch

JOBS = ["enriched_readings", "points_in_buildings", "window_summary", "heat_alerts", "message_outcomes",
        "archive_heat_alerts", "building_status", "enrichment_backfill", "nearest_building", "heat_episodes",
        "single_sensor_heat", "building_daily_report"]


def plans_of(monkeypatch, job, *args):
    """Plans of all tables that a job writes, and of its result."""
    plans = []

    def note(table, name="", by_date=False):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return table

    monkeypatch.setattr(batch, "save", note)
    note(job(*args))
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, monkeypatch, name):
    for plan in plans_of(monkeypatch, getattr(batch, name), spark, f"{data_dir}/sf0.001"):
        for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, banned


def test_message_scan_reads_only_needed_columns(spark, data_dir, monkeypatch):
    plans = plans_of(monkeypatch, batch.enriched_readings, spark, f"{data_dir}/sf0.001")
    scan = [line for line in plans[0].split("\n") if "FileScan parquet" in line and "msg_value" in line]
    assert scan and "msg_key" not in scan[0] and "kafka_offset" not in scan[0]


def test_accepted_payloads_are_not_shuffled(spark, data_dir, tmp_path):
    """A topic stored in many files is checked where it is read, and only its readings are exchanged."""
    for name, files in (("sensor_messages", 16), ("buildings", 1)):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
    found = batch.points_in_buildings(spark, str(tmp_path))
    lines = found._jdf.queryExecution().executedPlan().toString().split("\n")
    at = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(msg_id" in line]
    assert len(at) == 1 and "msg_value" not in lines[at[0] + 1]
    assert not any("Exchange" in line for line in lines[at[0] + 1 :] if "msg_id" in line)
    assert sorted(found.collect()) == sorted(batch.points_in_buildings(spark, f"{data_dir}/sf0.001").collect())
