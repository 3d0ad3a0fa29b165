"""Ranges of handled offsets against a plain set, and messages that arrive again in a later micro-batch."""

from __future__ import annotations

import random

import pytest

from heatwatch.operators import maintenance
from heatwatch.schemas import MESSAGES
from heatwatch.streaming import offsets

PLACES = "msg_id long, kafka_partition int, kafka_offset long"


def test_ranges_equal_a_set(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    draw, seen = random.Random(2), set()
    handled = spark.createDataFrame([], offsets.RANGES_SCHEMA)
    for part in range(4):
        rows = [(i, draw.choice([0, 0, 0, 7]), part * 40 + draw.randrange(60)) for i in range(90)]
        rows += [(500 + part // 2, None, None), (500 + part // 2, None, 3), (None, None, None)]
        keys = [(p, o) if p is not None else (offsets.NO_PARTITION, i) for i, p, o in rows]
        batch = spark.createDataFrame(rows, PLACES)
        got = sorted(map(str, offsets.unhandled(batch, handled).collect()))
        new = [row for row, key in zip(rows, keys) if key not in seen]
        assert got == sorted(map(str, spark.createDataFrame(new, PLACES).collect()))
        seen |= {key for key in keys if key[1] is not None}
        ranges = offsets.merged(offsets.ranges_of(batch).unionByName(handled)).collect()
        assert {(r[0], at) for r in ranges for at in range(r[1], r[2] + 1)} == seen
        assert len(ranges) == sum((p, at - 1) not in seen for p, at in seen)
        handled = spark.createDataFrame(ranges, offsets.RANGES_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    buildings, _ = maintenance.load_buildings(spark.read.parquet(f"{folder}/buildings.parquet"))
    return spark.read.schema(MESSAGES).parquet(f"{folder}/sensor_messages.parquet"), buildings
