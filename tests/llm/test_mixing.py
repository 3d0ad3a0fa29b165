"""Mixed sources: targets, how near the mix comes to them, and odd rows."""

import random

from pyspark.sql import functions as F

from heatwatch.llm.mixing import draw_mix, mix_sources, source_targets, word_count

SCHEMA = "doc_id long, text string, source string"


def test_targets_share_what_full_sources_leave():
    assert source_targets({"a": 60, "b": 60, None: 60}, [1, 2, 3], 3) == {"a": 30.0, "b": 60.0, None: 90.0}
    found = source_targets({"a": 100, "b": 100, "c": 1}, [1, 2, 3], 3)
    assert found["c"] == 3 and abs(found["a"] - 66) < 1e-9 and abs(found["b"] - 132) < 1e-9
    assert source_targets({}, [1], 3) == {} and source_targets({"a": 0}, [1], 3) == {"a": 0.0}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 40, 90])), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs)
    assert mixed.count() == len(rows) and mixed.agg(F.max("copies")).first()[0] <= 3
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.first("source_size").alias("known"))
    for row in totals.collect():
        assert row["size"] == row.known and abs(row.taken - row.target) <= 90
    again = mix_sources(docs.orderBy(F.rand(3)))
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert draw_mix(docs).select(word_count(F.col("text")).alias("n")).agg(F.sum("n")).first()[0] == totals.agg(F.sum("taken")).first()[0]


def test_one_long_document_does_not_keep_a_source_from_its_target(spark):
    rows = [(i, "w " * (9000 if i == 7 else 10), "a") for i in range(2000)] + [(i, "w " * 10, "b") for i in range(2000, 4000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 10


def test_small_sources_of_long_documents_meet_their_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.5)), rng.choice("abc")) for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in totals.collect():
        assert abs(row.taken - row.target) <= 0.01 * row.target


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b", None, "x", 1), (1, None, "s", None, 2), (1, "", "s", "y", None), (2, "\t a\x0bb \r", "s", "y", 3), (2, "\t a\x0bb \r", "s", "y", 3)]
    docs = spark.createDataFrame(rows, SCHEMA + ", size string, place long")
    assert sorted(r["size"] for r in mix_sources(docs).collect()) == [0, 0, 2, 2, 2]
    assert draw_mix(docs).columns == docs.columns
    assert draw_mix(docs.limit(0)).count() == 0 and mix_sources(docs.limit(0)).count() == 0
