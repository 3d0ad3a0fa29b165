"""Texts that a pattern alone tells to be JSON, and the settings that let validation run as compiled code."""

import json

from pyspark.sql import functions as F

from heatwatch.functions.payload import PLAIN_OBJECT, validate
from heatwatch.session import JOB_CONF, prepare

READING = (
    '{"sensor_id": "s-1", "timestamp": "2026-03-07T06:00:18Z", "latitude": -6.5, "longitude": 106.5, '
    '"temperature": 26.2, "humidity": 71}'
)
# Malformed on purpose, or JSON that the pattern leaves to the parser.
OTHERS = [
    "", "{}", "[]", "{", READING + "x", READING + "\n", READING[:-1] + ",}", READING * 2, READING.replace("71", "071"),
    READING.replace("71", "+71"), READING.replace("71", "7."), READING.replace("71", "NaN"), READING.replace("71", "null"),
    READING.replace("s-1", "s\n1"), READING.replace("s-1", 's"1'), READING.replace("s-1", "s\\x"), READING.replace('"', "'"),
]


def test_plain_objects_are_json(spark):
    rows = spark.createDataFrame([(text,) for text in [READING, *OTHERS]], "text string")
    plain = [r.text for r in rows.where(F.col("text").rlike(PLAIN_OBJECT)).collect()]
    assert plain == [READING]
    assert isinstance(json.loads(READING), dict)


def test_plain_and_parsed_objects_give_the_same_reading(spark):
    texts = [READING, " " + READING, READING.replace("18Z", "18+00:00"), READING.replace("18Z", "18")]
    checked = validate(spark.createDataFrame([(text,) for text in texts], "text string"), "text").select("c.*").collect()
    assert len(set(checked)) == 1 and checked[0].outcome == "accepted"


def test_a_plain_reading_is_parsed_once_into_its_types(spark):
    checked = validate(spark.createDataFrame([(READING,)], "text string"), "text")
    assert "StructField(temperature,DoubleType,true)" in checked._jdf.queryExecution().optimizedPlan().toString()


def test_fields_of_other_types_give_what_the_parser_gives(spark):
    # Readings altered for the test; with a space before them, the pattern does not tell them to be plain.
    texts = [READING.replace(a, b) for a, b in [
        ("26.2", '"26.2"'), ("26.2", '"warm"'), ("26.2", '""'), ("26.2", '"NaN"'), ("26.2", '"-INF"'), ("26.2", '"true"'),
        ("26.2", "-0"), ("26.2", "-0.0"), ("26.2", "123456789012345678"), ("26.2", "0.1234567890123456789"),
        ('"s-1"', "25.30"), ('"s-1"', '""'), ('"2026-03-07T06:00:18Z"', "5"), ("humidity", "other"), ("sensor_id", "id"),
        ("71}", '71, "temperature": 5}'), ("71}", '71, "temperature": "warm"}'), ("71}", '71, "sensor_id": 7}'),
        ("71}", '71, "_corrupt": "x"}'), ("71}", '71, "other": ": 5"}'),
    ]]
    rows = spark.createDataFrame([(i, space + text) for i, text in enumerate(texts) for space in ("", " ")], "i int, text string")
    got = {}
    for row in validate(rows, "text").select("i", F.col("c").cast("string").alias("c")).collect():
        got.setdefault(row.i, []).append(row.c)
    assert {texts[i]: pair for i, pair in got.items() if len(set(pair)) > 1} == {}
    assert len(got) == len(texts)


def test_impossible_times_are_rejected(spark):
    texts = [READING.replace("03-07T06:00:18", time) for time in ("02-30T06:00:18", "03-07T24:00:00", "03-07T06:00:60")]
    checked = validate(spark.createDataFrame([(text,) for text in texts], "text string"), "text").select("c.outcome").collect()
    assert [r.outcome for r in checked] == ["bad_value"] * 3


def test_jobs_make_their_settings_in_any_session(spark):
    other = spark.newSession()
    prepare(other)
    assert {key: other.conf.get(key) for key in JOB_CONF} == JOB_CONF
    assert int(other.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
