"""Validation of topic messages and file lines into accepted readings.

All checks are column expressions (``functions.payload``) and run in the stage
that reads the messages.  Only what they yield, and the payloads of rejected
messages, crosses the network to the one exchange on ``msg_id`` that gathers redelivered
envelopes.  Because the de-duplication is an aggregate, filters on the outcome stay above it and the
optimizer never copies the validation expressions into a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import clean_text, validate
from ..functions.timewindows import seconds_between
from ..schemas import READING_COLUMNS
from ..session import materialize

ACCEPTED = "accepted"
QUARANTINE_COLUMNS = ["id", "kafka_partition", "kafka_offset", "msg_value", "outcome", "detail", "created_at"]


def checked_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id`` (redelivered envelopes are identical copies), plus ``c``: the
    validation struct of the payload.  Only rejected messages keep their raw bytes."""
    checked = validate(messages.withColumn("_text", clean_text(F.col("msg_value"))), "_text").drop("_text")
    return _rejected_only(checked, "msg_value").dropDuplicates(["msg_id"])


def _rejected_only(checked: DataFrame, payload: str) -> DataFrame:
    return checked.withColumn(payload, F.when(F.col("c.outcome") != ACCEPTED, F.col(payload)))


def _reading(prefix: str = "c") -> list:
    return [
        F.col(f"{prefix}.sensor_id").alias("sensor_id"),
        F.col(f"{prefix}.temperature").alias("temperature"),
        F.col(f"{prefix}.humidity").alias("humidity"),
        F.col(f"{prefix}.recorded_at").alias("recorded_at"),
        F.struct(F.col(f"{prefix}.longitude").alias("x"), F.col(f"{prefix}.latitude").alias("y")).alias("geom"),
    ]


def message_checks(messages: DataFrame) -> DataFrame:
    """One row per distinct message: ``id, outcome, detail`` and the reading fields.

    ``outcome`` is ``accepted`` for a valid reading; matching to buildings
    (``unmatched`` / ``processed``) is added by the spatial step.
    """
    return checked_messages(messages).select(
        F.col("msg_id").alias("id"),
        F.col("c.outcome").alias("outcome"),
        F.col("c.detail").alias("detail"),
        *_reading(),
        "created_at",
    )


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Accepted readings of the topic: one row per distinct ``msg_id``.

    ``id`` is the message id, ``geom`` is (longitude, latitude) unchecked, and
    ``created_at`` the envelope's arrival time.  Equal payloads under
    different ids stay separate readings.
    """
    return message_checks(messages).filter(F.col("outcome") == ACCEPTED).select(*READING_COLUMNS)


def message_log(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: its envelope, outcome and reading; only rejected messages keep their raw bytes."""
    return checked_messages(messages).select(
        F.col("msg_id").alias("id"),
        "kafka_partition",
        "kafka_offset",
        "msg_value",
        F.col("c.outcome").alias("outcome"),
        F.col("c.detail").alias("detail"),
        *_reading(),
        "created_at",
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: rejected messages with their raw bytes and reason, one per ``msg_id``."""
    return message_log(messages).filter(F.col("outcome") != ACCEPTED).select(*QUARANTINE_COLUMNS)


def future_dated(readings: DataFrame) -> DataFrame:
    """Readings dated after their own arrival; they can hold a building's newest window."""
    return readings.filter(F.col("recorded_at") > F.col("created_at")).select(
        "id",
        "sensor_id",
        "recorded_at",
        "created_at",
        seconds_between(F.col("recorded_at"), F.col("created_at")).alias("ahead_seconds"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)`` with the validation struct ``c``; only rejected lines keep their text."""
    return _rejected_only(validate(lines, "line"), "line").dropDuplicates(["file_name", "line_no"])


def line_checks(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: outcome, detail and reading fields."""
    return checked_lines(lines).select(
        "file_name",
        "line_no",
        F.col("c.outcome").alias("outcome"),
        F.col("c.detail").alias("detail"),
        *_reading(),
    )


def accepted_file_readings(lines: DataFrame) -> DataFrame:
    """Readings of JSON Lines files, keyed by ``(file_name, line_no)``."""
    return line_checks(lines).filter(F.col("outcome") == ACCEPTED).select(
        "file_name", "line_no", "sensor_id", "temperature", "humidity", "recorded_at", "geom"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of file lines: the line text with outcome and detail."""
    return checked_lines(lines).filter(F.col("c.outcome") != ACCEPTED).select(
        "file_name", "line_no", "line", F.col("c.outcome").alias("outcome"), F.col("c.detail").alias("detail")
    )


def number_file_readings(file_readings: DataFrame, first_id: int, created_at=None) -> DataFrame:
    """Give file readings point ids rising in file and line order, starting at ``first_id``.

    The readings are range-partitioned on ``(file_name, line_no)`` and stored
    with their partition's number, which a second run could deal otherwise; each
    partition's row count is aggregated (one small row per partition) and
    its running total gives the partition's first id, so numbering needs no
    single-task global sort.
    """
    from pyspark.sql.window import Window

    ordered = materialize(
        file_readings.repartitionByRange("file_name", "line_no").withColumn("_pid", F.spark_partition_id())
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    numbered = ordered.join(offsets, "_pid").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_pid").orderBy("file_name", "line_no"))
    )
    stamp = created_at if created_at is not None else F.current_timestamp()
    return numbered.select(
        (F.lit(first_id) + F.col("_before") + F.col("_rank") - 1).cast("long").alias("id"),
        "sensor_id",
        "temperature",
        "humidity",
        "recorded_at",
        "geom",
        stamp.alias("created_at"),
    )
