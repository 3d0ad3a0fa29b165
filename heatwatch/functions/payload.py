"""Validation of sensor payloads with Spark built-in expressions only.

A message is accepted when its text is one JSON object holding the six
required fields, checked in this order (the first failure decides):

1. invalid UTF-8 bytes are dropped; null, empty or white-space text is ``empty``;
2. the text must be exactly one JSON document, else ``non_json``;
3. the document must be an object, else ``bad_value``;
4. ``sensor_id`` and ``timestamp`` must be present, else ``missing_key``;
5. ``latitude``, ``longitude``, ``temperature`` and ``humidity``, in that
   order, must each be present (``missing_key``) and numeric (``bad_value``);
6. last, ``sensor_id`` must be non-null and ``timestamp`` an ISO 8601 date and
   time (``bad_value``).

"Numeric" follows Python's ``float()`` applied to the decoded JSON value:
numbers, numeric strings (white space and digit underscores allowed),
booleans (1.0 / 0.0), NaN and infinities pass; null, other text, arrays and
objects fail.  A duplicated key takes its last value and extra keys are
ignored.

Everything runs inside the JVM: the payload is parsed with ``from_json`` and
never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_KEYS = ("sensor_id", "timestamp", "latitude", "longitude", "temperature", "humidity")
NUMERIC_KEYS = ("latitude", "longitude", "temperature", "humidity")

_STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_FIELDS_AS_TEXT = "struct<" + ",".join(f"{k}:string" for k in REQUIRED_KEYS) + ">"
_FIELDS_AS_SENT = (
    "struct<sensor_id:string,timestamp:string," + ",".join(f"{k}:double" for k in NUMERIC_KEYS) + ",_corrupt:string>"
)
_FIELDS_AS_BOOL = "struct<" + ",".join(f"{k}:boolean" for k in NUMERIC_KEYS) + ">"

REPLACEMENT_CHAR = "\ufffd"
# Two code points that no text may use, to keep a genuine replacement character apart.
_GENUINE = "\ufdd0\ufdd1"

# Python float() syntax for text: optional sign, digits with single
# underscores between them, optional fraction and exponent, or nan / inf /
# infinity in any case; surrounding white space allowed.
_DIGITS = r"[0-9](?:_?[0-9])*"
_EXPONENT = rf"(?:[eE][+-]?{_DIGITS})"
FLOAT_TEXT = (
    rf"^(?U)\s*[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}{_EXPONENT}?|{_DIGITS}\.?{_EXPONENT}?"
    r"|(?i:nan|inf|infinity))\s*$"
)
_NAN_TEXT = r"^(?U)\s*[+-]?(?i:nan)\s*$"
# Plain JSON number text, the common case, checked first with an ASCII-only pattern.
_JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# ISO 8601 date and time: 'T' or a space between date and time, optional
# fraction (kept to the microsecond, finer digits dropped), zone Z, +hh or
# +hh:mm, no zone meaning UTC.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(?::[0-9]{2})?)?$"

# The time without a fraction in UTC, the common case, which a plain cast reads.
_UTC_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"

# One flat JSON object of plain strings and numbers, as sensors send it. Such a text needs no
# other check of its syntax. The number of fields is bounded since the pattern recurses on each.
_STRING = r'"[^"\\\x00-\x1f]*+"'
_FIELD = rf"{_STRING} ?: ?(?:{_STRING}|-?(?:0|[1-9][0-9]{{0,17}})(?:\.[0-9]{{1,30}})?)"
PLAIN_OBJECT = rf"^\{{{_FIELD}(?:, ?{_FIELD}){{0,15}}\}}\z"

# JSON white space (space, tab, line feed, carriage return) before an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def clean_text(value: Column) -> Column:
    """Binary payload to text with invalid UTF-8 bytes dropped.

    A genuine U+FFFD in the payload stays; only the markers of invalid bytes
    are removed.
    """
    text = value.cast("string")
    raw = F.replace(text, F.lit(REPLACEMENT_CHAR), F.lit(_GENUINE))
    valid = F.replace(F.make_valid_utf8(raw), F.lit(REPLACEMENT_CHAR), F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(valid, F.lit(_GENUINE), F.lit(REPLACEMENT_CHAR)))


def is_blank(text: Column) -> Column:
    """Null, empty, or only (Unicode) white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def parse_document(text: Column) -> tuple[Column, Column, Column]:
    """Return ``(is_json, is_object, normalized)`` for a payload text.

    ``from_json`` ignores text after the first document, so the text is parsed
    inside wrappers that turn trailing text into a syntax error: ``[text]``
    must hold exactly one element, and ``{"v": text}`` catches a trailing
    ``]`` that the first wrapper accepts.  ``normalized`` is the re-serialised
    document, with bare NaN and infinities quoted, which the field parsers
    read.
    """
    wrapped = _wrapped(text)
    return _is_json(text, wrapped), _is_object(text), F.when(_is_json(text, wrapped) & _is_object(text), wrapped[0])


def _wrapped(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)


def _is_json(text: Column, wrapped: Column) -> Column:
    one_doc = wrapped.isNotNull() & (F.size(wrapped) == 1)
    in_object = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        "struct<v:string,_corrupt:string>",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"},
    )
    # Only a "]" in the text can close the first wrapper early.
    nothing_follows = F.when(text.contains("]"), in_object["_corrupt"].isNull()).otherwise(F.lit(True))
    # The parser also reads numbers such as +Infinity and INF, which JSON does not have.
    outside_strings = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    other_number = F.when(text.rlike(r"\+I|INF"), outside_strings.rlike(r"\+I|INF")).otherwise(F.lit(False))
    return one_doc & nothing_follows & ~other_number


def _is_object(text: Column) -> Column:
    return text.rlike(_OBJECT_START)


def field_values(normalized: Column) -> tuple[Column, Column, Column]:
    """Return ``(keys, texts, bools)`` for a normalized JSON object.

    ``keys`` lists the keys present; ``texts`` holds each required field as
    text (string content, or the JSON text of a number, boolean, array or
    object; null for JSON null); ``bools`` tells JSON booleans apart from the
    strings "true" and "false".
    """
    keys = F.json_object_keys(normalized)
    texts = F.from_json(normalized, _FIELDS_AS_TEXT, _STRICT_JSON)
    bools = F.from_json(normalized, _FIELDS_AS_BOOL, _STRICT_JSON)
    return keys, texts, bools


def python_float(text: Column, as_bool: Column) -> Column:
    """The value Python's ``float()`` gives for a decoded JSON value, or null when it raises."""
    squeezed = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), "_", "")
    numeric = F.when(text.rlike(_NAN_TEXT), F.lit(float("nan"))).otherwise(squeezed.try_cast("double"))
    is_bool = text.isin("true", "false") & as_bool.isNotNull() & (F.lower(as_bool.cast("string")) == text)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(text.rlike(_JSON_NUMBER), text.cast("double"))
        .when(is_bool, F.when(as_bool, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(text.rlike(FLOAT_TEXT), numeric)
    )


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 text to a timestamp; null when malformed or impossible (e.g. 30 February)."""

    # Once the pattern matches, date and time sit at fixed positions; only
    # the short tail (fraction and zone) is split by a second pattern.
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    tail = F.substring(text, F.lit(20), F.length(text))
    fraction_text = F.regexp_extract(tail, r"^(\.[0-9]+)?", 1)
    zone = F.substring(tail, F.length(fraction_text) + 1, F.length(tail))
    seconds = F.concat(part(18, 2), F.substring(fraction_text, 1, 7)).cast("decimal(18,6)")
    offset = (
        F.when(zone.isin("", "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .otherwise(zone)
    )
    made = F.try_make_timestamp(
        part(1, 4).cast("int"),
        part(6, 2).cast("int"),
        part(9, 2).cast("int"),
        part(12, 2).cast("int"),
        part(15, 2).cast("int"),
        seconds,
        offset,
    )
    # A leap second (60) is not a valid time of day.
    return F.when(text.rlike(_UTC_SECONDS), F.concat(part(1, 19), F.lit("Z")).try_cast("timestamp")).when(
        text.rlike(TIMESTAMP_TEXT) & (part(18, 2).cast("int") < 60), made
    )


def validate(df: DataFrame, text_col: str, out: str = "c") -> DataFrame:
    """Add the struct column ``out`` with the outcome of the checks and the typed fields.

    Fields: ``outcome`` (``empty``, ``non_json``, ``missing_key``,
    ``bad_value`` or ``accepted``), ``detail`` (first 100 characters of the
    text for ``non_json``, the key for ``missing_key``), ``sensor_id``,
    ``recorded_at``, ``latitude``, ``longitude``, ``temperature``,
    ``humidity``.

    Every costly intermediate (each JSON parse, each number, the timestamp,
    the outcome) is its own column of a successive projection.  The optimizer
    does not copy a costly column into the places that read it, so each runs
    once per row and the plan stays small however often later steps refer to
    the result.

    A text that is one flat object of strings and numbers (``PLAIN_OBJECT``) is known to be JSON
    by that pattern alone; only others are parsed in wrappers.  If it also holds every field in its own type, one
    parse gives all values.  Reading numbers as text makes a JSON writer for each, which takes many times longer.
    """
    text, plain = F.col(text_col), F.col("_v_plain")
    # One projection per dependency level: withColumns analyses the plan once
    # per call, where a chain of withColumn calls would re-analyse it per column.
    staged = df.withColumn("_v_plain", F.coalesce(text.rlike(PLAIN_OBJECT), F.lit(False)))
    staged = staged.withColumns({
        "_v_blank": ~plain & is_blank(text),
        "_v_wrapped": F.when(~plain, _wrapped(text)),
        "_v_is_object": plain | _is_object(text),
        "_v_sent": F.when(plain, F.from_json(
            text, _FIELDS_AS_SENT, {**_STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})),
    })
    sent, typed_as_sent = F.col("_v_sent"), F.col("_v_typed")
    complete = plain & sent["_corrupt"].isNull()
    for k in REQUIRED_KEYS:
        complete = complete & sent[k].isNotNull()
    staged = staged.withColumns({
        "_v_is_json": plain | _is_json(text, F.col("_v_wrapped")),
        "_v_typed": F.coalesce(complete, F.lit(False)),
    })
    staged = staged.withColumn(
        "_v_doc",
        F.when(plain, F.when(~typed_as_sent, text)).when(F.col("_v_is_json") & F.col("_v_is_object"), F.col("_v_wrapped")[0]),
    )
    keys, texts, bools = field_values(F.col("_v_doc"))
    staged = staged.withColumn("_v_texts", texts)
    fields = F.col("_v_texts")
    # A null field is either absent or JSON null; only then is the key list
    # parsed.  Likewise the boolean parse runs only when a numeric field reads
    # "true" or "false".  Most messages need neither, so they are parsed twice
    # (wrapper and fields) instead of four times.
    some_null = F.lit(False)
    for k in REQUIRED_KEYS:
        some_null = some_null | fields[k].isNull()
    some_bool = F.lit(False)
    for k in NUMERIC_KEYS:
        some_bool = some_bool | fields[k].isin("true", "false")
    staged = staged.withColumns({
        "_v_time": F.when(typed_as_sent, sent["timestamp"]).otherwise(fields["timestamp"]),
        "_v_keys": F.when(F.col("_v_doc").isNotNull() & some_null, keys),
        "_v_bools": F.when(F.col("_v_doc").isNotNull() & some_bool, bools),
    })
    typed = {
        f"_v_{k}": F.when(typed_as_sent, sent[k]).otherwise(python_float(fields[k], F.col("_v_bools")[k]))
        for k in NUMERIC_KEYS
    }
    for k in REQUIRED_KEYS:
        present = F.when(fields[k].isNotNull(), F.lit(True)).otherwise(F.array_contains(F.col("_v_keys"), F.lit(k)))
        typed[f"_v_has_{k}"] = typed_as_sent | F.coalesce(present, F.lit(False))
    typed["_v_sensor_id"] = F.when(typed_as_sent, sent["sensor_id"]).otherwise(fields["sensor_id"])
    typed["_v_recorded_at"] = iso_timestamp(F.col("_v_time"))
    staged = staged.withColumns(typed)

    def c(name: str) -> Column:
        return F.col(f"_v_{name}")

    blank, ok_json, ok_object = c("blank"), c("is_json"), c("is_object")
    outcome = F.when(blank, F.lit("empty")).when(~ok_json, F.lit("non_json")).when(~ok_object, F.lit("bad_value"))
    detail = F.when(blank, F.lit(None)).when(~ok_json, F.substring(text, 1, 100)).when(~ok_object, F.lit(None))
    for key in ("sensor_id", "timestamp"):
        outcome = outcome.when(~c(f"has_{key}"), F.lit("missing_key"))
        detail = detail.when(~c(f"has_{key}"), F.lit(key))
    for key in NUMERIC_KEYS:
        outcome = outcome.when(~c(f"has_{key}"), F.lit("missing_key")).when(c(key).isNull(), F.lit("bad_value"))
        detail = detail.when(~c(f"has_{key}"), F.lit(key)).when(c(key).isNull(), F.lit(None))
    outcome = outcome.when(c("sensor_id").isNull() | c("recorded_at").isNull(), F.lit("bad_value")).otherwise(
        F.lit("accepted"))
    detail = detail.otherwise(F.lit(None))
    staged = staged.withColumns({"_v_outcome": outcome, "_v_detail": detail.cast("string")})

    result = F.struct(
        c("outcome").alias("outcome"),
        c("detail").alias("detail"),
        c("sensor_id").alias("sensor_id"),
        c("recorded_at").alias("recorded_at"),
        *[c(k).alias(k) for k in NUMERIC_KEYS],
    )
    return staged.withColumn(out, result).drop(*[x for x in staged.columns if x.startswith("_v_")])
