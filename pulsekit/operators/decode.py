"""Decoding landed topic messages into readings, and encoding readings back.

A landed message has the fixed topic schema (key, value, topic, partition,
offset, arrived_at). Its value is one JSON object per reading. Decoding keeps
the incoming text of customer_id and timestamp exactly, so later rules can
judge it, and coerces heart_rate to a 64-bit integer the way a lenient
integer conversion would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.isotime import iso_utc_text, parse_iso

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, arrived_at timestamp"
)

READING_COLUMNS = ("customer_id", "heart_rate", "timestamp", "is_anomaly", "anomaly_type")

# The white space a lenient integer conversion of text strips.
_INT_TEXT = r"^[ \t\n\r\f\u000B]*[+-]?[0-9]+[ \t\n\r\f\u000B]*\z"
_NUMERIC_TYPES = ("BOOLEAN", "TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def utf8_text(value: Column) -> Column:
    """value as text when it is valid UTF-8, else null."""
    return F.try_validate_utf8(value.cast("string"))


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text, or its lower-case hex when it is not valid UTF-8."""
    return F.coalesce(utf8_text(value), F.lower(F.hex(value)))


def parse_object(text: Column) -> Column:
    """The JSON object held by text as a variant, or null.

    The text must be exactly one JSON object with optional outer white space.
    Spark's parser stops after the first complete value, so the text is
    parsed inside brackets with its own hash behind it: anything after the
    object then breaks the array, moves the hash or hides it.
    """
    trimmed = F.trim(text, F.lit(" \t\n\r"))
    looks = F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))

    def only(parsed: Column) -> Column:
        single = F.coalesce(F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text), F.lit(False)) & F.try_variant_get(
            parsed, "$[2]", "variant").isNull()
        return F.when(single, F.try_variant_get(parsed, "$[0]", "variant"))

    # Binding the parsed text to a name keeps it from being parsed again for each of its uses.
    return F.when(looks, F.transform(F.array(wrapped), only)[0])


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _rate(field: Column, kind: Column) -> Column:
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    text = F.try_variant_get(field, "$", "string")
    from_text = F.when(text.rlike(_INT_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000B")).try_cast("bigint"))
    return (
        F.when(numeric, F.try_variant_get(field, "$", "bigint"))
        .when(kind == "STRING", from_text)
    )


def _string_or_null(field: Column, kind: Column) -> Column:
    """The key is present and holds a JSON string or null."""
    return field.isNotNull() & kind.isin("STRING", "VOID")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Add decoded reading columns to landed messages.

    Adds decoded (boolean), customer_id, heart_rate (bigint), timestamp
    (text as sent), is_anomaly, anomaly_type, and event_ts, the parsed instant
    of timestamp (null when it is not ISO text). Undecodable rows keep
    decoded false and nulls.

    The payload is parsed once into a variant column; the fields are then read
    from that column in later projections, so the parse is never repeated.
    """
    text = utf8_text(F.col("value"))
    parsed = messages.withColumn("_text", text).withColumn("_v", parse_object(F.col("_text")))
    v = F.col("_v")
    fields = parsed.select(
        "*",
        _field(v, "customer_id").alias("_cid"), _field(v, "heart_rate").alias("_hr"),
        _field(v, "timestamp").alias("_ts"), _field(v, "is_anomaly").alias("_flag"),
        _field(v, "anomaly_type").alias("_type"),
    )
    kinds = fields.select("*", *[_kind(F.col(c)).alias(f"_k{c}") for c in ("_cid", "_hr", "_ts", "_flag", "_type")])
    rated = kinds.withColumn("_rate", _rate(F.col("_hr"), F.col("_k_hr")))
    ok = F.coalesce(
        F.col("_v").isNotNull() & _string_or_null(F.col("_cid"), F.col("_k_cid"))
        & _string_or_null(F.col("_ts"), F.col("_k_ts")) & F.col("_rate").isNotNull(),
        F.lit(False),
    )
    judged = rated.withColumn("decoded", ok)
    flag = F.col("_flag")
    flag_value = F.when(flag.isNull(), F.lit(False)).when(
        F.col("_k_flag") == "BOOLEAN", F.try_variant_get(flag, "$", "boolean"))
    type_value = F.when(F.col("_k_type") == "STRING", F.try_variant_get(F.col("_type"), "$", "string"))
    d = F.col("decoded")
    out = judged.select(
        *messages.columns, "decoded",
        F.when(d, F.try_variant_get(F.col("_cid"), "$", "string")).alias("customer_id"),
        F.when(d, F.col("_rate")).alias("heart_rate"),
        F.when(d, F.try_variant_get(F.col("_ts"), "$", "string")).alias("timestamp"),
        F.when(d, flag_value).alias("is_anomaly"),
        F.when(d, type_value).alias("anomaly_type"),
    )
    return out.withColumn("event_ts", parse_iso(F.col("timestamp")))


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once; repeats are whole-row copies of one delivery."""
    return messages.dropDuplicates(["partition", "offset"])


def encode_readings(readings: DataFrame) -> DataFrame:
    """JSON messages keyed by customer id from stored readings.

    value holds exactly customer_id, heart_rate, timestamp (ISO text with an
    explicit UTC offset at microsecond precision), is_anomaly and anomaly_type;
    null fields are written as JSON null.
    """
    ts_text = iso_utc_text(F.col("timestamp"))
    body = F.to_json(
        F.struct(
            F.col("customer_id"),
            F.col("heart_rate"),
            ts_text.alias("timestamp"),
            F.col("is_anomaly"),
            F.col("anomaly_type"),
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.select(
        "id",
        F.encode(F.col("customer_id"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )
