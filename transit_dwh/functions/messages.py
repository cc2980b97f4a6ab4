"""Typing of telemetry messages.

A payload is parsed once into Spark's semi-structured ``variant`` and every
field is checked against its declared JSON type on the JVM (no Python per
message). A message is well formed when it is a JSON object whose
``event_id`` is a string, ``vehicle_id`` an integer and ``event_time`` a
string ``yyyy-MM-ddTHH:mm:ssZ``; optional fields, when present and not null,
must be: ``route_number`` a string, ``coordinates`` an object of numeric
``latitude`` and ``longitude``, ``speed_kmh`` a number and
``passengers_estimated`` an integer. Extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

POSITION_FIELDS = [
    "event_id", "vehicle_id", "route_number", "event_time", "latitude", "longitude", "speed_kmh",
    "passengers_estimated",
]


FIELD_PATHS = {
    "event_id": "$.event_id",
    "vehicle_id": "$.vehicle_id",
    "route_number": "$.route_number",
    "event_time": "$.event_time",
    "coordinates": "$.coordinates",
    "latitude": "$.coordinates.latitude",
    "longitude": "$.coordinates.longitude",
    "speed_kmh": "$.speed_kmh",
    "passengers_estimated": "$.passengers_estimated",
}

MESSAGE_TYPE = (
    "struct<event_id: string, vehicle_id: bigint, route_number: string, event_time: string, "
    "coordinates: struct<latitude: decimal(9,6), longitude: decimal(9,6)>, speed_kmh: decimal(6,2), passengers_estimated: int>"
)
# The schema of an array of one message whose fields all have their usual types.
_NUMBER = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
USUAL_SCHEMA = (
    rf"^ARRAY<OBJECT<coordinates: OBJECT<latitude: {_NUMBER}, longitude: {_NUMBER}>, event_id: STRING, event_time: STRING, "
    rf"passengers_estimated: BIGINT, route_number: STRING, speed_kmh: {_NUMBER}, vehicle_id: BIGINT>>\z"
)
USUAL_KINDS = {
    "event_id": "STRING", "vehicle_id": "BIGINT", "route_number": "STRING", "event_time": "STRING", "coordinates": "OBJECT",
    "latitude": "DOUBLE", "longitude": "DOUBLE", "speed_kmh": "DOUBLE", "passengers_estimated": "BIGINT",
}


def typed_messages(raw: DataFrame) -> DataFrame:
    """Raw messages with typed fields and ``reason`` (NULL when well formed).

    ``reason`` is the first failure: 'not_json' (NULL payload, invalid JSON or
    not an object), 'missing_field' (event_id, vehicle_id or event_time absent
    or null), 'bad_value' (a field of the wrong type, an event_time in another
    form, or a number that does not fit its column).

    The parser ignores text after a complete value, so a payload is read inside
    an array, which must have one element. Only a payload with a bracket could end that array early; it
    must fit inside an object too. Each field's JSON type and typed value are computed once in their own
    projection, and the rules read those columns. One look at the whole schema settles the types of most messages.
    """
    columns = ["kafka_partition", "kafka_offset", "received_at", "payload"]
    parsed = raw.select(*columns, F.expr("try_parse_json(concat('[', payload, ']'))").alias("_read"))
    single = parsed.select(*columns, F.expr(
        "if(variant_get(_read, '$[1]') is not null "
        "or (contains(payload, ']') and try_parse_json(concat('{\"m\":', payload, '}')) is null), null, _read)"
    ).alias("_v"))
    single = single.select("*", F.expr("schema_of_variant(_v)").alias("_k_root"))
    single = single.select("*", F.col("_k_root").rlike(USUAL_SCHEMA).alias("_usual"))
    kinds = [
        F.expr(f"if(_usual, '{USUAL_KINDS[n]}', schema_of_variant(variant_get(_v, '$[0]{p[1:]}')))").alias(f"_k_{n}")
        for n, p in FIELD_PATHS.items()
    ]
    # All fields are read in one go; one that does not fit its type is NULL.
    fields = single.select(*columns, "_k_root", *kinds, F.expr(f"try_variant_get(_v, '$[0]', '{MESSAGE_TYPE}')").alias("_m"))
    fields = fields.select(
        *columns, "_k_root", *[f"_k_{n}" for n in FIELD_PATHS],
        "_m.event_id", "_m.vehicle_id", "_m.route_number", F.col("_m.event_time").alias("_event_time_text"),
        F.try_to_timestamp("_m.event_time", F.lit(EVENT_TIME_FORMAT)).alias("event_time"),
        "_m.coordinates.latitude", "_m.coordinates.longitude", "_m.speed_kmh", "_m.passengers_estimated",
    )

    def kind(name: str) -> Column:
        return F.col(f"_k_{name}")

    def absent(name: str) -> Column:
        return kind(name).isNull() | (kind(name) == "VOID")

    def is_int(name: str) -> Column:
        return kind(name).isin(*INTEGER_TYPES)

    def is_number(name: str) -> Column:
        return kind(name).isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | kind(name).startswith("DECIMAL")

    not_json = F.col("_k_root").isNull() | ~F.col("_k_root").startswith("ARRAY<OBJECT")
    missing = absent("event_id") | absent("vehicle_id") | absent("event_time")
    coords_ok = absent("coordinates") | (
        kind("coordinates").startswith("OBJECT")
        & is_number("latitude")
        & is_number("longitude")
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    good = (
        (kind("event_id") == "STRING")
        & is_int("vehicle_id")
        & (kind("event_time") == "STRING")
        & F.col("_event_time_text").rlike(EVENT_TIME_PATTERN)
        & F.col("event_time").isNotNull()
        & (absent("route_number") | (kind("route_number") == "STRING"))
        & coords_ok
        & (absent("speed_kmh") | (is_number("speed_kmh") & F.col("speed_kmh").isNotNull()))
        & (absent("passengers_estimated") | (is_int("passengers_estimated") & F.col("passengers_estimated").isNotNull()))
    )
    reason = (
        F.when(not_json, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~F.coalesce(good, F.lit(False)), F.lit("bad_value"))
    )
    typed = F.struct(
        "kafka_partition", "kafka_offset", "received_at", "payload", *POSITION_FIELDS, reason.alias("reason")
    )
    # A one-row generator per message: filters on ``reason`` stay above it, so
    # the optimizer cannot push them down and re-inline the parse into every
    # type check.
    return fields.select(F.inline(F.array(typed)))


def well_formed(typed: DataFrame) -> DataFrame:
    """The position rows of well-formed messages, repeats kept."""
    return typed.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "received_at", *POSITION_FIELDS
    )


def malformed(typed: DataFrame) -> DataFrame:
    """The messages set aside, with the first reason they fail."""
    return typed.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "received_at", "payload", "reason"
    )
