"""Declared schemas of the raw extracts, staging tables and warehouse tables.

Raw extracts are read through these declarations (select and cast), so extra
source columns are dropped and a malformed value becomes NULL instead of
failing the job. Warehouse schemas carry the not-null rules that the
integrity checks enforce.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
COORDINATE = DecimalType(9, 6)
SPEED = DecimalType(6, 2)


def _schema(*fields: tuple[str, DataType] | tuple[str, DataType, bool]) -> StructType:
    out = []
    for f in fields:
        name, dtype = f[0], f[1]
        nullable = f[2] if len(f) > 2 else True
        out.append(StructField(name, dtype, nullable))
    return StructType(out)


# Raw extracts, as the operational systems deliver them.
RAW_RIDERS = _schema(
    ("user_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("created_at", TimestampType()),
)
RAW_ROUTE_SNAPSHOTS = _schema(
    ("route_id", LongType()),
    ("extracted_at", TimestampType()),
    ("route_number", StringType()),
    ("vehicle_type", StringType()),
    ("base_fare", MONEY),
)
RAW_VEHICLES = _schema(
    ("vehicle_id", LongType()),
    ("route_id", LongType()),
    ("license_plate", StringType()),
    ("capacity", IntegerType()),
)
RAW_RIDES = _schema(
    ("ride_id", StringType()),
    ("user_id", LongType()),
    ("route_id", LongType()),
    ("vehicle_id", LongType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("fare_amount", MONEY),
    ("ride_duration_sec", IntegerType()),
)
RAW_PAYMENTS = _schema(
    ("payment_id", StringType()),
    ("ride_id", StringType()),
    ("user_id", LongType()),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)
RAW_POSITION_MESSAGES = _schema(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "riders": RAW_RIDERS,
    "route_snapshots": RAW_ROUTE_SNAPSHOTS,
    "vehicles": RAW_VEHICLES,
    "rides": RAW_RIDES,
    "payments": RAW_PAYMENTS,
    "position_messages": RAW_POSITION_MESSAGES,
}

# One typed position row per well-formed telemetry message.
POSITIONS = _schema(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("received_at", TimestampType()),
    ("event_id", StringType()),
    ("vehicle_id", LongType()),
    ("route_number", StringType()),
    ("event_time", TimestampType()),
    ("latitude", COORDINATE),
    ("longitude", COORDINATE),
    ("speed_kmh", SPEED),
    ("passengers_estimated", IntegerType()),
)
LIVE_POSITIONS = _schema(
    ("vehicle_id", LongType()),
    ("event_time", TimestampType()),
    ("received_at", TimestampType()),
    ("route_number", StringType()),
    ("latitude", COORDINATE),
    ("longitude", COORDINATE),
    ("speed_kmh", SPEED),
    ("passengers_estimated", IntegerType()),
)
MALFORMED_POSITIONS = _schema(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
    ("reason", StringType()),
)

# Telemetry events counted so far, and the sums per window that nights add to.
COUNTED_EVENTS = _schema(("event_id", StringType()))
WINDOW_SUMS = _schema(
    ("vehicle_id", LongType()),
    ("route_number", StringType()),
    ("window_start", TimestampType()),
    ("speed_sum", DecimalType(20, 2)),
    ("speed_count", LongType()),
    ("max_speed_kmh", SPEED),
    ("passengers_sum", LongType()),
    ("passengers_count", LongType()),
    ("events", LongType()),
    ("first_night", DateType()),
    ("last_night", DateType()),
)

# Warehouse tables. Nullable=False marks the columns the load must fill.
DIM_DATETIME = _schema(
    ("time_sk", LongType(), False),
    ("ts", TimestampType(), False),
    ("date", DateType(), False),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("hour", IntegerType()),
    ("minute", IntegerType()),
    ("day_of_week", IntegerType()),
    ("is_weekend", BooleanType()),
)
DIM_USER = _schema(
    ("user_sk", LongType(), False),
    ("user_id_nk", LongType(), False),
    ("name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("created_at", TimestampType()),
)
DIM_ROUTE = _schema(
    ("route_sk", LongType(), False),
    ("route_id_nk", LongType(), False),
    ("route_number", StringType()),
    ("vehicle_type", StringType()),
    ("base_fare", MONEY),
    ("valid_from", TimestampType(), False),
    ("valid_to", TimestampType(), False),
    ("is_current", BooleanType(), False),
)
DIM_VEHICLE = _schema(
    ("vehicle_sk", LongType(), False),
    ("vehicle_id_nk", LongType(), False),
    ("route_id_nk", LongType()),
    ("license_plate", StringType()),
    ("capacity", IntegerType()),
)
FACT_RIDE = _schema(
    ("ride_id_nk", StringType(), False),
    ("user_sk", LongType(), False),
    ("route_sk", LongType(), False),
    ("vehicle_sk", LongType()),
    ("start_time_sk", LongType(), False),
    ("end_time_sk", LongType()),
    ("fare_amount", MONEY),
    ("ride_duration_sec", IntegerType()),
    ("load_dt", TimestampType()),
)
FACT_PAYMENT = _schema(
    ("payment_id_nk", StringType(), False),
    ("user_sk", LongType(), False),
    ("ride_id_nk", StringType()),
    ("time_sk", LongType(), False),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("load_dt", TimestampType()),
)
FACT_VEHICLE_MOVEMENT = _schema(
    ("id", LongType(), False),
    ("vehicle_sk", LongType(), False),
    ("route_sk", LongType(), False),
    ("time_sk", LongType(), False),
    ("avg_speed_kmh", SPEED),
    ("max_speed_kmh", SPEED),
    ("avg_passengers_estimated", MONEY),
    ("events_count", IntegerType()),
    ("load_dt", TimestampType()),
)
RIDE_QUARANTINE = _schema(
    ("ride_id", StringType(), False),
    ("user_id", LongType()),
    ("route_id", LongType()),
    ("start_time", TimestampType()),
    ("reason", StringType(), False),
)
PAYMENT_QUARANTINE = _schema(
    ("payment_id", StringType(), False),
    ("user_id", LongType()),
    ("ride_id", StringType()),
    ("created_at", TimestampType()),
    ("reason", StringType(), False),
)
MOVEMENT_QUARANTINE = _schema(
    ("vehicle_id", LongType()),
    ("route_number", StringType()),
    ("window_start", TimestampType(), False),
    ("events_count", IntegerType()),
    ("reason", StringType(), False),
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_datetime": DIM_DATETIME,
    "dim_user": DIM_USER,
    "dim_route": DIM_ROUTE,
    "dim_vehicle": DIM_VEHICLE,
    "fact_ride": FACT_RIDE,
    "fact_payment": FACT_PAYMENT,
    "fact_vehicle_movement": FACT_VEHICLE_MOVEMENT,
}


def required_columns(schema: StructType) -> list[str]:
    """Columns declared NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]
