"""Cleaning of the raw extracts: cast, drop rows missing a required column, deduplicate.

Values are never trimmed, case-folded or range-checked here; the domain and
orphan checks report such problems instead. Among conflicting copies of a key
the survivor is fixed by an explicit order (ascending, NULLs last, text by
code point), so the result never depends on file or partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop every row in which any listed column is NULL."""
    return df.dropna(how="any", subset=list(cols))


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (default: the other columns).

    Each column sorts ascending with NULLs last; byte order of UTF-8 text is
    code-point order. Planned as ``row_number() == 1``, which Spark executes
    with a partial per-key limit before the shuffle, so a key repeated millions
    of times ships one row per map task.
    """
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_riders(raw: DataFrame) -> DataFrame:
    """One row per user_id; the survivor is first by name, email, city, created_at."""
    df = raw.select("user_id", "name", "email", "city", "created_at")
    df = require_columns(df, ["user_id"])
    return dedup_first(df, ["user_id"], ["name", "email", "city", "created_at"])


def clean_route_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (route_id, extracted_at); first by route_number, vehicle_type, base_fare."""
    df = raw.select("route_id", "extracted_at", "route_number", "vehicle_type", "base_fare")
    df = require_columns(df, ["route_id", "extracted_at"])
    return dedup_first(df, ["route_id", "extracted_at"], ["route_number", "vehicle_type", "base_fare"])


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """One row per vehicle_id; route_id stays a plain attribute, capacity 0 is kept."""
    df = raw.select("vehicle_id", "route_id", "license_plate", "capacity")
    df = require_columns(df, ["vehicle_id"])
    return dedup_first(df, ["vehicle_id"], ["route_id", "license_plate", "capacity"])


def with_ride_duration(rides: DataFrame, supplied: bool) -> DataFrame:
    """Carry the supplied duration as is; derive it only when the extract lacks it.

    The derived value is end minus start in whole seconds, each instant cut to
    the second; NULL while the ride is open.
    """
    if supplied:
        return rides
    seconds = F.unix_seconds(F.date_trunc("second", "end_time")) - F.unix_seconds(
        F.date_trunc("second", "start_time")
    )
    return rides.withColumn("ride_duration_sec", seconds.cast("int"))


def clean_rides(raw: DataFrame, duration_supplied: bool = True) -> DataFrame:
    """One row per ride_id among rides with ride, user, route and start.

    End before start, open rides and unknown users, routes and vehicles are
    kept: the fact load and the checks deal with them.
    """
    df = raw.select(
        "ride_id", "user_id", "route_id", "vehicle_id", "start_time", "end_time",
        "fare_amount", "ride_duration_sec",
    )
    df = with_ride_duration(df, duration_supplied)
    df = require_columns(df, ["ride_id", "user_id", "route_id", "start_time"])
    return dedup_first(
        df,
        ["ride_id"],
        ["user_id", "route_id", "vehicle_id", "start_time", "end_time", "fare_amount", "ride_duration_sec"],
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per payment_id among payments with payment, user and time; all statuses kept."""
    df = raw.select("payment_id", "ride_id", "user_id", "amount", "payment_method", "status", "created_at")
    df = require_columns(df, ["payment_id", "user_id", "created_at"])
    return dedup_first(
        df, ["payment_id"], ["ride_id", "user_id", "amount", "payment_method", "status", "created_at"]
    )
