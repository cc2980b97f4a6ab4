"""Fact loads: resolve natural keys to surrogate keys, set unkeyable rows aside.

Ride facts look up the route version in force at the ride's start (an
equi-join on the route plus a validity-range residual), the rider and the
vehicle. Calendar keys are computed from the timestamps (yyyyMMddHHmmss), so
facts need no join to the calendar. Rides and payments whose rider or route
cannot be resolved go to a quarantine table instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.functions.columns import instant, time_sk, ts_literal
from transit_dwh.operators.joins import as_of_condition, broadcast_if_small, lookup_key

# The route dimension grows with routes and tariff changes, not with rides;
# vehicles grow with the fleet. Both are joined by broadcast while this small.
ROUTE_BROADCAST_ROWS = 1_000_000
VEHICLE_BROADCAST_ROWS = 1_000_000


def key_rides(
    rides: DataFrame,
    dim_user: DataFrame,
    dim_route: DataFrame,
    dim_vehicle: DataFrame | None,
    route_bound: DataFrame | None = None,
    vehicle_bound: DataFrame | None = None,
) -> DataFrame:
    """Clean rides with every lookup applied; unresolved keys are NULL.

    Output: the ride's own columns, user_sk and city, the route version's
    route_sk, route_id_nk, route_number, vehicle_type, base_fare, valid_from,
    and the vehicle's vehicle_sk, vehicle_id_nk, license_plate, capacity
    (left out without ``dim_vehicle``).
    The rider lookup is a shuffle join; a hot rider (a shared guest account)
    is split across tasks by adaptive skew-join handling. ``route_bound`` and
    ``vehicle_bound`` are frames at least as large as the route and vehicle
    dimensions, counted to prove them small enough to broadcast.
    """
    routes = broadcast_if_small(
        dim_route.select(
            "route_sk", "route_id_nk", "route_number", "vehicle_type", "base_fare", "valid_from", "valid_to"
        ),
        ROUTE_BROADCAST_ROWS,
        route_bound,
    )
    keyed = rides.join(
        routes,
        as_of_condition(F.col("route_id"), F.col("route_id_nk"), F.col("start_time"), F.col("valid_from"), F.col("valid_to")),
        "left",
    ).drop("valid_to")
    if dim_vehicle is not None:
        keyed = lookup_key(
            keyed, dim_vehicle, "vehicle_id", "vehicle_id_nk",
            ["vehicle_sk", "vehicle_id_nk", "license_plate", "capacity"],
            broadcast_rows=VEHICLE_BROADCAST_ROWS,
            bound=vehicle_bound,
        )
    return lookup_key(keyed, dim_user, "user_id", "user_id_nk", ["user_sk", "city"])


def ride_fact(keyed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per ride with a known rider and a route version at its start."""
    return keyed.where(F.col("user_sk").isNotNull() & F.col("route_sk").isNotNull()).select(
        F.col("ride_id").alias("ride_id_nk"),
        "user_sk",
        "route_sk",
        "vehicle_sk",
        time_sk(F.date_trunc("second", "start_time")).alias("start_time_sk"),
        time_sk(F.date_trunc("second", "end_time")).alias("end_time_sk"),
        "fare_amount",
        "ride_duration_sec",
        ts_literal(run_ts).alias("load_dt"),
    )


def ride_quarantine(keyed: DataFrame) -> DataFrame:
    """Rides that cannot be keyed, with the reason; an unknown vehicle is not a reason."""
    no_user = F.col("user_sk").isNull()
    no_route = F.col("route_sk").isNull()
    reason = (
        F.when(no_user & no_route, F.lit("unknown_user_and_route"))
        .when(no_user, F.lit("unknown_user"))
        .otherwise(F.lit("unknown_route"))
    )
    return keyed.where(no_user | no_route).select("ride_id", "user_id", "route_id", "start_time", reason.alias("reason"))


def ride_star(keyed: DataFrame) -> DataFrame:
    """Denormalised ride rows (fact rows only) with rider, route, vehicle and calendar attributes.

    Vehicle attributes are there if ``keyed`` has them.
    """
    dow = F.dayofweek("start_time")
    vehicle = [F.col("vehicle_id_nk").alias("vehicle_id"), "license_plate", "capacity", "vehicle_sk"]
    return keyed.where(F.col("user_sk").isNotNull() & F.col("route_sk").isNotNull()).select(
        "ride_id",
        "user_id",
        "city",
        F.col("route_id_nk").alias("route_id"),
        "route_number",
        "vehicle_type",
        "base_fare",
        "start_time",
        "end_time",
        F.to_date("start_time").alias("ride_date"),
        F.hour("start_time").alias("start_hour"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        "fare_amount",
        "ride_duration_sec",
        # keys kept for marts that group by version
        "route_sk",
        "valid_from",
        "user_sk",
        *(vehicle if "vehicle_sk" in keyed.columns else []),
    )


STAR_COLUMNS = [
    "ride_id", "user_id", "city", "route_id", "route_number", "vehicle_type", "base_fare", "vehicle_id",
    "license_plate", "capacity", "start_time", "end_time", "ride_date", "start_hour", "day_of_week",
    "is_weekend", "fare_amount", "ride_duration_sec",
]


def key_payments(payments: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Clean payments with user_sk looked up (NULL for an unknown payer)."""
    return lookup_key(payments, dim_user, "user_id", "user_id_nk", ["user_sk"])


def payment_fact(keyed: DataFrame, run_ts: dt.datetime, carry: Sequence[str] = ()) -> DataFrame:
    """One row per payment of any status whose payer is known; ride id and ``carry`` passed through."""
    return keyed.where(F.col("user_sk").isNotNull()).select(
        F.col("payment_id").alias("payment_id_nk"),
        "user_sk",
        F.col("ride_id").alias("ride_id_nk"),
        time_sk(F.date_trunc("second", "created_at")).alias("time_sk"),
        "amount",
        "payment_method",
        "status",
        ts_literal(run_ts).alias("load_dt"),
        *carry,
    )


def payment_quarantine(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("user_sk").isNull()).select(
        "payment_id", "user_id", "ride_id", "created_at", F.lit("unknown_user").alias("reason")
    )


def star_join(fact_ride: DataFrame, dim_user: DataFrame, dim_route: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """The rows of :func:`ride_star` from stored warehouse tables, joined on surrogate keys.

    Start and end are read off their calendar keys, to the second. Routes and
    vehicles are broadcast after a size check.
    """
    routes = broadcast_if_small(dim_route, ROUTE_BROADCAST_ROWS)
    vehicles = broadcast_if_small(dim_vehicle.drop("route_id_nk"), VEHICLE_BROADCAST_ROWS)
    users = dim_user.select("user_sk", F.col("user_id_nk").alias("user_id"), "city")
    keyed = fact_ride.join(routes, "route_sk").join(vehicles, "vehicle_sk", "left").join(users, "user_sk")
    return ride_star(keyed.withColumnRenamed("ride_id_nk", "ride_id").withColumns(
        {"start_time": instant("start_time_sk"), "end_time": instant("end_time_sk")}
    ))
