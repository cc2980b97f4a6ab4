"""Vehicle telemetry: event deduplication, five-minute windows, sessions and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_dwh.functions.columns import exact_mean, instant, time_sk, ts_literal
from transit_dwh.operators.clean import dedup_first
from transit_dwh.operators.joins import broadcast_if_small

WINDOW = "5 minutes"
LATENESS = dt.timedelta(minutes=10)
SESSION_GAP_SECONDS = 600
EARTH_RADIUS_KM = 6371
# A faster step between two reports is an error of position.
MAX_SPEED_KMH = 150
ROUTE_BROADCAST_ROWS = 1_000_000
VEHICLE_BROADCAST_ROWS = 1_000_000


def unique_events(positions: DataFrame) -> DataFrame:
    """Each event_id once: the copy received first (then lowest partition, offset)."""
    return dedup_first(positions, ["event_id"], ["received_at", "kafka_partition", "kafka_offset"])


def window_measures(grouped) -> DataFrame:
    """The window aggregates shared by the batch and streaming paths."""
    return grouped.agg(
        F.sum("speed_kmh").alias("_speed_sum"),
        F.count("speed_kmh").alias("_speed_n"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum("passengers_estimated").alias("_pass_sum"),
        F.count("passengers_estimated").alias("_pass_n"),
        F.count(F.lit(1)).alias("_events"),
    )


def finish_window_measures(agg: DataFrame) -> DataFrame:
    return agg.select(
        "vehicle_id",
        "route_number",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        exact_mean(F.col("_speed_sum"), F.col("_speed_n"), 2, 6).alias("avg_speed_kmh"),
        F.col("max_speed_kmh").cast("decimal(6,2)").alias("max_speed_kmh"),
        exact_mean(F.col("_pass_sum"), F.col("_pass_n"), 2, 10).alias("avg_passengers_estimated"),
        F.col("_events").cast("int").alias("events_count"),
    )


def window_stats(events: DataFrame) -> DataFrame:
    """Per vehicle, reported route number and tumbling five-minute window.

    A hash aggregate with partial aggregation, so a hot metro line is combined
    on the map side before the shuffle.
    """
    grouped = events.groupBy("vehicle_id", "route_number", F.window("event_time", WINDOW))
    return finish_window_measures(window_measures(grouped))


WINDOW_KEYS = ["vehicle_id", "route_number", "window_start"]


def window_sums(events: DataFrame) -> DataFrame:
    """Per window the sums behind its measures, and the first and last night an event of it arrived."""
    night = F.to_date("received_at")
    return events.groupBy("vehicle_id", "route_number", F.window("event_time", WINDOW).start.alias("window_start")).agg(
        F.sum("speed_kmh").cast("decimal(20,2)").alias("speed_sum"),
        F.count("speed_kmh").alias("speed_count"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum("passengers_estimated").alias("passengers_sum"),
        F.count("passengers_estimated").alias("passengers_count"),
        F.count(F.lit(1)).alias("events"),
        F.min(night).alias("first_night"),
        F.max(night).alias("last_night"),
    )


def add_window_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Both sets of sums as one, a row per window."""
    added = ["speed_sum", "speed_count", "passengers_sum", "passengers_count", "events"]
    return stored.unionByName(new).groupBy(*WINDOW_KEYS).agg(
        *[F.sum(c).cast(new.schema[c].dataType).alias(c) for c in added],
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        F.min("first_night").alias("first_night"),
        F.max("last_night").alias("last_night"),
    )


def windows_from_sums(sums: DataFrame) -> DataFrame:
    """The rows of :func:`window_stats` from stored sums."""
    start = F.col("window_start")
    return finish_window_measures(sums.select(
        "vehicle_id", "route_number", "max_speed_kmh",
        F.struct(start.alias("start"), F.timestamp_seconds(F.unix_seconds(start) + 300).alias("end")).alias("window"),
        F.col("speed_sum").alias("_speed_sum"), F.col("speed_count").alias("_speed_n"),
        F.col("passengers_sum").alias("_pass_sum"), F.col("passengers_count").alias("_pass_n"),
        F.col("events").alias("_events"),
    ))


def stored_movement(fact: DataFrame, dim_vehicle: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Stored telemetry fact rows with what the analyses need of their vehicle, route and time."""
    vehicles = dim_vehicle.select("vehicle_sk", F.col("vehicle_id_nk").alias("vehicle_id"), "capacity")
    routes = dim_route.select("route_sk", "route_id_nk")
    joined = fact.join(broadcast_if_small(vehicles, VEHICLE_BROADCAST_ROWS), "vehicle_sk").join(
        broadcast_if_small(routes, ROUTE_BROADCAST_ROWS), "route_sk")
    return joined.withColumn("window_start", instant("time_sk"))


def resolve_windows(
    windows: DataFrame,
    dim_vehicle: DataFrame,
    dim_route: DataFrame,
    route_bound: DataFrame | None = None,
    vehicle_bound: DataFrame | None = None,
) -> DataFrame:
    """Windows with vehicle_sk, the number of matching route versions and the match.

    A route version matches when its route_number equals the window's exactly
    and its validity contains the window start. The route dimension is joined
    by broadcast (size checked); the matches are then counted per window.
    """
    routes = broadcast_if_small(
        dim_route.select(
            F.col("route_number").alias("_rn"), "route_sk", "route_id_nk", "valid_from", "valid_to"
        ),
        ROUTE_BROADCAST_ROWS,
        route_bound,
    )
    cond = (
        (F.col("route_number") == F.col("_rn"))
        & (F.col("valid_from") <= F.col("window_start"))
        & (F.col("window_start") < F.col("valid_to"))
    )
    matched = windows.join(routes, cond, "left")
    keys = ["vehicle_id", "route_number", "window_start"]
    measures = [c for c in windows.columns if c not in keys]
    per_window = matched.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in measures],
        F.count("route_sk").alias("route_matches"),
        F.min("route_sk").alias("route_sk"),
        F.min("route_id_nk").alias("route_id_nk"),
    )
    vehicles = broadcast_if_small(
        dim_vehicle.select(F.col("vehicle_id_nk").alias("_vid"), "vehicle_sk", "capacity"),
        VEHICLE_BROADCAST_ROWS,
        vehicle_bound,
    )
    return per_window.join(vehicles, F.col("vehicle_id") == F.col("_vid"), "left").drop("_vid")


def unresolved_windows(resolved: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("vehicle_sk").isNull(), F.lit("unknown_vehicle"))
        .when(F.col("route_matches") == 0, F.lit("no_route"))
        .when(F.col("route_matches") > 1, F.lit("ambiguous_route"))
    )
    return (
        resolved.select("vehicle_id", "route_number", "window_start", "events_count", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def resolved_only(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("vehicle_sk").isNotNull() & (F.col("route_matches") == 1))


def movement_rows(resolved: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The telemetry fact without its ids, and the route number: one row per resolved window."""
    return resolved_only(resolved).select(
        "vehicle_sk",
        "route_sk",
        "route_number",
        time_sk("window_start").alias("time_sk"),
        "avg_speed_kmh",
        "max_speed_kmh",
        "avg_passengers_estimated",
        "events_count",
        ts_literal(run_ts).alias("load_dt"),
    )


def duplicate_events(positions: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and how many distinct contents the copies carry."""
    content = F.struct(
        "vehicle_id", "route_number", "event_time", "latitude", "longitude", "speed_kmh", "passengers_estimated"
    )
    return (
        positions.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("distinct_contents"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
    )


def lateness_profile(typed: DataFrame) -> DataFrame:
    """Per hour of arrival: messages, well-formed ones, late ones and the largest delay."""
    ok = F.col("reason").isNull()
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    late_us = int(LATENESS.total_seconds() * 1_000_000)
    return typed.groupBy(F.date_trunc("hour", "received_at").alias("received_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("well_formed"),
        F.count_if(ok & (delay_us > late_us)).alias("late_messages"),
        F.max(F.when(ok, F.floor(delay_us / 1_000_000))).cast("long").alias("max_delay_sec"),
    )


def vehicles_in_service(events: DataFrame) -> DataFrame:
    """Distinct vehicles and events per reported route number and hour."""
    return (
        events.where(F.col("route_number").isNotNull())
        .groupBy("route_number", F.date_trunc("hour", "event_time").alias("event_hour"))
        .agg(F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("events"))
    )


def service_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket: str = "1 hour") -> DataFrame:
    """Sessions per vehicle separated by reporting gaps of ``gap_seconds`` or more.

    Per-vehicle ordering is done inside (vehicle, hour) buckets, so no task
    ever holds more than one vehicle-hour of events however much one vehicle
    reports. Session boundaries that cross buckets are carried by a window
    over the per-bucket summary, which has one row per vehicle-hour.
    """
    ev = events.select(
        "vehicle_id", "event_time", "speed_kmh",
        F.window("event_time", bucket).start.alias("_bucket"),
    )
    in_bucket = Window.partitionBy("vehicle_id", "_bucket").orderBy("event_time")
    ev = ev.withColumn("_prev", F.lag("event_time").over(in_bucket))

    buckets = ev.groupBy("vehicle_id", "_bucket").agg(F.max("event_time").alias("_bucket_last"))
    across = Window.partitionBy("vehicle_id").orderBy("_bucket")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(across))

    ev = ev.join(buckets.select("vehicle_id", "_bucket", "_prev_bucket_last"), ["vehicle_id", "_bucket"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    gap = F.unix_micros("event_time") - F.unix_micros(prev)
    ev = ev.withColumn(
        "_start", F.when(prev.isNull() | (gap >= gap_seconds * 1_000_000), F.col("event_time"))
    )
    ev = ev.withColumn(
        "_open", F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )

    last_start = ev.groupBy("vehicle_id", "_bucket").agg(F.max("_start").alias("_bucket_start"))
    carried = last_start.withColumn(
        "_carried",
        F.max("_bucket_start").over(across.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("vehicle_id", "_bucket", "_carried")
    ev = ev.join(carried, ["vehicle_id", "_bucket"], "inner")
    ev = ev.withColumn("session_start", F.coalesce("_open", "_carried"))
    return ev.groupBy("vehicle_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
        F.avg(F.col("speed_kmh").cast("double")).alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    def half_chord(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)

    h = half_chord(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_chord(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def daily_mileage(events: DataFrame) -> DataFrame:
    """Kilometres per vehicle and UTC day, summed over steps between consecutive located events.

    Steps of SESSION_GAP_SECONDS or more, or faster than MAX_SPEED_KMH, add
    nothing. Events are ordered per vehicle and hour. Those close enough to the
    end of an hour to begin a step into the next are repeated there, so no task
    needs more than an hour of one vehicle.
    """
    hour = F.date_trunc("hour", "event_time")
    next_hour = F.timestamp_seconds(F.unix_seconds(hour) + 3600)
    reaches_on = F.unix_seconds(next_hour) - F.unix_seconds("event_time") <= SESSION_GAP_SECONDS
    located = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "vehicle_id", "event_time", "event_id",
        F.col("latitude").cast("double").alias("_lat"), F.col("longitude").cast("double").alias("_lon"),
        F.explode(F.when(reaches_on, F.array(hour, next_hour)).otherwise(F.array(hour))).alias("_hour"),
    )
    order = Window.partitionBy("vehicle_id", "_hour").orderBy("event_time", "event_id")
    steps = located.withColumns({
        "_from_lat": F.lag("_lat").over(order),
        "_from_lon": F.lag("_lon").over(order),
        "_seconds": (F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(order))) / 1_000_000,
    }).where(F.col("_hour") == hour)
    km = _distance_km("_from_lat", "_from_lon", "_lat", "_lon")
    driven = (F.col("_seconds") < SESSION_GAP_SECONDS) & (km * 3600 <= F.col("_seconds") * MAX_SPEED_KMH)
    return steps.groupBy("vehicle_id", F.to_date("event_time").alias("service_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.when(driven, km)), F.lit(0.0)).alias("distance_km"),
    )
