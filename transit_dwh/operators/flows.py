"""Passenger flows: transfers between routes, boarding places and travel without a recorded ride."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRANSFER_SECONDS = 30 * 60
# A vehicle's position says where a ride began for less than this time.
PLACE_SECONDS = 10 * 60
# Telemetry windows begin at whole multiples of their length.
WINDOW_SECONDS = 300
WINDOW_MICROS = WINDOW_SECONDS * 1_000_000


def grouped_median(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of a whole-number column per group, as ``median``.

    Equal values are counted first. The counts of stretches of ``width`` values
    then tell in which stretch the middle lies, so no task orders more than
    ``width`` values however large a group is.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_in_part")).select(
        *keys, "_part",
        (F.sum("_in_part").over(group.orderBy("_part")) - F.col("_in_part")).alias("_before"),
        F.sum("_in_part").over(group).alias("_total"),
    )
    in_part = Window.partitionBy(*keys, "_part").orderBy(value)
    ranked = counts.join(parts, [*keys, "_part"]).withColumn("_last", F.col("_before") + F.sum("_n").over(in_part))
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = ranked.where((F.col("_last") >= lower) & (F.col("_last") - F.col("_n") < upper))
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"))


def transfers(star: DataFrame) -> DataFrame:
    """Each change of route within TRANSFER_SECONDS: rider, both routes and the wait in microseconds.

    A rider's next ride is looked for within the day of the ride's start, and
    the last ride of a day is followed by the first of the rider's next day with
    rides. So a shared account with very many rides is spread over its days.
    """
    ride = F.struct("start_time", "ride_id", F.col("route_id").alias("to_route_id"))
    rides = star.select("user_id", "ride_date", "start_time", "end_time", "ride_id", "route_id")
    by_day = Window.partitionBy("user_id").orderBy("ride_date")
    next_days = rides.groupBy("user_id", "ride_date").agg(F.min(ride).alias("_first")).select(
        "user_id", "ride_date", F.lead("_first").over(by_day).alias("_next_day")
    )
    in_day = Window.partitionBy("user_id", "ride_date").orderBy("start_time", "ride_id")
    following = rides.withColumn("_next", F.lead(ride).over(in_day)).join(next_days, ["user_id", "ride_date"])
    pairs = following.withColumn("_next", F.coalesce("_next", "_next_day"))
    wait = F.unix_micros("_next.start_time") - F.unix_micros("end_time")
    return pairs.select(
        "user_id", F.col("route_id").alias("from_route_id"), F.col("_next.to_route_id").alias("to_route_id"), wait.alias("wait_us"),
        (F.col("end_time") > F.col("start_time")).alias("_moved"),
    ).where(
        F.col("_moved") & (F.col("from_route_id") != F.col("to_route_id")) & F.col("wait_us").between(0, TRANSFER_SECONDS * 1_000_000)
    ).drop("_moved")


def route_transfers(star: DataFrame) -> DataFrame:
    """Transfers, riders and the median wait per pair of routes, each direction by itself."""
    changes, pair = transfers(star), ["from_route_id", "to_route_id"]
    # Riders are counted once per pair before they are counted, so a busy pair is not gathered in one task.
    riders = changes.groupBy(*pair, "user_id").agg(F.count(F.lit(1)).alias("_n")).groupBy(*pair).agg(
        F.sum("_n").alias("transfers"), F.count(F.lit(1)).alias("riders")
    )
    waits = grouped_median(changes, pair, "wait_us", 1_000_000)
    return riders.join(waits, pair).select(*pair, "transfers", "riders", (F.col("median") / 1_000_000).alias("median_wait_sec"))


def boarding_places(rides: DataFrame, events: DataFrame) -> DataFrame:
    """Where each ride began and ended: its vehicle's last located event less than PLACE_SECONDS before.

    Events and the moments looked for are put in order per vehicle and hour.
    Moments soon after the full hour are looked for in the hour before as well,
    so every event is shuffled once and no task orders more than a vehicle's hour.
    """
    seconds = PLACE_SECONDS
    moments = rides.select("ride_id", "vehicle_id", F.explode(F.array(
        F.struct(F.lit(True).alias("boarding"), F.col("start_time").alias("at")),
        F.struct(F.lit(False).alias("boarding"), F.col("end_time").alias("at")),
    )).alias("moment")).select("ride_id", "vehicle_id", "moment.*")
    hour = F.date_trunc("hour", "at")
    hour_before = F.timestamp_seconds(F.unix_seconds(hour) - 3600)
    early = F.unix_seconds("at") - F.unix_seconds(hour) < seconds
    moments = moments.withColumn("_hour", F.explode(F.when(early, F.array(hour, hour_before)).otherwise(F.array(hour))))
    place = F.struct(F.col("event_time").alias("seen_at"), "latitude", "longitude")
    located = events.where("latitude is not null and longitude is not null and vehicle_id is not null").select(
        "vehicle_id", F.col("event_time").alias("at"), F.date_trunc("hour", "event_time").alias("_hour"), "event_id", place.alias("_place")
    )
    # At one moment the events come first, the smallest event_id last of them.
    order = Window.partitionBy("vehicle_id", "_hour").orderBy("at", F.col("ride_id").isNotNull(), F.desc("event_id"))
    seen = F.last("_place", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = moments.unionByName(located, allowMissingColumns=True).withColumn("_place", seen).where("ride_id is not null")
    recent = F.unix_micros("at") - F.unix_micros("_place.seen_at") < seconds * 1_000_000
    latest = lambda boarding: F.max(F.when(recent & (F.col("boarding") == boarding), F.col("_place")))
    columns = ["seen_at", "latitude", "longitude"]
    return found.groupBy("ride_id").agg(latest(True).alias("_boarding"), latest(False).alias("_exit")).select(
        "ride_id", *[F.col(f"_boarding.{c}").alias(f"boarding_{c}") for c in columns],
        *[F.col(f"_exit.{c}").alias(f"exit_{c}") for c in columns],
    )


def recorded_passengers(movement: DataFrame, star: DataFrame) -> DataFrame:
    """Telemetry windows with ``recorded_passengers``: rides under way in the vehicle, by their share of the window.

    Starts and ends are summed per vehicle and window. Whoever got on in an
    earlier window and not off again is there for the whole window, so a ride
    costs two rows however long it lasts.
    """
    edges = F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("sign")),
    ))
    slot = F.floor(F.unix_seconds("at") / WINDOW_SECONDS) * WINDOW_SECONDS
    changes = star.where("end_time > start_time and vehicle_id is not null").select("vehicle_id", edges)
    rest = (F.col("_slot") * 1_000_000 + WINDOW_MICROS - F.unix_micros("at")) * F.col("sign")
    changes = changes.withColumn("_slot", slot).groupBy("vehicle_id", "_slot").agg(
        F.sum("sign").alias("_change"), F.sum(rest).alias("_rest")
    )
    windows = movement.select(
        "vehicle_id", F.unix_seconds("window_start").alias("_slot"), "window_start", "route_id_nk", "avg_passengers_estimated"
    )
    order = Window.partitionBy("vehicle_id").orderBy("_slot")
    before = F.coalesce(F.sum("_change").over(order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("_rest").over(order.rangeBetween(Window.currentRow, Window.currentRow)), F.lit(0))
    both = windows.unionByName(changes, allowMissingColumns=True)
    return both.withColumn("recorded_passengers", (before * WINDOW_MICROS + within) / WINDOW_MICROS).where(
        "window_start is not null"
    ).drop("_slot", "_change", "_rest")


def unrecorded_by_route_hour(movement: DataFrame, star: DataFrame) -> DataFrame:
    """Estimated and recorded passengers per route and hour of day, and the share without a recorded ride."""
    windows = recorded_passengers(movement.where("avg_passengers_estimated is not null"), star)
    estimated = F.col("estimated_passengers")
    return windows.groupBy("route_id_nk", F.hour("window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("avg_passengers_estimated").cast("decimal(20,2)").alias("estimated_passengers"),
        F.sum("recorded_passengers").alias("recorded_passengers"),
    ).withColumn("unrecorded_share", F.when(estimated != 0, 1 - F.col("recorded_passengers") / estimated.cast("double")))
