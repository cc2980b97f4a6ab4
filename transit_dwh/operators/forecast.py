"""Demand forecast: rides per route and day, weeks ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
# A week counts half as much as the one this many weeks later.
HALF_LIFE_WEEKS = 6
# The network's weekday pattern weighs as much as so many weeks of a route's own.
PATTERN_WEEKS = 6
# A route counts as closed if it was idle while so many rides were to be expected.
MISSED_RIDES = 12


def route_demand_forecast(star: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected and actual rides of each known route for the HORIZON_DAYS from ``first_day`` on.

    A route's level is its mean number of rides a day since its first ride, recent
    weeks counting more. Its weekdays follow its own past as far as that
    is long enough to tell, else those of the whole network. Rides from
    ``first_day`` on are only counted as actual ones.
    """
    day, start = F.col("ride_date"), F.lit(first_day)
    daily = star.groupBy("route_id", "ride_date").agg(F.count(F.lit(1)).alias("rides"))
    ago = F.date_diff(start, day)
    week, weekday = F.ceil(ago / 7), F.pmod(-ago, F.lit(7))
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    past = ago > 0
    weighted = F.col("rides") * F.pow(F.lit(decay), week - 1)
    in_horizon = (ago <= 0) & (ago > -HORIZON_DAYS)
    by_weekday = F.array(*[F.coalesce(F.sum(F.when(past & (weekday == i), weighted)), F.lit(0.0)) for i in range(7)])
    routes = daily.groupBy("route_id").agg(
        by_weekday.alias("_sums"),
        F.max(F.when(past, week)).alias("_weeks"),
        F.min(F.when(past, ago)).alias("_idle"),
        # at most one entry for each day of the horizon
        F.map_from_entries(F.collect_list(F.when(in_horizon, F.struct("ride_date", "rides")))).alias("_actual"),
    ).where("_weeks is not null")
    total = lambda sums: F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    network = routes.agg(F.array(*[F.sum(F.col("_sums")[i]) for i in range(7)]).alias("_network"))
    # The weights of all weeks since the first ride, those without rides included.
    weight = (1 - F.pow(F.lit(decay), F.col("_weeks"))) / (1 - decay)
    level = total(F.col("_sums")) / (7 * weight)
    closed = level * (F.col("_idle") - 1) > MISSED_RIDES
    days = F.posexplode(F.sequence(start, F.date_add(start, HORIZON_DAYS - 1))).alias("_day", "ride_date")
    rows = routes.join(F.broadcast(network), F.lit(True)).select("*", weight.alias("_weight"), level.alias("_level"), closed.alias("_closed"), days)
    i = F.col("_day") % 7
    usual = F.col("_level") * 7 * F.get("_network", i) / total(F.col("_network"))
    expected = (F.get("_sums", i) + PATTERN_WEEKS * usual) / (F.col("_weight") + PATTERN_WEEKS)
    return rows.select(
        F.col("route_id").alias("route_id_nk"), "ride_date",
        F.when(F.col("_closed"), 0.0).otherwise(expected).alias("rides_forecast"),
        F.coalesce(F.try_element_at("_actual", F.col("ride_date")), F.lit(0)).cast("long").alias("rides_actual"),
    )
