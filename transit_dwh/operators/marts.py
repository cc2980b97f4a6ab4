"""Analyses over the ride, payment and telemetry facts.

Marts read the denormalised ride rows (``facts.ride_star``/``facts.star_join``)
and group by natural keys, so a route's tariff change does not split it
(except where the version itself is the subject). Groupings are hash
aggregates with map-side combining; global rankings run over already
aggregated rows (one per route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_dwh.functions.columns import exact_mean
from transit_dwh.schemas import MONEY_TOTAL

PEAK_HOURS = (7, 8, 9, 17, 18, 19)


def _fare_total(col: str = "fare_amount"):
    return F.sum(col).cast(MONEY_TOTAL).alias("fare_total")


def revenue_by_route_day(star: DataFrame) -> DataFrame:
    """Rides and fare total per route and UTC start date (payments play no part)."""
    return star.groupBy("route_id", F.to_date("start_time").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"), _fare_total()
    )


def route_popularity(star: DataFrame) -> DataFrame:
    """Rides and distinct riders per route, dense-ranked by rides."""
    per_route = star.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rides"), F.count_distinct("user_id").alias("riders")
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("rides").desc())).cast("int")
    return per_route.withColumn("popularity_rank", rank)


def top_routes(star: DataFrame, k: int = 10) -> DataFrame:
    """Routes ranked ``k`` or better; ties share a rank, so more than ``k`` rows may come back."""
    return route_popularity(star).where(F.col("popularity_rank") <= k)


def ride_duration_stats(star: DataFrame) -> DataFrame:
    """Min, mean, median and max supplied duration per route (negatives included)."""
    d = F.col("ride_duration_sec")
    return (
        star.where(d.isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.min(d).alias("min_sec"),
            F.avg(d.cast("double")).alias("mean_sec"),
            F.median(d).cast("double").alias("median_sec"),
            F.max(d).alias("max_sec"),
        )
    )


def revenue_per_route_version(star: DataFrame) -> DataFrame:
    """Rides, fare total and mean fare per route version, beside that version's tariff."""
    agg = star.groupBy(F.col("route_id").alias("route_id_nk"), "valid_from").agg(
        F.first("base_fare").alias("base_fare"),
        F.count(F.lit(1)).alias("rides"),
        F.sum("fare_amount").alias("_sum"),
        F.count("fare_amount").alias("_n"),
    )
    return agg.select(
        "route_id_nk", "valid_from", "base_fare", "rides",
        F.col("_sum").cast(MONEY_TOTAL).alias("fare_total"),
        exact_mean(F.col("_sum"), F.col("_n"), 2, 10).alias("avg_fare"),
    )


def payment_breakdown(payment_fact: DataFrame) -> DataFrame:
    """Payments and amount by method and status exactly as stored."""
    return payment_fact.groupBy("payment_method", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_total")
    )


def city_activity(star: DataFrame) -> DataFrame:
    return star.groupBy("city").agg(
        F.count(F.lit(1)).alias("rides"), F.count_distinct("user_id").alias("riders"), _fare_total()
    )


def rider_activity(star: DataFrame) -> DataFrame:
    return star.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rides"),
        _fare_total(),
        F.count_distinct("route_id").alias("routes"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def demand_by_period(star: DataFrame) -> DataFrame:
    """Rides and fares by hour with subtotals per day, month, year and a grand total.

    Rides are first aggregated to one row per observed hour; the rollup then
    expands only those rows, never the facts themselves.
    """
    hourly = star.groupBy(
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
        F.dayofmonth("start_time").alias("day"),
        F.hour("start_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("_rides"), F.sum("fare_amount").alias("_fare"))
    dims = ["year", "month", "day", "hour"]
    level = sum((F.grouping(c).cast("int") for c in dims[1:]), F.grouping("year").cast("int"))
    return hourly.rollup(*dims).agg(
        level.alias("level"),
        F.sum("_rides").cast("long").alias("rides"),
        F.sum("_fare").cast(MONEY_TOTAL).alias("fare_total"),
    ).select("level", *dims, "rides", "fare_total")


def peak_offpeak_demand(star: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """Rides and fares per route, split at weekday (Monday-Friday) peak hours."""
    dow = F.dayofweek("start_time")
    peak = dow.between(2, 6) & F.hour("start_time").isin(*peak_hours)
    period = F.when(peak, F.lit("peak")).otherwise(F.lit("offpeak"))
    return star.groupBy("route_id", period.alias("period")).agg(F.count(F.lit(1)).alias("rides"), _fare_total())


def vehicle_daily_rides(star: DataFrame) -> DataFrame:
    return (
        star.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", F.to_date("start_time").alias("ride_date"))
        .agg(F.count(F.lit(1)).alias("rides"), F.count_distinct("user_id").alias("riders"), _fare_total())
    )


def rider_cohort_retention(star: DataFrame, riders: DataFrame) -> DataFrame:
    """Riders by month of registration: how many ride in each month, their rides and fares.

    Rides are summed per rider and month before the registration time is joined
    to them, so a shared account adds one row a month.
    """
    monthly = star.groupBy("user_id", F.trunc("start_time", "month").alias("ride_month")).agg(
        F.count(F.lit(1)).alias("_rides"), F.sum("fare_amount").alias("_fare")
    )
    registered = riders.select("user_id", F.trunc("created_at", "month").alias("cohort_month"))
    active = monthly.join(registered, "user_id").groupBy("cohort_month", "ride_month").agg(
        F.count(F.lit(1)).alias("active_riders"), F.sum("_rides").alias("rides"), _fare_total("_fare")
    )
    sizes = registered.groupBy(F.col("cohort_month").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_riders"))
    return active.join(sizes, F.col("cohort_month").eqNullSafe(F.col("_cohort"))).select(
        "cohort_month", "ride_month", "cohort_riders", "active_riders",
        (F.col("active_riders") / F.col("cohort_riders")).alias("retention"), "rides", "fare_total",
    )


def ride_completion_by_vehicle_month(star: DataFrame) -> DataFrame:
    """Rides with and without an end per vehicle and month; rides of unknown vehicles form one group."""
    completed = F.count("end_time")
    rides = F.count(F.lit(1))
    return star.groupBy("vehicle_id", F.trunc("start_time", "month").alias("ride_month")).agg(
        rides.alias("rides"),
        completed.alias("completed_rides"),
        (rides - completed).alias("open_rides"),
        (completed / rides).alias("completed_share"),
    )


def accounts_with_overlapping_rides(star: DataFrame) -> DataFrame:
    """Accounts with several rides under way at once: the peak, its first moment and the rides involved.

    Starts and ends are counted per account and moment, and a running total over
    them gives the rides under way. The running total is taken per account and
    day and carried on from day to day, so a shared account with very many rides
    is spread over its days. A ride is alone if it is the only one under way from
    its start until the next change and that change is its end.
    """
    edges = F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end_time").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    ))
    changes = (
        star.where(F.col("end_time") > F.col("start_time"))
        .select("user_id", edges)
        .groupBy("user_id", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("_day", F.to_date("at"))
    )
    net = F.sum(F.col("starts") - F.col("ends"))
    days = Window.partitionBy("user_id").orderBy("_day")
    carried = (
        changes.groupBy("user_id", "_day")
        .agg(net.alias("_net"), F.min_by("ends", "at").alias("_first_ends"))
        .select(
            "user_id", "_day",
            F.coalesce(F.sum("_net").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lead("_first_ends").over(days).alias("_next_day_ends"),
        )
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy("at")
    moments = changes.join(carried, ["user_id", "_day"]).select(
        "user_id", "at", "starts",
        (F.col("_before") + net.over(in_day)).alias("under_way"),
        F.coalesce(F.lead("ends").over(in_day), F.col("_next_day_ends")).alias("next_ends"),
    )
    alone = (F.col("under_way") == 1) & (F.col("starts") == 1) & (F.col("next_ends") > 0)
    peak = F.max(F.struct("under_way", (-F.unix_micros("at")).alias("before")))
    per_user = moments.groupBy("user_id").agg(
        peak.alias("_peak"), (F.sum("starts") - F.count_if(alone)).alias("overlapping_rides")
    )
    return per_user.where(F.col("_peak.under_way") > 1).select(
        "user_id",
        F.col("_peak.under_way").alias("peak_rides"),
        F.timestamp_micros(-F.col("_peak.before")).alias("peak_at"),
        "overlapping_rides",
    )


def ride_fare_deviations(star: DataFrame) -> DataFrame:
    """Rides charged other than their route version's tariff (NULL against a value counts)."""
    return star.where(~F.col("fare_amount").eqNullSafe(F.col("base_fare"))).select(
        "ride_id",
        "route_id",
        "fare_amount",
        "base_fare",
        (F.col("fare_amount") - F.col("base_fare")).cast("decimal(11,2)").alias("difference"),
    )


def fare_collection_by_day(star: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Fares billed per ride start date against successful payments per payment date."""
    billed = star.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), _fare_total()
    )
    if "created_at" in payment_fact.columns:
        paid_day = F.to_date("created_at")
    else:
        paid_day = F.to_date((F.col("time_sk") / 1_000_000).cast("long").cast("string"), "yyyyMMdd")
    collected = (
        payment_fact.where(F.col("status") == "success")
        .groupBy(paid_day.alias("day"))
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("collected_total"))
    )
    both = billed.join(collected, "day", "full_outer")
    zero = F.lit(0).cast(MONEY_TOTAL)
    return both.select(
        "day",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        "fare_total",
        "collected_total",
        (F.coalesce("fare_total", zero) - F.coalesce("collected_total", zero)).cast("decimal(21,2)").alias("gap"),
    )


def riders_with_unpaid_rides(star: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Per rider: rides without a successful payment, their fares and the latest start."""
    paid = payment_fact.where((F.col("status") == "success") & F.col("ride_id_nk").isNotNull()).select(
        F.col("ride_id_nk").alias("ride_id")
    )
    unpaid = star.join(paid, "ride_id", "left_anti")
    return unpaid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("unpaid_rides"),
        F.sum("fare_amount").cast(MONEY_TOTAL).alias("unpaid_fare"),
        F.max("start_time").alias("last_unpaid_start"),
    )


def payment_amount_mismatches(star: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Successful payments whose amount differs from the fare of the ride they pay for."""
    pays = payment_fact.where(F.col("status") == "success").select(
        "payment_id_nk", F.col("ride_id_nk").alias("ride_id"), "amount"
    )
    joined = pays.join(star.select("ride_id", "fare_amount"), "ride_id", "inner")
    return joined.where(~F.col("amount").eqNullSafe(F.col("fare_amount"))).select(
        F.col("payment_id_nk").alias("payment_id"), "ride_id", "amount", "fare_amount"
    )


def speed_by_route_hour(movement: DataFrame) -> DataFrame:
    """Event-weighted mean speed per route and hour of day (``movement``: resolved windows)."""
    m = movement.where(F.col("avg_speed_kmh").isNotNull())
    return m.groupBy("route_id_nk", F.hour("window_start").alias("hour")).agg(
        (F.sum(F.col("avg_speed_kmh") * F.col("events_count")) / F.sum("events_count"))
        .cast("double")
        .alias("avg_speed_kmh"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("events_count").cast("long").alias("events"),
    )


def vehicle_occupancy(movement: DataFrame) -> DataFrame:
    """Event-weighted mean passengers and load factor per vehicle."""
    m = movement.where(F.col("avg_passengers_estimated").isNotNull())
    agg = m.groupBy(F.col("vehicle_id").alias("vehicle_id_nk")).agg(
        F.first("capacity").alias("capacity"),
        (F.sum(F.col("avg_passengers_estimated") * F.col("events_count")) / F.sum("events_count"))
        .cast("double")
        .alias("mean_passengers"),
        F.count(F.lit(1)).alias("windows"),
    )
    occ = F.when(F.col("capacity") > 0, F.col("mean_passengers") / F.col("capacity"))
    return agg.select("vehicle_id_nk", "capacity", "mean_passengers", occ.alias("occupancy"), "windows")


def _pearson(x: str, y: str):
    vx, vy = F.var_pop(x), F.var_pop(y)
    return F.when(
        (F.count(F.lit(1)) >= 2) & (vx > 0) & (vy > 0), F.covar_pop(x, y) / F.sqrt(vx * vy)
    )


def speed_delay_correlation(movement: DataFrame, star: DataFrame) -> DataFrame:
    """Correlation of route speed with ride delay across (route, date, hour) cells.

    Delay is a ride's duration minus its route's median duration. Rides and
    windows are aggregated to cells first, so the joins and correlations run
    over one row per route and hour.
    """
    speed = (
        movement.where(F.col("avg_speed_kmh").isNotNull())
        .groupBy("route_id_nk", F.to_date("window_start").alias("date"), F.hour("window_start").alias("hour"))
        .agg(
            (F.sum(F.col("avg_speed_kmh") * F.col("events_count")) / F.sum("events_count"))
            .cast("double")
            .alias("speed")
        )
    )
    rides = star.where(F.col("ride_duration_sec").isNotNull())
    medians = rides.groupBy("route_id").agg(F.median("ride_duration_sec").cast("double").alias("_median"))
    mean = (
        rides.groupBy("route_id", F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"))
        .agg(F.avg("ride_duration_sec").alias("_mean"))
    )
    delay = mean.join(medians, "route_id").select(
        F.col("route_id").alias("route_id_nk"), "date", "hour", (F.col("_mean") - F.col("_median")).alias("delay")
    )
    cells = speed.join(delay, ["route_id_nk", "date", "hour"], "inner")
    per_route = cells.groupBy("route_id_nk").agg(
        F.count(F.lit(1)).alias("cells"), _pearson("speed", "delay").alias("correlation")
    )
    overall = cells.agg(
        F.lit(None).cast("long").alias("route_id_nk"),
        F.count(F.lit(1)).alias("cells"),
        _pearson("speed", "delay").alias("correlation"),
    )
    return per_route.unionByName(overall)


def approx_distinct_riders_by_route_day(star: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per route and day (never below 1)."""
    est = F.approx_count_distinct("user_id", rsd)
    return star.groupBy("route_id", F.to_date("start_time").alias("ride_date")).agg(
        F.greatest(est, F.lit(1)).cast("long").alias("riders_estimate")
    )


def approx_ride_duration_quantiles(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 ride duration per route (rank error at most n / accuracy)."""
    d = F.col("ride_duration_sec")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    agg = star.where(d.isNotNull()).groupBy("route_id").agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
    return agg.select(
        "route_id", "rides",
        F.col("_q")[0].cast("int").alias("p50_sec"),
        F.col("_q")[1].cast("int").alias("p90_sec"),
        F.col("_q")[2].cast("int").alias("p99_sec"),
    )


def approx_speed_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 speed per reported route number."""
    e = events.where(F.col("speed_kmh").isNotNull() & F.col("route_number").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9], accuracy)
    agg = e.groupBy("route_number").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(
        "route_number", "events",
        F.col("_q")[0].cast("decimal(6,2)").alias("p50_kmh"),
        F.col("_q")[1].cast("decimal(6,2)").alias("p90_kmh"),
    )
