"""Reports over a folder of raw extracts: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds the
warehouse model lazily from the extracts below ``root`` and returns the
report's plan; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.operators import calendar, checks, flows, forecast, marts, scd, telemetry
from transit_dwh.operators.facts import STAR_COLUMNS
from transit_dwh.plans.model import TransitModel


def _model(spark: SparkSession, root: str) -> TransitModel:
    return TransitModel(spark, root)


# cleaning
def clean_riders(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).riders


def clean_route_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).route_snapshots


def clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).vehicles


def clean_rides(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).rides


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).payments


# telemetry parsing
def parse_position_messages(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).positions


def malformed_position_messages(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).malformed


# calendar
def build_calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).calendar


def build_calendar_minutes(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return calendar.build_calendar(m.riders, m.rides, m.payments, grain="minute")


# dimensions
def rider_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_user


def vehicle_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_vehicle


def route_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_route


def route_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).route_history.changes


def route_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return scd.change_counts(_model(spark, root).route_history.changes)


def current_route_versions(spark: SparkSession, root: str) -> DataFrame:
    return scd.current_versions(_model(spark, root).dim_route)


def single_route_history(spark: SparkSession, root: str, route_id: int | None = None) -> DataFrame:
    """One route's history; without ``route_id``, the route with the most versions (lowest id on ties)."""
    m = _model(spark, root)
    if route_id is None:
        top = (
            m.dim_route.groupBy("route_id_nk")
            .count()
            .orderBy(F.col("count").desc(), F.col("route_id_nk"))
            .limit(1)
            .collect()
        )
        route_id = top[0][0] if top else -1
    return scd.single_history(m.dim_route, route_id)


# facts
def ride_fact(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).ride_fact


def payment_fact(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).payment_fact


def ride_orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).ride_quarantine


def payment_orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).payment_quarantine


def ride_star_view(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).star.select(*STAR_COLUMNS)


# telemetry
def position_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).windows


def position_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.duplicate_events(_model(spark, root).positions)


def position_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.lateness_profile(_model(spark, root).typed_messages)


def vehicles_in_service_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.vehicles_in_service(_model(spark, root).events)


def vehicle_service_sessions(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.service_sessions(_model(spark, root).events)


def vehicle_daily_mileage(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.daily_mileage(_model(spark, root).events)


def speed_by_route_hour(spark: SparkSession, root: str) -> DataFrame:
    return marts.speed_by_route_hour(_model(spark, root).movement)


def vehicle_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return marts.vehicle_occupancy(_model(spark, root).movement)


def speed_delay_correlation(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return marts.speed_delay_correlation(m.movement, m.trips)


# ride and payment marts
def revenue_by_route_day(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_by_route_day(_model(spark, root).trips)


def route_popularity(spark: SparkSession, root: str) -> DataFrame:
    return marts.route_popularity(_model(spark, root).trips)


def top_routes_by_rides(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return marts.top_routes(_model(spark, root).trips, k)


def ride_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.ride_duration_stats(_model(spark, root).trips)


def revenue_per_route_version(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_per_route_version(_model(spark, root).trips)


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return marts.payment_breakdown(_model(spark, root).payment_rows)


def city_activity(spark: SparkSession, root: str) -> DataFrame:
    return marts.city_activity(_model(spark, root).trips)


def rider_activity(spark: SparkSession, root: str) -> DataFrame:
    return marts.rider_activity(_model(spark, root).trips)


def demand_by_period(spark: SparkSession, root: str) -> DataFrame:
    return marts.demand_by_period(_model(spark, root).trips)


def peak_offpeak_demand(spark: SparkSession, root: str) -> DataFrame:
    return marts.peak_offpeak_demand(_model(spark, root).trips)


def vehicle_daily_rides(spark: SparkSession, root: str) -> DataFrame:
    return marts.vehicle_daily_rides(_model(spark, root).star)


def rider_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return marts.rider_cohort_retention(m.trips, m.riders)


def ride_completion_by_vehicle_month(spark: SparkSession, root: str) -> DataFrame:
    return marts.ride_completion_by_vehicle_month(_model(spark, root).star)


def accounts_with_overlapping_rides(spark: SparkSession, root: str) -> DataFrame:
    return marts.accounts_with_overlapping_rides(_model(spark, root).trips)


def ride_fare_deviations(spark: SparkSession, root: str) -> DataFrame:
    return marts.ride_fare_deviations(_model(spark, root).trips)


def fare_collection_by_day(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return marts.fare_collection_by_day(m.trips, m.payment_rows)


def riders_with_unpaid_rides(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return marts.riders_with_unpaid_rides(m.trips, m.payment_rows)


def payment_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return marts.payment_amount_mismatches(m.trips, m.payment_rows)


def approx_distinct_riders_by_route_day(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_distinct_riders_by_route_day(_model(spark, root).trips)


def approx_ride_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_ride_duration_quantiles(_model(spark, root).trips)


def approx_speed_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_speed_quantiles(_model(spark, root).events)


# passenger flows and demand
def route_transfers(spark: SparkSession, root: str) -> DataFrame:
    return flows.route_transfers(_model(spark, root).trips)


def ride_boarding_places(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return flows.boarding_places(m.rides, m.events)


def unrecorded_passengers_by_route_hour(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return flows.unrecorded_by_route_hour(m.movement, m.star)


def route_demand_forecast(spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 12, 2)) -> DataFrame:
    return forecast.route_demand_forecast(_model(spark, root).trips, first_day)


# data quality
def raw_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.raw_duplicate_keys(_model(spark, root).raw_tables)


def raw_missing_required(spark: SparkSession, root: str) -> DataFrame:
    return checks.missing_required(_model(spark, root).raw_tables)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return checks.orphan_references(m.clean_tables, m.positions)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.domain_violations(_model(spark, root).clean_tables)


def ride_payment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return checks.ride_payment_mismatches(m.trips.select("ride_id"), m.payment_rows)


def route_history_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.route_history_violations(_model(spark, root).dim_route)


def duplicate_rider_emails(spark: SparkSession, root: str) -> DataFrame:
    riders = _model(spark, root).riders.where(F.col("email").isNotNull())
    return (
        riders.groupBy("email")
        .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("users") >= 2)
    )


def warehouse_table_counts(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return checks.table_counts(
        {
            "dim_datetime": m.calendar,
            "dim_user": m.user_lookup,
            "dim_route": m.route_lookup,
            "dim_vehicle": m.vehicle_lookup,
            "fact_ride": m.trips,
            "fact_payment": m.payment_rows,
        }
    )
