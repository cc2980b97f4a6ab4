"""The warehouse model derived from one folder of raw extracts.

``TransitModel`` builds, lazily and at most once per instance, every cleaned
table, dimension, fact and telemetry frame from the raw extracts. Each
property is a DataFrame plan, not data: a report that uses two of them lets
Catalyst prune and push down through the whole chain.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.functions import messages
from transit_dwh.operators import calendar, clean, dimensions, facts, scd, telemetry
from transit_dwh.session import configure
from transit_dwh.sources.raw import extract_has_column, read_extract

# Load stamp of reports built straight from extracts, so that repeated runs
# return identical rows; the scheduled load passes its own run time.
REPORT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

BATCH_TABLES = ["riders", "route_snapshots", "vehicles", "rides", "payments"]


class TransitModel:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_ts: dt.datetime = REPORT_RUN_TS,
        extracts: dict[str, DataFrame] | None = None,
    ):
        """``extracts`` holds tables, as ``read_extract`` gives them, to use instead of those below ``root``."""
        self.spark = configure(spark)
        self.root = root
        self.run_ts = run_ts
        self.extracts = extracts or {}

    def raw(self, table: str) -> DataFrame:
        if table in self.extracts:
            return self.extracts[table]
        return read_extract(self.spark, self.root, table)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in BATCH_TABLES}

    # cleaned extracts
    @cached_property
    def riders(self) -> DataFrame:
        return clean.clean_riders(self.raw("riders"))

    @cached_property
    def route_snapshots(self) -> DataFrame:
        return clean.clean_route_snapshots(self.raw("route_snapshots"))

    @cached_property
    def vehicles(self) -> DataFrame:
        return clean.clean_vehicles(self.raw("vehicles"))

    @cached_property
    def rides(self) -> DataFrame:
        supplied = extract_has_column(self.spark, self.root, "rides", "ride_duration_sec")
        return clean.clean_rides(self.raw("rides"), duration_supplied=supplied)

    @cached_property
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.raw("payments"))

    @cached_property
    def clean_tables(self) -> dict[str, DataFrame]:
        return {
            "riders": self.riders,
            "route_snapshots": self.route_snapshots,
            "vehicles": self.vehicles,
            "rides": self.rides,
            "payments": self.payments,
        }

    # dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.build_calendar(self.riders, self.rides, self.payments)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.rider_dimension(self.riders)

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return dimensions.vehicle_dimension(self.vehicles)

    @cached_property
    def route_history(self) -> scd.Scd2Result:
        return scd.scd2_apply_series(self.route_snapshots)

    @cached_property
    def dim_route(self) -> DataFrame:
        return self.route_history.dimension

    # Lookups for analyses: the same members and versions as the dimensions,
    # marked by natural key instead of a surrogate key, so analysis plans
    # skip key assignment entirely.
    @cached_property
    def user_lookup(self) -> DataFrame:
        return self.riders.select(
            F.col("user_id").alias("user_sk"), F.col("user_id").alias("user_id_nk"), "city"
        )

    @cached_property
    def route_lookup(self) -> DataFrame:
        versions = scd.scd2_apply_series(self.route_snapshots, with_keys=False).dimension
        return versions.withColumn("route_sk", F.col("route_id_nk"))

    @cached_property
    def vehicle_lookup(self) -> DataFrame:
        return self.vehicles.select(
            F.col("vehicle_id").alias("vehicle_sk"), F.col("vehicle_id").alias("vehicle_id_nk"),
            "license_plate", "capacity",
        )

    # facts
    @cached_property
    def keyed_rides(self) -> DataFrame:
        return facts.key_rides(
            self.rides, self.dim_user, self.dim_route, self.dim_vehicle, self.raw("route_snapshots"), self.raw("vehicles")
        )

    @cached_property
    def looked_up_rides(self) -> DataFrame:
        return facts.key_rides(
            self.rides, self.user_lookup, self.route_lookup, self.vehicle_lookup,
            self.raw("route_snapshots"), self.raw("vehicles"),
        )

    @cached_property
    def ride_fact(self) -> DataFrame:
        return facts.ride_fact(self.keyed_rides, self.run_ts)

    @cached_property
    def ride_quarantine(self) -> DataFrame:
        return facts.ride_quarantine(self.keyed_rides)

    @cached_property
    def star(self) -> DataFrame:
        return facts.ride_star(self.looked_up_rides)

    @cached_property
    def trips(self) -> DataFrame:
        """The star rows without vehicle attributes, for analyses that don't look at vehicles."""
        return facts.ride_star(
            facts.key_rides(self.rides, self.user_lookup, self.route_lookup, None, self.raw("route_snapshots"))
        )

    @cached_property
    def keyed_payments(self) -> DataFrame:
        return facts.key_payments(self.payments, self.dim_user)

    @cached_property
    def payment_fact(self) -> DataFrame:
        return facts.payment_fact(self.keyed_payments, self.run_ts)

    @cached_property
    def payment_rows(self) -> DataFrame:
        """Payment fact rows for analyses (payer known), with the payment time kept."""
        return facts.payment_fact(facts.key_payments(self.payments, self.user_lookup), self.run_ts, ["created_at"])

    @cached_property
    def payment_quarantine(self) -> DataFrame:
        return facts.payment_quarantine(self.keyed_payments)

    # telemetry
    @cached_property
    def typed_messages(self) -> DataFrame:
        return messages.typed_messages(self.raw("position_messages"))

    @cached_property
    def positions(self) -> DataFrame:
        return messages.well_formed(self.typed_messages)

    @cached_property
    def malformed(self) -> DataFrame:
        return messages.malformed(self.typed_messages)

    @cached_property
    def events(self) -> DataFrame:
        return telemetry.unique_events(self.positions)

    @cached_property
    def windows(self) -> DataFrame:
        return telemetry.window_stats(self.events)

    @cached_property
    def looked_up_windows(self) -> DataFrame:
        return telemetry.resolve_windows(
            self.windows, self.vehicle_lookup, self.route_lookup, self.raw("route_snapshots"), self.raw("vehicles")
        )

    @cached_property
    def movement(self) -> DataFrame:
        """Resolved windows with natural keys (for the telemetry marts)."""
        return telemetry.resolved_only(self.looked_up_windows)
