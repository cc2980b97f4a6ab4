"""All analysis marts, built from the published warehouse and stored together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.operators import marts, telemetry
from transit_dwh.plans.load import published_rides, published_tables
from transit_dwh.session import scratch_path
from transit_dwh.sources.warehouse import Warehouse

RIDE_MARTS = [
    marts.revenue_by_route_day, marts.route_popularity, marts.ride_duration_stats, marts.revenue_per_route_version,
    marts.peak_offpeak_demand, marts.demand_by_period, marts.city_activity,
]
MOVEMENT_MARTS = [marts.speed_by_route_hour, marts.vehicle_occupancy]

# A mart counts its subject in one of these columns, and sums money in one of those.
COUNTS = ["rides", "payments", "windows", "cells"]
AMOUNTS = ["fare_total", "amount_total"]


def mart_frames(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """Every mart over the latest published run, by name.

    The ride fact is joined to its dimensions once and written, so that each mart
    reads only the columns it groups and sums.
    """
    path = scratch_path(spark, "joined-rides")
    published_rides(spark, warehouse_root).write.parquet(path)
    rides = spark.read.parquet(path)
    tables = published_tables(
        spark, warehouse_root, ["fact_payment", "fact_vehicle_movement", "dim_vehicle", "dim_route"]
    )
    movement = telemetry.stored_movement(tables["fact_vehicle_movement"], tables["dim_vehicle"], tables["dim_route"])
    frames = {mart.__name__: mart(rides) for mart in RIDE_MARTS}
    frames |= {mart.__name__: mart(movement) for mart in MOVEMENT_MARTS}
    frames["payment_breakdown"] = marts.payment_breakdown(tables["fact_payment"])
    frames["speed_delay_correlation"] = marts.speed_delay_correlation(movement, rides)
    return frames


def refresh_marts(spark: SparkSession, warehouse_root: str, mart_root: str, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Store every mart and publish them together; until then readers see the previous ones."""
    frames = mart_frames(spark, warehouse_root)
    store = Warehouse(spark, mart_root, {name: df.schema for name, df in frames.items()})
    last = store.latest()
    run_id = last.run_id + 1 if last else 1
    store.publish(run_id, run_ts, {name: [store.write(name, df, run_id)] for name, df in frames.items()}, {})
    published = store.latest()
    return {name: store.read(name, published) for name in frames}


def control_totals(stored: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its rows, what it counts and the money it sums (NULL if none)."""
    totals = None
    for name, df in stored.items():
        counted = next(c for c in COUNTS if c in df.columns)
        amount = next((F.sum(c) for c in AMOUNTS if c in df.columns), F.lit(None))
        row = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("long").alias("counted"),
            amount.cast("decimal(22,2)").alias("amount_total"),
        ).select(F.lit(name).alias("mart_name"), "*")
        totals = row if totals is None else totals.unionByName(row)
    return totals
