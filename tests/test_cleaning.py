"""Cleaning keeps one row per key by a fixed order, after casting and required-column checks."""

import datetime as dt

from pyspark.sql import functions as F

from transit_dwh.operators import clean
from transit_dwh.schemas import RAW_RIDERS
from transit_dwh.sources.raw import conform


def test_riders_given_as_strings(spark):
    rows = [
        ("1", "Anna", "2024-01-06 10:00:00"),
        ("1", "Anna", "2024-01-06 10:00:00"),
        ("2", "Vera", "2024-01-08 09:00:00"),
        ("2", "Boris", "junk"),
        (None, "Gleb", "2024-01-08 09:00:00"),
        ("x", "Dina", "2024-01-08 09:00:00"),
    ]
    raw = spark.createDataFrame(rows, "user_id string, name string, created_at string")
    out = clean.clean_riders(conform(raw, RAW_RIDERS)).orderBy("user_id").collect()
    assert [(r.user_id, r.name, r.created_at) for r in out] == [
        (1, "Anna", dt.datetime(2024, 1, 6, 10, 0)),
        (2, "Boris", None),
    ]


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(k % 7, f"n{(k * 13) % 5}", None if k % 4 == 0 else f"e{k % 3}") for k in range(200)]
    df = spark.createDataFrame(rows, "user_id long, name string, email string")
    a = clean.dedup_first(df.repartition(1), ["user_id"]).orderBy("user_id").collect()
    b = clean.dedup_first(df.repartition(13, "name"), ["user_id"]).orderBy("user_id").collect()
    assert a == b
    # NULLs sort last: the survivor has the smallest name, then the smallest non-NULL email
    assert all(r.name == "n0" for r in a)


def test_ride_duration_derived_only_when_absent(spark):
    rides = spark.createDataFrame(
        [("r3", 1, 5, 999, dt.datetime(2024, 1, 7, 8, 0, 0, 900000), dt.datetime(2024, 1, 7, 8, 0, 2, 100000), None)],
        "ride_id string, user_id long, route_id long, vehicle_id long, start_time timestamp, end_time timestamp,"
        " fare_amount decimal(10,2)",
    ).withColumn("ride_duration_sec", F.lit(None).cast("int"))
    derived = clean.clean_rides(rides, duration_supplied=False).first()
    assert derived.ride_duration_sec == 2
    supplied = clean.clean_rides(rides, duration_supplied=True).first()
    assert supplied.ride_duration_sec is None
