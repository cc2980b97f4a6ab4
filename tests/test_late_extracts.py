"""Route extracts that arrive after later ones were applied, and exact key rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_dwh.functions.columns import UUID_PATTERN
from transit_dwh.operators import scd
from transit_dwh.operators.checks import duplicate_keys
from transit_dwh.plans.load import run_batch_load
from transit_dwh.sources.warehouse import Warehouse

EXTRACTS = ["riders", "vehicles", "rides", "payments"]


def test_late_extract_fails_the_load_unless_it_repeats_history(spark, data_dir, scratch_dir):
    source, root, target = f"{data_dir}/sf0.001", f"{scratch_dir}/raw", f"{scratch_dir}/wh"
    for name in EXTRACTS:
        spark.read.parquet(f"{source}/{name}.parquet").limit(50).write.parquet(f"{root}/{name}.parquet")
    snapshots = lambda rows: spark.createDataFrame(rows, "r long, t timestamp, n string, v string, f int").selectExpr(
        "r route_id", "t extracted_at", "n route_number", "v vehicle_type", "cast(f as decimal(10,2)) base_fare")
    first = [(1, dt.datetime(2024, m, 1), "N7", "bus", fare) for m, fare in ((1, 30), (3, 35))]
    path = f"{root}/route_snapshots.parquet"
    snapshots(first).write.parquet(path)
    run_batch_load(spark, root, target, dt.datetime(2025, 1, 1))
    snapshots([(1, dt.datetime(2024, 2, 1), "N7", "bus", 30)]).write.mode("append").parquet(path)
    run_batch_load(spark, root, target, dt.datetime(2025, 1, 2))
    published = Warehouse(spark, target).latest().run_id
    snapshots([(1, dt.datetime(2024, 2, 15), "N7", "bus", 99)]).write.mode("append").parquet(path)
    with pytest.raises(scd.HistoryOrderError):
        run_batch_load(spark, root, target, dt.datetime(2025, 1, 3))
    assert Warehouse(spark, target).latest().run_id == published


def test_identifier_ends_with_its_last_digit(spark):
    good = "0f8fad5b-d9cb-469f-a165-70867728950e"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string").select(F.col("id").rlike(UUID_PATTERN)).collect()
    assert [r[0] for r in rows] == [True, False]


def test_extracts_less_than_a_second_apart_are_different_keys(spark):
    times = [dt.datetime(2024, 1, 1, 2, 0, 0, us) for us in (0, 5, 5)]
    df = spark.createDataFrame([(1, t) for t in times], "route_id long, extracted_at timestamp")
    found = duplicate_keys(df, "t", ["route_id", "extracted_at"], F.date_format("extracted_at", "ss")).collect()
    assert [(r.copies, r.distinct_rows) for r in found] == [(2, 1)]
