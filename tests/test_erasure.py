"""Riders erased from a stored warehouse leave no trace but anonymous rides and payments."""

import os

from pyspark.sql import functions as F

from transit_dwh.operators import checks
from transit_dwh.plans.erasure import erase_riders
from transit_dwh.plans.load import PUBLISHED_TABLES, QUARANTINE_SCHEMAS, published_tables, run_batch_load
from transit_dwh.plans.model import REPORT_RUN_TS
from transit_dwh.sources.warehouse import Warehouse


def test_erased_riders_leave_anonymous_rides(spark, data_dir, scratch_dir):
    root = f"{scratch_dir}/wh"
    wh = Warehouse(spark, root, QUARANTINE_SCHEMAS)
    run_batch_load(spark, f"{data_dir}/sf0.001", root, REPORT_RUN_TS, warehouse=wh)
    read = lambda: {name: {tuple(r) for r in df.collect()} for name, df in published_tables(spark, root).items()}
    before, rides = read(), wh.read("fact_ride")
    keys = {r.user_sk: r.user_id_nk for r in wh.read("dim_user").collect()}
    by_user = {r.user_sk: r["count"] for r in rides.groupBy("user_sk").count().collect()}
    paid = {r.user_sk: r["count"] for r in wh.read("fact_payment").groupBy("user_sk").count().collect()}
    aside = [r.user_id for r in wh.read("ride_quarantine").where("user_id is not null").collect()]
    gone = {keys[k] for k in sorted(by_user)[:3]} | {i for i in aside if i in keys.values()}
    departed = spark.createDataFrame([(i,) for i in [*gone, *gone, None]], "user_id long")

    report = {r.table_name: tuple(r)[1:] for r in erase_riders(spark, wh, departed).collect()}
    erased = {k for k, i in keys.items() if i in gone}
    after, run = read(), wh.latest().run_id
    assert set(report) == set(PUBLISHED_TABLES)
    assert report["dim_user"] == (len(keys) - len(gone) + 1, len(gone), 0)
    assert report["fact_ride"] == (rides_before := len(before["fact_ride"]), 0, sum(by_user.get(k, 0) for k in erased)) and rides_before
    assert report["fact_payment"][2] == sum(paid.get(k, 0) for k in erased)
    assert report["ride_quarantine"][2] == sum(i in gone for i in aside)
    (anonymous,) = after["dim_user"] - before["dim_user"]
    assert anonymous[0] > max(keys) and anonymous[1] not in keys.values() and set(anonymous[2:]) == {None}
    assert not any(row[1] in gone for row in after["dim_user"])
    for name in ("dim_datetime", "dim_route", "dim_vehicle", "payment_quarantine"):
        assert after[name] == before[name]
    column = wh.read("fact_ride").columns.index("user_sk")
    nameless = lambda rows: {tuple(anonymous[0] if i == column and v in erased else v for i, v in enumerate(row)) for row in rows}
    assert after["fact_ride"] == nameless(before["fact_ride"])
    assert checks.integrity_report(published_tables(spark, root)).where("violations > 0").count() == 0

    # no file below the warehouse holds an erased rider, whether published or not
    assert wh.superseded() == []
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{root}/tables/dim_user") for f in names if f.endswith(".parquet")]
    assert spark.read.parquet(*files).where(F.col("user_id_nk").isin(*gone)).count() == 0

    again = {r.table_name: tuple(r)[1:] for r in erase_riders(spark, wh, departed).collect()}
    assert wh.latest().run_id == run and read() == after
    assert again == {name: (row[0], 0, 0) for name, row in report.items()}


def test_versions_of_other_processes_are_listed_and_kept(spark, data_dir, scratch_dir):
    root = f"{scratch_dir}/wh"
    run_batch_load(spark, f"{data_dir}/sf0.001", root, REPORT_RUN_TS)
    wh = Warehouse(spark, root, QUARANTINE_SCHEMAS)
    erase_riders(spark, wh, wh.read("dim_user").limit(1).select(F.col("user_id_nk").alias("user_id")))
    left = wh.superseded()
    assert f"{root}/_runs/run=1" in left and any("/tables/dim_user/run=1-" in path for path in left)
    assert all(os.path.exists(path) for path in left)
