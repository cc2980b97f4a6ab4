"""Jobs that load changed extracts, a night at a time, and the marts stored from a warehouse."""

import datetime as dt

from transit_dwh.operators import marts
from transit_dwh.plans import jobs, reports

ROOT = "sf0.001"


def test_nights_add_up_to_one_load_of_everything(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    rows = jobs.vehicle_movement_load_incremental(spark, root).collect()
    measures = ["time_sk", "avg_speed_kmh", "max_speed_kmh", "avg_passengers_estimated", "events_count"]
    whole = jobs.vehicle_movement_fact(spark, root).select(*measures).collect()
    assert sorted((tuple(r[c] for c in measures) for r in rows), key=repr) == sorted(map(tuple, whole), key=repr)
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > 0
    nights = sorted({r.first_night for r in rows})
    assert len(nights) > 1
    for earlier, later in zip(nights, nights[1:]):
        assert max(r.id for r in rows if r.first_night == earlier) < min(r.id for r in rows if r.first_night == later)


def test_rider_keys_survive_a_second_extract(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    rows = jobs.rider_dimension_second_snapshot(spark, root).collect()
    by = {s: [r for r in rows if r.status == s] for s in ("kept", "joined", "left")}
    assert by["kept"] and by["joined"] and by["left"] and sum(map(len, by.values())) == len(rows)
    assert all(r.first_user_sk == r.second_user_sk for r in by["kept"])
    assert min(r.second_user_sk for r in by["joined"]) > max(r.first_user_sk for r in rows if r.first_user_sk)
    assert all(r.second_user_sk is None and r.name is None for r in by["left"])
    assert len({r.user_id for r in rows}) == len(rows)


def test_second_night_changes(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    rows = {r.table_name: r for r in jobs.next_night_warehouse_load(spark, root).collect()}
    assert len(rows) == 7
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
    movement, calendar = rows["fact_vehicle_movement"], rows["dim_datetime"]
    assert movement.rows_before > 0 and movement.rows_added == movement.rows_removed == movement.rows_changed == 0
    assert calendar.rows_removed == calendar.rows_changed == 0
    riders = jobs.rider_dimension_second_snapshot(spark, root).groupBy("status").count().collect()
    riders = {r["status"]: r["count"] for r in riders}
    assert (rows["dim_user"].rows_added, rows["dim_user"].rows_removed) == (riders["joined"], riders["left"])


def test_stored_marts_equal_those_from_the_extracts(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    totals = {r.mart_name: r for r in jobs.refresh_data_marts(spark, root).collect()}
    assert len(totals) == 11
    for name in ("city_activity", "demand_by_period", "payment_breakdown", "vehicle_occupancy", "speed_delay_correlation"):
        rows = getattr(reports, name)(spark, root).collect()
        counted = next(c for c in ("rides", "payments", "windows", "cells") if c in rows[0])
        amounts = [r[c] for r in rows for c in ("fare_total", "amount_total") if c in r and r[c] is not None]
        assert totals[name][1:] == (len(rows), sum(r[counted] for r in rows), sum(amounts) if amounts else None)


def test_overlapping_rides_of_one_account(spark):
    # Made up for the test: rides of accounts 1 to 4 in minutes from shortly before midnight.
    night = dt.datetime(2024, 3, 1, 23, 50)
    rides = [
        (1, 0, 30), (1, 5, 20), (1, 20, 25), (1, 30, 40),  # the last begins when the first ends
        (2, 0, 10), (2, 10, 20),
        (3, 0, 2000), (3, 1500, 1510),
        (4, 5, 6), (4, 5, 6), (4, 7, None), (4, 9, 8),
    ]
    at = lambda minute: None if minute is None else night + dt.timedelta(minutes=minute)
    star = spark.createDataFrame([(u, at(s), at(e)) for u, s, e in rides], "user_id long, start_time timestamp, end_time timestamp")
    rows = marts.accounts_with_overlapping_rides(star).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, at(5), 3), (3, 2, at(1500), 2), (4, 2, at(5), 2)]
