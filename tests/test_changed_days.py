"""Loads write only the days whose rows change; comparisons look only at what differs."""

import datetime as dt

from transit_dwh.operators import checks
from transit_dwh.plans.load import run_batch_load
from transit_dwh.sources.warehouse import Warehouse

RIDES = "ride_id string, user_id long, route_id long, vehicle_id long, start_time timestamp, end_time timestamp, fare_amount decimal(10,2), ride_duration_sec int"


def test_a_load_writes_only_the_days_of_changed_rides(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    noon = dt.datetime(2023, 5, 1, 12)
    tables = {
        "rides": ([], RIDES),
        "riders": ([(1, None, None, None, None)], "user_id long, name string, email string, city string, created_at timestamp"),
        "vehicles": ([], "vehicle_id long, route_id long, license_plate string, capacity int"),
        "route_snapshots": ([(6, noon, "K2", "ferry", 2)], "route_id long, extracted_at timestamp, route_number string, vehicle_type string, base_fare int"),
        "payments": ([(f"p{d}", None, 1, None, "card", "success", noon + dt.timedelta(days=d)) for d in range(2)],
                     "payment_id string, ride_id string, user_id long, amount decimal(10,2), payment_method string, status string, created_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{raw}/{name}.parquet")

    def load(rides, run_ts):
        extract = spark.createDataFrame([(r, 1, 6, None, at, None, None, sec) for r, at, sec in rides], RIDES)
        run_batch_load(spark, raw, f"{scratch_dir}/wh", run_ts, extracts={"rides": extract})
        wh = Warehouse(spark, f"{scratch_dir}/wh")
        days = lambda table: {p.rsplit("=", 1)[1]: p for p in wh._day_folders(table, wh.latest().paths[table])}
        rows = {r.ride_id_nk: (r.ride_duration_sec, r.load_dt.day) for r in wh.read("fact_ride").collect()}
        return days("fact_ride"), days("fact_payment"), rows

    rides = [(f"r{day}{n}", noon + dt.timedelta(days=day), 60) for day in range(3) for n in range(2)]
    before, paid, _ = load(rides, dt.datetime(2024, 1, 1))
    assert load(rides, dt.datetime(2024, 1, 2))[:2] == (before, paid)
    changed = [("r00", noon, 61), *rides[1:4]]  # another duration on the first day, no rides on the third
    after, still_paid, rows = load(changed, dt.datetime(2024, 1, 3))
    assert still_paid == paid and set(after) == {"2023-05-01", "2023-05-02"}
    assert after["2023-05-02"] == before["2023-05-02"] and after["2023-05-01"] != before["2023-05-01"]
    assert rows == {"r00": (61, 3), "r01": (60, 3), "r10": (60, 1), "r11": (60, 1)}


def test_differences_between_loads_are_found_row_by_row(spark):
    rows = [(i, None if i % 2 else "x", None) for i in range(300)]
    table = lambda extra: {"t": spark.createDataFrame(rows + extra, "a long, b string, load_dt string")}
    # the last rows differ only in which column is NULL, or in how often they occur
    first, second = table([(None, "5", None), (7, "y", None), (7, "y", None)]), table([(5, None, None), (7, "y", "other")])
    found = sorted((r.side, r.row_json) for r in checks.diff_tables(first, second).collect())
    assert found == [("first", '{"a":7,"b":"y"}'), ("first", '{"b":"5"}'), ("second", '{"a":5}')]
    assert checks.diff_tables(first, first).count() == 0
