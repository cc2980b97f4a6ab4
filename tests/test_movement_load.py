"""The stored telemetry fact over several runs."""

import datetime as dt
import json

import pytest

from transit_dwh.plans.load import QUARANTINE_SCHEMAS, run_batch_load
from transit_dwh.plans.model import TransitModel
from transit_dwh.plans.movement_load import (
    NIGHTLY_SCHEMAS, movement_with_nights, publish_dimensions, run_movement_load, run_nightly_movement_load,
)
from transit_dwh.sources.warehouse import Warehouse

NOON = dt.datetime(2024, 11, 26, 12, 0)
MESSAGES = "kafka_partition int, kafka_offset long, received_at timestamp, payload string"


def _message(offset, vehicle, minute, speed, route="N7"):
    # Made up for the test.
    event = {"event_id": f"e{offset}", "vehicle_id": vehicle, "route_number": route, "speed_kmh": speed,
             "event_time": f"2024-11-26T12:{minute:02}:00Z"}
    return (0, offset, NOON + dt.timedelta(hours=1), json.dumps(event))


@pytest.fixture()
def raw(spark, scratch_dir):
    tables = {
        "vehicles": ([(7, 1, "p", 40), (8, 1, "q", 50)], "vehicle_id long, route_id long, license_plate string, capacity int"),
        "route_snapshots": (
            [(1, dt.datetime(2024, 1, 1), "N7", "bus", 30)],
            "route_id long, extracted_at timestamp, route_number string, vehicle_type string, base_fare int"),
        "riders": ([], "user_id long, name string, email string, city string, created_at timestamp"),
        "rides": ([], "ride_id string, user_id long, route_id long, vehicle_id long, start_time timestamp, "
                      "end_time timestamp, fare_amount decimal(10,2), ride_duration_sec int"),
        "payments": ([], "payment_id string, ride_id string, user_id long, amount decimal(10,2), "
                         "payment_method string, status string, created_at timestamp"),
        "position_messages": ([_message(1, 7, 1, 10), _message(2, 8, 2, 20), _message(3, 9, 3, 30)], MESSAGES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    return f"{scratch_dir}/raw"


def test_windows_are_stored_once_and_keep_their_ids(spark, raw, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", QUARANTINE_SCHEMAS)
    with pytest.raises(ValueError):
        run_movement_load(TransitModel(spark, raw), wh)
    publish_dimensions(TransitModel(spark, raw), wh)

    def load():
        run_movement_load(TransitModel(spark, raw), wh)
        fact = wh.read("fact_vehicle_movement").collect()
        return {r.id: (r.vehicle_sk, r.time_sk, float(r.avg_speed_kmh), r.events_count) for r in fact}

    first = load()
    assert sorted(first.values()) == [(1, 20241126120000, 10.0, 1), (2, 20241126120000, 20.0, 1)]
    assert [(r.vehicle_id, r.reason) for r in wh.read("movement_quarantine").collect()] == [(9, "unknown_vehicle")]
    calendar = wh.latest().paths["dim_datetime"]
    assert load() == first and wh.latest().paths["dim_datetime"] == calendar

    # a late event revises its window and another opens a new one
    late = [_message(4, 7, 4, 30), _message(5, 7, 6, 50)]
    spark.createDataFrame(late, MESSAGES).write.mode("append").parquet(f"{raw}/position_messages.parquet")
    second = load()
    mine = next(i for i, row in first.items() if row[0] == 1)
    assert second.pop(mine) == (1, 20241126120000, 20.0, 2)
    assert second.pop(max(second)) == (1, 20241126120500, 50.0, 1)
    assert second.items() <= first.items()
    assert wh.read("dim_datetime").count() == 2

    # the nightly load keeps the fact, and a departed vehicle that it refers to
    spark.createDataFrame([(8, 1, "q", 50)], "vehicle_id long, route_id long, license_plate string, capacity int").write.mode(
        "overwrite").parquet(f"{raw}/vehicles.parquet")
    before = wh.read("fact_vehicle_movement").collect()
    run_batch_load(spark, raw, wh.root, dt.datetime(2025, 1, 2))
    assert sorted(wh.read("fact_vehicle_movement").collect()) == sorted(before)
    assert sorted(r.vehicle_id_nk for r in wh.read("dim_vehicle").collect()) == [7, 8]
    assert wh.read("movement_quarantine").count() == 1


def test_a_later_night_revises_a_window_and_counts_no_event_twice(spark, raw, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", QUARANTINE_SCHEMAS | NIGHTLY_SCHEMAS)
    publish_dimensions(TransitModel(spark, raw), wh)
    first = [_message(1, 7, 1, 10), _message(2, 8, 2, 20)]
    repeated, late, new = _message(1, 7, 3, 99), _message(4, 7, 4, 30), _message(5, 7, 6, 50)
    second = [(0, offset + 10, at + dt.timedelta(days=1), text) for _, offset, at, text in (repeated, late, new)]

    def load(rows):
        night = {"position_messages": spark.createDataFrame(rows, MESSAGES)}
        return run_nightly_movement_load(TransitModel(spark, raw, extracts=night), wh)

    assert load(first) and load(second)
    rows = {(r.vehicle_id, r.window_start.minute): r for r in movement_with_nights(wh).collect()}
    assert {k: (float(r.avg_speed_kmh), r.events_count, r.first_night.day, r.last_night.day) for k, r in rows.items()} == {
        (7, 0): (20.0, 2, 26, 27), (7, 5): (50.0, 1, 27, 27), (8, 0): (20.0, 1, 26, 26)}
    assert rows[7, 5].id > max(rows[7, 0].id, rows[8, 0].id)
    run = wh.latest().run_id
    assert not load(second) and wh.latest().run_id == run


def test_a_night_writes_only_the_days_of_its_events(spark, raw, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", QUARANTINE_SCHEMAS | NIGHTLY_SCHEMAS)
    publish_dimensions(TransitModel(spark, raw), wh)

    def load(*rows):
        night = {"position_messages": spark.createDataFrame(rows, MESSAGES)}
        assert run_nightly_movement_load(TransitModel(spark, raw, extracts=night), wh)
        folders = {t: {p.rsplit("=", 1)[1]: p for p in wh.latest().paths[t]} for t in ("fact_vehicle_movement", "window_sums")}
        return folders, {(r.vehicle_sk, r.time_sk): r.id for r in wh.read("fact_vehicle_movement").collect()}

    other_day = (0, 3, NOON + dt.timedelta(days=1), _message(3, 7, 1, 30)[3].replace("2024-11-26T", "2024-11-27T"))
    before, ids = load(_message(1, 7, 1, 10), _message(2, 8, 2, 20), other_day)
    after, new_ids = load(_message(4, 7, 9, 40))
    for table in before:
        assert before[table].keys() == after[table].keys() == {"2024-11-26", "2024-11-27"}
        assert {day for day in before[table] if before[table][day] != after[table][day]} == {"2024-11-26"}
    assert ids.items() < new_ids.items() and len(new_ids) == 4
