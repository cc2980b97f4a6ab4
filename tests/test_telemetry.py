"""Telemetry typing, five-minute windows and service sessions on small made-up messages."""

import datetime as dt
import json

from transit_dwh.functions import messages
from transit_dwh.operators import telemetry

# Made-up telemetry messages for the tests.
def _payload(event_id, t, speed, passengers, vehicle=8123, route="N7"):
    return json.dumps(
        {
            "event_id": event_id,
            "vehicle_id": vehicle,
            "route_number": route,
            "event_time": t,
            "coordinates": {"latitude": -12.25, "longitude": 130.5},
            "speed_kmh": speed,
            "passengers_estimated": passengers,
        }
    )


def _raw(spark, payloads):
    rows = [(0, i, dt.datetime(2024, 11, 25, 11, 0), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, received_at timestamp, payload string")


def test_windows_golden(spark):
    payloads = [
        _payload("a", "2024-11-25T10:00:00Z", 40.00, 10),
        _payload("b", "2024-11-25T10:02:10Z", 45.50, 20),
        _payload("c", "2024-11-25T10:04:59Z", 50.00, 25),
        _payload("d", "2024-11-25T10:05:00Z", 30.00, 5),
        "{oops",
    ]
    typed = messages.typed_messages(_raw(spark, payloads))
    assert [r.reason for r in messages.malformed(typed).collect()] == ["not_json"]
    wins = telemetry.window_stats(telemetry.unique_events(messages.well_formed(typed)))
    got = [
        (r.window_start.minute, float(r.avg_speed_kmh), float(r.max_speed_kmh), float(r.avg_passengers_estimated),
         r.events_count)
        for r in wins.orderBy("window_start").collect()
    ]
    assert got == [(0, 45.17, 50.0, 18.33, 3), (5, 30.0, 30.0, 5.0, 1)]


def test_message_reasons(spark):
    good = json.loads(_payload("e", "2024-11-25T10:00:00Z", 1.5, 3))
    cases = {
        None: "not_json",
        json.dumps(good) + " and more": "not_json",
        json.dumps(good) + " " + json.dumps(good): "not_json",
        json.dumps(good) + ", " + json.dumps(good): "not_json",
        json.dumps(good) + "] [": "not_json",
        json.dumps(good) + "} {": "not_json",
        json.dumps(good)[:-1] + ', "diag": 1, "diag": 2}': None,
        "[1, 2]": "not_json",
        json.dumps({k: v for k, v in good.items() if k != "vehicle_id"}): "missing_field",
        json.dumps({**good, "event_time": None}): "missing_field",
        json.dumps({**good, "speed_kmh": "n/a"}): "bad_value",
        json.dumps({**good, "event_time": "2024-11-25 10:00:00"}): "bad_value",
        json.dumps({**good, "vehicle_id": "8123"}): "bad_value",
        json.dumps({**good, "passengers_estimated": 2.5}): "bad_value",
        json.dumps({**good, "route_number": None, "diag": "x" * 5000}): None,
    }
    typed = messages.typed_messages(_raw(spark, list(cases)))
    got = {r.payload: r.reason for r in typed.select("payload", "reason").collect()}
    assert got == cases


def _brute_sessions(times, gap):
    sessions, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is None or (t - last).total_seconds() >= gap:
            if start is not None:
                sessions.append((start, last, n))
            start, n = t, 0
        last, n = t, n + 1
    sessions.append((start, last, n))
    return sessions


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 11, 25, 9, 50)
    offsets = [0, 5, 300, 899, 1500, 2099, 2700, 3599, 3600, 4300, 9000, 9599, 10199, 14000]
    times = [base + dt.timedelta(seconds=s) for s in offsets]
    rows = [(101, f"e{i}", t, None) for i, t in enumerate(times)]
    rows.append((102, "lone", base, None))
    events = spark.createDataFrame(rows, "vehicle_id long, event_id string, event_time timestamp, speed_kmh decimal(6,2)")
    got = sorted(
        (r.session_start, r.session_end, r.events_count)
        for r in telemetry.service_sessions(events).where("vehicle_id = 101").collect()
    )
    assert got == _brute_sessions(times, 600)


def test_fields_of_a_message_are_read_in_one_go(spark):
    plan = messages.typed_messages(_raw(spark, ["{}"]))._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_variant_get") == 1
