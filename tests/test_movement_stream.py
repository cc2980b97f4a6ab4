"""The telemetry window stream against wrong clocks, copies and restarts."""

import datetime as dt
import json

import pytest

from transit_dwh.streaming import positions
from transit_dwh.streaming.positions import (
    live_position_table, read_movement_windows, start_live_positions, start_movement_stream,
)

SCHEMA = "kafka_partition int, kafka_offset long, received_at timestamp, payload string"
NOON = dt.datetime(2024, 11, 26, 12, 0)


def _message(offset, event_id, event_time, received_at, speed):
    # Made up for the test.
    payload = {"event_id": event_id, "vehicle_id": 8123, "event_time": event_time.strftime("%Y-%m-%dT%H:%M:%SZ"), "speed_kmh": speed}
    return (0, offset, received_at, json.dumps(payload))


@pytest.mark.parametrize("merged", [50, 2])
def test_future_events_copies_and_restarts_do_not_change_windows(spark, scratch_dir, merged, monkeypatch):
    monkeypatch.setattr(positions, "MERGED_BATCHES", merged)
    minute = dt.timedelta(minutes=1)
    batches = [
        [
            _message(1, "a", NOON, NOON + minute, 10),
            _message(2, "wrong clock", NOON + dt.timedelta(days=400), NOON + minute, 99),
            # copies that disagree: the one received first counts
            _message(4, "b", NOON + minute, NOON + 3 * minute, 70),
            _message(3, "b", NOON + minute, NOON + 2 * minute, 20),
        ],
        [_message(5, "c", NOON + 2 * minute, NOON + 4 * minute, 30), _message(6, "late", NOON, NOON + 11 * minute, 90)],
        [_message(7, "a", NOON + 60 * minute, NOON + 61 * minute, 80), _message(8, "d", NOON + 61 * minute, NOON + 62 * minute, 40)],
    ]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/in/{number}")
        source = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/in/*")
        start_movement_stream(source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    rows = read_movement_windows(spark, f"{scratch_dir}/out").orderBy("window_start").collect()
    assert [(r.window_start, r.events_count, float(r.avg_speed_kmh)) for r in rows] == [
        (NOON, 3, 20.0), (NOON + 60 * minute, 1, 40.0), (NOON + dt.timedelta(days=400), 1, 99.0),
    ]
    # reading touches stored sums only
    files = read_movement_windows(spark, f"{scratch_dir}/out").inputFiles()
    assert files and all("_sums/" in name for name in files)


def test_live_positions_follow_the_latest_event_over_restarts(spark, scratch_dir):
    def located(offset, minute, received, latitude, route=None):
        # Made up for the test.
        payload = {"event_id": f"p{offset}", "vehicle_id": 8123, "route_number": route, "speed_kmh": 10,
                   "event_time": (NOON + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                   "coordinates": {"latitude": latitude, "longitude": 2}}
        return (0, offset, NOON + dt.timedelta(minutes=received), json.dumps(payload))

    batches = [
        ([located(1, 1, 2, 10, "N7"), located(2, 60, 3, 99)], 10),  # the second has a wrong clock
        ([located(3, 0, 90, 11)], 10),  # late
        ([located(5, 5, 7, 13), located(4, 5, 6, 12)], 12),  # two at once: the one received first
    ]
    for number, (rows, latitude) in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/in/{number}")
        source = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/in/*")
        start_live_positions(source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        (row,) = live_position_table(spark, f"{scratch_dir}/out").read("live_positions").collect()
        assert row.latitude == latitude
    assert row.route_number is None
