"""Transfers, medians of large groups and the demand forecast. All rides are made up for the tests."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from transit_dwh.operators import flows, forecast

RIDES = "user_id long, ride_id string, route_id long, start_time timestamp, end_time timestamp"


def test_medians_match_whether_or_not_a_group_is_split(spark):
    rng = random.Random(1)
    groups = {g: [rng.randrange(10 ** rng.randrange(1, 5)) for _ in range(n)] for g, n in enumerate([1, 2, 3, 40, 401])}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v long")
    for width in (1, 7, 100_000):
        found = {r.g: r.median for r in flows.grouped_median(rows, ["g"], "v", width).collect()}
        assert found == {g: statistics.median(values) for g, values in groups.items()}


def test_transfers_cross_midnight_and_need_consecutive_rides(spark):
    at = lambda day, hour, minute: dt.datetime(2023, 3, day, hour, minute)
    rows = [
        (1, "a", 10, at(1, 23, 0), at(1, 23, 50)), (1, "b", 20, at(2, 0, 20), at(2, 0, 40)),  # 30 minutes, past midnight
        (1, "c", 20, at(2, 0, 45), at(2, 1, 0)), (1, "d", 10, at(2, 1, 31), None),  # same route, then a minute too late
        (2, "a", 10, at(1, 8, 0), at(1, 8, 10)), (2, "b", 30, at(1, 8, 5), None), (2, "c", 20, at(1, 8, 12), None),  # an open ride between
        (3, "a", 10, at(5, 9, 0), at(5, 9, 0)), (3, "b", 20, at(5, 9, 0), at(5, 9, 9)),  # the first takes no time
        (4, "a", 10, at(5, 9, 0), at(5, 9, 4)), (4, "b", 20, at(5, 9, 4), at(5, 9, 9)), (4, "c", 10, at(5, 9, 10), None),
    ]
    star = spark.createDataFrame(rows, RIDES).withColumn("ride_date", F.to_date("start_time"))
    found = sorted(tuple(r) for r in flows.route_transfers(star).collect())
    assert found == [(10, 20, 2, 2, 900.0), (20, 10, 1, 1, 60.0)]


def test_forecast_follows_past_weekdays_and_ignores_later_rides(spark):
    first = dt.date(2023, 6, 5)
    rng = random.Random(2)
    past = []
    for back in range(1, 141):
        day = first - dt.timedelta(days=back)
        rides = 2 if day.weekday() >= 5 else 10
        past += [(1, day)] * (rides + rng.randrange(-1, 2))
        past += [(2, day)] * (rides if back > 30 else 0)  # closed a month ago
    past.append((3, first - dt.timedelta(days=1)))
    later = [(1, first), (1, first), (4, first), (1, first + dt.timedelta(days=28))]
    run = lambda rows: {
        (r.route_id_nk, r.ride_date): (r.rides_forecast, r.rides_actual)
        for r in forecast.route_demand_forecast(spark.createDataFrame(rows, "route_id long, ride_date date"), first).collect()
    }
    before, after = run(past), run(past + later)
    assert len(before) == 3 * 28 and {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert after[1, first][1] == 2 and sum(v[1] for v in after.values()) == 2
    for (route, day), (expected, _) in before.items():
        if route == 1:
            assert abs(expected - (2 if day.weekday() >= 5 else 10)) < 1
        assert expected >= 0 and (route != 2 or expected == 0)
