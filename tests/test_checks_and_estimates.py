"""Checks find what is wrong, keys stay with their members, estimates keep their bounds."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import types as T

from transit_dwh.functions.columns import END_OF_TIME, rows_mark
from transit_dwh.operators import checks, dimensions, marts
from transit_dwh.plans import reports
from transit_dwh.plans.model import TransitModel
from transit_dwh.schemas import WAREHOUSE_SCHEMAS

JAN, FEB, MAR = (dt.datetime(2024, m, 1) for m in (1, 2, 3))


def test_every_integrity_rule_counts_its_violations(spark):
    values = {T.LongType: 5, T.StringType: "x", T.TimestampType: JAN, T.DateType: JAN.date(), T.BooleanType: True}
    tables = {}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        open_schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        # facts refer to keys that no dimension has
        row = [values.get(type(f.dataType)) for f in schema.fields]
        if name.startswith("fact"):
            row = [9 if v == 5 else v for v in row]
        tables[name] = spark.createDataFrame([row, row, [None] * len(row)], open_schema)
    found = {r.check_name: r.violations for r in checks.integrity_report(tables).collect()}
    assert len(found) > 30
    assert found == {name: 1 if name.endswith("not null") else 2 for name in found}


def test_every_history_rule_finds_its_violation(spark):
    rows = [
        (1, JAN, FEB, False),
        (2, JAN, END_OF_TIME, True), (2, FEB, END_OF_TIME, True),
        (3, JAN, FEB, False), (3, MAR, END_OF_TIME, True),
        (4, JAN, JAN, False), (4, JAN, END_OF_TIME, True),
        (5, JAN, END_OF_TIME, False),
        (6, JAN, FEB, True),
        (7, JAN, FEB, False), (7, FEB, END_OF_TIME, True),
    ]
    dim = spark.createDataFrame(rows, "route_id_nk long, valid_from timestamp, valid_to timestamp, is_current boolean")
    found = sorted((r.route_id_nk, r.violation) for r in checks.route_history_violations(dim).collect())
    assert found == [
        (1, "no_current"), (2, "overlap"), (2, "several_current"), (3, "gap"), (4, "empty_interval"),
        (5, "no_current"), (5, "open_not_current"), (6, "closed_current"),
    ]


def test_riders_keep_their_keys_when_the_snapshot_changes(spark):
    schema = "user_id long, name string, email string, city string, created_at timestamp"
    first = dimensions.rider_dimension(spark.createDataFrame([(i, "n", None, "a", JAN) for i in (3, 5, 8)], schema))
    changed = spark.createDataFrame([(8, "n", None, "b", JAN), (4, "n", None, "a", JAN), (3, "n", None, "a", JAN)], schema)
    second = dimensions.rider_dimension(changed, first)
    assert sorted((r.user_id_nk, r.user_sk, r.city) for r in second.collect()) == [(3, 1, "a"), (4, 4, "a"), (8, 3, "b")]


def _near_rank(values, q, answer):
    """Whether answer occurs and lies within 1 % of the ranks of the exact quantile."""
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == answer]
    exact, slack = math.ceil(q * len(values)), 0.01 * len(values)
    return bool(ranks) and ranks[0] - slack <= exact <= ranks[-1] + slack


def test_estimates_keep_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    model = TransitModel(spark, root)
    riders, durations, speeds = defaultdict(set), defaultdict(list), defaultdict(list)
    for r in model.trips.select("route_id", "ride_date", "user_id", "ride_duration_sec").collect():
        riders[r.route_id, r.ride_date].add(r.user_id)
        if r.ride_duration_sec is not None:
            durations[r.route_id].append(r.ride_duration_sec)
    for r in model.events.where("speed_kmh is not null and route_number is not null").collect():
        speeds[r.route_number].append(r.speed_kmh)

    estimates = {(r.route_id, r.ride_date): r.riders_estimate for r in reports.approx_distinct_riders_by_route_day(spark, root).collect()}
    assert estimates.keys() == riders.keys()
    assert all(e >= 1 and abs(e - len(riders[k])) <= 0.3 * len(riders[k]) for k, e in estimates.items())
    rows = reports.approx_ride_duration_quantiles(spark, root).collect()
    assert {r.route_id: r.rides for r in rows} == {k: len(v) for k, v in durations.items()}
    assert all(_near_rank(durations[r.route_id], q, x) for r in rows for q, x in ((0.5, r.p50_sec), (0.9, r.p90_sec), (0.99, r.p99_sec)))
    rows = reports.approx_speed_quantiles_by_route(spark, root).collect()
    assert {r.route_number: r.events for r in rows} == {k: len(v) for k, v in speeds.items()}
    assert all(_near_rank(speeds[r.route_number], q, x) for r in rows for q, x in ((0.5, r.p50_kmh), (0.9, r.p90_kmh)))


def test_revenue_needs_no_vehicles(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    for name in ("riders", "route_snapshots", "rides"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    assert sorted(reports.revenue_by_route_day(spark, scratch_dir).collect()) == sorted(
        marts.revenue_by_route_day(TransitModel(spark, source).star).collect())


def test_a_key_and_all_its_references_are_checked_in_one_aggregation(spark):
    tables = {
        "dim": spark.createDataFrame([(1,), (1,), (2,), (None,)], "sk long"),
        "fact": spark.createDataFrame([(1, 3), (1, None), (4, 3), (None, 2)], "a long, b long"),
    }
    report = checks.violations_of_key(tables, "dim", "sk", [("fact", "a"), ("fact", "b")])
    assert {r.check_name: r.violations for r in report.collect()} == {
        "dim.sk unique": 2, "fact.a references dim.sk": 1, "fact.b references dim.sk": 2,
    }
    stored = {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    assert "Join" not in checks.integrity_report(stored)._jdf.queryExecution().analyzed().toString()


def test_marks_tell_rows_apart_by_sums_of_whole_numbers(spark):
    mark = lambda values: spark.createDataFrame([(v,) for v in values], "v long").agg(rows_mark(["v"]))
    text = lambda values: mark(values).first()[0]
    assert text([1, 2, None]) == text([None, 2, 1])
    assert len({text(v) for v in ([1, 2], [1, 2, 2], [1, 3], [None, 2], [])}) == 5
    assert "decimal" not in mark([1])._jdf.queryExecution().analyzed().toString()
