"""Surrogate keys and the type 2 route history."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transit_dwh.functions.columns import END_OF_TIME, START_OF_TIME
from transit_dwh.operators import scd
from transit_dwh.operators.checks import route_history_violations
from transit_dwh.operators.keys import assign_surrogate_keys
from transit_dwh.session import cut_lineage

SCHEMA = "route_id long, route_number string, vehicle_type string, base_fare decimal(10,2)"
SPRING, SUMMER = dt.datetime(2023, 3, 5), dt.datetime(2023, 7, 9, 4, 30)

# What a second extract does to a route: the route before, after, and the versions that follow.
CHANGES = {
    "fare rises": (("K2", "trolley", "1.90"), ("K2", "trolley", "2.15"), 2),
    "fare gets unknown": (("K3", "ferry", "4.00"), ("K3", "ferry", None), 2),
    "fare gets known": (("K4", "ferry", None), ("K4", "ferry", "3.10"), 2),
    "fare stays unknown": (("K5", "cable", None), ("K5", "cable", None), 1),
    "type gets unknown": (("K6", "cable", "0.80"), ("K6", None, "0.80"), 2),
    "number changes case": (("k7x", "ferry", "2.20"), ("K7X", "ferry", "2.20"), 2),
    "number gains a space": (("K8", "ferry", "2.20"), ("K8 ", "ferry", "2.20"), 2),
    "nothing changes": (("K9", None, "1.05"), ("K9", None, "1.05"), 1),
    "route is missing": (("L1", "trolley", "1.90"), None, 1),
    "route is first seen": (None, ("L2", "trolley", "1.75"), 1),
}


@pytest.mark.parametrize("ordered", [True, False])
def test_keys_are_dense_and_unique(spark, ordered):
    ids = random.Random(7).sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "nk long").repartition(5)
    keyed = assign_surrogate_keys(df, "sk", ["nk"], floor=100, buckets=16, ordered=ordered)
    rows = keyed.collect()
    assert sorted(r.sk for r in rows) == list(range(101, 101 + len(ids)))
    if ordered:
        expect = df.select("nk", (F.row_number().over(Window.orderBy("nk")) + 100).alias("sk"))
        assert sorted(rows) == sorted(expect.collect())


def _extract(spark, rows):
    return spark.createDataFrame([(i, n, t, fare and Decimal(fare)) for i, (n, t, fare) in rows.items()], SCHEMA)


def _versions(dim):
    found = {}
    for r in sorted(dim.collect(), key=lambda r: (r.route_id_nk, r.valid_from)):
        found.setdefault(r.route_id_nk, []).append(r)
    return found


@pytest.fixture(scope="module")
def histories(spark):
    before = {i: c[0] for i, c in enumerate(CHANGES.values()) if c[0]}
    after = {i: c[1] for i, c in enumerate(CHANGES.values()) if c[1]}
    first = cut_lineage(scd.scd2_apply(None, _extract(spark, before), SPRING).dimension)
    return first, cut_lineage(scd.scd2_apply(first, _extract(spark, after), SUMMER).dimension), after


@pytest.mark.parametrize("number, change", list(enumerate(CHANGES)))
def test_versions_after_a_change(histories, number, change):
    before, after, versions = CHANGES[change]
    found = _versions(histories[1])[number]
    values = [(r.route_number, r.vehicle_type, r.base_fare and str(r.base_fare)) for r in found]
    assert values == ([before, after] if versions == 2 else [before or after])
    edges = [START_OF_TIME, *([SUMMER] if versions == 2 else []), END_OF_TIME]
    assert [(r.valid_from, r.valid_to) for r in found] == list(zip(edges, edges[1:]))
    assert [r.is_current for r in found] == [False, True][-versions:]


def test_stored_versions_keep_their_keys(histories):
    old, new = ({(r.route_id_nk, r.valid_from): r.route_sk for r in dim.collect()} for dim in histories[:2])
    assert old.items() <= new.items() and len(set(new.values())) == len(new)
    assert min(new[k] for k in new.keys() - old.keys()) > max(old.values())
    assert route_history_violations(histories[1]).count() == 0


def test_an_extract_applied_again_adds_nothing(spark, histories):
    again = scd.scd2_apply(histories[1], _extract(spark, histories[2]), SUMMER + dt.timedelta(days=3)).dimension
    assert _versions(again) == _versions(histories[1])


def test_a_change_before_the_current_version_fails(spark, histories):
    with pytest.raises(scd.HistoryOrderError):
        scd.scd2_apply(histories[1], _extract(spark, {0: ("K2", "trolley", "9.99")}), SUMMER - dt.timedelta(days=1))


def test_series_equals_one_by_one(spark):
    rng = random.Random(3)
    rows = []
    for month in range(1, 7):
        for route in range(1, 9):
            if rng.random() < 0.8:
                rows.append((route, dt.datetime(2024, month, 1, 2), str(route), rng.choice(["bus", "tram", None]),
                             rng.choice([40, 45, None])))
    snaps = spark.createDataFrame(
        rows, "route_id long, extracted_at timestamp, route_number string, vehicle_type string, base_fare int"
    ).withColumn("base_fare", F.col("base_fare").cast("decimal(10,2)"))
    series = scd.scd2_apply_series(snaps).dimension
    dim = None
    for month in range(1, 7):
        ts = dt.datetime(2024, month, 1, 2)
        one = snaps.where(F.col("extracted_at") == F.lit(ts)).drop("extracted_at")
        # each applied snapshot is stored before the next one, as the load does
        dim = cut_lineage(scd.scd2_apply(dim, one, ts).dimension)
    cols = ["route_id_nk", "route_number", "vehicle_type", "base_fare", "valid_from", "valid_to", "is_current"]
    assert sorted(series.select(cols).collect(), key=repr) == sorted(dim.select(cols).collect(), key=repr)
    assert route_history_violations(series).count() == 0
