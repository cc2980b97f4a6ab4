"""The nightly batch load: extracts in, a consistent published warehouse out.

Steps, each a distributed DataFrame job:

1. read and clean the five batch extracts (declared schemas, try-cast, dedup);
2. type 1 rider and vehicle dimensions with stable surrogate keys (a member
   keeps its key, new members get keys above the highest ever issued);
3. type 2 route dimension from the monthly extracts not applied yet, in
   extract order (set-based, see :mod:`transit_dwh.operators.scd`); an extract
   that would change the history already applied fails the load;
4. calendar instants not stored yet are appended (stored rows never change);
5. ride and payment facts keyed against the dimensions just written;
   unkeyable rows go to quarantine tables (or fail the load on request); days
   whose rows are those of the previous run keep their folders;
6. key, not-null and foreign-key checks over the new tables;
7. publish every table together by appending the run's manifest.

A failure at any step leaves the previous run published. Telemetry facts are
carried forward untouched. Re-running with the same extracts and run time
publishes the same rows and keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.operators import calendar, checks, dimensions, facts, scd
from transit_dwh.plans.model import TransitModel
from transit_dwh.schemas import MOVEMENT_QUARANTINE, PAYMENT_QUARANTINE, RIDE_QUARANTINE
from transit_dwh.sources.warehouse import Published, Warehouse

QUARANTINE_SCHEMAS = {
    "ride_quarantine": RIDE_QUARANTINE,
    "payment_quarantine": PAYMENT_QUARANTINE,
    "movement_quarantine": MOVEMENT_QUARANTINE,
}
# What the ride fact takes from the dimensions.
RIDE_KEYS = ["user_sk", "route_sk", "vehicle_sk"]
PUBLISHED_TABLES = [
    "dim_datetime", "dim_user", "dim_route", "dim_vehicle", "fact_ride", "fact_payment",
    "ride_quarantine", "payment_quarantine",
]


class LoadCheckError(RuntimeError):
    """The new warehouse broke an integrity rule; nothing was published."""


class OrphanRowsError(RuntimeError):
    """Rows could not be keyed and the load was asked to fail on them."""


def _mark(marks: dict[str, str], name: str, default: int = 0) -> int:
    return int(marks.get(name, default))


def run_batch_load(
    spark: SparkSession,
    raw_root: str,
    warehouse_root: str,
    run_ts: dt.datetime | None = None,
    on_orphan: str = "quarantine",
    extracts: dict[str, DataFrame] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the warehouse from the extracts below ``raw_root``; returns published row counts.

    ``extracts`` replaces some of them (see :class:`TransitModel`). ``warehouse``
    is the object to write through, if more is to be done with what it wrote.
    """
    if on_orphan not in ("quarantine", "fail"):
        raise ValueError("on_orphan must be 'quarantine' or 'fail'")
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    model = TransitModel(spark, raw_root, run_ts, extracts)
    wh = warehouse or Warehouse(spark, warehouse_root, QUARANTINE_SCHEMAS)
    prev = wh.init_schema(run_ts, write_empty=False)
    run_id = prev.run_id + 1
    marks = dict(prev.marks)
    paths: dict[str, list[str]] = {}

    # type 1 dimensions
    prev_user = wh.read("dim_user", prev)
    user_floor = max(_mark(marks, "user_sk"), int(prev_user.agg(F.max("user_sk")).first()[0] or 0))
    dim_user = dimensions.rider_dimension(model.riders, prev_user, key_floor=user_floor)
    paths["dim_user"] = [wh.write("dim_user", dim_user, run_id)]

    prev_vehicle = wh.read("dim_vehicle", prev)
    vehicle_floor = max(_mark(marks, "vehicle_sk"), int(prev_vehicle.agg(F.max("vehicle_sk")).first()[0] or 0))
    movement = wh.read("fact_vehicle_movement", prev)
    dim_vehicle = dimensions.vehicle_dimension(
        model.vehicles, prev_vehicle, key_floor=vehicle_floor, movement_fact=movement
    )
    paths["dim_vehicle"] = [wh.write("dim_vehicle", dim_vehicle, run_id)]

    # type 2 routes: only extracts newer than the last one applied
    prev_route = wh.read("dim_route", prev)
    applied = marks.get("routes_applied_through")
    applied_ts = dt.datetime.fromisoformat(applied) if applied else None
    has_routes = prev_route.limit(1).count() > 0
    if has_routes and applied_ts is not None:
        late = scd.late_changes(model.route_snapshots, prev_route, applied_ts)
        if found := late.limit(1).collect():
            raise scd.HistoryOrderError(
                f"the extract of {found[0]['extracted_at']} changes route {found[0]['route_id']}, "
                f"but the history is already applied through {applied_ts}"
            )
    result = scd.scd2_apply_series(
        model.route_snapshots,
        prev_route if has_routes else None,
        applied_through=applied_ts,
        key_floor=_mark(marks, "route_sk"),
    )
    paths["dim_route"] = [wh.write("dim_route", result.dimension, run_id)]
    newest = model.route_snapshots.agg(F.max("extracted_at")).first()[0]
    if newest is not None and (applied_ts is None or newest > applied_ts):
        applied_ts = newest

    # facts keyed against the dimensions as written
    written = PendingTables(wh, paths)
    d_user, d_route, d_vehicle = written("dim_user"), written("dim_route"), written("dim_vehicle")
    keyed = facts.key_rides(model.rides, d_user, d_route, d_vehicle).select(*model.rides.columns, *RIDE_KEYS).persist()
    keyed_pay = facts.key_payments(model.payments, d_user).persist()
    try:
        ride_q = facts.ride_quarantine(keyed)
        pay_q = facts.payment_quarantine(keyed_pay)
        if on_orphan == "fail":
            bad = ride_q.limit(1).count() + pay_q.limit(1).count()
            if bad:
                raise OrphanRowsError("rides or payments reference unknown riders or routes")
        # calendar: append unseen instants only; every clean ride and payment is among the keyed ones
        instants = calendar.all_instants(model.riders, keyed, keyed_pay)
        fresh = calendar.new_instants(wh.read("dim_datetime", prev), instants).persist()
        paths["dim_datetime"] = list(prev.paths["dim_datetime"])
        if not fresh.isEmpty():
            paths["dim_datetime"].append(wh.write("dim_datetime", calendar.calendar_rows(fresh), run_id))
        fresh.unpersist()
        paths["fact_ride"], ride_days = wh.replace_changed_days("fact_ride", facts.ride_fact(keyed, run_ts), prev, run_id)
        paths["fact_payment"], paid_days = wh.replace_changed_days(
            "fact_payment", facts.payment_fact(keyed_pay, run_ts), prev, run_id
        )
        paths["day_marks"] = [wh.write("day_marks", ride_days.union(paid_days).coalesce(1), run_id)]
        paths["ride_quarantine"] = [wh.write("ride_quarantine", ride_q, run_id)]
        paths["payment_quarantine"] = [wh.write("payment_quarantine", pay_q, run_id)]
    finally:
        keyed.unpersist()
        keyed_pay.unpersist()
    for name in ("fact_vehicle_movement", "movement_quarantine"):
        paths[name] = list(prev.paths.get(name, []))

    tables = checked_tables(written)

    new_marks = {
        "user_sk": str(max(user_floor, _max(tables["dim_user"], "user_sk"))),
        "vehicle_sk": str(max(vehicle_floor, _max(tables["dim_vehicle"], "vehicle_sk"))),
        "route_sk": str(max(_mark(marks, "route_sk"), _max(tables["dim_route"], "route_sk"))),
        "movement_id": str(_mark(marks, "movement_id")),
    }
    if applied_ts is not None:
        new_marks["routes_applied_through"] = applied_ts.isoformat(sep=" ")
    wh.publish(run_id, run_ts, paths, new_marks)
    return published_counts(spark, warehouse_root)


def checked_tables(written: PendingTables) -> dict[str, DataFrame]:
    """The tables about to be published, after their keys, required values and references were checked."""
    core = ["dim_datetime", "dim_user", "dim_route", "dim_vehicle", "fact_ride", "fact_payment"]
    tables = {name: written(name) for name in core}
    failed = checks.integrity_report(tables).where(F.col("violations") > 0).collect()
    if failed:
        raise LoadCheckError("; ".join(f"{r['check_name']}: {r['violations']}" for r in failed))
    return tables


def load_rider_dimension(model: TransitModel, wh: Warehouse) -> None:
    """Bring the stored rider dimension alone up to date with the extract of ``model``."""
    prev = wh.init_schema(model.run_ts, write_empty=False)
    stored = wh.read("dim_user", prev)
    floor = max(_mark(prev.marks, "user_sk"), _max(stored, "user_sk"))
    path = wh.write("dim_user", dimensions.rider_dimension(model.riders, stored, floor), prev.run_id + 1)
    highest = max(floor, _max(wh.read_paths("dim_user", [path]), "user_sk"))
    wh.publish(prev.run_id + 1, model.run_ts, prev.paths | {"dim_user": [path]}, prev.marks | {"user_sk": str(highest)})


def _max(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


class PendingTables:
    """Read tables from a set of paths that is not published yet."""

    def __init__(self, wh: Warehouse, paths: dict[str, list[str]]):
        self.wh = wh
        self.paths = paths

    def __call__(self, table: str) -> DataFrame:
        return self.wh.read(table, Published(run_id=-1, run_ts=None, paths=self.paths))


def published_tables(spark: SparkSession, warehouse_root: str, names=PUBLISHED_TABLES) -> dict[str, DataFrame]:
    wh = Warehouse(spark, warehouse_root, QUARANTINE_SCHEMAS)
    pub = wh.latest()
    return {name: wh.read(name, pub) for name in names}


def published_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Row count of every published table of the latest run."""
    return checks.table_counts(published_tables(spark, warehouse_root))


def published_rides(
    spark: SparkSession, warehouse_root: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Ride rows of the latest run for the analyses in :mod:`transit_dwh.operators.marts`.

    Only the folders of rides that start from ``first_day`` to ``last_day`` are read.
    """
    tables = published_tables(spark, warehouse_root, ["fact_ride", "dim_user", "dim_route", "dim_vehicle"])
    rides = tables.pop("fact_ride")
    if first_day is not None:
        rides = rides.where(F.col("start_date") >= F.lit(first_day))
    if last_day is not None:
        rides = rides.where(F.col("start_date") <= F.lit(last_day))
    return facts.star_join(rides, **tables)
