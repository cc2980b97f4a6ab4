"""The telemetry load: five-minute windows keyed against the published dimensions.

A run takes every message delivered so far, so a late event revises its window,
and a window keeps the id it got first. Window starts are added to the calendar,
and windows without a known vehicle and exactly one route version are set aside.
All three tables are published together; a failure leaves the previous run.

``run_nightly_movement_load`` reaches the same fact from one night's messages at a
time. It remembers which events were counted and keeps sums per window, to which
a night adds. Only the days whose windows gain events are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.functions.columns import time_sk
from transit_dwh.operators import calendar, checks, telemetry
from transit_dwh.operators.keys import KEY_BUCKETS, assign_surrogate_keys, max_key
from transit_dwh.plans.load import LoadCheckError
from transit_dwh.plans.model import TransitModel
from transit_dwh.schemas import COUNTED_EVENTS, WINDOW_SUMS
from transit_dwh.session import cut_lineage
from transit_dwh.sources.warehouse import Warehouse

# What the load by nights stores beside the fact.
NIGHTLY_SCHEMAS = {"counted_events": COUNTED_EVENTS, "window_sums": WINDOW_SUMS}

# New windows numbered in one task.
WINDOWS_PER_BUCKET = 2_000_000


def publish_dimensions(model: TransitModel, wh: Warehouse) -> None:
    """Start a new warehouse with vehicles and routes alone, as far as the extracts go."""
    empty = wh.init_schema(model.run_ts, write_empty=False)
    paths = dict(empty.paths)
    paths["dim_vehicle"] = [wh.write("dim_vehicle", model.dim_vehicle, 1)]
    paths["dim_route"] = [wh.write("dim_route", model.dim_route, 1)]
    marks = {
        "vehicle_sk": str(max_key(wh.read_paths("dim_vehicle", paths["dim_vehicle"]), "vehicle_sk")),
        "route_sk": str(max_key(wh.read_paths("dim_route", paths["dim_route"]), "route_sk")),
    }
    newest = model.route_snapshots.agg(F.max("extracted_at")).first()[0]
    if newest is not None:
        marks["routes_applied_through"] = newest.isoformat(sep=" ")
    wh.publish(1, model.run_ts, paths, marks)


def append_instants(wh: Warehouse, instants: DataFrame, stored: list[str], run_id: int) -> list[str]:
    """Folders of the calendar after adding the instants it lacks; none is written for nothing."""
    fresh = calendar.new_instants(wh.read_paths("dim_datetime", stored), instants).persist()
    try:
        return stored if fresh.isEmpty() else [*stored, wh.write("dim_datetime", calendar.calendar_rows(fresh), run_id)]
    finally:
        fresh.unpersist()


def keyed_windows(rows: DataFrame, stored: DataFrame, dim_route: DataFrame, floor: int) -> DataFrame:
    """Movement rows with their ids: the stored one, or a new one above ``floor``.

    A stored window is recognised by vehicle, route number and start, because a
    later route extract can move it to another version of its route.
    """
    same = ["vehicle_sk", "route_number", "time_sk"]
    known = stored.join(dim_route.select("route_sk", "route_number"), "route_sk").select(*same, "id")
    matched = cut_lineage(rows.join(known, same, "left"))
    fresh = matched.where("id is null").drop("id")
    buckets = max(KEY_BUCKETS, fresh.count() // WINDOWS_PER_BUCKET)
    numbered = assign_surrogate_keys(fresh, "id", ["vehicle_sk", "route_sk", "time_sk"], floor, buckets, ordered=False)
    return matched.where("id is not null").unionByName(numbered)


def run_movement_load(model: TransitModel, wh: Warehouse, run_ts: dt.datetime | None = None) -> None:
    """Bring the stored telemetry fact up to date with the messages of ``model``.

    The warehouse must hold vehicles and routes (see :func:`publish_dimensions`
    and the nightly batch load).
    """
    publish_windows(model.windows, wh, run_ts or model.run_ts, {})


def publish_windows(
    windows: DataFrame, wh: Warehouse, run_ts: dt.datetime, also: dict[str, list[str]], days: list[dt.date] | None = None
) -> None:
    """Store the fact of these windows and publish it, together with the folders of ``also``.

    ``windows`` are all there are, or all of the given ``days``; other days then
    keep their folders.
    """
    prev = wh.latest()
    if prev is None or not prev.paths.get("dim_vehicle") or not prev.paths.get("dim_route"):
        raise ValueError("load vehicles and routes before the telemetry fact")
    run_id, paths, marks = prev.run_id + 1, prev.paths | also, dict(prev.marks)
    dim_route = wh.read("dim_route", prev)
    windows = cut_lineage(telemetry.resolve_windows(windows, wh.read("dim_vehicle", prev), dim_route))

    starts = windows.select(F.col("window_start").alias("ts"))
    paths["dim_datetime"] = append_instants(wh, starts, prev.paths.get("dim_datetime", []), run_id)

    def written(table: str, rows: DataFrame) -> list[str]:
        if days is None:
            return [wh.write(table, rows, run_id)]
        return wh.replace_days(table, rows, days, prev.paths.get(table, []), run_id)

    before = prev.paths.get("fact_vehicle_movement", [])
    stored = wh.read_paths("fact_vehicle_movement", before) if days is None else wh.read_days("fact_vehicle_movement", days, before)
    floor = int(marks["movement_id"]) if "movement_id" in marks else max_key(wh.read_paths("fact_vehicle_movement", before), "id")
    fact = keyed_windows(telemetry.movement_rows(windows, run_ts), stored, dim_route, floor)
    paths["fact_vehicle_movement"] = written("fact_vehicle_movement", fact)
    paths["movement_quarantine"] = written("movement_quarantine", telemetry.unresolved_windows(windows))

    # Ids of days that keep their folders are below the floor, and their windows are others.
    fresh = wh.read_paths("fact_vehicle_movement", [p for p in paths["fact_vehicle_movement"] if f"/run={run_id}-" in p])
    for key in (["id"], ["vehicle_sk", "route_sk", "time_sk"]):
        name = f"fact_vehicle_movement {', '.join(key)} unique"
        if found := checks.violations_unique(fresh, key, name).first()["violations"]:
            raise LoadCheckError(f"{name}: {found}")
    marks["movement_id"] = str(max(floor, max_key(fresh, "id")))
    wh.publish(run_id, run_ts, paths, marks)


def merge_window_sums(wh: Warehouse, added: DataFrame, stored: list[str], run_id: int) -> tuple[list[str], list[dt.date]]:
    """Add sums to the stored ones; the table's folders and the days that were written anew."""
    days = [row[0] for row in added.select(F.to_date("window_start")).distinct().collect()]
    before = wh.read_days("window_sums", days, stored).drop("window_date")
    return wh.replace_days("window_sums", telemetry.add_window_sums(before, added), days, stored, run_id), days


def run_nightly_movement_load(messages: TransitModel, wh: Warehouse) -> bool:
    """Add the messages of one night to the stored fact; False if they bring no new event.

    Nights must come in the order of arrival, since the copy of an event that
    arrived first is the one that counts. ``wh`` needs NIGHTLY_SCHEMAS. Windows of
    other days keep the vehicle and route they were given; :func:`run_movement_load`
    looks all of them up again.
    """
    prev = wh.latest()
    if prev is None:
        raise ValueError("load vehicles and routes before the telemetry fact")
    counted = prev.paths.get("counted_events", [])
    fresh = cut_lineage(messages.events.join(wh.read_paths("counted_events", counted), "event_id", "left_anti"))
    if fresh.isEmpty():
        return False
    run_id = prev.run_id + 1
    sums, days = merge_window_sums(wh, telemetry.window_sums(fresh), prev.paths.get("window_sums", []), run_id)
    also = {"counted_events": [*counted, wh.write("counted_events", fresh, run_id)], "window_sums": sums}
    publish_windows(telemetry.windows_from_sums(wh.read_days("window_sums", days, sums)), wh, messages.run_ts, also, days)
    return True


def movement_with_nights(wh: Warehouse) -> DataFrame:
    """The stored fact with natural keys and the first and last night that counted towards each window."""
    pub = wh.latest()
    vehicles = wh.read("dim_vehicle", pub).select("vehicle_sk", F.col("vehicle_id_nk").alias("vehicle_id"))
    routes = wh.read("dim_route", pub).select("route_sk", "route_number", F.col("route_id_nk").alias("route_id"))
    nights = wh.read_paths("window_sums", pub.paths.get("window_sums", [])).select(
        "vehicle_id", "route_number", "window_start", time_sk("window_start").alias("time_sk"), "first_night", "last_night"
    )
    fact = wh.read_paths("fact_vehicle_movement", pub.paths.get("fact_vehicle_movement", []))
    return (
        fact.join(vehicles, "vehicle_sk").join(routes, "route_sk").join(nights, ["vehicle_id", "route_number", "time_sk"])
        .select(
            "vehicle_id", "route_number", "window_start", "id", "route_id", "time_sk", "avg_speed_kmh", "max_speed_kmh",
            "avg_passengers_estimated", "events_count", "first_night", "last_night",
        )
    )
