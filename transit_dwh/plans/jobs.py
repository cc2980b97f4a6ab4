"""Warehouse jobs as reports of (spark, root): each writes below the shared folder and reports.

The load writes into a fresh warehouse folder below ``spark.checkpoint.dir``
(shared by the cluster), so repeated calls never touch each other's output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.functions import messages
from transit_dwh.operators import checks, dimensions
from transit_dwh.plans.erasure import erase_riders
from transit_dwh.plans.load import QUARANTINE_SCHEMAS, load_rider_dimension, published_tables, run_batch_load
from transit_dwh.plans.mart_store import control_totals, refresh_marts
from transit_dwh.plans.model import BATCH_TABLES, REPORT_RUN_TS, TransitModel
from transit_dwh.plans.movement_load import (
    NIGHTLY_SCHEMAS, append_instants, movement_with_nights, publish_dimensions, run_movement_load, run_nightly_movement_load,
)
from transit_dwh.session import configure, scratch_path
from transit_dwh.sources.raw import read_extract
from transit_dwh.sources.warehouse import Warehouse


# Message files that a stream takes at once, so that a backlog is worked off in parts.
FILES_PER_BATCH = 200


def nightly_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch load into a new warehouse; one row per published table with its row count."""
    configure(spark)
    return run_batch_load(spark, root, scratch_path(spark, "warehouse"), REPORT_RUN_TS)


def rerun_idempotence_diff(spark: SparkSession, root: str) -> DataFrame:
    """Load twice with the same extracts and run time; rows that differ between the runs."""
    configure(spark)
    target = scratch_path(spark, "warehouse")
    run_batch_load(spark, root, target, REPORT_RUN_TS)
    first = published_tables(spark, target)
    run_batch_load(spark, root, target, REPORT_RUN_TS)
    second = published_tables(spark, target)
    return checks.diff_tables(first, second)


def warehouse_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Load, then count violations of every key, not-null and foreign-key rule."""
    configure(spark)
    target = scratch_path(spark, "warehouse")
    run_batch_load(spark, root, target, REPORT_RUN_TS)
    return checks.integrity_report(published_tables(spark, target))


def init_warehouse_schema(spark: SparkSession, root: str) -> DataFrame:
    """Create the seven warehouse tables empty; one row per declared column with the stored row count."""
    configure(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    pub = wh.init_schema(REPORT_RUN_TS)
    counts = {r["table_name"]: r["row_count"] for r in checks.table_counts(
        {name: wh.read(name, pub) for name in sorted(pub.paths)}).collect()}
    rows = []
    for name in sorted(pub.paths):
        for f in wh.schemas[name].fields:
            rows.append((name, f.name, f.dataType.simpleString(), not f.nullable, int(counts[name])))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, not_null boolean, row_count long"
    )


def stage_raw_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Land each extract typed and unfiltered (duplicates kept) plus flattened telemetry; staged row counts."""
    configure(spark)
    target = scratch_path(spark, "staging")
    written = {}
    for table in BATCH_TABLES:
        path = f"{target}/stg_{table}"
        read_extract(spark, root, table).write.parquet(path)
        written[f"stg_{table}"] = path
    positions = messages.well_formed(messages.typed_messages(read_extract(spark, root, "position_messages")))
    path = f"{target}/stg_vehicle_positions"
    positions.write.parquet(path)
    written["stg_vehicle_positions"] = path
    return checks.table_counts({name: spark.read.parquet(p) for name, p in written.items()})


def extend_calendar_with_windows(spark: SparkSession, root: str) -> DataFrame:
    """Store the calendar, add the telemetry window starts it lacks and return all of it."""
    m = TransitModel(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    stored = [wh.write("dim_datetime", m.calendar, 1)]
    wh.publish(1, m.run_ts, {"dim_datetime": stored}, {})
    extended = append_instants(wh, m.windows.select(F.col("window_start").alias("ts")), stored, 2)
    wh.publish(2, m.run_ts, {"dim_datetime": extended}, {})
    return wh.read("dim_datetime")


def _telemetry_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A new warehouse with vehicles, routes and the telemetry fact."""
    m = TransitModel(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), QUARANTINE_SCHEMAS)
    publish_dimensions(m, wh)
    run_movement_load(m, wh)
    return wh


def vehicle_movement_fact(spark: SparkSession, root: str) -> DataFrame:
    """Run the telemetry load; the stored fact, one row per resolved window."""
    return _telemetry_warehouse(spark, root).read("fact_vehicle_movement").drop("window_date")


def unresolved_movement_windows(spark: SparkSession, root: str) -> DataFrame:
    """Run the telemetry load; the windows it set aside, with the reason."""
    return _telemetry_warehouse(spark, root).read("movement_quarantine").drop("window_date")


def vehicle_movement_load_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load the telemetry fact night by night; its windows with the nights that counted towards them."""
    m = TransitModel(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), QUARANTINE_SCHEMAS | NIGHTLY_SCHEMAS)
    publish_dimensions(m, wh)
    raw = m.raw("position_messages")
    days = raw.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()
    nights = [r["day"] for r in days]
    # The last night is delivered twice, as after a failed transfer; that adds nothing.
    for day in [*nights, *nights[-1:]]:
        start = F.lit(day).cast("timestamp")
        after = F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        delivered = raw.where((F.col("received_at") >= start) & (F.col("received_at") < after))
        run_nightly_movement_load(TransitModel(spark, root, extracts={"position_messages": delivered}), wh)
    return movement_with_nights(wh)


# What identifies a row of each warehouse table from one load to the next.
ROW_KEYS = {
    "dim_datetime": ["time_sk"],
    "dim_user": ["user_id_nk"],
    "dim_route": ["route_id_nk", "valid_from"],
    "dim_vehicle": ["vehicle_id_nk"],
    "fact_ride": ["ride_id_nk"],
    "fact_payment": ["payment_id_nk"],
    "fact_vehicle_movement": ["id"],
}


def next_night_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load two nights, the second from later extracts; what changed in each table.

    The first night has all route extracts but the latest, and the telemetry fact.
    """
    configure(spark)
    target = scratch_path(spark, "warehouse")
    routes = read_extract(spark, root, "route_snapshots")
    latest = routes.agg(F.max("extracted_at").alias("latest"))
    earlier = routes.join(F.broadcast(latest), F.col("extracted_at") < F.col("latest")).drop("latest")
    run_batch_load(spark, root, target, REPORT_RUN_TS, extracts={"route_snapshots": earlier})
    run_movement_load(TransitModel(spark, root), Warehouse(spark, target, QUARANTINE_SCHEMAS))
    first = published_tables(spark, target, list(ROW_KEYS))
    later = {t: read_extract(spark, root, t, file=f"{t}_later") for t in ("riders", "vehicles")}
    run_batch_load(spark, root, target, REPORT_RUN_TS + dt.timedelta(days=1), extracts=later)
    second = published_tables(spark, target, list(ROW_KEYS))
    changes = [checks.table_changes(t, first[t], second[t], key) for t, key in ROW_KEYS.items()]
    return reduce(DataFrame.unionByName, changes)


def rider_dimension_second_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the rider dimension from two successive extracts; who stayed, joined and left, with their keys."""
    configure(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    versions = []
    for file in ("riders", "riders_later"):
        extract = read_extract(spark, root, "riders", file=file)
        load_rider_dimension(TransitModel(spark, root, extracts={"riders": extract}), wh)
        versions.append(wh.read("dim_user"))
    return dimensions.rider_changes(*versions)


def erase_departed_riders(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse and erase the riders that the later extract lacks; what changed in each table."""
    configure(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), QUARANTINE_SCHEMAS)
    run_batch_load(spark, root, wh.root, REPORT_RUN_TS, warehouse=wh)
    later = read_extract(spark, root, "riders", file="riders_later").select(F.col("user_id").alias("user_id_nk"))
    departed = wh.read("dim_user").join(later, "user_id_nk", "left_anti")
    return erase_riders(spark, wh, departed.select(F.col("user_id_nk").alias("user_id")))


def refresh_data_marts(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse and store all analysis marts from its tables; control totals of each mart."""
    configure(spark)
    target = scratch_path(spark, "warehouse")
    run_batch_load(spark, root, target, REPORT_RUN_TS)
    run_movement_load(TransitModel(spark, root), Warehouse(spark, target, QUARANTINE_SCHEMAS))
    return control_totals(refresh_marts(spark, target, scratch_path(spark, "marts"), REPORT_RUN_TS))


def position_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every delivered message through the ingest job; the typed position rows it wrote."""
    from transit_dwh.sources.raw import extract_path
    from transit_dwh.sources.messages import message_files_stream
    from transit_dwh.streaming.positions import read_ingested, start_position_ingest

    configure(spark)
    out, ckpt = scratch_path(spark, "position-ingest"), scratch_path(spark, "position-ingest-ckpt")
    source = message_files_stream(spark, extract_path(root, "position_messages"), FILES_PER_BATCH)
    for q in start_position_ingest(source, out, ckpt):
        q.awaitTermination()
    return read_ingested(spark, out)[0]


def vehicle_movement_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every delivered message through the window job; the final window values."""
    from transit_dwh.sources.raw import extract_path
    from transit_dwh.sources.messages import message_files_stream
    from transit_dwh.streaming.positions import read_movement_windows, start_movement_stream

    configure(spark)
    out, ckpt = scratch_path(spark, "movement"), scratch_path(spark, "movement-ckpt")
    source = message_files_stream(spark, extract_path(root, "position_messages"), FILES_PER_BATCH)
    start_movement_stream(source, out, ckpt).awaitTermination()
    return read_movement_windows(spark, out)


def live_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stream every delivered message through the live map's job; the newest position of every vehicle."""
    from transit_dwh.sources.raw import extract_path
    from transit_dwh.sources.messages import message_files_stream
    from transit_dwh.streaming.positions import live_position_table, start_live_positions

    configure(spark)
    out, ckpt = scratch_path(spark, "live-positions"), scratch_path(spark, "live-positions-ckpt")
    source = message_files_stream(spark, extract_path(root, "position_messages"), FILES_PER_BATCH)
    start_live_positions(source, out, ckpt).awaitTermination()
    return live_position_table(spark, out).read("live_positions")


def jdbc_warehouse_sync(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Push dimensions and facts to a relational warehouse and read the keys back in parallel.

    Without ``url`` an in-process, in-memory Derby database stands in for the
    warehouse (no server, no port). Returns per table the rows appended and
    the rows read back through partitioned key reads.
    """
    from transit_dwh.sources.jdbc import append_rows, quantile_cuts, range_predicates, read_keys

    configure(spark)
    m = TransitModel(spark, root)
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("name the warehouse's JDBC url; the in-memory stand-in is for local sessions")
    url = url or f"jdbc:derby:memory:transit_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    pushed = {
        "dim_user": (m.dim_user.select("user_sk", "user_id_nk"), "user_sk"),
        "fact_ride": (m.ride_fact.drop("load_dt"), "user_sk"),
        "fact_payment": (m.payment_fact.drop("load_dt"), "user_sk"),
    }
    rows = []
    for table, (df, part) in pushed.items():
        df = df.persist()
        appended = df.count()
        append_rows(df, url, table, props)
        back = read_keys(spark, url, table, [part], range_predicates(part, quantile_cuts(df, part, 4)), props).count()
        df.unpersist()
        rows.append((table, appended, back))
    return spark.createDataFrame(rows, "table_name string, rows_appended long, rows_read_back long")
