"""Continuous telemetry jobs.

``start_position_ingest`` types every message and writes well-formed rows and
set-aside messages to two Parquet file sinks. File sinks commit each
micro-batch through their metadata log, so a restart from the checkpoint
neither loses nor repeats a message.

``start_movement_stream`` keeps five-minute windows of events that arrived at most
ten minutes after their event time. Whether an event is late depends on its own
two times alone, so a vehicle with a wrong clock cannot make later events of
others count as late. The stream's state remembers which events were counted; each
micro-batch stores the sums that its new events add to their windows, so that
reading the windows never goes back to the events.

``start_live_positions`` keeps the newest position of every vehicle as state, one
row per vehicle, and publishes the whole table after each micro-batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_dwh.functions import messages
from transit_dwh.operators import telemetry
from transit_dwh.plans.movement_load import merge_window_sums
from transit_dwh.schemas import LIVE_POSITIONS, WINDOW_SUMS
from transit_dwh.sources.warehouse import Warehouse

# Micro-batches whose sums are stored apart before they are merged into the days they belong to.
MERGED_BATCHES = 50


def start_position_ingest(
    source: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two file-sink queries (positions, set-aside messages) over a message stream."""
    typed = messages.typed_messages(source)
    queries = []
    for name, frame in (("positions", messages.well_formed(typed)), ("malformed", messages.malformed(typed))):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{output}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.queryName(f"position_ingest_{name}_{uuid.uuid4().hex[:6]}").start())
    return queries


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Committed output of the ingest job (files of failed batches are ignored)."""
    return spark.read.parquet(f"{output}/positions"), spark.read.parquet(f"{output}/malformed")


def on_time_events(source: DataFrame) -> DataFrame:
    """Typed rows of well-formed messages received within LATENESS of their event time."""
    typed = messages.well_formed(messages.typed_messages(source))
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return typed.where(delay <= int(telemetry.LATENESS.total_seconds() * 1_000_000))


def first_copies(events: DataFrame) -> DataFrame:
    """Per event id the copy received first, and the times of the first and last micro-batch with a copy."""
    order = ["received_at", "kafka_partition", "kafka_offset"]
    values = ["vehicle_id", "route_number", "event_time", "speed_kmh", "passengers_estimated"]
    return events.withColumn("_batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min(F.struct(*order, *values)).alias("copy"), F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch")
    )


def movement_sums(spark: SparkSession, output: str) -> Warehouse:
    return Warehouse(spark, output, {"window_sums": WINDOW_SUMS, "added_sums": WINDOW_SUMS})


def start_movement_stream(source: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store what each micro-batch adds to the windows; read them with :func:`read_movement_windows`.

    Messages must come in the order of arrival, apart from those of one
    micro-batch: an event counts once, by its first copy in the stream. The state
    holds one short row per event, because a copy can come at any time; on a large
    topic, use the RocksDB state store. A batch that is repeated after a failure
    adds nothing a second time.
    """
    table = movement_sums(source.sparkSession, output)

    def add(copies: DataFrame, batch_id: int) -> None:
        prev, run_id = table.latest(), batch_id + 1
        if prev is not None and prev.run_id >= run_id:
            return
        sums = telemetry.window_sums(copies.where("first_batch = last_batch").select("copy.*"))
        paths = dict(prev.paths) if prev else {"window_sums": [], "added_sums": []}
        paths["added_sums"] = [*paths["added_sums"], table.write("added_sums", sums, run_id)]
        if len(paths["added_sums"]) >= MERGED_BATCHES:
            added = table.read_paths("added_sums", paths["added_sums"])
            paths = {"window_sums": merge_window_sums(table, added, paths["window_sums"], run_id)[0], "added_sums": []}
        table.publish(run_id, dt.datetime.now(dt.timezone.utc), paths, {})

    writer = (
        first_copies(on_time_events(source)).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"vehicle_movement_{uuid.uuid4().hex[:6]}").start()


def read_movement_windows(spark: SparkSession, output: str) -> DataFrame:
    """Five-minute windows from the sums stored so far."""
    table = movement_sums(spark, output)
    prev = table.latest()
    stored, added = (table.read_paths(name, prev.paths[name] if prev else []) for name in ("window_sums", "added_sums"))
    return telemetry.windows_from_sums(telemetry.add_window_sums(stored.drop("window_date"), added))


def newest_positions(source: DataFrame) -> DataFrame:
    """Per vehicle the located row with the latest event time; among equals the one received first.

    Rows from more than LATENESS ahead of their arrival come from a wrong clock
    and are left out, or they would hide every later position.
    """
    typed = messages.well_formed(messages.typed_messages(source))
    ahead = F.unix_micros("event_time") - F.unix_micros("received_at")
    located = typed.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (ahead <= int(telemetry.LATENESS.total_seconds() * 1_000_000))
    )
    order = F.struct("event_time", -F.unix_micros("received_at"), -F.col("kafka_partition"), -F.col("kafka_offset"))
    row = F.struct(*[f.name for f in LIVE_POSITIONS.fields if f.name != "vehicle_id"])
    return located.groupBy("vehicle_id").agg(F.max_by(row, order).alias("_row")).select("vehicle_id", "_row.*")


def live_position_table(spark: SparkSession, output: str) -> Warehouse:
    return Warehouse(spark, output, {"live_positions": LIVE_POSITIONS})


def start_live_positions(source: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the newest position of every vehicle after each micro-batch.

    A batch that is repeated after a failure publishes the same rows under the
    same number. Read the table with ``live_position_table(...).read("live_positions")``.
    """
    table = live_position_table(source.sparkSession, output)

    def publish(rows: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        path = table.write("live_positions", rows, run_id)
        table.publish(run_id, dt.datetime.now(dt.timezone.utc), {"live_positions": [path]}, {})

    writer = (
        newest_positions(source).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"live_positions_{uuid.uuid4().hex[:6]}").start()
