"""Batch load publishing and resumable streams over the sample extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_dwh.functions import messages
from transit_dwh.operators import checks, marts
from transit_dwh.plans import jobs, reports
from transit_dwh.plans.load import OrphanRowsError, published_counts, published_rides, published_tables, run_batch_load
from transit_dwh.plans.model import BATCH_TABLES
from transit_dwh.sources.raw import read_extract
from transit_dwh.sources.warehouse import Warehouse
from transit_dwh.streaming.positions import read_ingested, start_position_ingest

RUN_TS = dt.datetime(2025, 1, 1)


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_load_publishes_consistent_warehouse(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    target = f"{scratch_dir}/wh"
    first = _counts(run_batch_load(spark, root, target, RUN_TS))
    expected = _counts(reports.warehouse_table_counts(spark, root))
    expected["ride_quarantine"] = reports.ride_orphan_quarantine(spark, root).count()
    expected["payment_quarantine"] = reports.payment_orphan_quarantine(spark, root).count()
    assert first == expected

    report = checks.integrity_report(published_tables(spark, target)).where("violations > 0")
    assert report.count() == 0

    # analyses give the same from the published tables, and read only the days asked for
    stored = marts.revenue_by_route_day(published_rides(spark, target, last_day=dt.date(2099, 1, 1)))
    assert sorted(stored.collect()) == sorted(reports.revenue_by_route_day(spark, root).collect())
    assert "PartitionFilters: [isnotnull(start_date" in stored._jdf.queryExecution().toString()

    before = published_tables(spark, target)
    before = {k: v.collect() for k, v in before.items()}
    run_batch_load(spark, root, target, RUN_TS)
    after = published_tables(spark, target)
    diff = checks.diff_tables(
        {k: spark.createDataFrame(v, after[k].schema) for k, v in before.items()}, after
    )
    assert diff.count() == 0

    # a load asked to fail on orphans publishes nothing
    run_id = Warehouse(spark, target).latest().run_id
    if first["ride_quarantine"] or first["payment_quarantine"]:
        with pytest.raises(OrphanRowsError):
            run_batch_load(spark, root, target, RUN_TS, on_orphan="fail")
    assert Warehouse(spark, target).latest().run_id == run_id
    assert _counts(published_counts(spark, target)) == first


def test_staging_keeps_every_delivered_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    expected = {f"stg_{name}": read_extract(spark, root, name).count() for name in BATCH_TABLES}
    expected["stg_vehicle_positions"] = reports.parse_position_messages(spark, root).count()
    assert _counts(jobs.stage_raw_extracts(spark, root)) == expected


def test_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_extract(spark, root, "position_messages")
    bounds = raw.agg(F.min("received_at"), F.max("received_at")).first()
    mid = bounds[0] + (bounds[1] - bounds[0]) / 2
    landing = f"{scratch_dir}/landing"
    raw.where(F.col("received_at") <= F.lit(mid)).write.parquet(f"{landing}/part1")
    src = spark.readStream.schema(raw.schema).parquet(f"{landing}/*")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for q in start_position_ingest(src, out, ckpt):
        q.awaitTermination()
    raw.where(F.col("received_at") > F.lit(mid)).write.parquet(f"{landing}/part2")
    src = spark.readStream.schema(raw.schema).parquet(f"{landing}/*")
    for q in start_position_ingest(src, out, ckpt):
        q.awaitTermination()
    positions, malformed = read_ingested(spark, out)
    typed = messages.typed_messages(raw)
    assert sorted(positions.collect(), key=repr) == sorted(messages.well_formed(typed).collect(), key=repr)
    assert sorted(malformed.collect(), key=repr) == sorted(messages.malformed(typed).collect(), key=repr)
