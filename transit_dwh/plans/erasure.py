"""Erasing riders from a published warehouse; their rides and payments stay as anonymous statistics.

All erased riders are replaced by one anonymous member of the rider dimension.
Days without a ride or payment of theirs keep their folders. Everything becomes
visible together with the run's manifest, after the checks of the nightly load.

A nightly load builds the rider dimension and the facts from the extracts again.
Erase after each load for as long as the extracts still hold the riders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.plans.load import PUBLISHED_TABLES, PendingTables, checked_tables
from transit_dwh.sources.warehouse import Published, Warehouse


def _anonymous_member(wh: Warehouse, pub: Published, departed: DataFrame) -> tuple[DataFrame, int, bool]:
    """The shared member that stands for erased riders, its key, and whether it is stored already."""
    users = wh.read("dim_user", pub)
    known = pub.marks.get("anonymous_user_sk")
    stored = users.where(F.col("user_sk") == int(known)) if known else None
    if stored is not None and not stored.isEmpty():
        return stored, int(known), True
    highest = users.agg(F.max("user_sk")).first()[0] or 0
    key = max(highest, int(pub.marks.get("user_sk", 0))) + 1
    ids = users.select("user_id_nk").union(departed.select("user_id")).union(wh.read("ride_quarantine", pub).select("user_id"))
    lowest = ids.agg(F.min("user_id_nk")).first()[0] or 0
    schema = wh.schemas["dim_user"]
    row = tuple({"user_sk": key, "user_id_nk": min(lowest, 0) - 1}.get(f.name) for f in schema.fields)
    return wh.spark.createDataFrame([row], schema), key, False


def erase_riders(spark: SparkSession, wh: Warehouse, departed: DataFrame) -> DataFrame:
    """Erase the riders in ``departed`` (user_id); per table the rows left, removed and anonymised.

    Earlier versions that ``wh`` wrote itself are deleted afterwards. Those of
    earlier processes are not touched: ``wh.superseded()`` lists them, and the
    riders are gone only once they are deleted as well. Nothing is written if no
    stored row holds one of these riders.
    """
    pub = wh.latest()
    departed = departed.where("user_id is not null").select("user_id").distinct()
    member, key, there = _anonymous_member(wh, pub, departed)
    users, run_id = wh.read("dim_user", pub), pub.run_id + 1
    leaving = users.join(departed, users["user_id_nk"] == departed["user_id"], "left_semi").where(F.col("user_sk") != key)
    erased = leaving.select(F.col("user_sk").alias("_erased"))

    def anonymised(table: str) -> tuple[DataFrame, int]:
        """A fact with the anonymous member in place of erased riders, and how many rows that concerns."""
        rows = wh.read(table, pub).join(erased, F.col("user_sk") == F.col("_erased"), "left")
        theirs = F.col("_erased").isNotNull()
        changed = rows.withColumn("user_sk", F.when(theirs, F.lit(key)).otherwise(F.col("user_sk")))
        return changed.drop("_erased"), rows.where(theirs).count()

    set_aside = wh.read("ride_quarantine", pub).join(departed.withColumnRenamed("user_id", "_gone"), F.col("user_id") == F.col("_gone"), "left")
    rides, payments = anonymised("fact_ride"), anonymised("fact_payment")
    removed = {"dim_user": leaving.count()}
    changed = {"fact_ride": rides[1], "fact_payment": payments[1], "ride_quarantine": set_aside.where("_gone is not null").count()}

    if not there or any([*removed.values(), *changed.values()]):
        paths = dict(pub.paths)
        others = users.join(erased, F.col("user_sk") == F.col("_erased"), "left_anti")
        paths["dim_user"] = [wh.write("dim_user", others if there else others.unionByName(member), run_id)]
        paths["fact_ride"], ride_days = wh.replace_changed_days("fact_ride", rides[0], pub, run_id)
        paths["fact_payment"], paid_days = wh.replace_changed_days("fact_payment", payments[0], pub, run_id)
        paths["day_marks"] = [wh.write("day_marks", ride_days.union(paid_days).coalesce(1), run_id)]
        nameless = F.when(F.col("_gone").isNull(), F.col("user_id")).alias("user_id")
        columns = [nameless if f.name == "user_id" else f.name for f in wh.schemas["ride_quarantine"].fields]
        paths["ride_quarantine"] = [wh.write("ride_quarantine", set_aside.select(*columns), run_id)]
        checked_tables(PendingTables(wh, paths))
        marks = pub.marks | {"anonymous_user_sk": str(key), "user_sk": str(max(key, int(pub.marks.get("user_sk", 0))))}
        wh.publish(run_id, pub.run_ts, paths, marks)
    wh.remove_superseded()

    now = wh.latest()
    counts = [(t, wh.read(t, now).count(), removed.get(t, 0), changed.get(t, 0)) for t in PUBLISHED_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long, rows_removed long, rows_anonymised long")
