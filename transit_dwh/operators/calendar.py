"""Calendar dimension: one row per observed instant at second (or minute) grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.functions.columns import calendar_columns, time_sk


def all_instants(riders: DataFrame, rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Non-NULL instants of user creation, ride start and end, and payment, repeats kept.

    Rides are scanned once (start and end exploded from one array).
    """
    parts = [
        riders.select(F.col("created_at").alias("ts")),
        rides.select(F.explode(F.array("start_time", "end_time")).alias("ts")),
        payments.select(F.col("created_at").alias("ts")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.where(F.col("ts").isNotNull())


def observed_instants(riders: DataFrame, rides: DataFrame, payments: DataFrame, grain: str = "second") -> DataFrame:
    """The distinct ones of :func:`all_instants`.

    The ``distinct`` is a hash aggregate with map-side combining, so repeated
    instants collapse before the shuffle.
    """
    return all_instants(riders, rides, payments).select(F.date_trunc(grain, "ts").alias("ts")).distinct()


def calendar_rows(instants: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Calendar attributes for each instant."""
    return instants.select(*calendar_columns(F.col(ts_col)))


def build_calendar(riders: DataFrame, rides: DataFrame, payments: DataFrame, grain: str = "second") -> DataFrame:
    return calendar_rows(observed_instants(riders, rides, payments, grain))


def new_calendar_rows(stored: DataFrame, instants: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Calendar rows for the instants whose key is not stored yet (stored rows untouched)."""
    return calendar_rows(new_instants(stored, instants, ts_col))


def new_instants(stored: DataFrame, instants: DataFrame, ts_col: str = "ts") -> DataFrame:
    """The instants, cut to the second, whose calendar key is not stored yet; each once."""
    seconds = instants.select(F.date_trunc("second", ts_col).alias("ts"))
    keyed = seconds.select(time_sk("ts").alias("time_sk"), "ts").groupBy("time_sk").agg(F.first("ts").alias("ts"))
    return keyed.join(stored.select("time_sk"), "time_sk", "left_anti").select("ts")


def extend_calendar(stored: DataFrame, instants: DataFrame, ts_col: str = "ts") -> DataFrame:
    """The whole calendar after appending unseen instants; running it again adds nothing."""
    return stored.unionByName(new_calendar_rows(stored, instants, ts_col))
