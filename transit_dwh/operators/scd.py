"""Type 2 slowly changing dimension, applied as a set operation.

A series of full snapshots is applied in time order without looping on the
driver: per natural key, the stored current version and the incoming snapshot
rows form one sequence ordered by time; ``lag`` compares each row with the
state just before it (null-safe, exact), the rows that open a version become
versions, and ``lead`` closes each version where the next one starts. A key
missing from a snapshot simply contributes no row, so its version stays open.
The stored history is never updated in place: the function returns the whole
next dimension, which the caller writes to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_dwh.functions.columns import END_OF_TIME, START_OF_TIME, differs, ts_literal
from transit_dwh.operators.keys import assign_surrogate_keys

ROUTE_TRACKED = ["route_number", "vehicle_type", "base_fare"]


class HistoryOrderError(ValueError):
    """A change would start a version at or before the version it closes."""


def late_changes(
    snapshots: DataFrame,
    dim: DataFrame,
    through: dt.datetime,
    *,
    key: str = "route_id",
    time_col: str = "extracted_at",
    tracked: Sequence[str] = ROUTE_TRACKED,
    nk_col: str = "route_id_nk",
) -> DataFrame:
    """Rows of snapshots up to ``through`` that the stored history does not already say.

    A repeat of an applied extract agrees with the version in force at its time;
    what remains would have to be inserted into the past.
    """
    late = snapshots.where(F.col(time_col) <= ts_literal(through))
    stored = dim.select(nk_col, "valid_from", "valid_to", *[F.col(c).alias(f"_stored_{c}") for c in tracked])
    agrees = (
        (F.col(key) == F.col(nk_col)) & (F.col(time_col) >= F.col("valid_from")) & (F.col(time_col) < F.col("valid_to"))
    )
    for c in tracked:
        agrees = agrees & F.col(c).eqNullSafe(F.col(f"_stored_{c}"))
    return late.join(stored, agrees, "left_anti")


@dataclass
class Scd2Result:
    dimension: DataFrame  # the whole next dimension
    changes: DataFrame  # one row per incoming (time, key): new, changed or unchanged


def scd2_apply_series(
    snapshots: DataFrame,
    dim: DataFrame | None = None,
    *,
    key: str = "route_id",
    time_col: str = "extracted_at",
    tracked: Sequence[str] = ROUTE_TRACKED,
    nk_col: str = "route_id_nk",
    sk_col: str = "route_sk",
    applied_through: dt.datetime | None = None,
    key_floor: int = 0,
    validate: bool = True,
    with_keys: bool = True,
) -> Scd2Result:
    """Apply snapshots (one row per key and time) in time order to a stored dimension.

    ``applied_through`` skips snapshots already applied, so re-running a series
    adds nothing. Without ``with_keys`` new versions carry no surrogate key
    (for analyses that identify a version by key and valid_from). With
    ``validate``, a change whose time is not after the
    valid_from of the version it closes raises :class:`HistoryOrderError`
    (checked with one small action, only when a stored dimension is given).
    """
    tracked = list(tracked)
    incoming = snapshots.select(F.col(key).alias(nk_col), F.col(time_col).alias("_t"), *tracked)
    if applied_through is not None:
        incoming = incoming.where(F.col("_t") > ts_literal(applied_through))
    incoming = incoming.withColumn("_src", F.lit(1)).withColumn(sk_col, F.lit(None).cast("long"))

    if dim is not None:
        seed = dim.where("is_current").select(
            nk_col, F.col("valid_from").alias("_t"), *tracked, F.lit(0).alias("_src"), sk_col
        )
        seq = seed.unionByName(incoming)
    else:
        seq = incoming

    by_key = Window.partitionBy(nk_col).orderBy("_src", "_t")
    prev = [F.lag(c).over(by_key).alias(f"_prev_{c}") for c in tracked]
    seq = seq.select("*", *prev, F.lag("_t").over(by_key).isNotNull().alias("_has_prev"))
    change = (
        F.when(F.col("_src") == 0, F.lit("stored"))
        .when(~F.col("_has_prev"), F.lit("new"))
        .when(differs(tracked, "_prev_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    seq = seq.withColumn("change", change)

    changes = seq.where(F.col("_src") == 1).select(
        F.col("_t").alias(time_col), F.col(nk_col).alias(key), "change"
    )

    starts = seq.where(F.col("change").isin("stored", "new", "changed"))
    by_start = Window.partitionBy(nk_col).orderBy("_src", "_t")
    if dim is not None:
        stored_from = dim.where("is_current").select(nk_col, F.col("valid_from").alias("_stored_from"))
        starts = starts.join(stored_from, nk_col, "left")
    else:
        starts = starts.withColumn("_stored_from", F.lit(None).cast("timestamp"))
    valid_from = (
        F.when(F.col("change") == "stored", F.col("_stored_from"))
        .when(F.col("change") == "new", ts_literal(START_OF_TIME))
        .otherwise(F.col("_t"))
    )
    starts = starts.withColumn("valid_from", valid_from)
    next_start = F.lead("_t").over(by_start)
    prev_from = F.lag("valid_from").over(by_start)
    versions = starts.select(
        sk_col,
        nk_col,
        *tracked,
        "valid_from",
        F.coalesce(next_start, ts_literal(END_OF_TIME)).alias("valid_to"),
        next_start.isNull().alias("is_current"),
        "change",
        ((F.col("change") == "changed") & (F.col("_t") <= prev_from)).alias("_bad"),
    )

    if dim is not None and validate:
        bad = versions.where("_bad").select(nk_col).limit(5).collect()
        if bad:
            raise HistoryOrderError(
                f"change time not after the current version's start for {[r[0] for r in bad]}"
            )
    versions = versions.drop("_bad")

    kept = versions.where(F.col(sk_col).isNotNull()).drop("change")
    opened = versions.where(F.col(sk_col).isNull()).drop("change", sk_col)
    if dim is not None:
        floor_value = max(int(dim.agg(F.max(sk_col)).first()[0] or 0), key_floor)
    else:
        floor_value = key_floor
    if with_keys:
        opened = assign_surrogate_keys(opened, sk_col, [nk_col, "valid_from"], floor_value)
    else:
        opened = opened.withColumn(sk_col, F.lit(None).cast("long"))

    cols = [sk_col, nk_col, *tracked, "valid_from", "valid_to", "is_current"]
    parts = [kept.select(*cols), opened.select(*cols)]
    if dim is not None:
        parts.insert(0, dim.where(~F.col("is_current")).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Scd2Result(dimension=out, changes=changes)


def scd2_apply(
    dim: DataFrame | None,
    incoming: DataFrame,
    run_ts: dt.datetime,
    *,
    key: str = "route_id",
    tracked: Sequence[str] = ROUTE_TRACKED,
    nk_col: str = "route_id_nk",
    sk_col: str = "route_sk",
) -> Scd2Result:
    """Apply one snapshot taken at ``run_ts`` (the change time of every changed key)."""
    snap = incoming.withColumn("_run_ts", ts_literal(run_ts))
    return scd2_apply_series(
        snap, dim, key=key, time_col="_run_ts", tracked=tracked, nk_col=nk_col, sk_col=sk_col
    )


def change_counts(changes: DataFrame, time_col: str = "extracted_at") -> DataFrame:
    """New and changed keys per snapshot; two zeros mean the snapshot writes nothing."""
    return changes.groupBy(time_col).agg(
        F.count_if(F.col("change") == "new").cast("long").alias("new_routes"),
        F.count_if(F.col("change") == "changed").cast("long").alias("changed_routes"),
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of every key."""
    return dim.where("is_current").select(
        "route_id_nk", "route_number", "vehicle_type", "base_fare", "valid_from"
    )


def single_history(dim: DataFrame, route_id: int) -> DataFrame:
    """One route's versions numbered in valid_from order."""
    w = Window.partitionBy("route_id_nk").orderBy("valid_from")
    return (
        dim.where(F.col("route_id_nk") == F.lit(route_id))
        .select(
            F.row_number().over(w).alias("version_no"),
            "route_number", "vehicle_type", "base_fare", "valid_from", "valid_to", "is_current",
        )
        .orderBy("version_no")
    )
