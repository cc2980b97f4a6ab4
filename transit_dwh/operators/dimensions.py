"""Type 1 dimensions: the latest snapshot replaces the table, keys stay stable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.operators.keys import assign_surrogate_keys


def type1_dimension(
    snapshot: DataFrame,
    previous: DataFrame | None,
    *,
    nk_src: str,
    nk_col: str,
    sk_col: str,
    attrs: Sequence[tuple[str, str]],
    key_floor: int = 0,
    retain: DataFrame | None = None,
) -> DataFrame:
    """Snapshot rows keyed by ``sk_col``; a member keeps its key across runs.

    Members new to the snapshot get keys above ``key_floor`` (the largest key
    ever issued, so a dropped key is never reused). Members missing from the
    snapshot leave, except previous rows whose key appears in ``retain`` (one
    column named ``sk_col``), which stay as they were.
    """
    rows = snapshot.select(F.col(nk_src).alias(nk_col), *[F.col(s).alias(d) for s, d in attrs])
    out_cols = [sk_col, nk_col, *[d for _, d in attrs]]
    if previous is None:
        return assign_surrogate_keys(rows, sk_col, [nk_col], key_floor).select(*out_cols)
    key_floor = max(key_floor, int(previous.agg(F.max(sk_col)).first()[0] or 0))
    known = rows.join(previous.select(nk_col, sk_col), nk_col, "left")
    kept = known.where(F.col(sk_col).isNotNull())
    fresh = assign_surrogate_keys(known.where(F.col(sk_col).isNull()).drop(sk_col), sk_col, [nk_col], key_floor)
    out = kept.select(*out_cols).unionByName(fresh.select(*out_cols))
    if retain is not None:
        gone = previous.join(rows.select(nk_col), nk_col, "left_anti")
        held = gone.join(retain.select(sk_col).distinct(), sk_col, "left_semi")
        out = out.unionByName(held.select(*out_cols))
    return out


def rider_dimension(clean_riders: DataFrame, previous: DataFrame | None = None, key_floor: int = 0) -> DataFrame:
    return type1_dimension(
        clean_riders,
        previous,
        nk_src="user_id",
        nk_col="user_id_nk",
        sk_col="user_sk",
        attrs=[("name", "name"), ("email", "email"), ("city", "city"), ("created_at", "created_at")],
        key_floor=key_floor,
    )


def rider_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Riders of two versions of the dimension: kept, joined or left, with both keys and the later attributes."""
    before = first.select("user_id_nk", F.col("user_sk").alias("first_user_sk"))
    after = second.withColumnRenamed("user_sk", "second_user_sk")
    status = (
        F.when(F.col("first_user_sk").isNull(), "joined").when(F.col("second_user_sk").isNull(), "left").otherwise("kept")
    )
    return before.join(after, "user_id_nk", "full_outer").select(
        F.col("user_id_nk").alias("user_id"), status.alias("status"), "first_user_sk", "second_user_sk",
        "name", "email", "city", "created_at",
    )


def vehicle_dimension(
    clean_vehicles: DataFrame,
    previous: DataFrame | None = None,
    key_floor: int = 0,
    movement_fact: DataFrame | None = None,
) -> DataFrame:
    """Vehicles, keeping departed ones that stored telemetry facts still reference."""
    return type1_dimension(
        clean_vehicles,
        previous,
        nk_src="vehicle_id",
        nk_col="vehicle_id_nk",
        sk_col="vehicle_sk",
        attrs=[("route_id", "route_id_nk"), ("license_plate", "license_plate"), ("capacity", "capacity")],
        key_floor=key_floor,
        retain=movement_fact,
    )
