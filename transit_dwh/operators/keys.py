"""Surrogate keys that are unique, dense above a floor and deterministic.

A global ``row_number()`` would run in a single task. Instead rows are spread
over buckets, each bucket is numbered locally (one sort per shuffle
partition), the per-bucket counts (one row per bucket, a proven bound, safe
to broadcast) give each bucket its offset, and key = floor + offset + local
number. The result depends only on the data, never on partitioning or task
retries, so a repeated run issues the same keys.

Two bucketings are offered:

* ``ordered`` (default): buckets are ranges of the leading natural-key column
  cut at approximate quantiles, so keys follow natural-key order exactly
  (the same numbers as ``row_number() OVER (ORDER BY key)``). The quantiles
  only balance the buckets; any cut points give the same keys.
* hash: buckets are hash values of the whole natural key; keys are unique but
  in no particular order. Balanced even when the leading column is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 256


def _range_bucket(value: Column, bounds: list) -> Column:
    """Index of the range holding ``value`` among sorted cut points (binary search as CASE)."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), node(lo, mid)).otherwise(node(mid + 1, hi))

    return node(0, len(bounds))


def _cut_points(df: DataFrame, column: str, buckets: int) -> list:
    """Approximate quantiles of one numeric column (at most ``buckets - 1`` values)."""
    if buckets <= 1:
        return []
    qs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(column, qs, 1000).alias("q")).first()
    values = row["q"] if row and row["q"] else []
    return sorted(set(v for v in values if v is not None))


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    floor: Column | int = 0,
    buckets: int = KEY_BUCKETS,
    ordered: bool = True,
) -> DataFrame:
    """Add ``key_col`` numbered ``floor + 1 .. floor + n`` over the rows of ``df``.

    ``natural_key`` must identify rows uniquely and orders them. With
    ``ordered``, its first column must be numeric or a timestamp.
    """
    nk = [F.col(c) for c in natural_key]
    if ordered:
        bounds = _cut_points(df, natural_key[0], buckets)
        bucket = _range_bucket(F.col(natural_key[0]), bounds).cast("int")
    else:
        bucket = F.pmod(F.xxhash64(*nk), F.lit(buckets)).cast("int")
    bucketed = df.withColumn("_bucket", bucket)
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*nk)).cast("long")
    )
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        .cast("long")
        .alias("_offset"),
    )
    floor_col = floor if isinstance(floor, Column) else F.lit(int(floor))
    keyed = local.join(F.broadcast(offsets), "_bucket", "inner")
    return keyed.withColumn(key_col, floor_col.cast("long") + F.col("_offset") + F.col("_local")).drop(
        "_bucket", "_local", "_offset"
    )


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Largest key stored in a table (0 for none); one small aggregate."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)
