"""Join helpers: size-checked broadcast, key lookups and the point-in-time lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task; larger ones
# are joined by shuffle (and adaptive execution may still broadcast them when
# their runtime size turns out small).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``) of ``df`` or of
    ``bound``, a cheaper frame with at least as many rows (such as the raw
    extract a dimension is derived from, whose count Parquet answers from
    file footers). A side that has grown with the data falls back to a
    shuffle join instead of exhausting executor memory.
    """
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    nk_col: str,
    carry: list[str],
    broadcast_rows: int | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Left join that adds ``carry`` columns of the dimension row whose ``nk_col`` equals ``on``.

    A miss (unknown or NULL natural key) gives NULLs; the row is never dropped
    or repeated, because ``nk_col`` is unique in the dimension.
    """
    side = dim.select(F.col(nk_col).alias("_lk_nk"), *carry)
    if broadcast_rows is not None:
        side = broadcast_if_small(side, broadcast_rows, bound)
    joined = df.join(side, F.col(on) == F.col("_lk_nk"), "left")
    return joined.drop("_lk_nk")


def as_of_condition(key: Column, dim_key: Column, ts: Column, valid_from: Column, valid_to: Column) -> Column:
    """Equality on the key plus ``valid_from <= ts < valid_to``.

    The equality lets Spark hash-partition (or hash-broadcast) the join and
    evaluate the range only on candidate pairs; there is never a nested loop.
    """
    return (key == dim_key) & (valid_from <= ts) & (ts < valid_to)
