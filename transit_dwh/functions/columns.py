"""Scalar column expressions used across the warehouse.

All are compositions of built-in functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Validity bounds of type 2 versions: a first version starts at the beginning
# of time, an open version ends at the end of time.
START_OF_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)
END_OF_TIME = dt.datetime(9999, 12, 31, 0, 0, 0)

# Identifier shape: 8-4-4-4-12 hexadecimal digits joined by hyphens.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal, independent of the Python process's time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def time_sk(ts: Column | str) -> Column:
    """The instant as the number yyyyMMddHHmmss (seconds dropped below that).

    Arithmetic on calendar parts, so facts get their calendar key without a
    join to the calendar dimension.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.year(c).cast("long") * 10_000_000_000
        + F.month(c).cast("long") * 100_000_000
        + F.dayofmonth(c).cast("long") * 1_000_000
        + F.hour(c).cast("long") * 10_000
        + F.minute(c).cast("long") * 100
        + F.second(c).cast("long")
    )


def instant(key: str) -> Column:
    """The instant that a calendar key (yyyyMMddHHmmss) stands for."""
    return F.to_timestamp(F.col(key).cast("string"), "yyyyMMddHHmmss")


def calendar_columns(ts: Column | str) -> list[Column]:
    """Calendar attributes of an instant, named as in the calendar dimension.

    Weekdays run from 1 (Sunday) to 7 (Saturday); 1 and 7 are the weekend.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    dow = F.dayofweek(c)
    return [
        time_sk(c).alias("time_sk"),
        c.alias("ts"),
        F.to_date(c).alias("date"),
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def differs(left: list[str], right_prefix: str = "", right: list[str] | None = None) -> Column:
    """True when any pair of columns differs, NULL equal to NULL and unequal to a value."""
    right = right or [f"{right_prefix}{c}" for c in left]
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~F.col(a).eqNullSafe(F.col(b))
    return cond


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """64-bit hash of some columns that tells a NULL in one from a NULL in another."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def rows_mark(columns: Sequence[str]) -> Column:
    """Aggregate that tells two sets of rows apart, whatever their order: their number and the sums of two hashes.

    The halves of a hash are added up apart, so that the sums stay whole numbers of 64 bits.
    """
    hashes = [row_hash(columns, seed) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return F.concat_ws("/", F.count(F.lit(1)).cast("string"), *[F.sum(half).cast("string") for half in halves])


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean of ``total / count`` rounded half up (away from zero) to ``scale`` decimals.

    Done in integer arithmetic on the exact sum, so no intermediate rounding can
    move a value across a half-way point. NULL when ``count`` is zero.
    """
    factor = 10**scale
    n = count.cast("decimal(20,0)")
    units = (total * F.lit(factor)).cast("decimal(38,0)")
    twice = F.abs(units) * 2 + n
    step = n * 2
    magnitude = (twice - F.pmod(twice, step)) / step
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / F.lit(factor)).cast(DecimalType(precision, scale)))
