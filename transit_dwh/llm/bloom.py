"""Bloom filters built and asked with SQL functions alone.

A filter is one row with an array of 64-bit words, which reaches other queries
as a scalar subquery. It holds MOST_WORDS words at most: with more keys it lets
more others pass, but never misses one of its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored

HASHES = 4
BITS_PER_KEY = 10
MOST_WORDS = 1 << 23


class Bloom(NamedTuple):
    table: DataFrame
    words: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        """The bits of a key."""
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(n)), F.lit(self.words * 64)) for n in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        """True for every key of the filter and for a few per cent of the others."""
        held, known = self.table.scalar(), F.lit(True)
        for place in self.places(key):
            word = F.element_at(held, (F.floor(place / 64) + 1).cast("int"))
            known = known & (F.getbit(word, (place % 64).cast("int")) == 1)
        return known


def build_bloom(keys: DataFrame, count: int, seed: int = 0) -> Bloom:
    """A filter of the values in the single column of keys, about `count` of them."""
    words = min(count * BITS_PER_KEY // 64 + 1, MOST_WORDS)
    shape = Bloom(keys, words, seed)
    bits = (
        keys.select(F.explode(F.array(*shape.places(F.col(keys.columns[0])))).alias("place"))
        .select(F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )
    every = keys.sparkSession.range(words).join(bits, F.col("id") == F.col("word"), "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return shape._replace(table=stored(every.agg(ordered.getField("bits").alias("filter")), "bloom-filter"))
