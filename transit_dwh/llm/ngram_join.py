"""Near-duplicate groups by an exact Jaccard join on word n-grams.

The n-grams are put in one global order, which is cut into fragments. Each
fragment counts on its own how much the documents in it overlap, and the
partial counts are summed:

1. Summed per document, they tell how many n-grams it shares with any other.
   Who shares fewer than the threshold asks for has no partner and leaves.
2. The rest are few. Two sets that reach the threshold share one of their rarest
   n-grams, so only sets that meet in such an n-gram are compared. Summed per
   pair, the partial overlaps give the exact similarity.

An n-gram in which few sets meet yields its pairs. Where many meet, as in large
groups of near copies, the sets are gathered into families and compared block by
block, and only a star of links per linked group leaves a task. A few sets of each
family are in all of its blocks and join their groups, so that only sets outside
the family's main group are compared across blocks.

Documents with equal sets are one set throughout, so that copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.bloom import build_bloom
from transit_dwh.llm.components import connected_components
from transit_dwh.llm.store import stored
from transit_dwh.llm.words import Words, mix, sequences, whole_sequence, word_slices

# N-grams that a fragment holds on average; 8 bytes each.
FRAGMENT_NGRAMS = 1_500_000
# Sets compared with one another in one task; larger families go block by block.
BLOCK_SETS = 512
# N-grams that the sets of a block hold on average at most; 8 bytes each.
BLOCK_NGRAMS = 1_000_000
# Sets of a large family that are compared with all others first.
REPRESENTATIVES = 8
# Up to so many sets that meet in an n-gram are paired one by one.
PAIRED_SETS = 64
# At most so many of the most frequent n-grams are moved to the end of the global order.
FREQUENT_NGRAMS = 1 << 16
# Width of the fragments in which the overlaps of a block are counted.
FRAGMENT_WIDTH = 4096


def ngram_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-grams of every text, end to end, and their counts."""
    grams = sequences(w.hashes, size)
    sets = []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= size:
            ordered = np.sort(grams[a : b - size + 1])
            fresh = np.ones(len(ordered), bool)
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            sets.append(ordered[fresh])
        elif b > a:
            sets.append(np.array([whole_sequence(w.hashes[a:b])]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _set_ids(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A fingerprint of each set's content, never 0."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams ^ np.uint64(0xA0761D6478BD642F)), out=sums[1:])
    ends = np.cumsum(counts)
    return np.maximum(mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(1))


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and set_id (NULL without words) of every document."""

    def describe(batches):
        for batch in batches:
            for at, to, w in word_slices(batch.column(1), fold_case=True):
                grams, counts = ngram_sets(w, size)
                ids = _set_ids(grams, counts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(counts, pa.int64()), pa.array(ids, mask=counts == 0)],
                    ["doc_id", "n_shingles", "set_id"],
                )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_id bigint")


def _array(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in column.to_pylist()]


def _scatter(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """Cut the sets of each slice of documents into the fragments of the order.

    An n-gram that several sets of a slice hold is known to be shared; it travels
    once and without an owner, so a frequent one meets one row per slice at most.
    `held` counts the n-grams per set, first those without an owner. Only the
    slice's first row carries the sets' fingerprints and sizes.
    """

    def cut(batches):
        part, number = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for _, _, w in word_slices(batch.column(0), fold_case=True):
                grams, counts = ngram_sets(w, size)
                ids, ends = _set_ids(grams, counts), np.cumsum(counts)
                first = np.unique(ids, return_index=True)[1]
                first = first[counts[first] > 0]
                if not len(first):
                    continue
                grams = np.concatenate([grams[ends[i] - counts[i] : ends[i]] for i in first])
                owner = np.repeat(np.arange(1, len(first) + 1), counts[first])
                order = np.argsort(grams)
                grams, owner = grams[order], owner[order]
                fresh = np.ones(len(grams), bool)
                np.not_equal(grams[1:], grams[:-1], out=fresh[1:])
                alone = fresh.copy()
                alone[:-1] &= fresh[1:]
                grams, owner = grams[fresh], np.where(alone, owner, 0)[fresh]
                fragment = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                cuts = np.searchsorted(fragment, np.arange(fragments + 1, dtype=np.uint64))
                rows, about = [], (ids[first].tobytes(), counts[first].astype(np.int32).tobytes())
                for f in np.flatnonzero(np.diff(cuts)):
                    own, part_grams = owner[cuts[f] : cuts[f + 1]], grams[cuts[f] : cuts[f + 1]]
                    held = np.bincount(own, minlength=len(first) + 1).astype(np.int32)
                    by_owner = part_grams[np.argsort(own, kind="stable")]
                    rows.append((int(f), part + number, *about, held.tobytes(), by_owner.tobytes()))
                    about = (None, None)
                kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                number += 1

    names = ["fragment", "slice", "sets", "sizes", "held", "grams"]
    return docs.select("text").mapInArrow(
        cut, "fragment bigint, slice bigint, sets binary, sizes binary, held binary, grams binary"
    )


def _unshared(table: pa.Table) -> pa.Table:
    """Within a fragment: how many n-grams of each set no other set holds."""
    held = _array(table["held"], np.int32)
    firsts = np.cumsum([0, *map(len, held)])
    places = np.repeat(np.arange(firsts[-1], dtype=np.int32), np.concatenate(held))
    grams = np.concatenate(_array(table["grams"], np.uint64))
    order = np.argsort(grams)
    grams = grams[order]
    differs = np.concatenate([[True], grams[1:] != grams[:-1], [True]])
    single = differs[1:] & differs[:-1]
    found = np.bincount(places[order[single]], minlength=firsts[-1])
    return pa.table({
        "slice": table["slice"], "sets": table["sets"], "sizes": table["sizes"],
        "unshared": [found[a + 1 : b].astype(np.int32).tobytes() for a, b in zip(firsts, firsts[1:])],
    })


def _partnered(percent: int):
    """Sum the fragments' counts per set and keep sets that may have a partner."""

    def add_up(table: pa.Table) -> pa.Table:
        sets, sizes = _array(table["sets"].drop_null(), np.int64)[0], _array(table["sizes"].drop_null(), np.int32)[0]
        shared = sizes - np.sum(_array(table["unshared"], np.int32), axis=0)
        return pa.table({"set_id": pa.array(sets[100 * shared >= percent * sizes.astype(np.int64)], pa.int64())})

    return add_up


def _frequent(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of the sets and their counts, a table of fixed size."""

    def count(batches):
        for batch in batches:
            grams, counts = np.unique(np.concatenate(_array(batch.column(0), np.int64) or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])

    counts = sets.select("grams").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 2"), "ngram-counts")
    # The least count is chosen so that no more than the table's size pass it.
    powers = range(1, 48)
    sizes = counts.agg(*[F.count_if(F.col("n") > 2**p) for p in powers]).first()
    least = next(2**p for p, size in zip(powers, sizes) if size <= FREQUENT_NGRAMS)
    top = counts.where(F.col("n") > least).toPandas().sort_values("gram")
    return top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _rare_ends(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, set_id, size, near): the rarest n-grams of each set, enough to meet any partner.

    The rarest of these are `near`: enough to meet any partner of at least the
    set's size. So two partners share an n-gram that is near for one of them.
    """
    frequent, often = _frequent(sets)

    def prefix(batches):
        for batch in batches:
            ids, ends, sizes, near = [], [], [], []
            for set_id, grams in zip(batch.column(0).to_pylist(), _array(batch.column(1), np.int64)):
                weight = np.zeros(len(grams), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    weight = np.where(frequent[at] == grams, often[at], 0)
                needed = -(-percent * len(grams) // 100)
                ends.append(grams[np.lexsort((grams, weight))[: len(grams) - needed + 1]])
                ids.append(np.full(len(ends[-1]), set_id))
                sizes.append(np.full(len(ends[-1]), len(grams)))
                common = -(-2 * percent * len(grams) // (100 + percent))
                near.append(np.arange(len(ends[-1])) <= len(grams) - common)
            if ids:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in (ends, ids, sizes)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(near))], ["gram", "set_id", "size", "near"])

    return sets.select("set_id", "grams").mapInArrow(prefix, "gram bigint, set_id bigint, size bigint, near boolean")


def _links(percent: int):
    """Links within each family of a table of sets, as a star per linked group."""

    def compare(table: pa.Table) -> pa.Table:
        families = table["family"].to_numpy()
        ids, sets = table["set_id"].to_numpy(), _array(table["grams"], np.uint64)
        order = np.argsort(families, kind="stable")
        left, right = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(families[order])) + 1):
            sizes = np.array([len(sets[r]) for r in rows])
            grams = np.concatenate([sets[r] for r in rows])
            member = np.repeat(np.arange(len(rows)), sizes)
            by_gram = np.argsort(grams, kind="stable")
            grams, member = grams[by_gram], member[by_gram]
            new = np.append(True, grams[1:] != grams[:-1])
            place = np.cumsum(new) - 1
            common = np.bincount(place)[place] > 1
            member, place = member[common], np.cumsum(new & common)[common] - 1
            overlap = np.zeros((len(rows), len(rows)), np.float32)
            for at in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT_WIDTH):
                a, b = np.searchsorted(place, [at, at + FRAGMENT_WIDTH])
                held = np.zeros((len(rows), FRAGMENT_WIDTH), np.float32)
                held[member[a:b], place[a:b] - at] = 1
                overlap += held @ held.T
            linked = 100 * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes - overlap.astype(np.int64))
            np.fill_diagonal(linked, True)
            label = np.arange(len(rows))
            while True:
                lower = np.where(linked, label, len(rows)).min(axis=1)
                if (lower == label).all():
                    break
                label = lower
            away = np.flatnonzero(label != np.arange(len(rows)))
            left.append(ids[rows[away]])
            right.append(ids[rows[label[away]]])
        return pa.table({"a": pa.array(np.concatenate(left), pa.int64()), "b": pa.array(np.concatenate(right), pa.int64())})

    return compare


def _small_meetings(ends: DataFrame, meetings: DataFrame) -> DataFrame:
    """Distinct pairs of sets that meet in an n-gram of few sets.

    N-grams in which the same sets meet yield their pairs once.
    """
    once = meetings.where(F.col("n") <= PAIRED_SETS).groupBy("n", "who").agg(F.min("gram").alias("gram"))
    met = ends.join(once, "gram").select("gram", "set_id", "size")
    other = met.withColumnsRenamed({"set_id": "b", "size": "b_size"})
    return met.withColumnsRenamed({"set_id": "a", "size": "a_size"}).join(other, "gram").where("a < b")


def _pair_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""

    def verify(batches):
        for batch in batches:
            linked = []
            for first, second in zip(_array(batch.column(2), np.uint64), _array(batch.column(3), np.uint64)):
                both = len(np.intersect1d(first, second, assume_unique=True))
                linked.append(100 * both >= percent * (len(first) + len(second) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = sets.withColumnsRenamed({"set_id": "a", "grams": "a_grams"})
    right = sets.withColumnsRenamed({"set_id": "b", "grams": "b_grams"})
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_grams", "b_grams").mapInArrow(verify, "a bigint, b bigint")


def _blocks(which: Column) -> Column:
    """How many blocks the sets for which `which` holds fill; `n` is a set's size."""
    return F.ceil(F.greatest(F.count_if(which) / BLOCK_SETS, F.sum(F.when(which, F.col("n")).otherwise(0)) / BLOCK_NGRAMS))


def _block_links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links within families (node, component), each cut into blocks.

    The first pass compares each block with itself and with the family's
    representatives. Sets that it links need no comparison with one another, so
    the second pass compares only those outside the main group with all blocks.
    """
    kind, place = "a bigint, b bigint", F.xxhash64("set_id")
    upto = lambda blocks: F.sequence(F.lit(0).cast("bigint"), blocks - 1)
    held = sets.select("set_id", (F.length("grams") / 8).cast("bigint").alias("n")).join(families, F.col("set_id") == F.col("node"))
    held = stored(held.select(F.col("component").alias("family"), "set_id", "n"), "families")
    sized = stored(held.groupBy("family").agg(_blocks(F.lit(True)).alias("blocks")), "family-blocks")
    chosen = held.groupBy("family", F.pmod(place, F.lit(REPRESENTATIVES))).agg(F.min("set_id").alias("set_id"))
    chosen = chosen.select("set_id", F.lit(True).alias("chosen"))
    own = F.array(F.pmod(place, F.col("blocks")))
    first = (
        held.join(sized, "family").join(chosen, "set_id", "left").join(sets, "set_id")
        .select("family", F.explode(F.when(F.col("chosen"), upto(F.col("blocks"))).otherwise(own)).alias("block"), "set_id", "grams")
        .groupBy("family", "block").applyInArrow(_links(percent), kind)
    )
    large = sized.where("blocks > 1").select("family")
    if large.isEmpty():
        return first

    first = stored(first, "block-links")
    linked = held.join(large, "family").join(connected_components(first), F.col("set_id") == F.col("node"), "left")
    linked = stored(linked.select("family", "set_id", "n", F.coalesce("component", "set_id").alias("linked")), "linked-sets")
    main = linked.groupBy("family", "linked").count().groupBy("family").agg(F.max_by("linked", "count").alias("main"))
    linked = linked.join(main, "family").withColumn("stray", F.col("linked") != F.col("main"))
    sized = linked.groupBy("family").agg(_blocks(F.col("stray")).alias("strays"), _blocks(~F.col("stray")).alias("mains")).where("strays > 0")
    # The blocks of strays come first; those of the main group meet only them.
    block = F.when(F.col("stray"), F.pmod(place, F.col("strays"))).otherwise(F.col("strays") + F.pmod(place, F.col("mains")))
    met = F.col("strays") + F.when(F.col("stray"), F.col("mains")).otherwise(0)
    second = (
        linked.join(sized, "family").select("family", "set_id", block.alias("block"), met.alias("met")).join(sets, "set_id")
        .withColumn("other", F.explode(upto(F.col("met"))))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "grams")
        .groupBy("family", "low", "high").applyInArrow(_links(percent), kind)
    )
    return first.union(second)


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of `size`-word shingles, A-Z folded, have
    a Jaccard similarity of `percent` % or more; component_id is the smallest
    doc_id reachable by links. A document with fewer words is one shingle; one
    without words links with nothing. Links are exact: no candidate is sampled
    or capped.
    """
    docs = docs.select("doc_id", "text")
    members = stored(_with_sets(docs, size), "ngram-sets")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = total // FRAGMENT_NGRAMS + 1
    # Copies would pass for partners. The filter keeps nearly all of them away; one
    # that slips through is compared for nothing.
    firsts = stored(members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "first-copies")
    distinct = build_bloom(firsts.select("doc_id"), firsts.count())
    partnered = (
        _scatter(docs.where(distinct.may_hold(F.col("doc_id"))), size, fragments)
        .groupBy("fragment").applyInArrow(_unshared, "slice bigint, sets binary, sizes binary, unshared binary")
        .groupBy("slice").applyInArrow(_partnered(percent), "set_id bigint").distinct()
    )
    chosen = stored(firsts.join(partnered, "set_id"), "partnered")

    def take_sets(batches):
        for batch in batches:
            for at, to, w in word_slices(batch.column(1), fold_case=True):
                grams, counts = ngram_sets(w, size)
                sets = [x.tobytes() for x in np.split(grams, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(sets, pa.binary())], ["doc_id", "grams"])

    # The filter spares the texts of all other documents a shuffle.
    wanted = build_bloom(chosen.select("doc_id"), chosen.count())
    taken = docs.where(wanted.may_hold(F.col("doc_id"))).mapInArrow(take_sets, "doc_id bigint, grams binary")
    sets = stored(taken.join(chosen, "doc_id").select("set_id", "grams"), "partnered-sets")

    ends = stored(_rare_ends(sets, percent), "rare-ends")
    who = F.sum(F.xxhash64("set_id").cast("decimal(38,0)"))
    meetings = ends.groupBy("gram").agg(
        F.count("*").alias("n"), F.min("set_id").alias("hub"), who.alias("who"), F.max("near").alias("near")
    )
    meetings = stored(meetings.where("n > 1 and near"), "meetings")
    alike = F.least("a_size", "b_size") * 100 >= percent * F.greatest("a_size", "b_size")
    pairs = _small_meetings(ends, meetings).where(alike).select("a", "b").distinct()
    families = connected_components(ends.join(meetings.where(F.col("n") > PAIRED_SETS), "gram").select("set_id", "hub"))
    links = _pair_links(sets, pairs, percent).union(_block_links(sets, families, percent))

    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "linked"})
    placed = members.join(groups, "set_id", "left").withColumn("linked", F.coalesce("linked", "set_id"))
    # Stored, or Spark would not split the join of a group that holds very many documents.
    least = stored(placed.where("linked is not null").groupBy("linked").agg(F.min("doc_id").alias("component_id")), "least-ids")
    return placed.join(least, "linked", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 % or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Each near-duplicate group's document with the smallest doc_id.

    Rows without a doc_id belong to no group and stay. Rows that repeat a doc_id
    are one document, and stay or go together.
    """
    others = near_duplicate_groups(docs.where("doc_id is not null")).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
