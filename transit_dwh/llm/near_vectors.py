"""Groups of near-equal vectors, by sorted passes over random projections.

Each pass gives a vector a hash: the signs of its products with random
directions, one bit each. Sorted by that hash, near-equal vectors mostly stand
close together, so a vector is compared with a bounded number of neighbours in
each pass, and the links of all passes are united. The passes carry a vector as
one byte per component, with the angle by which that may be wrong; pairs too
close to the limit to tell are compared again in full.

Links are then counted exactly within each group found. A large group is not
compared pair by pair: vectors within half the allowed angle of its centre all
link with one another, so only the others are compared with the group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.components import connected_components
from transit_dwh.llm.store import stored

MIN_COSINE = 0.9
# Sorted passes. One finds a pair with cosine 0.97 among a million vectors with a
# chance of about 30 %, so twelve miss one in seventy.
PASSES = 12
HASH_BITS = 62
# A vector meets its next WINDOW to 2 * WINDOW neighbours in each pass.
WINDOW = 64
# Groups up to this size are compared in one piece, larger ones by their centre.
WHOLE_GROUP = 2048
FRINGE_BLOCK = 1024
MEMBER_BLOCK = 8192
# Covers the rounding of single-precision products, in radians.
ROUNDING = 1e-5


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles, each scaled to a largest entry of 1."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return found / np.abs(found).max(1, keepdims=True, initial=0)


def _unit(column: pa.Array) -> np.ndarray:
    found = _matrix(column)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def comparable(vector: str, length: int) -> Column:
    """Whether a vector has a direction: of the given length, all entries finite, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(
        (F.size(vector) == length) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False)
    )


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent number of entries; of equally frequent ones the largest."""
    top = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return top["n"] if top else 0


def _coded(vectors: DataFrame, length: int, passes: int) -> DataFrame:
    """(row, code, slack, hashes): bytes for the entries, and the angle between the code and the vector."""
    planes = np.random.default_rng(7).standard_normal((length, passes * HASH_BITS))
    weights = 1 << np.arange(HASH_BITS, dtype=np.int64)[::-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch.column(1))
            code = np.rint(x * (127 / np.abs(x).max(1, keepdims=True))).astype(np.int8)
            rounded = code / np.linalg.norm(code.astype(float), axis=1, keepdims=True)
            slack = 2 * np.arcsin(np.linalg.norm(x - rounded, axis=1) / 2)
            hashes = ((x @ planes > 0).reshape(len(x), passes, HASH_BITS) * weights).sum(2)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(slack),
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * passes, hashes.ravel()),
            ], ["row", "code", "slack", "hashes"])

    return vectors.select("row", "vector").mapInArrow(encode, "row long, code binary, slack double, hashes array<long>")


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n things linked in pairs, the first thing of each one's group."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _neighbours(rows: np.ndarray, codes: np.ndarray, slack: np.ndarray, angle: float, window: int) -> pa.RecordBatch:
    """Links among sorted neighbours: one to the first of each group, and all that are open and would join two."""
    n = len(rows)
    blocks = -(-n // window) + 1
    x = np.zeros((blocks * window, codes.shape[1]), np.float32)
    x[:n] = codes
    x[:n] /= np.linalg.norm(x[:n], axis=1, keepdims=True)
    x = x.reshape(blocks, window, -1)
    near = math.cos(min(math.pi, angle + 2 * (slack.max() + ROUNDING)))
    block, left, right = np.nonzero(np.concatenate([x[:-1] @ x[:-1].transpose(0, 2, 1), x[:-1] @ x[1:].transpose(0, 2, 1)], 2) >= near)
    a, b = block * window + left, block * window + right
    once = (a < b) & (b < n)
    a, b = a[once], b[once]
    a, b = (side[rows[a] != rows[b]] for side in (a, b))
    flat = x.reshape(len(x) * window, -1)
    between = np.arccos(np.clip(np.einsum("ij,ij->i", flat[a], flat[b]), -1, 1))
    doubt = slack[a] + slack[b] + ROUNDING
    sure = between + doubt <= angle
    label = _joined(n, a[sure], b[sure])
    apart = np.flatnonzero(label != np.arange(n))
    open_ = ~sure & (between - doubt <= angle) & (label[a] != label[b])
    columns = [np.concatenate([rows[apart], rows[a[open_]]]), np.concatenate([rows[label[apart]], rows[b[open_]]])]
    known = np.arange(len(columns[0])) < len(apart)
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(known)], ["a", "b", "sure"])


def neighbour_links(coded: DataFrame, min_cosine: float, window: int) -> DataFrame:
    """(a, b, sure) over all passes; a border between two tasks hides neighbours in one pass only."""
    angle = math.acos(min_cosine)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int8).reshape(batch.num_rows, -1)
            now = [batch.column(0).to_numpy(), codes, batch.column(2).to_numpy()]
            if held is not None:
                now = [np.concatenate(pair) for pair in zip(held, now)]
            yield _neighbours(*now, angle, window)
            held = [part[-window:] for part in now]

    passes = coded.select("row", "code", "slack", F.posexplode("hashes").alias("pass", "hash"))
    # Equal hashes are dealt out in another order in each pass, so that many equal vectors fill many tasks.
    order = ["pass", "hash", "tie"]
    dealt = passes.withColumn("tie", F.xxhash64("pass", "row")).repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("row", "code", "slack").mapInArrow(compare, "a long, b long, sure boolean")


def _check_open(links: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Of the links that the codes leave open, those that the full vectors confirm."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                linked = (_unit(batch.column(2)) * _unit(batch.column(3))).sum(1) >= min_cosine
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    one = vectors.select(F.col("row").alias("a"), F.col("vector").alias("one"))
    other = vectors.select(F.col("row").alias("b"), F.col("vector").alias("other"))
    pairs = links.where("not sure").select("a", "b").distinct()
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(confirm, "a long, b long")


def _whole_groups(members: DataFrame, min_cosine: float) -> DataFrame:
    """(row, least_id, n_links) for groups small enough to be compared in one piece."""

    def count(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        x = _unit(group["vector"].chunk(0))
        links = (x @ x.T >= min_cosine).sum(1) - 1
        least = pa.compute.min(group["vec_id"]).as_py()
        return pa.table({"row": group["row"], "least_id": pa.array([least] * len(x), pa.int64()), "n_links": links})

    return members.groupBy("component").applyInArrow(count, "row long, least_id long, n_links long")


def _centres(members: DataFrame) -> DataFrame:
    """(component, centre, least_id, size), from one partial sum per group and batch."""
    schema = "component long, centre array<double>, least_id long, size long"

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int64(), pa.list_(pa.float64()), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["component", "centre", "least_id", "size"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).to_numpy()
            x = _unit(batch.column(2)) if len(groups) else None
            yield table([
                (int(g), x[groups == g].sum(0), pa.compute.min(batch.column(1).filter(pa.array(groups == g))).as_py(), int((groups == g).sum()))
                for g in np.unique(groups)
            ])

    def total(parts: pa.Table) -> pa.Table:
        centre = np.array(parts["centre"].to_pylist()).sum(0)
        least, size = pa.compute.min(parts["least_id"]).as_py(), pa.compute.sum(parts["size"]).as_py()
        return pa.Table.from_batches([table([(parts["component"][0].as_py(), centre, least, size)])])

    return members.select("component", "vec_id", "vector").mapInArrow(add, schema).groupBy("component").applyInArrow(total, schema)


def _large_groups(members: DataFrame, min_cosine: float, fringe_block: int, member_block: int) -> DataFrame:
    """(row, least_id, n_links) for groups too large to be compared in one piece."""
    half = math.cos(math.acos(min_cosine) / 2 - 1e-9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                core = (_unit(batch.column(2)) * _unit(batch.column(3))).sum(1) >= half
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(core)], ["component", "row", "vector", "core"])

    centres = stored(_centres(members), "group-centres")
    placed = members.join(centres.select("component", "centre"), "component").select("component", "row", "vector", "centre")
    kind = members.schema["vector"].dataType.simpleString()
    placed = stored(placed.mapInArrow(place, f"component long, row long, vector {kind}, core boolean"), "placed-members")
    sizes = placed.groupBy("component").agg(F.count_if("core").alias("n_core"), F.count_if(~F.col("core")).alias("n_fringe"))
    sizes = stored(sizes.join(centres.select("component", "least_id", "size"), "component"), "group-sizes")

    # Every vector of the fringe meets every member once: blocks of one against blocks of the other.
    blocks = sizes.where("n_fringe > 0").select(
        "component", F.ceil(F.col("n_fringe") / fringe_block).alias("fringes"), F.ceil(F.col("size") / member_block).alias("parts")
    )
    open_ = placed.join(blocks, "component")
    of = lambda count, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    fringe = open_.where("not core").withColumn("fringe", of("fringes", 1)).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    whole = open_.withColumn("part", of("parts", 2)).withColumn("fringe", every("fringes")).withColumn("asks", F.lit(False))

    def count(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks, rows = (group[name].to_numpy() for name in ("asks", "row"))
        if asks.all() or not asks.any():
            return pa.table({"row": rows[:0], "links": rows[:0]})
        x = _unit(group["vector"].chunk(0))
        linked = (x[asks] @ x[~asks].T >= min_cosine) & (rows[asks][:, None] != rows[~asks])
        core = group["core"].to_numpy()[~asks]
        return pa.table({
            "row": np.concatenate([rows[asks], rows[~asks][core]]), "links": np.concatenate([linked.sum(1), linked[:, core].sum(0)])
        })

    columns = ["component", "fringe", "part", "asks", "core", "row", "vector"]
    met = fringe.select(*columns).union(whole.select(*columns)).groupBy("component", "fringe", "part")
    extra = met.applyInArrow(count, "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))
    base = F.when(F.col("core"), F.col("n_core") - 1).otherwise(0)
    return placed.select("component", "row", "core").join(sizes, "component").join(extra, "row", "left").select(
        "row", "least_id", (base + F.coalesce("links", F.lit(0))).alias("n_links")
    )


def near_vector_groups(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW,
    whole_group: int = WHOLE_GROUP, fringe_block: int = FRINGE_BLOCK, member_block: int = MEMBER_BLOCK,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, vector).

    Two vectors link if their cosine is at least `min_cosine`. n_links counts a
    vector's direct links within its group, component_id is the group's smallest
    vec_id, and kept marks the row that has it. Vectors that are NULL or zero,
    hold NULL, NaN or infinity, or have another length than most link with
    nothing. Rows that repeat a vec_id, or have none, are vectors of their own.

    A large group whose vectors mostly lie far from its centre is compared block
    by block, which grows with the square of its size.
    """
    length = usual_length(vectors, "vector")
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector"), "vectors")
    sound = rows.where(comparable("vector", length))
    links = stored(neighbour_links(stored(_coded(sound, length, passes), "vector-codes"), min_cosine, window), "vector-links")
    edges = links.where("sure").select("a", "b").union(_check_open(links, rows, min_cosine))
    groups = stored(connected_components(edges), "vector-groups").withColumnRenamed("node", "row")

    large = stored(groups.groupBy("component").count().where(F.col("count") > whole_group).select("component"), "large-groups")
    members = sound.join(groups, "row")
    found = _whole_groups(members.join(large, "component", "left_anti"), min_cosine)
    if not large.isEmpty():
        found = found.union(_large_groups(
            stored(members.join(large, "component", "left_semi"), "large-members"), min_cosine, fringe_block, member_block
        ))
    component = F.coalesce("least_id", "vec_id")
    return rows.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal embeddings, whatever their labels."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return near_vector_groups(vectors.select("vec_id", F.col("embedding").alias("vector")))
