"""The tree of shared conversation beginnings.

Conversations that start with the same turns share work when a model reads them:
each node of the tree is one such beginning, and its members are the
conversations that start with it.

Conversations are sorted by their turns over the whole cluster, so the members of
a node stand side by side. In every stretch of sorted rows, a sparse table over
the number of turns that neighbours share gives the extent of each node by binary
search. What a stretch knows of a node adds up with what the others know, so a
beginning shared by most conversations is spread over all tasks like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored
from transit_dwh.session import cut_lineage

# Bytes of the digest that stands for a turn, and for a node.
DIGEST = 16
ROOT = bytes(DIGEST)

_PARTIAL = (
    "node binary, parent binary, depth long, least_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ends string, first_end long"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, and their texts' bytes.

    Turns are ordered by `turn`, NULL first; turns that tie, by role and digest.
    Rows that repeat are turns of their own. A NULL role or text is empty.
    `conversations` may name conv_ids that have no turns. One conversation's
    digests, not its texts, must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")
    ).alias("step"))
    grouped = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        grouped = conversations.select("conv_id").distinct().join(grouped, "conv_id", "left")
        grouped = grouped.withColumn("steps", F.coalesce("steps", F.array().cast(grouped.schema["steps"].dataType)))
    return grouped.select(
        "conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes")
    )


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(a), len(b)) // DIGEST
    x = np.frombuffer(a, np.uint64, 2 * n).reshape(-1, 2)
    differ = np.flatnonzero((x != np.frombuffer(b, np.uint64, 2 * n).reshape(-1, 2)).any(1))
    return int(differ[0]) if len(differ) else n


class Minima:
    """A sparse table: the least of any run of values from two lookups."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << (len(self.levels) - 1)):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from place first to place last, both included."""
        found = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.levels[k]
            found[at] = np.minimum(table[first[at]], table[last[at] - (1 << int(k)) + 1])
        return found

    def reach(self, at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """The furthest row, to the right (step 1) or left (-1), that shares `depth` turns with row `at`.

        Value i tells what rows i and i + 1 share.
        """
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            table, width = self.levels[k], 1 << k
            start = at if step > 0 else at - width
            inside = (start >= 0) & (start < len(table))
            inside[inside] = table[start[inside]] >= depth[inside]
            at[inside] += step * width
        return at


def _neighbours_share(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Turns that each row shares with the next."""
    lengths = np.diff(first)
    share = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(share)), share)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(share) - share, share)
    differ = (digests[first[pair] + step] != digests[first[pair + 1] + step]).any(1)
    np.minimum.at(share, pair[differ], step[differ])
    return share


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def partial_nodes(ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, before: int, after: int) -> list[pa.Array]:
    """What a run of sorted conversations adds to each node that has members in it.

    `sizes` are the texts' bytes of all turns in a row; `before` and `after` tell
    how many turns the first and last row share with the row outside the run, -1
    if there is none.
    """
    n = len(ids)
    first = _sums(np.array([len(p) // DIGEST for p in paths]))
    raw = b"".join(paths)
    share = _neighbours_share(np.frombuffer(raw, np.uint64).reshape(-1, 2), first)
    runs, lengths, rows = Minima(share), np.diff(first), np.arange(n)
    upto = _sums(sizes)
    read = lambda row, depth: upto[first[row] + depth] - upto[first[row]]  # bytes of a row's first turns

    # Nodes by the first row that has them here, from the depth beyond what it shares with the row above.
    known = np.concatenate([[-1], share])
    row = np.repeat(rows, lengths - known)
    base = _sums(lengths - known)
    depth = np.arange(len(row)) - base[row] + known[row] + 1
    parent = np.arange(len(row)) - 1
    branch = np.flatnonzero((depth == known[row] + 1) & (row > 0))
    fork = runs.reach(row[branch], depth[branch] - 1, -1)
    parent[branch] = base[fork] + depth[branch] - 1 - known[fork] - 1
    last = runs.reach(row, depth, 1)

    # A node of the whole corpus counts where it occurs first, a leaf where it occurs last.
    above = np.concatenate([[before], share])
    below = np.append(share, after)
    opens = np.flatnonzero((depth > above[row]) & (depth > 0))
    children = np.bincount(parent[opens], minlength=len(row))
    leaves = _sums(below < lengths)
    total = read(rows, lengths)
    fresh = total - read(rows, np.maximum(above, 0))
    of_members = _sums(total)[last + 1] - _sums(total)[row] - (last - row + 1) * read(row, np.maximum(depth - 1, 0))
    of_nodes = _sums(fresh)[last + 1] - _sums(fresh)[row + 1] + total[row] - read(row, np.maximum(depth - 1, above[row]).clip(0))

    names = [ROOT] * len(row)
    turn = (first[row] + depth - 1) * DIGEST
    for i, (up, at) in enumerate(zip(parent.tolist(), turn.tolist())):
        if up >= 0:
            names[i] = hashlib.md5(names[up] + raw[at : at + DIGEST]).digest()

    # Equal conversations stand together, in the order of their ids.
    ends, first_end = [None] * len(row), [None] * len(row)
    starts = np.flatnonzero(np.append(True, (share < lengths[1:]) | (lengths[1:] != lengths[:-1])))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), n]):
        node = base[start] + lengths[start] - known[start] - 1
        ends[node], first_end[node] = ",".join(map(str, ids[start:stop].tolist())), int(ids[start])
    return [
        pa.array(names, pa.binary()), pa.array([names[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
        pa.array(depth), pa.array(Minima(ids).least(row, last)), pa.array(last - row + 1), pa.array(children),
        pa.array(leaves[last + 1] - leaves[row]), pa.array(of_members - of_nodes),
        pa.array(ends, pa.string()), pa.array(first_end, pa.int64()),
    ]


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """Per partition of sorted paths, the turns shared across its two borders (three numbers each)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = path = None
        share = -1
        for batch in batches:
            for part, low, high in zip(*(column.to_pylist() for column in batch.columns)):
                if place is not None:
                    after = _shared_turns(path, low)
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (place, share, after)], ["part", "before", "after"])
                    share = after
                place, path = part, high
        if place is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (place, share, -1)], ["part", "before", "after"])

    ends = paths.groupBy("part").agg(F.min("path"), F.max("path")).coalesce(1).sortWithinPartitions("part")
    return {r["part"]: (r["before"], r["after"]) for r in ends.mapInArrow(compare, "part long, before long, after long").collect()}


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each node, which arrive in order."""
    node = digest = None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                digest.update(b"," + piece.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "hash"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "hash"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    Takes (conv_id, turn, role, text), see :func:`conversation_paths`; other
    columns are ignored, rows without conv_id dropped. Without conversations
    there is no node. Returns

    * conv_id: the smallest member; depth: its number of turns, 0 for the root
      that all conversations share; parent_conv_id: the parent's conv_id
    * n_convs: members; n_children; n_leaves: childless nodes below it, itself included
    * saved_tokens: bytes of text that need not be read again when the members
      share it, over the node and all below
    * ends_sha256: SHA-256 of the ids of the members that end here, comma-joined
    """
    turns = turns.where("conv_id is not null")
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    paths = conversation_paths(turns, conversations)
    # Ties are dealt out by id, so that a frequent conversation doesn't fill one partition.
    ordered = cut_lineage(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    ordered = ordered.withColumn("part", F.spark_partition_id().cast("long"))
    borders = _borders(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before = borders[batch.column(3)[0].as_py()][0]
            else:
                after = _shared_turns(held.column(1)[-1].as_py(), batch.column(1)[0].as_py())
                yield partial(held, before, after)
                before = after
            held = batch
        if held is not None:
            yield partial(held, before, borders[held.column(3)[0].as_py()][1])

    def partial(batch: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
        sizes = batch.column(2).flatten().to_numpy(zero_copy_only=False)
        columns = partial_nodes(batch.column(0).to_numpy(), batch.column(1).to_pylist(), sizes, before, after)
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PARTIAL.split(", ")])

    partials = stored(ordered.select("conv_id", "path", "sizes", "part").mapInArrow(nodes, _PARTIAL), "prefix-parts")
    tree = stored(partials.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("least_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
    ), "prefix-nodes")
    pieces = partials.where("ends is not null").repartition("node").sortWithinPartitions("node", "first_end")
    hashes = pieces.select("node", "ends").mapInArrow(_hash_lists, "node binary, hash string")
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return tree.join(parents, "parent", "left").join(hashes, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("hash", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
