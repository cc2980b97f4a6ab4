"""Packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths). Pieces are placed longest first, each into the open
sequence that has room in every dimension and whose weighted residual is
smallest afterwards. Pieces of one length are alike, so the choice is made on
their counts alone: at most one number per length reaches the driver, however
large the corpus. The plan is then dealt out to the pieces by their rank among
those of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored
from transit_dwh.llm.tokens import encoder, vocabulary

END_OF_TEXT = 2
SEQUENCE_TOKENS = 1024
# Pieces ranked together in one task, of one length.
RANKED_TOGETHER = 200_000
# Weights of the residual tokens, documents and attention cost.
WEIGHTS = (1.0, 1e-6, 1e-6)


def cut_pieces(docs: DataFrame, most: int = SEQUENCE_TOKENS, ranks: bytes | None = None) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian uint32) of every piece.

    A document is its tokens and an end token; a NULL text is an empty one. Only
    documents of more than `most` tokens are cut, and only their first piece is
    shorter than that.
    """
    ranks = ranks or vocabulary()
    end = END_OF_TEXT.to_bytes(4, "little")

    def cut(batches):
        encode = encoder(ranks).encode
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                start, to = 0, (len(ids) // 4 - 1) % most + 1
                for piece in range(-(-len(ids) // (4 * most))):
                    rows.append((doc_id, piece, start, to - start, ids[4 * start : 4 * to]))
                    start, to = to, to + most
                held += len(ids)
                if held > 1 << 22:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])


def best_fit(counts: dict[int, int], capacity: tuple[int, int, int], weights=WEIGHTS) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences with `counts` pieces of each length.

    Returns kinds of sequence: how many there are and the (length, copies) they
    hold. Sequences that are filled alike are handled as one.
    """
    full = np.array(capacity, float)
    room = np.zeros((0, 3))
    number: list[int] = []
    content: list[list[tuple[int, int]]] = []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities {capacity}")
        left = counts[length]
        while left:
            open_ = np.flatnonzero((room >= need).all(axis=1) & (np.array(number, int) > 0)) if len(room) else []
            if len(open_):
                rest = (room[open_] - need) / full
                at = int(open_[np.argmin(rest**2 @ np.array(weights))])
                space, bins, holds = room[at].copy(), number[at], content[at]
            else:
                at, space, bins, holds = -1, full.copy(), left, []
            # The fullest sequence stays the best choice until it has no more room.
            copies = min(left, int((space // need).min()))
            bins = min(bins, left // copies)
            if at >= 0:
                number[at] -= bins
            room = np.vstack([room, space - copies * need])
            number.append(bins)
            content.append([*holds, (length, copies)])
            left -= copies * bins
    return [(n, c) for n, c in zip(number, content) if n]


def _slots(kinds: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, from_rank, to_rank, copies, first sequence, first offset) of the plan."""
    slots, used, sequence = [], {}, 0
    for number, content in kinds:
        offset = 0
        for length, copies in content:
            rank = used.get(length, 0)
            used[length] = rank + number * copies
            slots.append((length, rank, used[length], copies, sequence, offset))
            offset += length * copies
        sequence += number
    return slots


def pack_pieces(
    pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None
) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length.

    By default the document and attention capacities are those that a sequence
    of `tokens` tokens can reach, so they bind only when lowered. `pieces` is
    read three times and should be a stored table.
    """
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(best_fit(counts, capacity)),
        "slot_length bigint, from_rank bigint, to_rank bigint, copies bigint, first_sequence bigint, first_offset bigint",
    )
    # Ranks among equal lengths, counted in bounded groups.
    groups = max(counts.values(), default=0) // RANKED_TOGETHER + 1
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("of_length").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        spread.groupBy(F.col("length").alias("of_length"), F.col("part").alias("of_part")).count()
        .select("of_length", "of_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    )
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = (
        spread.withColumn("place", place)
        .join(sums, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
        .withColumn("rank", F.col("place") + F.col("ahead"))
    )
    nth = F.col("rank") - F.col("from_rank")
    # One row per length and kind of sequence: bounded by the lengths, not the corpus.
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = cut_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces, "pieces"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
