"""Removal of long passages that an earlier document already holds.

A window is a run of `size` words. Comparing every window of a corpus would move
several times its size between machines, so each window is represented by an
anchor: the 8-word sequence in it with the lowest fingerprint. Equal windows
have equal anchors, and a few per cent of all positions are anchors. Only windows
whose anchor occurs in several documents are compared, in fragments of the
fingerprint order. The outcome is the same as comparing all windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored
from transit_dwh.llm.words import Words, mix, sequences, word_slices

ANCHOR_WORDS = 8
# Windows that a fragment compares on average, at about 20 bytes each.
FRAGMENT_WINDOWS = 2_000_000


def _sliding_lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of keys[i : i + width] for every i that has a full run."""
    span, lowest = 1, keys
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = width - span
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def window_anchors(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (a word index) and anchor of every window that lies in one text."""
    if len(w.starts) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = sequences(w.hashes, ANCHOR_WORDS)
    low = np.uint64((1 << 24) - 1)
    places = np.arange(len(grams), dtype=np.uint64)
    lowest = _sliding_lowest((grams & ~low) | (places & low), size - ANCHOR_WORDS + 1)
    starts = np.arange(len(lowest))
    text = w.text_of
    starts = starts[text[: len(lowest)] == text[size - 1 :]]
    # The low bits hold the place, which lies less than a window after the start.
    ahead = ((lowest[starts] & low) - (starts.astype(np.uint64) & low)) & low
    return starts, grams[starts + ahead.astype(np.int64)]


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """(anchor, doc_id) for the distinct anchors of every document."""

    def find(batches):
        for batch in batches:
            for at, to, w in word_slices(batch.column(1)):
                starts, anchors = window_anchors(w, size)
                text = w.text_of[starts] if len(starts) else starts
                fresh = np.ones(len(anchors), bool)
                fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                ids = batch.column(0).slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[fresh].view(np.int64)), ids.take(pa.array(text[fresh]))], ["anchor", "doc_id"]
                )

    return docs.select("doc_id", "text").mapInArrow(find, "anchor bigint, doc_id bigint")


def _fragment(keys: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of each key, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def _cuts(part: np.ndarray, fragments: int) -> list[tuple[int, slice]]:
    """Each fragment that occurs in the sorted `part`, and where."""
    cuts = np.searchsorted(part, np.arange(fragments + 1, dtype=np.uint64))
    return [(int(f), slice(cuts[f], cuts[f + 1])) for f in np.flatnonzero(np.diff(cuts))]


def _shared_windows(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """Windows with a shared anchor, packed by fragment of the fingerprint order.

    docs: doc_id, text and anchors (the document's shared ones). Of equal windows
    in one slice of documents only those of the smallest doc_id are still asked
    for; the others (rows without windows) are known to repeat an earlier one. They
    need no comparison and are spread over all fragments by doc_id.
    """

    def pack(batches):
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(), batch.column(2)
            for at, to, w in word_slices(batch.column(1)):
                starts, anchors = window_anchors(w, size)
                if not len(starts):
                    continue
                text = w.text_of[starts]
                own = shared.slice(at, to - at)
                wanted = np.repeat(np.arange(to - at), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                tag = lambda t: mix(t.astype(np.uint64) + np.uint64(1))
                asked = np.isin(anchors + tag(text), own.flatten().to_numpy().view(np.uint64) + tag(wanted))
                starts, text = starts[asked], text[asked]
                if not len(starts):
                    continue
                windows = _window_hashes(w, starts, size)
                doc, place = ids[at:to][text], (starts - w.first[text]).astype(np.int32)
                order = np.lexsort((doc, windows))
                windows, doc, place = windows[order], doc[order], place[order]
                new = np.append(True, windows[1:] != windows[:-1])
                first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
                open_ = doc == first
                rows, known_doc, known_place = [], doc[~open_], place[~open_]
                part = _fragment(mix(known_doc.astype(np.uint64)), fragments)
                order = np.argsort(part, kind="stable")
                known_doc, known_place = known_doc[order], known_place[order]
                for f, cut in _cuts(part[order], fragments):
                    rows.append((f, None, known_doc[cut].tobytes(), known_place[cut].tobytes()))
                windows, doc, place = windows[open_], doc[open_], place[open_]
                for f, cut in _cuts(_fragment(windows, fragments), fragments):
                    rows.append((f, windows[cut].tobytes(), doc[cut].tobytes(), place[cut].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["fragment", "windows", "docs", "places"],
                )

    return docs.mapInArrow(pack, "fragment bigint, windows binary, docs binary, places binary")


def _window_hashes(w: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of whole windows, from two sequences that cover them."""
    half = -(-size // 2)
    halves = sequences(w.hashes, half)
    return mix(halves[starts] * np.uint64(0x9E3779B97F4A7C15) + mix(halves[starts + size - half]))


def _repeats(table: pa.Table) -> pa.Table:
    """doc_id and place of the windows of a fragment that an earlier document holds."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist() if x is not None]
    known = table.filter(table["windows"].is_null())
    table = table.filter(table["windows"].is_valid())
    windows = np.concatenate(read("windows", np.uint64) or [np.zeros(0, np.uint64)])
    doc = np.concatenate(read("docs", np.int64) or [np.zeros(0, np.int64)])
    place = np.concatenate(read("places", np.int32) or [np.zeros(0, np.int32)])
    if len(windows):
        order = np.argsort(windows)
        windows, doc, place = windows[order], doc[order], place[order]
        runs = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        first = np.repeat(np.minimum.reduceat(doc, runs), np.diff(np.append(runs, len(doc))))
        doc, place = doc[doc > first], place[doc > first]
    table = known
    doc = np.concatenate([doc, *read("docs", np.int64)])
    place = np.concatenate([place, *read("places", np.int32)])
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    cuts = np.flatnonzero(np.diff(doc)) + 1
    return pa.table({
        "doc_id": pa.array(doc[np.append(0, cuts)] if len(doc) else doc, pa.int64()),
        "places": pa.array([p.tobytes() for p in np.split(place, cuts)] if len(doc) else [], pa.binary()),
    })


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    A word goes when a window of `size` words over it also starts in a document
    with a smaller doc_id. Words are compared unchanged; kept words are joined by
    one space. Windows are judged on the given texts, not on what is left of
    them. A NULL text has no words. doc_id must identify a document.
    """
    docs = docs.select("doc_id", "text")
    anchors = stored(_anchors(docs, size), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    per_doc = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    per_doc = stored(per_doc, "shared-anchors")
    # An anchor speaks for about half a window of positions.
    asked = (per_doc.agg(F.sum(F.size("anchors"))).first()[0] or 0) * size // 2
    repeats = (
        _shared_windows(docs.join(per_doc, "doc_id"), size, asked // FRAGMENT_WINDOWS + 1)
        .groupBy("fragment").applyInArrow(_repeats, "doc_id bigint, places binary")
        .groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    )

    def cut(batches):
        names = ["doc_id", "n_words", "n_removed", "kept_text"]
        for batch in batches:
            places = batch.column(2)
            for at, to, w in word_slices(batch.column(1)):
                gone = np.zeros(len(w.starts) + 1, np.int64)
                for row in range(at, to):
                    if places[row].is_valid:
                        starts = np.concatenate([np.frombuffer(p, np.int32) for p in places[row].as_py()])
                        np.add.at(gone, starts + w.first[row - at], 1)
                        np.add.at(gone, starts + w.first[row - at] + size, -1)
                kept = np.cumsum(gone[:-1]) == 0
                counts = np.zeros(len(kept) + 1, np.int64)
                np.cumsum(kept, out=counts[1:])
                left = np.diff(counts[w.first])
                raw = w.data.tobytes()
                texts = [
                    b" ".join(
                        raw[lo:hi].split() if left[i] == w.first[i + 1] - w.first[i]
                        else [x for x, k in zip(raw[lo:hi].split(), kept[w.first[i] : w.first[i + 1]]) if k]
                    )
                    for i, (lo, hi) in enumerate(zip(w.bounds[:-1], w.bounds[1:]))
                ]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, to - at), pa.array(w.counts, pa.int64()),
                    pa.array(w.counts - left, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
                ], names)

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of the text that is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
