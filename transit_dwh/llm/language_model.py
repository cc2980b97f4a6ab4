"""Probability of texts under a subword lattice model.

A word's probability is summed over all its segmentations into pieces of an
existing vocabulary. The vocabulary's scores are the first weights; two rounds
of expectation maximisation over the training words fit them to the corpus.
Words seen in training are arcs of the lattice too: they hold their discounted
share of the probability, and the pieces spell out the rest.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.lattice import OPENS, Lattice
from transit_dwh.llm.store import stored
from transit_dwh.llm.words import mix, word_slices

ROUNDS = 2
# Words whose counts every task holds, 24 bytes each; the rest are joined.
FREQUENT_WORDS = 1 << 19
# Bytes of text over which a task adds up its words before passing them on.
COMBINED_BYTES = 1 << 25


def vocabulary_pieces(path: str | None = None) -> tuple[list[bytes], np.ndarray]:
    """Pieces and first weights from a vocabulary; the default is in TOKENIZER_DIR.

    The scores are the negative ranks of the pieces, whose frequencies fall
    about as the inverse of the rank. Single bytes complete the vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", chr(OPENS)).encode()
        special = model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        # Only the first byte can open a word, and words hold no capitals A-Z.
        if not special and OPENS not in piece[1:] and piece == piece.lower():
            weights[piece] = 1 / (10 - min(model.get_score(i), 0))
    return list(weights), np.array(list(weights.values()))


def in_training(doc_id: Column) -> Column:
    """Six of seven documents, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 != 2, F.lit(True))


def count_words(docs: DataFrame) -> DataFrame:
    """key, word, n_train and n_all of every distinct word, A-Z lower-cased."""

    def count(batches):
        held: dict[int, list] = {}
        size = 0
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False)
            for at, to, w in word_slices(batch.column(0), fold_case=True):
                keys, first, where = np.unique(w.hashes, return_index=True, return_inverse=True)
                seen = np.bincount(where, minlength=len(keys))
                learnt = np.bincount(where, train[at:to][w.text_of], len(keys)) if len(keys) else seen
                raw = w.data.tobytes()
                for key, i, n, m in zip(keys.view(np.int64).tolist(), first.tolist(), seen.tolist(), learnt.tolist()):
                    entry = held.get(key)
                    if entry is None:
                        held[key] = [raw[w.starts[i] : w.ends[i]].lower(), int(m), n]
                    else:
                        entry[1] += int(m)
                        entry[2] += n
                size += len(w.data)
                if size > COMBINED_BYTES:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    def rows(held):
        keys, entries = list(held), list(held.values())
        for at in range(0, len(keys), 100_000):
            words, learnt, seen = zip(*entries[at : at + 100_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at : at + 100_000], pa.int64()), pa.array(words, pa.binary()), pa.array(learnt, pa.int64()), pa.array(seen, pa.int64())],
                ["key", "word", "n_train", "n_all"],
            )

    partial = docs.select("text", in_training(F.col("doc_id")).alias("train")).mapInArrow(
        count, "key bigint, word binary, n_train bigint, n_all bigint"
    )
    return partial.groupBy("key", "word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def fit_pieces(words: DataFrame, pieces: list[bytes], weights: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the pieces, fitted to the distinct training words.

    The pieces spell what whole-word arcs leave over, which is about the same
    share of a count for every word, so each distinct word counts once.
    """
    for _ in range(rounds):

        def expect(batches, weights=weights):
            lattice, used = Lattice(pieces, weights), np.zeros(len(pieces))
            for batch in batches:
                used += lattice.expected_pieces(batch.column(0), np.ones(len(batch.column(0))))
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(used[at])], ["piece", "used"])

        # One row per piece of the vocabulary.
        used = (
            words.where("n_train > 0").select("word").mapInArrow(expect, "piece bigint, used double")
            .groupBy("piece").agg(F.sum("used").alias("used")).toPandas()
        )
        weights = np.full(len(pieces), 1e-3)
        weights[used["piece"].to_numpy(np.int64)] += used["used"].to_numpy(np.float64)
    return weights


def score_words(words: DataFrame, pieces: list[bytes], weights: np.ndarray, tokens: int, distinct: int, discount: float) -> DataFrame:
    """key, n_all, n_train and score (log10 of the probability) of every word."""

    def score(batches):
        lattice = Lattice(pieces, weights)
        spelt = np.log10(max(discount * distinct, 1.0) / max(tokens, 1))
        for batch in batches:
            seen = batch.column(3).to_numpy()
            by_pieces = spelt + lattice.log_probabilities(batch.column(1)) / np.log(10)
            with np.errstate(divide="ignore"):
                whole = np.log10(np.maximum(seen - discount, 0) / max(tokens, 1))
            both = np.logaddexp(by_pieces * np.log(10), whole * np.log(10)) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array(both)], ["key", "n_all", "n_train", "score"])

    return words.select("key", "word", "n_all", "n_train").mapInArrow(score, "key bigint, n_all bigint, n_train bigint, score double")


def _frequent(scored: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys, training counts and scores of the most frequent words.

    The least count is a power of two chosen so that FREQUENT_WORDS suffice.
    """
    powers = range(0, 48)
    sizes = scored.agg(*[F.count_if(F.col("n_all") >= 2**p) for p in powers]).first()
    least = next(2**p for p, size in zip(powers, sizes) if size <= FREQUENT_WORDS)
    top = scored.where(F.col("n_all") >= least).select("key", "n_train", "score").toPandas().sort_values("key")
    return top["key"].to_numpy(np.int64), top["n_train"].to_numpy(np.int64), top["score"].to_numpy(np.float64)


def score_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every text, learnt from the training documents.

    doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (an add-one word model, for comparison)
    and score. A NULL text is an empty one, a document without an id is a training
document, and a row that occurs several times is returned as often.
    """
    docs = docs.select("doc_id", "text")
    words = stored(count_words(docs), "word-counts")
    n, v, once, twice = words.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0),
        F.count_if(F.col("n_train") == 1), F.count_if(F.col("n_train") == 2),
    ).first()
    ends = docs.where(in_training(F.col("doc_id"))).count()
    tokens, distinct = n + ends, v + (ends > 0)
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once + twice else 0.5
    pieces, weights = vocabulary_pieces(vocabulary)
    weights = fit_pieces(words, pieces, weights)
    scored = stored(score_words(words, pieces, weights, tokens, distinct, discount), "word-scores")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(scored))
    end_seen, end_score = np.log10(ends + 1), float(np.log10(max(ends, 0.5) / max(tokens, 1)))

    def add_up(batches):
        keys, seen, scores = frequent.value
        names = ["doc_id", "text_hash", "key", "rare", "n_tokens", "n_known", "seen", "score"]
        for batch in batches:
            for at, to, w in word_slices(batch.column(1), fold_case=True):
                hashes, texts = w.hashes.view(np.int64), to - at
                ids, content = batch.column(0).slice(at, texts), batch.column(2).slice(at, texts)
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                text, place, rest = w.text_of, place[found], np.flatnonzero(~found)
                total = lambda x: np.bincount(text[found], x, texts) if len(place) else np.zeros(texts)
                yield pa.RecordBatch.from_arrays([
                    ids, content, pa.array(mix(np.arange(texts, dtype=np.uint64) + w.first[:-1].astype(np.uint64)).view(np.int64)),
                    pa.array(np.zeros(texts, bool)), pa.array(w.counts + 1, pa.int64()),
                    pa.array(total(seen[place] > 0).astype(np.int64) + (ends > 0)),
                    pa.array(total(np.log10(seen[place] + 1)) + end_seen), pa.array(total(scores[place]) + end_score),
                ], names)
                if len(rest):
                    none = np.zeros(len(rest))
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(text[rest])), content.take(pa.array(text[rest])), pa.array(hashes[rest]), pa.array(np.ones(len(rest), bool)),
                        pa.array(none.astype(np.int64)), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none),
                    ], names)

    parts = docs.select("*", F.hash("text").alias("text_hash")).mapInArrow(
        add_up, "doc_id bigint, text_hash int, key bigint, rare boolean, n_tokens bigint, n_known bigint, seen double, score double"
    )
    rare = scored.select(F.col("key").alias("word_key"), F.col("n_train"), F.col("score").alias("word_score"))
    joined = parts.join(rare, F.col("key") == F.col("word_key"), "left")
    # Repeated rows meet in one group, with one row that is not rare for each copy.
    sums = joined.groupBy("doc_id", "text_hash").agg(
        F.count_if(~F.col("rare")).cast("int").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(F.col("rare"), (F.col("n_train") > 0).cast("bigint")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(F.col("rare"), F.log10(F.col("n_train") + 1)).otherwise(F.col("seen"))).alias("seen"),
        F.sum(F.when(F.col("rare"), F.col("word_score")).otherwise(F.col("score"))).alias("score"),
    )
    of_one = lambda name, kind: (F.col(name) / F.col("copies")).cast(kind).alias(name)
    sums = sums.select(
        "doc_id", of_one("n_tokens", "bigint"), of_one("n_known", "bigint"), of_one("seen", "double"), of_one("score", "double"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))),
    )
    per_token = float(np.log10(tokens + distinct + 1))
    return sums.select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("seen") - F.col("n_tokens") * per_token).alias("base_score"), "score",
    )


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
