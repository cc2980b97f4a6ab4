"""Quality rules whose thresholds follow each language and source.

Every document gets text measures. Per language and source, a quantile sketch of
each measure gives the usual range; a document is rejected when it lies far
beyond the range of its own group. A sketch counts documents in buckets of
growing width, so sketches merge by adding their counts, and the same documents
always give the same thresholds. Groups with few documents borrow the merged
sketches of their language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored
from transit_dwh.llm.words import (
    SPACE, Words, mix, repeated, sequences, span_hashes, word_slices, _BYTE_CODES,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A group needs this many documents for thresholds of its own.
MIN_GROUP = 200
# A measure is far out when it exceeds the upper quartile by REACH times the
# distance between the quartiles. The figures below are the least distances that
# count, so that a group of near-equal documents rejects none of them.
REACH = 6.0
MEASURES = {
    "symbol_share": 0.03,
    "dup_line_rate": 0.012,
    "repeat_share": 0.08,
    "mean_word_chars": 0.35,
}
# Buckets of a sketch grow by this factor from LEAST_VALUE on, which bounds the
# error of a quantile to 2 %; smaller values share a bucket.
GROWTH = 1.02
LEAST_VALUE = 1e-4

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _duplicate_lines(w: Words) -> np.ndarray:
    """Per text: lines holding a word that equal an earlier line."""
    texts = len(w.bounds) - 1
    cuts = np.flatnonzero(w.data == 10)
    starts = np.unique(np.concatenate([w.bounds[:-1], cuts + 1]))
    starts = starts[starts < len(w.data)]
    if not len(starts):
        return np.zeros(texts, np.int64)
    ends = np.append(starts[1:], len(w.data))
    ends = ends - (w.data[ends - 1] == 10)
    holds = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[holds], ends[holds]
    text = np.searchsorted(w.bounds, starts, "right") - 1
    keys = span_hashes(_BYTE_CODES, w.data, starts, ends) + mix(text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[again], minlength=texts)


def _repeated_words(w: Words) -> np.ndarray:
    """Per text: words inside a 3-word window that occurs twice or more in it."""
    texts = len(w.first) - 1
    text = w.text_of
    windows = sequences(w.hashes, 3)
    starts = np.flatnonzero(text[: len(windows)] == text[2:]) if len(windows) else np.zeros(0, int)
    keys = windows[starts] + mix(text[starts].astype(np.uint64) + np.uint64(1))
    hits = starts[repeated(keys)]
    covered = np.zeros(len(w.starts), bool)
    for step in range(3):
        covered[hits + step] = True
    return np.bincount(text[covered], minlength=texts)


def measure_texts(texts: pa.Array) -> pa.Array:
    """The METRICS of each text; a NULL or empty text has zeros."""
    parts = [np.zeros((len(METRICS), 0))]
    for _, _, w in word_slices(texts):
        letters = ~SPACE[w.data] & ((w.data & 0xC0) != 0x80)
        parts.append([
            w.counts, _per_text(letters, w.bounds), _per_text(_SYMBOLS[w.data], w.bounds),
            _duplicate_lines(w), _repeated_words(w),
        ])
    columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts)]
    return pa.StructArray.from_arrays(columns, METRICS)


def with_metrics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """docs and a struct `metrics` of its texts' measures, stored, so that each text is measured once.

    Only the texts go to Python, and only their measures come back.
    """
    measure = F.arrow_udf(measure_texts, ", ".join(f"{name} long" for name in METRICS))
    measured = docs.withColumn("metrics", measure("text"))
    return stored(measured if keep_text else measured.drop("text"), "quality-metrics")


def _measures() -> dict[str, Column]:
    m = {name: F.col(f"metrics.{name}") for name in METRICS}
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbol_share": m["n_symbols"] / words,
        "dup_line_rate": m["n_dup_lines"] / words,
        "repeat_share": m["n_repeat_words"] / words,
        "mean_word_chars": m["word_chars"] / words,
    }


def base_failed() -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return (F.col("metrics.n_words") < MIN_WORDS) | (
        100 * F.col("metrics.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("metrics.n_words")
    )


def _thresholds(sketches: DataFrame, group: list[str]) -> DataFrame:
    """Per group, its number of documents and the largest value still accepted of each measure."""
    each = Window.partitionBy(*group, "measure")
    upto = F.sum("n").over(each.orderBy("bucket"))
    ranked = sketches.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n")).withColumns(
        {"share": upto / F.sum("n").over(each), "value": LEAST_VALUE * F.pow(F.lit(GROWTH), F.col("bucket")) * F.sign("bucket")}
    )
    quantile = lambda q: F.min(F.when(F.col("share") >= q, F.col("value")))
    limits = ranked.groupBy(*group, "measure").agg(
        F.sum("n").alias("n"), quantile(0.25).alias("lower"), quantile(0.75).alias("upper")
    )
    limit = lambda name: F.col("upper") + REACH * F.greatest(F.col("upper") - F.col("lower"), F.lit(MEASURES[name]))
    return limits.groupBy(*group).agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("measure") == name, limit(name))).alias(name) for name in MEASURES]
    )


def group_thresholds(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the largest value still accepted of each measure.

    A NULL language or source is a group like any other. Only documents that
    pass the base rules shape the sketches.
    """
    bucket = lambda c: F.greatest(F.ceil(F.log(GROWTH, F.greatest(c, F.lit(LEAST_VALUE)) / LEAST_VALUE)), F.lit(0))
    values = F.array(*[F.struct(F.lit(n).alias("measure"), bucket(c).alias("bucket")) for n, c in _measures().items()])
    sketches = measured.where(~base_failed()).select("lang", "source", F.inline(values))
    sketches = stored(sketches.groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n")), "sketches")
    by_source = _thresholds(sketches, ["lang", "source"])
    by_lang = _thresholds(sketches, ["lang"]).select(F.col("lang").alias("of_lang"), *[F.col(n).alias(f"lang_{n}") for n in MEASURES])
    own = F.col("n") >= MIN_GROUP
    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "lang", "source", *[F.when(own, F.col(n)).otherwise(F.col(f"lang_{n}")).alias(f"most_{n}") for n in MEASURES]
    )


def judge(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured documents.

    A document of a group without thresholds (none of its documents passed the
    base rules) is judged by the base rules alone.
    """
    limits = thresholds.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    far_out = [F.coalesce(value > F.col(f"most_{name}"), F.lit(False)) for name, value in _measures().items()]
    rejected = far_out[0]
    for flag in far_out[1:]:
        rejected = rejected | flag
    return (
        measured.join(limits, same, "left")
        .withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
        .drop(*limits.columns)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    measured = with_metrics(docs, keep_text=False)
    return judge(measured, group_thresholds(measured)).select(
        "doc_id", *[F.col(f"metrics.{name}") for name in METRICS], "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Needs text, lang and source. Repeated rows are judged and kept one by one, and
    an id may be NULL. A document without words fails.
    """
    names = {name: f"document_{i}" for i, name in enumerate(docs.columns) if name not in ("text", "lang", "source")}
    measured = with_metrics(docs.withColumnsRenamed(names))
    kept = judge(measured, group_thresholds(measured)).where("kept")
    return kept.select(*[F.col(names.get(name, name)).alias(name) for name in docs.columns])
