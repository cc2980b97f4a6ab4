"""Search for benchmark items in documents.

Each stretch of a document that is as long as an item and shares a five-word
shingle with it gets a SimHash fingerprint. An index over blocks of the
fingerprint's bits finds every item within RADIUS differing bits: with one more
block than the radius, at least one block must agree. The similarity of the
shingles then decides exactly. All steps are DataFrame operations.

Stretches and items are compared in two ways. With equal weights an edit counts
the same in every item, also in one that the benchmark repeats. With less weight
for shingles that several items hold, an item is found by its own words where the
prompt it shares with others differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored

SHINGLE = 5
LEAST_SIMILARITY = 0.8
# Shingle sets of similarity 0.8 differ in about 9 of 64 bits; 20 leaves four
# standard deviations.
RADIUS = 20
# Shingles of items looked for in one pass over the documents.
SHINGLES_AT_ONCE = 200_000


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, however often later steps use them.

    A one-row generator keeps the optimiser from copying the expressions.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Fingerprint of the SHINGLE words from each position on."""
    last = F.size(words) - SHINGLE + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))).otherwise(
        F.array().cast("array<bigint>")
    )


def _both_ways(rows: DataFrame, weight: Column) -> DataFrame:
    """Each row with equal weights and with its own, in `equal` and `each`."""
    return rows.select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("equal"), F.lit(1.0).alias("each")), F.struct(F.lit(False).alias("equal"), weight.alias("each"))
    )))


def _simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint per key of weighted shingle rows: each bit is a majority vote."""
    votes = [F.sum(F.col("weight") * (2 * F.getbit("shingle", F.lit(b)) - 1)).alias(f"b{b}") for b in range(64)]
    bits = F.lit(0).cast("bigint")
    for b in range(64):
        bits = bits.bitwiseOR(F.shiftleft(F.when(F.col(f"b{b}") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"), b))
    return rows.groupBy(*keys).agg(*votes).select(*keys, bits.alias("fingerprint"))


def _blocks(fingerprint: Column) -> Column:
    """(number, bits) of RADIUS + 1 blocks that cover all 64 bits."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return F.explode(F.array(*parts))


def _content(text: Column) -> Column:
    """Fingerprint by which equal texts are examined once."""
    return F.xxhash64(text)


def _matches(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches of texts that match an item, and the documents by content."""
    items = items.select("item_id", F.col("text").alias("item_text")).distinct()
    items = _once(items, item=F.xxhash64("item_id", "item_text"), words=_words(F.col("item_text")))
    items = items.select("item", "item_id", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"))).alias("place", "shingle"))
    items = stored(items, "benchmark-shingles")
    weights = items.groupBy("shingle").agg((1 / F.countDistinct("item")).alias("weight"))
    bags = items.groupBy("item", "shingle").agg(F.count("*").alias("times")).join(weights, "shingle")
    item_rows = _both_ways(bags, F.col("weight")).withColumn("weight", F.col("each") * F.col("times"))
    indexed = _simhash(item_rows, ["item", "equal"]).withColumnRenamed("fingerprint", "item_fingerprint")
    sizes = item_rows.groupBy("item", "equal").agg(F.sum("weight").alias("item_weight"))

    parts = weights.count() // SHINGLES_AT_ONCE + 1
    texts = _once(docs.select("doc_id", "text"), content=_content(F.col("text")), words=_words(F.col("text"))).select("doc_id", "content", "words")
    texts = _once(texts, shingles=_shingles(F.col("words"))).select("doc_id", "content", "shingles")
    found = None
    for part in range(parts):
        wanted = weights.where(F.pmod(F.xxhash64("shingle"), F.lit(parts)) == part).select("shingle")
        known = [row[0] for row in wanted.collect()]
        hits = _once(texts, places=F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda i: F.get("shingles", i).isin(known)))
        hits = hits.where((F.size("shingles") > 0) & (F.size("places") > 0))
        found = hits if found is None else found.union(hits)
    suspects = stored(found, "suspects")

    touched = suspects.select("content", F.explode("places").alias("at"), "shingles").select("content", "at", F.get("shingles", "at").alias("shingle"))
    windows = touched.join(items, "shingle").select(
        "content", "item", (F.col("n_words") - SHINGLE + 1).alias("length"), F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start_word")
    ).distinct()
    shingles = (
        windows.join(suspects.select("content", "shingles").distinct(), "content")
        .select("content", "item", "start_word", F.explode(F.slice("shingles", F.col("start_word") + 1, F.col("length"))).alias("shingle"))
        .groupBy("content", "item", "start_word", "shingle").agg(F.count("*").alias("times"))
        .join(weights, "shingle", "left")
    )
    shingles = _both_ways(stored(shingles, "window-shingles"), F.coalesce("weight", F.lit(1.0)))
    shingles = shingles.withColumn("weight", F.col("each") * F.col("times"))
    window = ["content", "item", "start_word", "equal"]
    fingerprints = _simhash(shingles, window)
    near = (
        fingerprints.select("*", _blocks(F.col("fingerprint"))).select("*", "col.*")
        .join(indexed.select("*", _blocks(F.col("item_fingerprint"))).select("*", "col.*").drop("col"), ["item", "equal", "block", "bits"])
        .withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))))
        .where(F.col("distance") <= RADIUS).select(*window, "distance").distinct()
    )
    common = bags.select("item", "shingle", F.col("times").alias("item_times"))
    overlap = shingles.join(common, ["item", "shingle"], "left").groupBy(*window).agg(
        F.sum("weight").alias("window_weight"),
        F.sum(F.col("each") * F.least("times", F.coalesce("item_times", F.lit(0)))).alias("both"),
    )
    similarity = F.col("both") / (F.col("window_weight") + F.col("item_weight") - F.col("both"))
    matches = near.join(overlap, window).join(sizes, ["item", "equal"]).withColumn("similarity", similarity)
    named = items.select("item", "item_id").distinct()
    return matches.where(F.col("similarity") >= LEAST_SIMILARITY).join(named, "item"), suspects.select("doc_id", "content").distinct()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, start_word, distance and similarity of benchmark text found.

    docs has doc_id and text, items has item_id and text. One row per document and
    item, for the most similar stretch of the document, by equal weights or with less
    weight for shingles that several items hold. Words are compared without case and
    punctuation. Items of fewer than SHINGLE words are too short to recognise and
    match nothing. Repeated rows count once; documents without an id share their rows,
    and so do items without one.
    """
    matches, documents = _matches(docs, items)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "distance")).alias("best")
    return (
        matches.groupBy("content", "item_id").agg(best).join(documents, "content")
        .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.distance", "best.similarity")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold text of a benchmark item."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with or without an id."""
    found = _matches(docs, items)[0].select("content").distinct()
    return docs.join(found, _content(docs["text"]) == found["content"], "left_anti")
