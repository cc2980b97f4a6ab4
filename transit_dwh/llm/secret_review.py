"""Credentials in staff texts, judged by a forest that learns from reviewers' labels.

Anything that could be a credential is a candidate: key blocks, passwords in
addresses, whatever follows a word such as "password", and long strings of
key-like characters. Look-alikes have the same forms (placeholders, public keys,
checksums, request ids), so the forest decides. Each text is judged by a forest
that has not seen the labels of that text.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dwh.llm.secrets import CANDIDATE, FEATURES, TRAINING_FINDINGS, frequent_words, reviewed_stretches, with_features
from transit_dwh.llm.store import stored
from transit_dwh.session import scratch_path

LOG = logging.getLogger(__name__)
NAMES = r"(?:парол|passw|pwd|token|secret|key|bearer|basic|credential)"
# Looking back over many characters is slow, so the one before and the next four are looked at first.
POSSIBLE = "|".join([
    r"-----BEGIN [A-Z ]{1,40}-----(?s:.)*?(?:-----END [A-Z ]{1,40}-----|\z)",
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s@]{1,200}(?=@)",
    r"(?<=[ \t—:=\"'(\[-])(?=[^\s\"',;()<>]{4})"
    rf"(?<=(?iu:(?=[пptskbc]){NAMES})[\p{{L}}\p{{N}}_]{{0,20}}[\"']?(?:[ \t]{{1,2}}|[ \t]{{0,2}}[-—:=]{{1,2}}[ \t]{{0,2}})[\"'(\[]?)"
    r"[^\s\"',;()<>]{3,200}[^\s\"',;()<>.]",
    CANDIDATE,
])
SIGNS = {
    "private_block": lambda c, before: c.rlike(r"^-----BEGIN [A-Z ]*PRIVATE"),
    "other_block": lambda c, before: c.rlike(r"^-----BEGIN (?![A-Z ]*PRIVATE)"),
    "mixed_case": lambda c, before: c.rlike(r"\p{Lu}") & c.rlike(r"\p{Ll}"),
    "foreign_letters": lambda c, before: c.rlike(r"[^\x00-\x7f]"),
    "in_address": lambda c, before: before.rlike(r"://[^\s]*:$"),
    "named": lambda c, before: before.rlike(rf"(?iu){NAMES}[^\s]*\W*$"),
}
# Texts are dealt into so many parts; each is judged by a forest fitted to the others.
FOLDS = 5


def possible_credentials(texts: DataFrame) -> DataFrame:
    """(text_id, start_char, end_char, candidate, before) of every candidate; characters are code points."""
    gaps, found = F.split("text", POSSIBLE, -1), F.regexp_extract_all("text", F.lit(POSSIBLE), 0)
    pieces = texts.select("text_id", F.posexplode(F.arrays_zip(gaps.alias("gap"), found.alias("candidate"))).alias("place", "piece"))
    order = Window.partitionBy("text_id").orderBy("place")
    end = F.sum(F.length("piece.gap") + F.coalesce(F.length("piece.candidate"), F.lit(0))).over(order)
    pieces = pieces.withColumn("end_char", end.cast("int")).where("piece.candidate is not null")
    return pieces.select(
        "text_id", (F.col("end_char") - F.length("piece.candidate")).alias("start_char"), "end_char", "piece.candidate",
        F.substring("piece.gap", -60, 60).alias("before"),
    )


def touching(findings: DataFrame, stretches: DataFrame) -> DataFrame:
    """Findings with the stretches that share a character with them; a finding without one has NULL there."""
    other = stretches.select(F.col("text_id").alias("of_text"), F.col("start_char").alias("from_char"), F.col("end_char").alias("to_char"), "is_credential")
    same = (F.col("text_id") == F.col("of_text")) & (F.col("start_char") < F.col("to_char")) & (F.col("from_char") < F.col("end_char"))
    return findings.join(other, same, "left")


def described_candidates(texts: DataFrame) -> DataFrame:
    """Every candidate with FEATURES and SIGNS.

    The search takes far longer than reading, so texts are spread over tasks
    first: those of a whole file may arrive in one.
    """
    texts = texts.repartition("text_id")
    found = with_features(possible_credentials(texts).withColumns({"word": F.col("candidate"), "heading": F.lit("")}), frequent_words(texts))
    return found.withColumns({name: F.coalesce(sign(F.col("candidate"), F.col("before")), F.lit(False)).cast("double") for name, sign in SIGNS.items()})


def judged_candidates(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Candidates with a score from 0 to 1; those with 0.5 or more are findings.

    A candidate that touches no stretch counts as harmless in training, since
    reviewers marked every credential; one without a verdict is left out.
    """
    found = described_candidates(texts)
    keys, features = ["text_id", "start_char", "end_char"], [*FEATURES, *SIGNS]
    label = F.when(F.count("of_text") == 0, 0.0).otherwise(F.max(F.col("is_credential").cast("double")))
    fold = F.pmod(F.xxhash64("text_id"), F.lit(FOLDS))
    labelled = touching(found.select(*keys, *features), stretches).groupBy(*keys, *features).agg(label.alias("label"))
    table = stored(labelled.withColumn("fold", fold).sortWithinPartitions(*keys), "judged-candidates")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=3)

    judged = []
    for part in range(FOLDS):
        seen = vectors.where((F.col("fold") != part) & F.col("label").isNotNull())
        n, positive = seen.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        here = vectors.where(F.col("fold") == part)
        if 0 < positive < n:
            model = forest.fit(seen.sample(min(1.0, TRAINING_FINDINGS / n), seed=5).select("features", "label"))
            scored = model.transform(here).withColumn("score", vector_to_array("probability")[1])
        else:  # nothing to learn from
            scored = here.withColumn("score", F.col("named") * (1 - F.col("placeholder")))
        judged.append(scored.select(*keys, "score"))
    return reduce(DataFrame.union, judged)


def scan_quality(findings: DataFrame, stretches: DataFrame) -> DataFrame:
    """One row: findings, false_alarms (they touch no stretch), precision and recall; no verdict, no say."""
    keys = ["text_id", "start_char", "end_char"]
    right = touching(findings, stretches).groupBy(*keys).agg(
        F.count("of_text").alias("touched"), F.max("is_credential").alias("right")
    ).agg(
        F.count("*").alias("findings"), F.count_if(F.col("touched") == 0).alias("false_alarms"),
        (F.count_if("right") / F.count_if(F.col("right").isNotNull() | (F.col("touched") == 0))).alias("precision"),
    )
    credentials = F.col("is_credential")
    recall = found_stretches(findings, stretches).agg((F.count_if(credentials & F.col("found")) / F.count_if(credentials)).alias("recall"))
    return right.join(F.broadcast(recall), F.lit(True))


def found_stretches(findings: DataFrame, stretches: DataFrame) -> DataFrame:
    """The stretches, and whether a finding shares a character with each."""
    keys = ["text_id", "start_char", "end_char"]
    hit = touching(findings, stretches).where("of_text is not null").select(
        "text_id", F.col("from_char").alias("start_char"), F.col("to_char").alias("end_char"), F.lit(True).alias("hit")
    ).distinct()
    return stretches.join(hit, keys, "left").select(*keys, "is_credential", F.coalesce("hit", F.lit(False)).alias("found"))


def false_alarms(findings: DataFrame, stretches: DataFrame) -> DataFrame:
    """The findings that touch no labelled stretch."""
    return touching(findings, stretches).where("of_text is null").select("text_id", "start_char", "end_char", "score")


def labelled_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What reviewers marked in the staff texts, and whether the scan finds it.

    Precision, recall and the folder that lists the false alarms go to the log.
    """
    texts = spark.read.parquet(f"{sf_dir}/reviewed_texts.parquet")
    stretches = stored(reviewed_stretches(texts, spark.read.parquet(f"{sf_dir}/secret_labels.parquet")), "reviewed-stretches")
    findings = stored(judged_candidates(texts, stretches).where("score >= 0.5"), "credentials-found")
    quality, listed = scan_quality(findings, stretches).first(), scratch_path(spark, "false-alarms")
    false_alarms(findings, stretches).write.parquet(listed)
    LOG.info("precision %s, recall %s, %s false alarms in %s", quality.precision, quality.recall, quality.false_alarms, listed)
    return found_stretches(findings, stretches)
