"""Search for credentials in documents, with a random forest against false alarms.

Long strings of key-like characters are findings, and so are shorter ones that are
assigned to a credential's name. A forest trained on labelled
findings tells credentials from identifiers, addresses and long words by length,
changes between kinds of character, the share covered by dictionary words,
signs of a path and the neighbouring words. All steps are DataFrame operations
and Spark's own classifier.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored

# An equals sign ends a string only as padding; before a value it belongs to the value's name.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}(?![A-Za-z0-9+/_=-])"
# A value in the last word, of six characters or more and no address: quoted, or up to a separator.
ASSIGNED = (
    r"(?i)(?:token|secret|passw\w*|api.?key|access.?key|private.?key|auth|bearer|credentials?)[\"']?\s*[=:]\s*[\"']?(?!\w+://)"
    r"((?<=[\"'])[^\s\"']{6,}(?=[\"'])|[^\s\"'&,;<>(){}\[\]]{5,}[^\s\"'&,;<>(){}\[\].:])\S*$"
)
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|api.?key|access.?key|private.?key|auth|bearer|credential)"
IDENTIFIER_WORDS = r"(?i)(commit|sha\d*|hash|checksum|digest|uuid|version|revision|order|card|invoice)"
FEATURES = ["length", "transitions", "digit_share", "dictionary_share", "path_signs", "credential_near", "identifier_near", "assigned",
            "placeholder", "uuid", "hexadecimal", "public_block"]
PLACEHOLDER = r"(?i)example|changeme|placeholder|password|\$|[{}<>]|\*{3}|x{6}|0{6}"
DICTIONARY_WORDS = 500
# The forest is fitted to at most about so many labelled findings.
TRAINING_FINDINGS = 50_000
MASK = "<secret>"


def frequent_words(docs: DataFrame) -> list[str]:
    """The dictionary: the most frequent words of three or more letters."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\s\p{Punct}]+")).alias("word"))
    counts = words.where((F.length("word") >= 3) & F.col("word").rlike("^[a-z]+$")).groupBy("word").count()
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, word_no, candidate, word, before (two words), after and heading of every finding.

    The heading is that of the key block around it, or the end of the last one.
    A NULL text has none; a string that occurs twice in one word is found once.
    """
    split = F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+")
    words = docs.select("doc_id", F.inline(F.array(F.struct(split.alias("words")))))
    before = lambda i: F.concat_ws(" ", F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))))
    long = lambda i: (F.length(F.get("words", i)) >= 16) & F.get("words", i).rlike(CANDIDATE)
    sign = lambda i: F.get("words", i).rlike("[=:].") | F.coalesce(F.get("words", i - 1), F.lit("")).rlike("[=:]$")
    named = lambda i: (F.length(F.get("words", i)) >= 6) & sign(i) & F.concat_ws(" ", before(i), F.get("words", i)).rlike(ASSIGNED)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: long(i) | named(i))
    # Where key blocks begin and end; most texts have none, which one look at the text tells.
    at = lambda i: F.get("words", i).contains("-----BEGIN") | F.get("words", i).contains("-----END")
    blocks = F.when(F.get("words", F.lit(0)).isNotNull() & F.exists("words", lambda w: w.contains("-----BEGIN")),
                    F.filter(F.sequence(F.lit(0), F.size("words") - 1), at))
    heading = lambda i: F.concat_ws(" ", F.slice("words", F.try_element_at(F.filter(blocks, lambda b: b < i), F.lit(-1)) + 1, 3))
    context = F.transform(places, lambda i: F.struct(
        i.alias("word_no"), F.get("words", i).alias("word"), before(i).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"), heading(i).alias("heading"),
    ))
    found = words.select("doc_id", F.inline(context))
    all_in_word = F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), 1)
    value = F.regexp_extract_all(F.concat_ws(" ", "before", "word"), F.lit(ASSIGNED), 1)
    shorter = F.filter(value, lambda v: ~v.rlike(CANDIDATE))
    return found.select("*", F.explode(F.array_distinct(F.concat(all_in_word, shorter))).alias("candidate"))


def longest_word(words: list[str]) -> str:
    """A pattern for the longest of the words at a place; letters that words begin with alike are compared once."""
    rest = {}
    for word in filter(None, words):
        rest.setdefault(word[0], []).append(word[1:])
    branches = [re.escape(letter) + longest_word(ends) for letter, ends in sorted(rest.items())]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the FEATURES to findings."""
    text, length = F.col("candidate"), F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "9")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    known = longest_word(dictionary) or "$^"
    share = lambda pattern, of: 1 - F.length(F.regexp_replace(of, pattern, "")) / length
    start = F.instr("word", text)
    near = F.concat_ws(" ", "before", F.substring("word", F.lit(1), start - 1))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return findings.withColumns({
        "length": length.cast("double"), "transitions": (runs - 1) / length, "digit_share": share("[0-9]", text),
        "dictionary_share": share(known, F.lower(text)),
        "path_signs": (F.length("word") - F.length(F.regexp_replace("word", r"[/\\@.:]", ""))).cast("double"),
        "credential_near": flag(near.rlike(CREDENTIAL_WORDS)), "identifier_near": flag(near.rlike(IDENTIFIER_WORDS)),
        "assigned": flag(near.rlike(r"[=:]\s*[\"']?$")),
        "placeholder": flag(~text.startswith("-----") & text.rlike(PLACEHOLDER)),
        "uuid": flag(text.rlike(r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")),
        "public_block": flag(F.col("heading").rlike("BEGIN (?!.*PRIVATE)")),
        "hexadecimal": flag(text.rlike("^[0-9a-f]{16,}$")),
    })


def reviewed_stretches(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled stretch within a known text once; is_credential is NULL where reviewers disagree or don't say."""
    known = texts.select("text_id", F.length("text").alias("_length"))
    inside = "start_char >= 0 and start_char < end_char and end_char <= _length"
    verdict = F.when(F.min("is_credential") == F.max("is_credential"), F.max("is_credential"))
    return labels.join(known, "text_id").where(inside).groupBy("text_id", "start_char", "end_char").agg(verdict.alias("is_credential"))


def reviewed_findings(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Findings in reviewed texts, with FEATURES and the reviewers' verdict as label.

    A finding belongs to the marked stretches of its text that hold it or that it
    holds. Reviewers marked every credential, so one without a stretch is
    harmless; one without a clear verdict is left out.
    """
    marked = reviewed_stretches(texts, labels).join(texts.select("text_id", "text"), "text_id").select(
        F.col("text_id").alias("_of"), "is_credential",
        F.substring("text", F.col("start_char") + 1, F.col("end_char") - F.col("start_char")).alias("_marked"),
    )
    found = with_features(find_candidates(texts.withColumnRenamed("text_id", "doc_id")), frequent_words(texts))
    same = (F.col("doc_id") == F.col("_of")) & (F.col("_marked").contains(F.col("candidate")) | F.col("candidate").contains(F.col("_marked")))
    clear = F.min("is_credential") == F.max("is_credential")
    verdict = F.when(F.count("_of") == 0, 0.0).when(clear, F.max(F.col("is_credential").cast("double")))
    judged = found.join(marked, same, "left").groupBy("doc_id", "word_no", "candidate", *FEATURES).agg(verdict.alias("label"))
    return judged.where("label is not null")


def label_plain_cases(findings: DataFrame) -> DataFrame:
    """Labels for findings whose nature their form settles; the others are left out.

    A string of mixed letters and digits assigned to a credential's name is one.
    Plain numbers, words without digits and parts of addresses are not.
    """
    text = F.col("candidate")
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    secret = mixed & (F.col("credential_near") == 1) & (F.col("assigned") == 1)
    harmless = ~mixed | F.col("word").rlike(r"@|://")
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel | None:
    """A forest over findings with FEATURES and a label of 0 or 1.

    Both labels are sampled down to TRAINING_FINDINGS together where there are
    more, and weigh the same. None if the findings don't show both labels.
    """
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    shares = {label: min(1.0, TRAINING_FINDINGS / 2 / n) for label, n in sizes.items()}
    kept = {label: n * shares[label] for label, n in sizes.items()}
    weight = F.when(F.col("label") == 1, kept[0.0] / kept[1.0]).otherwise(1.0)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=20, maxDepth=6, seed=seed
    )
    stages = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])
    return stages.fit(labelled.sampleBy("label", shares, seed).select("label", weight.alias("weight"), *FEATURES))


def judge(findings: DataFrame, model: PipelineModel | None, otherwise: Column) -> DataFrame:
    """Add the probability that a finding is a credential; `otherwise` without a model."""
    if model is None:
        return findings.withColumn("score", otherwise.cast("double"))
    return model.transform(findings).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """All findings in docs with their score; credentials score 0.5 or more.

    The forest learns from ``reviewed`` (see :func:`reviewed_findings`) and from
    the findings in docs that are harmless by their form. Without reviewers'
    verdicts, findings that are credentials by their form take their place.
    """
    candidates = stored(find_candidates(docs), "candidates")
    findings = stored(with_features(candidates, frequent_words(docs)), "findings")
    assigned = (F.col("credential_near") == 1) & (F.col("assigned") == 1)
    plain = label_plain_cases(findings)
    if reviewed is not None:
        columns = ["label", *FEATURES]
        plain = stored(reviewed.select(*columns).union(plain.where("label = 0").select(*columns)), "labelled-findings")
    return judge(findings, train(plain), assigned)


def read_reviewed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The findings in the reviewed texts of a folder of tables."""
    return reviewed_findings(spark.read.parquet(f"{sf_dir}/reviewed_texts.parquet"), spark.read.parquet(f"{sf_dir}/secret_labels.parquet"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every finding in the documents, masked, with its verdict."""
    findings = scan(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), read_reviewed(spark, sf_dir))
    shown = F.concat(F.substring("candidate", 1, 4), F.lit("..."))
    return findings.select(
        "doc_id", "word_no", shown.alias("shown"), F.sha2("candidate", 256).alias("candidate_sha256"),
        F.col("length").cast("int").alias("length"), "score", (F.col("score") >= 0.5).alias("is_secret"),
    )


def mask_secrets(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """The documents with every credential replaced by MASK, and n_chars to match.

    A credential found in one of several rows that share a doc_id, or have none, is
    masked in all of them.
    """
    found = scan(docs.select("doc_id", "text"), reviewed).where("score >= 0.5")
    found = found.groupBy(F.col("doc_id").alias("_in_doc")).agg(F.collect_set("candidate").alias("_secrets"))
    # Longer ones first, so that none is broken up by one that it contains.
    ordered = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(ordered, F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    changed = F.col("_secrets").isNotNull()
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_in_doc")), "left")
    joined = joined.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)
