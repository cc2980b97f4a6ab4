"""The scan of staff texts against reviewers' labels. All texts and credentials are made up for the tests."""

import random
import re

from transit_dwh.llm.secret_review import (
    described_candidates, found_stretches, judged_candidates, labelled_findings, possible_credentials, reviewed_stretches, scan_quality,
)
from transit_dwh.llm.secrets import longest_word


def test_candidates_are_counted_in_code_points(spark):
    texts = ["🚋 пароль — Qx7!aa, далее", "x://me:pw@host \n-----BEGIN PRIVATE KEY-----\nab\n-----END PRIVATE KEY-----.", "", "plain words"]
    rows = possible_credentials(spark.createDataFrame(list(enumerate(texts)), "text_id long, text string")).collect()
    assert all(texts[r.text_id][r.start_char : r.end_char] == r.candidate for r in rows)
    assert [r.candidate for r in sorted(rows)] == ["Qx7!aa", "pw", texts[1][16:-1]]


def test_labels_tell_look_alikes_apart(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(160):
        secret = i % 2 == 0
        value = "".join(rng.choices("abcd1234" if secret else "abcdefgh", k=9))
        start = 12 + i % 7
        texts.append((i, "w" * (i % 7) + " the token: " + value + " end"))
        labels += [(i, start, start + 9, secret)] * (1 + i % 3)
    labels += [(0, 12, 21, False), (1, 3, 3, True), (2, 0, 999, True), (999, 0, 2, True), (3, 0, 2, None)]
    texts = spark.createDataFrame(texts, "text_id long, text string")
    stretches = reviewed_stretches(texts, spark.createDataFrame(labels, "text_id long, start_char int, end_char int, is_credential boolean"))
    assert stretches.count() == 161
    findings = judged_candidates(texts, stretches).where("score >= 0.5").cache()
    found = {(r.text_id, r.end_char - r.start_char): (r.is_credential, r.found) for r in found_stretches(findings, stretches).collect()}
    assert found[0, 9][0] is None and found[3, 2] == (None, False)
    known = [pair for pair in found.values() if pair[0] is not None]
    assert sum(a == b for a, b in known) > 0.95 * len(known)
    quality = scan_quality(findings, stretches).first()
    assert quality.precision > 0.95 and quality.recall > 0.95 and quality.false_alarms == 0


def test_texts_are_spread_over_tasks_before_the_search(spark):
    texts = spark.createDataFrame([(i, f"the token: a{i}b2c3d4 end") for i in range(50)], "text_id long, text string").coalesce(1)
    found = described_candidates(texts)
    plan = found._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
    assert plan.index("regexp_extract_all") < plan.index("RepartitionByExpression")
    assert sorted((r.text_id, r.candidate) for r in found.collect()) == [(i, f"a{i}b2c3d4") for i in range(50)]


def test_longest_dictionary_word_is_taken():
    words = ["the", "then", "them", "or", "order", "ten"]
    assert re.sub(longest_word(words), "_", "thenorderthe or tente themtho") == "___ _ _te _tho"
    assert longest_word([]) == ""


def test_quality_is_logged_and_false_alarms_are_listed(spark, scratch_dir, caplog):
    texts = [(i, f"the token: {'a1b2c3d4' if i % 2 else 'abcdefgh'} end") for i in range(60)]
    labels = [(i, 11, 19, i % 2 == 1) for i in range(59)]  # nobody marked the last text's credential
    spark.createDataFrame(texts, "text_id long, text string").write.parquet(f"{scratch_dir}/reviewed_texts.parquet")
    spark.createDataFrame(labels, "text_id long, start_char int, end_char int, is_credential boolean").write.parquet(f"{scratch_dir}/secret_labels.parquet")
    with caplog.at_level("INFO", "transit_dwh"):
        rows = labelled_findings(spark, scratch_dir).collect()
    assert {(r.text_id, r.start_char, r.end_char, r.found) for r in rows} == set(labels)
    said = caplog.messages[-1]
    assert f"precision {29 / 30}, recall 1.0, 1 false alarms" in said
    assert [r[:3] for r in spark.read.parquet(said.split()[-1]).collect()] == [(59, 11, 19)]
