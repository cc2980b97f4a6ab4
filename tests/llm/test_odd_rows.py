"""Rows without an id, repeated rows and clashing columns. All texts and credentials are made up for the tests."""

from transit_dwh.llm.decontamination import find_items, without_items
from transit_dwh.llm.language_model import score_documents
from transit_dwh.llm.ngram_join import keep_one_of_each_group
from transit_dwh.llm.secrets import MASK, mask_secrets

SCHEMA = "doc_id long, text string, found_secrets string, n_chars long"


def test_documents_without_id_stay_and_repeated_rows_stay_together(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, words), (2, words + " end"), (None, words), (4, "other"), (4, "other"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 4, 5, 6, None]


def test_secrets_are_masked_in_documents_without_id(spark):
    secret = "aK3x9Qm2Zt7Lw5Rb8Vn4Yc6Ud1Fg0Hj3Ks9Pq2Xz"
    rows = [(None, f'api_key = "{secret}"'), (1, f'api_key = "{secret}"'), (1, "nothing"), (2, None)]
    found = mask_secrets(spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)).collect()
    masked = f'api_key = "{MASK}"'
    assert sorted((r.text for r in found), key=str) == sorted([None, masked, masked, "nothing"], key=str)
    assert {r.n_chars for r in found if r.text == masked} == {len(masked)}


def test_benchmark_text_is_found_whatever_the_ids_and_repeats(spark):
    item, other, prose = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    leaks, clean = f"{prose} {item} {prose}", f"{prose} {prose}"
    rows = [(1, leaks), (1, leaks), (1, clean), (None, leaks), (None, None), (2, f"{other} {prose}"), (3, clean), (4, "")]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, content string, item long")
    items = spark.createDataFrame([(7, item), (7, item), (7, "a b"), (None, other), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.similarity) for r in find_items(docs, items).collect()}
    assert found == {(1, 7, 40, 1.0), (None, 7, 40, 1.0), (2, None, 0, 1.0)}
    left = without_items(docs, items)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(1, clean), (None, None), (3, clean), (4, "")], key=str)
    assert find_items(docs.limit(0), items).count() == find_items(docs, items.limit(0)).count() == 0


def test_repeated_documents_are_scored_one_by_one(spark):
    rows = [(1, "one two two"), (1, "one two two"), (1, "three"), (None, "two"), (None, "two"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, score string, key long")
    scored = score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in scored) == [
        ("1", 2), ("1", 4), ("1", 4), ("2", 1), ("3", 1), ("None", 2), ("None", 2)]
    assert len({r.score for r in scored if r.n_tokens == 4}) == 1
    assert score_documents(docs.limit(0)).count() == 0
