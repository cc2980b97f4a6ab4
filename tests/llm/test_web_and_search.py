"""URL filter, web archives, benchmark and secret search. All rows are made up for the tests."""

import hashlib
import random

from transit_dwh.llm import decontamination, secrets, url_filter, warc


def test_cascade_is_exact_over_the_corpus(spark):
    hosts = [f"h{i}.example.net" for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://{h}/en/") for i, h in enumerate(hosts)] + [(-1, None), (-2, "no address")], "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] * 2 + [(None,)], "host string")
    verdicts = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, listed).collect()}
    assert {i for i, v in verdicts.items() if v == "block"} == set(range(0, 3000, 7))
    assert len(verdicts) == 3002
    assert url_filter.filter_urls(pages.where("false"), listed).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 80
    pages = [(1, "http://b.example.org/x", long), (2, None, None), (3, "http://a.example.org/\r\nX: y", "short"), (4, "http://b.example.org/x", long), (5, "", "short")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    rows = warc.merge_indexes(warc.read_index(spark, f"{scratch_dir}/warc")).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    data = {i: (html or "").encode() for i, _, html in pages}
    assert got == {i: (len(d), hashlib.sha1(d).hexdigest(), "revisit" if i == 1 else "response", 4 if i == 1 else None) for i, d in data.items()}


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs, lambda e: e)) == sorted(e for run in runs for e in run)


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    item = [word() for _ in range(40)]
    around = [word() for _ in range(100)]
    near = [word(), word(), *item[2:]]
    texts = [" ".join(around + item + around), ", ".join(item).upper(), " ".join(near), " ".join(item[:20] + around), None, "", " ".join(around)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()} == {(0, 1), (1, 1), (2, 1)}
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [3, 4, 5, 6]


def test_edited_text_of_repeated_items_is_found(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    item, prompt = words(54), words(44)
    edited = [*item[:25], "changed", *item[26:]]
    asked = [[*prompt, *words(10)] for _ in range(6)]
    asked_edited = [*asked[0][:20], "changed", *asked[0][21:]]
    items = [(i, " ".join(item)) for i in range(10)] + [(10 + i, " ".join(x)) for i, x in enumerate(asked)]
    docs = spark.createDataFrame([(0, " ".join(edited)), (1, " ".join(asked_edited)), (2, " ".join(words(90)))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {i for d, i in found if d == 0} == set(range(10))
    assert (1, 10) in found and not {d for d, _ in found} - {0, 1}


def test_credentials_are_masked_and_numbers_are_not(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{key()}" here' for _ in range(40)] + [f"card {rng.randrange(10**15, 10**16)} paid" for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert all(rows[i].text == f'set token = "{secrets.MASK}" here' and rows[i].n_chars == len(rows[i].text) for i in range(40))
    assert all(rows[i].text == texts[i] and rows[i].n_chars == 7 for i in range(40, 82))
    assert secrets.mask_secrets(docs.where("false")).count() == 0


def test_unquoted_and_short_credentials_are_masked(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n - 2)) + "k7"
    quoted = [f'set token = "{key(40)}" here' for _ in range(60)] + [f"card {rng.randrange(10**15, 10**16)} paid" for _ in range(60)]
    forms = ["API_KEY={} next", "export AWS_SECRET_ACCESS_KEY={}", "see ?token={}&page=2"]
    short = ['password = "{}"', "password: {}.", '{{"password":"{}"}}', "DB_PASSWORD={} x"]
    hidden = [(f, key(40)) for f in forms] + [(f, key(12)) for f in short] + [(short[0], "k3J!x9$Qa2")]
    kept = ["author: smith2020 wrote", "password: required", "token: https://example.org/a1", "order = k3Jx9Qa2"]
    texts = [*quoted, *(f.format(k) for f, k in hidden), *kept]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert [rows[120 + i] for i in range(len(hidden))] == [f.format(secrets.MASK) for f, _ in hidden]
    assert [rows[120 + len(hidden) + i] for i in range(len(kept))] == kept
