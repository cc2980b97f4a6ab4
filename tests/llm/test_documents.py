"""Corpus operators on small texts against brute force. All texts are made up for the tests."""

import itertools
import math
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transit_dwh.llm import language_model, ngram_join, packing, passages, quality
from transit_dwh.llm.token_trees import apply_edits, build_sums, leaf_ends
from transit_dwh.llm.tokens import Encoder, vocabulary
from transit_dwh.llm.words import word_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [a + b for a in ("ba", "ko", "li", "mu", "té") for b in ("", "n", "ra", "s.", "Ti,")]
    base = [rng.choice(words) + str(rng.randrange(9)) for _ in range(160)]
    found = [None, "", " \n\t ", "one two", "one two", " ".join(base), " ".join(base), "x " * 300, "\n".join(["same line"] * 40)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(len(copy))] = "changed"
        found.append("  ".join(copy))
    found.append(" ".join(rng.choice(words) for _ in range(90)) + " " + " ".join(base[30:95]) + " end")
    found.append("one<|endoftext|> two <|endoftext|>\nthree  <|endoftext|>")
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return (text or "").encode().split()


def test_near_duplicate_groups_match_all_pairs(docs, texts, monkeypatch):
    shingles = {}
    for i, text in texts.items():
        w = split(text.lower() if text else text)
        shingles[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.permutations(texts, 2):
            both = len(shingles[a] & shingles[b])
            if both and 100 * both >= 85 * len(shingles[a] | shingles[b]):
                group[a] = group[b] = min(group[a], group[b])
    expected = {i: (len(shingles[i]), group[i]) for i in texts}
    for paired, block, grams in ((64, 512, 10**6), (1, 3, 10**6), (1, 512, 400)):
        monkeypatch.setattr(ngram_join, "PAIRED_SETS", paired)
        monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
        monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", grams)
        rows = ngram_join.near_duplicate_groups(docs, 4, 85).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert ngram_join.near_duplicate_groups(docs.where("false")).count() == 0


def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    copies = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(200)]
    compared, links = spark.sparkContext.accumulator(0), ngram_join._links

    def counted(percent):
        compare = links(percent)

        def count(table: pa.Table) -> pa.Table:
            compared.add(table.num_rows)
            return compare(table)

        return count

    monkeypatch.setattr(ngram_join, "_links", counted)
    monkeypatch.setattr(ngram_join, "PAIRED_SETS", 1)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 5)
    rows = ngram_join.near_duplicate_groups(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert len(rows) == 200 and {r.component_id for r in rows} == {0}
    # Every set in every block would make 200 * 40.
    assert 200 <= compared.value < 200 * 8


def test_repeated_passages_match_all_windows(docs, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        w = split(text)
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), kept.decode())
    rows = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 300
    assert passages.remove_repeated_passages(docs.where("false")).count() == 0


def test_known_repeats_are_spread_over_the_fragments(spark):
    text = " ".join(f"w{i}" for i in range(150))
    anchors = passages.window_anchors(next(word_slices(pa.array([text])))[2], 50)[1]
    copies = [(i, text, sorted(set(anchors.view("int64").tolist()))) for i in range(64)]
    docs = spark.createDataFrame(copies, "doc_id long, text string, anchors array<long>").coalesce(1)
    known = passages._shared_windows(docs, 50, 8).where("windows is null").collect()
    sizes = {r.fragment: len(r.places) // 4 for r in known}
    assert sum(sizes.values()) == 63 * 101
    assert len(sizes) == 8 and max(sizes.values()) < 63 * 101 / 2


def measures_of(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_the_words_one_by_one(docs, texts):
    texts = texts | {100: "a #\n\n \na #\r\na #", 101: "$% é\u00a0ü $% é\u00a0ü x $% é\u00a0ü x"}
    more = docs.sparkSession.createDataFrame([(i, texts[i], None, None, "") for i in (100, 101)], SCHEMA)
    rows = quality.with_metrics(docs.union(more)).collect()
    assert {r.doc_id: tuple(r.metrics) for r in rows} == {i: measures_of(t) for i, t in texts.items()}


def test_quality_outliers_are_judged_by_their_own_group(spark):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    marked = lambda share: " ".join(w + " #" * (rng.random() < share) for w in plain().split())
    rows = [(i, plain(), "en", "prose", "") for i in range(300)]
    rows += [(i, marked(rng.uniform(0.2, 0.5)), "en", "tables", "") for i in range(300, 600)]
    rows += [(600, marked(0.4), "en", "prose", ""), (601, marked(0.4), "en", "tables", ""), (602, None, "en", "prose", "")]
    rows += [(None, plain(), None, None, ""), (5, plain(), "en", "prose", ""), (5, plain(), "en", "prose", "")]
    made = spark.createDataFrame(rows, SCHEMA).withColumn("metrics", F.lit("clash"))
    kept = quality.keep_good_documents(made)
    assert kept.columns == made.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*range(600), 5, 5, 601, None], key=str)
    limits = {r.source: r.most_symbol_share for r in quality.group_thresholds(quality.with_metrics(made.drop("metrics"))).collect()}
    assert limits["tables"] > 2 * limits["prose"]
    assert quality.keep_good_documents(made.where("false")).count() == 0


def test_pieces_are_complete_and_fill_their_sequences(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.cut_pieces(docs, 64).cache()
    ids = {}
    for r in sorted(pieces.collect()):
        assert r.start == len(ids.setdefault(r.doc_id, b"")) // 4 and r.length <= 64
        ids[r.doc_id] += bytes(r.ids)
    for i, text in texts.items():
        expected = [*model.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert ids[i] == b"".join(x.to_bytes(4, "little") for x in expected)
    placed = packing.pack_pieces(pieces, 64, documents=3).orderBy("sequence_id", "offset").collect()
    assert len(placed) == pieces.count()
    for _, rows in itertools.groupby(placed, key=lambda r: r.sequence_id):
        rows = list(rows)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
        assert len(rows) <= 3 and sum(r.length for r in rows) <= 64
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_token_trees_follow_edits(texts):
    encoder = Encoder(vocabulary())
    count = lambda text: len(encoder.encode(text)) // 4
    rng = random.Random(3)
    for text in [t or "" for t in texts.values()] * 8:
        ends = leaf_ends(text, 20)
        sums = build_sums([count(text[a:b]) for a, b in zip([0, *ends], ends)])
        assert sums[1] == count(text)
        cuts = sorted(rng.sample(range(len(text) + 1), min(4, len(text) // 2 * 2)))
        edits = [{"start": a, "stop": b, "text": rng.choice(["", " ", "new words"])} for a, b in zip(cuts[::2], cuts[1::2])]
        expected = text
        for e in reversed(edits):
            expected = expected[: e["start"]] + e["text"] + expected[e["stop"] :]
        edited, _, _ = apply_edits(text, ends, sums, edits, count)
        assert (edited, sums[1]) == (expected, count(expected))


def test_language_model_counts_and_lattice(docs, texts):
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    tokens = {i: [*split(t.lower() if t else t), b" "] for i, t in texts.items()}
    train = [x for i, w in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for x in w]
    size = len(train) + len(set(train)) + 1
    for i, w in tokens.items():
        base = sum(math.log10((train.count(x) + 1) / size) for x in w)
        assert rows[i].n_tokens == len(w) and rows[i].train_tokens == len(train)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_lattice_sums_over_all_segmentations():
    import numpy as np
    import pyarrow as pa

    from transit_dwh.llm.lattice import Lattice

    pieces = {bytes([b]): 0.001 for b in range(256)} | {b" a": 0.2, b"ab": 0.1, b"b": 0.3, b" ab": 0.05}
    total = sum(pieces.values())
    lattice = Lattice(list(pieces), np.array(list(pieces.values())))

    def brute(word):
        return 1.0 if not word else sum(pieces[word[:k]] / total * brute(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces)

    words = [b"ab", b"abab", b"b", b"\xc3\xa9"]
    assert np.exp(lattice.log_probabilities(pa.array(words))) == pytest.approx([brute(b" " + w) for w in words])
