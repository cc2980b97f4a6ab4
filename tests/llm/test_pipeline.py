"""The pipeline on a handful of documents. All texts and credentials are made up for the tests."""

import os
import random
import zlib

import pytest


def test_stages_leave_one_clean_masked_copy_of_each_document(spark, scratch_dir):
    tokenizers = pytest.importorskip("tokenizers")
    import corpus_pipeline

    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9)))
    prose = lambda n=90: " ".join(word() for _ in range(n))
    key = lambda start="": start + "".join(rng.choices("abcdefABCDEF0123456789", k=30)) + "a7"
    first, item, secret = prose(), prose(30), key()
    settings = prose()
    texts = {
        1: first, 2: first, 3: first + " end",  # one of three copies stays
        4: "too short",
        5: f"{prose()} {item} {prose()}",  # holds a benchmark item
        6: f'{settings} api_key = "{secret}" {settings[::-1]}',
        7: prose(), 8: None,
    }
    reviewed = [(f'word api_key = "{key(start)}" word', not start) for start in ("", "EXAMPLE") for _ in range(30)]
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, item)], "item_id long, text string"),
        "reviewed_texts": ([(i, t) for i, (t, _) in enumerate(reviewed)], "text_id long, text string"),
        "secret_labels": ([(i, 16, t.rindex('"'), v) for i, (t, v) in enumerate(reviewed)], "text_id long, start_char int, end_char int, is_credential boolean"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left = {1: first, 6: texts[6].replace(secret, "<secret>"), 7: texts[7]}
    ids = {i: b"".join(x.to_bytes(4, "little") for x in [*model.encode(t, add_special_tokens=False).ids, 2]) for i, t in left.items()}
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id: (r.start, r.length, r.ids_crc32) for r in packed} == {i: (0, len(b) // 4, zlib.crc32(b)) for i, b in ids.items()}
    assert len(packed) == 3
