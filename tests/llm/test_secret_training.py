"""The scan of documents learns from reviewers' verdicts. All texts and credentials are made up for the tests."""

import random

from transit_dwh.llm.secrets import reviewed_findings, scan


def test_forest_tells_look_alikes_that_share_a_credentials_name(spark):
    rng = random.Random(6)
    mixed = lambda n: "".join(rng.choices("abcdefghABCDEFGH0123456789", k=n - 2)) + "a7"
    forms = [  # text before the value, the value, after it, credential
        ('api_key = "', lambda: mixed(32), '"', True),
        ('api_key = "', lambda: "EXAMPLE" + mixed(25), '"', False),
        ("-----BEGIN PRIVATE KEY-----\n", lambda: mixed(64), "\n-----END PRIVATE KEY-----", True),
        ("-----BEGIN PUBLIC KEY-----\n", lambda: mixed(64), "\n-----END PUBLIC KEY-----", False),
    ]
    made = lambda: [(f"some words {before}{(value := make())}{after} and more", len(before) + 11, len(value), verdict)
                    for before, make, after, verdict in forms for _ in range(40)]
    texts = made()
    reviewed = reviewed_findings(
        spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)] + [(999, None), (998, "")], "text_id long, text string"),
        spark.createDataFrame([(i, t[1], t[1] + t[2], t[3]) for i, t in enumerate(texts)] + [(0, 5, 5, False), (1000, 0, 9, True)],
                              "text_id long, start_char int, end_char int, is_credential boolean"),
    )
    assert reviewed.count() == len(texts)
    others = made()
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(others)], "doc_id long, text string")
    found = {r.doc_id: r.score >= 0.5 for r in scan(docs, reviewed).collect()}
    assert sum(found[i] == t[3] for i, t in enumerate(others)) >= 0.97 * len(others)
