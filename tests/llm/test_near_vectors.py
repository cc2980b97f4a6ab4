"""Groups of near-equal vectors against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from transit_dwh.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, vector array<float>, row string"


def expected_groups(rows, at_least=0.9):
    usable = {
        i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows
        if v and None not in v and len(v) == 16 and np.isfinite(v).all() and any(v)
    }
    ids = np.array(sorted(usable))
    x = np.array([usable[i] for i in ids])
    linked = x @ x.T >= at_least
    group = ids.copy()
    for _ in ids:
        new = np.where(linked, group, ids.max() + 1).min(1)
        if (new == group).all():
            break
        group = new
    found = {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(1), group)}
    return {i: found.get(i, (0, i, True)) for i, _, _ in rows}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = [*rng.standard_normal((150, 16))]
    for size, noise in ((40, 0.05), (60, 0.3), (50, 0.36), (2, 0.1), (3, 0.0)):
        vectors += [*(rng.standard_normal(16) + noise * rng.standard_normal((size, 16)))]
    vectors = [[float(np.float32(c)) for c in v] for v in vectors]
    odd = [None, [], [0.0] * 16, [1.0] * 3, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e-30] * 16, [1e30] * 16]
    return [(i, v, "clash") for i, v in enumerate([*vectors, *odd])]


@pytest.mark.parametrize("sizes", [{}, {"whole_group": 4, "fringe_block": 3, "member_block": 10}])
def test_groups_match_all_pairs(spark, rows, sizes):
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), **sizes).collect()
    expected = expected_groups(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert len(found) == len(rows) and len({e[0] for e in expected.values()}) > 20


def test_repeated_and_missing_ids_are_vectors_of_their_own(spark):
    one, other = [1.0] * 16, [1.0, -1.0] * 8
    found = near_vector_groups(spark.createDataFrame([(5, one, ""), (5, one, ""), (None, one, ""), (None, other, "")], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (None, 2, 5, False)]


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
