"""Vector links and connected components against plain versions."""

import numpy as np

from aloft.llm.common import connected_components
from aloft.llm.vectors import near_duplicate_vectors


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def test_links_equal_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 16))
    vectors = [(centres[i % 12] + r.normal(size=16) * (0.22 if i % 3 else 0.0)).tolist() for i in range(240)]
    rows = [(i, v, None if i % 40 == 7 else i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] + [1.0] * 15, 1), (1003, [None] + [1.0] * 15, 1),
             (1004, [], 1), (1005, [1.0, 2.0], 1), (1006, [2.0, 4.0], 1), (1007, [float("inf")] + [1.0] * 15, 0)]
    usable = {i: np.array(v) for i, v, label in rows if label is not None and v and all(
        x is not None and np.isfinite(x) for x in v) and any(v)}
    labels = {i: label for i, _, label in rows}
    near = {i: {j for j, w in usable.items() if j != i and labels[i] == labels[j] and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v in usable.items()}
    component = {i: i for i, _, _ in rows}
    for _ in rows:
        component = {i: min([c, *(component[j] for j in near.get(i, ()))]) for i, c in component.items()}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for options in ({}, {"block_rows": 7, "pivots": 5}):
        got = {r.vec_id: r for r in near_duplicate_vectors(table, **options).collect()}
        assert {i: g.n_links for i, g in got.items()} == {i: len(near.get(i, ())) for i in component}
        assert {i: g.component_id for i, g in got.items()} == component
        assert all(g.kept == (g.vec_id == g.component_id) for g in got.values())
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_leave_large_ids_exact(spark):
    big = 2 ** 60 + 1
    rows = [(big, [1.0, 2.0], 1), (big + 1, [1.0, 2.001], 1), (None, [1.0, 2.002], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert got == {big: (1, big, True), big + 1: (1, big, False), None: (0, None, True)}
