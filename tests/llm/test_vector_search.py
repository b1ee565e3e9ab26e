"""Vector searches on small made-up rows, against comparing all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import ball_tree, cover_tree, vector_shards

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, vector int, shard string"
NAN, INFINITE = float("nan"), float("inf")


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def score(a, b):
    return sum(int(x) * int(y) for x, y in zip(*(np.floor(256 * np.float64(np.float32(v))) for v in (a, b)), strict=False))


@pytest.fixture(scope="module")
def rows():
    """Clusters, many copies of one vector, ties, and rows that cannot take part."""
    random = np.random.default_rng(5)
    centres = random.normal(0, 0.2, (6, 12))
    made = [(i, (centres[i % 6] + random.normal(0, 0.05, 12)).astype(np.float32).tolist(), i % 4) for i in range(900)]
    made += [(i, made[7][1], i % 3) for i in range(900, 1300)]
    made += [(1300, None, 1), (1310, [None, 1.0], 1), (1320, [NAN] * 12, 2), (1330, [INFINITE] * 12, 2), (1340, [], 1),
             (1350, [0.0] * 12, 3), (1360, [0.5, -0.25], 0), (1370, made[3][1], None), (-40, made[5][1], 1),
             (10, made[10][1], made[10][2]), (None, made[5][1], 1)]
    return made


def make_table(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", -1, "x") for row in rows], SCHEMA)


def best(candidates, k):
    return sorted(candidates, key=lambda c: (-c[0], c[1]))[:k]


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_BYTES", 40_000)
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 20)
    monkeypatch.setattr(cover_tree, "SHARD_BYTES", 40_000)
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 20)
    monkeypatch.setattr(vector_shards, "QUERY_BLOCK", 50)


def test_top_matches_equal_all_pairs(spark, rows, small_shards):
    vectors = {i: v for i, v, _ in rows if i is not None and usable(v)}
    wanted = {(q, rank, c, s) for q in vectors if q % 10 == 0
              for rank, (s, c) in enumerate(best([(score(vectors[q], v), i) for i, v in vectors.items() if i != q], 5), 1)}
    found = ball_tree.top_matches(make_table(spark, rows), F.col("vec_id") % 10 == 0, 5).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_hard_negatives_equal_all_pairs(spark, rows, small_shards):
    known = {i: (v, label) for i, v, label in rows if i is not None and label is not None and usable(v)}
    wanted = set()
    for a, (vector, label) in known.items():
        if a % 10 == 0:
            scored = [(score(vector, v), i, other) for i, (v, other) in known.items() if i != a]
            for p_score, p in best([(s, i) for s, i, other in scored if other == label], 5):
                fits = [(s, i) for s, i, other in scored if other != label and 80 * p_score <= 100 * s <= 100 * p_score]
                wanted |= {(a, p, rank, i, p_score, s) for rank, (s, i) in enumerate(best(fits, 5), 1)}
    found = cover_tree.mine_hard_negatives(make_table(spark, rows), F.col("vec_id") % 10 == 0, 5, 5).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_few_rows_and_none(spark, rows):
    few = make_table(spark, rows[:3])
    assert ball_tree.top_matches(few, F.col("vec_id") == 0, 5).count() == 2
    assert cover_tree.mine_hard_negatives(few, F.col("vec_id") == 0, 5, 5).count() == 0
    assert ball_tree.top_matches(few.limit(0), F.lit(True), 5).count() == 0
    assert cover_tree.mine_hard_negatives(few.limit(0), F.lit(True), 5, 5).count() == 0


def test_large_components_stay_exact():
    a, b = np.array([[2.0 ** 30 + 1, 3.0]]), np.array([[2.0 ** 30 - 1, 5.0]])
    assert vector_shards.inner_products(a, b)[0, 0] == (2 ** 30 + 1) * (2 ** 30 - 1) + 15
    with pytest.raises(OverflowError):
        vector_shards.inner_products(a * 4, b * 4)


def test_searches_skip_nodes(small_shards):
    random = np.random.default_rng(1)
    vectors = np.floor(256 * (np.repeat(random.normal(0, 1, (40, 16)), 50, axis=0) + random.normal(0, 0.02, (2000, 16))))
    shard = {"ids": np.arange(2000), "labels": np.zeros(2000, dtype=np.int64), "vectors": vectors}
    for build in (ball_tree.build_ball_tree, cover_tree.build_cover_tree):
        tree = build(shard)
        assert sorted(tree["ids"]) == list(range(2000))
        compared = []
        found = vector_shards.BestMatches(1, 5)
        offer = found.offer
        found.offer = lambda rows, ids, scores, allowed, offer=offer: (compared.append(scores.size), offer(rows, ids, scores, allowed))
        if build is ball_tree.build_ball_tree:
            ball_tree.search_ball_tree(tree, np.array([0]), vectors[:1], found)
        else:
            cover_tree.search_cover_tree(tree, np.array([0]), np.array([0]), vectors[:1], np.array([2 ** 62]), True, found)
        assert sum(compared) < 1000
