"""Hard negatives and their search tree against brute force. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm import negatives

SCHEMA = "vec_id long, label long, vector array<long>, leaf string"


def _expected(rows, is_anchor, positives=5, count=10):
    result = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-dot(vector, other), k, own) for k, own, other in rows if k != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            inside = [(s, k) for s, k, own in scored if own != label and 30 * -score <= 100 * -s <= 90 * -score][:count]
            result |= {(anchor, positive, rank + 1, k, -score, -s) for rank, (s, k) in enumerate(inside)}
    return result


def _rows(rng, count=700):
    centers = rng.normal(0, 100, (9, 12))
    vectors = (centers[rng.integers(0, 9, count)] + rng.normal(0, 25, (count, 12))).astype(int)
    vectors[100:300] = vectors[100]
    vectors[300:310] = 0
    return [(k, int(rng.integers(0, 4)), vectors[k].tolist()) for k in range(count)]


@pytest.mark.parametrize("block", [10_000, 12])
def test_negatives_match_brute_force(spark, block):
    rows = _rows(np.random.default_rng(2))
    odd = [(1000, None, [1] * 12), (1001, 1, None), (1020, 1, [5, None]), (None, 1, [1] * 12)]
    short = [(1040, 1, [90, -20]), (1060, 2, [])]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd + short], SCHEMA).repartition(5)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, block=block).collect()
    padded = [(k, label, (vector + [0] * 12)[:12]) for k, label, vector in rows + short]
    assert {tuple(row) for row in found} == _expected(padded, lambda k: k % 20 == 0)
    assert len(found) == len({tuple(row) for row in found})


def test_an_empty_table_has_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_ranges_rule_out_leaves_but_no_row_of_the_window():
    rng = np.random.default_rng(3)
    vectors = np.array([row[2] for row in _rows(rng, 5000)], float)
    tree = negatives.Tree(vectors[:1000], float((vectors**2).sum(axis=1).max()))
    leaf = tree.place(vectors, measure=True)
    wanted = vectors[rng.integers(0, 5000, 100)]
    scores = wanted @ vectors.T
    low, high = np.sort(scores, axis=1)[:, -60], np.sort(scores, axis=1)[:, -20]
    reachable = tree.reachable(wanted, low, high)
    query, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert reachable[query, leaf[row]].all()
    assert reachable.mean() < 0.5


def test_embeddings_become_whole_vectors(spark):
    nan, infinite = float("nan"), float("-inf")
    given = [(1, [0.5, -0.001], 3), (2, None, 1), (3, [nan, 1.0], 1), (4, [1.0, infinite], 1), (5, [None, 1.0], 1), (6, [1.0, 1.0], None), (7, [], 2)]
    found = negatives.whole_vectors(spark.createDataFrame(given, "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(row) for row in found] == [(1, 3, [128, -1]), (7, 2, [])]
