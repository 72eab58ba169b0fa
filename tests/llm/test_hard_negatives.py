"""Hard negatives against plain integer arithmetic over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.llm.hard_negatives import ResidueMatrix, choose_primes, hard_negatives, highest

VECTOR = "vec_id bigint, embedding array<double>, label int, rank string"


def expected(rows, k=5):
    """The same results by Python integers, one pair at a time."""
    whole = {}
    for vec_id, vector, label, _ in sorted((r for r in rows if r[1] is not None and r[2] is not None),
                                           key=lambda r: (r[0], r[2], r[1] if None not in r[1] else [])):
        if None not in vector and all(map(math.isfinite, vector)):
            whole.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, own) in whole.items():
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(own, other, strict=True)), i, theirs)
                  for i, (theirs, other) in whole.items() if i != anchor and len(other) == len(own)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:k]:
            fitting = sorted((n, i) for n, i, theirs in scores if theirs != label and -80 * p <= -100 * n <= -100 * p)
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting[:k], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((12, 8))[rng.integers(0, 12, 260)] + 0.3 * rng.standard_normal((260, 8))
    x[100:160] = x[100]  # ties
    made = [(i, v, int(rng.integers(0, 3)), "x") for i, v in enumerate(x.tolist())]
    odd = [None, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, [], [1.0, 2.0], [3.0, 1.0]]
    made += [(300 + 10 * i, v, i % 2, None) for i, v in enumerate(odd)]
    return [*made, (400, [1.0] * 8, None, "x"), (401, [2.0, 2.0], 1, "x"), (402, [2.0, 2.5], 0, "x"), *made[:20]]


def test_equals_all_pairs(spark, rows):
    mined = hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == expected(rows)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], VECTOR), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize(("width", "size"), [(1, 9), (64, 300), (64, 2**24), (1500, 2**20), (3, 2**29)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size, (5, width)), rng.integers(-size, size, (7, width))
    a[0] = b[0] = -size
    bound = width * size**2
    primes = choose_primes(width, bound)
    assert math.prod(primes) > 2 * bound
    kind = np.float64 if bound < 1 << 50 else np.int64
    found = ResidueMatrix(a.astype(kind), primes).scores(ResidueMatrix(b.astype(kind), primes), slice(None), bound)
    assert found.tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]


def test_highest_takes_ties_in_order():
    scores = np.array([5, 9, 7, 9, 7, 7, 1])
    assert highest(scores, scores < 9, 2).tolist() == [2, 4]
    assert highest(scores, scores > 0, 3).tolist() == [1, 3, 2]
    assert highest(scores, scores > 10, 3).tolist() == []
