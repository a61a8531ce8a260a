"""Exact search against a full comparison in whole numbers."""

import math
import random

import pytest

from clvforge.llm import top_k as module
from clvforge.llm.top_k import top_k


def plain(rows, queries, k, scale=1024):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(scale * x) for x in v]

    usable = [(i, whole(v)) for i, v in rows if whole(v) is not None]
    out = []
    for i in queries:
        own = next((v for j, v in usable if j == i), None)
        if own is None:
            continue
        scores = ((max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(own, v)))), j) for j, v in usable if j != i)
        out += [(i, r, j, s) for r, (s, j) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, spread", [(20, 1.0), (64, 0.3), (5, 1e6), (40, 1e8)])
def test_equals_full_comparison(spark, monkeypatch, size, spread):
    monkeypatch.setattr(module, "QUERY_BLOCK", 7)
    monkeypatch.setattr(module, "SLAB", 50)
    rng = random.Random(size)
    base = [[rng.gauss(0, spread) for _ in range(size)] for _ in range(40)]
    rows = [(i, rng.choice(base) if i % 3 else [rng.gauss(0, spread) for _ in range(size)]) for i in range(300)]
    rows += [(300, None), (310, [None] * size), (320, [math.nan] * size), (330, [math.inf] + [0.0] * (size - 1)),
             (340, []), (341, [1.0]), (350, [0.0] * size)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, score int, rank string")
    got = top_k(df, df.where("vec_id % 10 = 0"), 6)
    assert sorted(map(tuple, got.collect())) == plain(rows, range(0, 360, 10), 6)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 1536 * 1024)]
    assert top_k(df.limit(0), df.limit(0)).count() == 0
