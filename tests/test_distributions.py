"""Exact quantiles, densities, histograms, trend bands and global ordering
against NumPy on small inputs with ties, nulls and a heavily repeated key."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.operators import diagnostics as G
from clvforge.operators import distributions as D
from clvforge.operators import ordering as O
from clvforge.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.fixture(scope="module")
def long(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(v), i) for i, v in enumerate(rng.normal(100, 30, 501).round(2))]
    rows += [("b", float(v), i) for i, v in enumerate(rng.integers(0, 5, 300))]  # many ties
    rows += [("b", None, 1000), ("c", 7.0, 0), ("c", 9.0, 1), ("d", 3.0, 0)]
    return spark.createDataFrame(rows, "key string, value double, pos int")


def test_exact_quantiles_match_numpy(long):
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.key, r.q): r.value for r in exact_quantiles(long, "key", "value", probs, ("pos",)).collect()}
    data = {}
    for r in long.collect():
        if r.value is not None:
            data.setdefault(r.key, []).append(r.value)
    for key, values in data.items():
        for q in probs:
            assert got[(key, q)] == pytest.approx(np.quantile(values, q), abs=1e-9)


def test_profile_counts_nulls_and_medians(spark, long):
    out = {r.key: r for r in D.profile(long, ["a", "b", "c", "d", "e"], ("pos",)).collect()}
    assert out["b"].nulls == 1 and out["b"].n == 300
    assert out["c"].median == 8.0 and out["d"].median == 3.0
    assert out["e"].n == 0 and out["e"].mean is None and out["e"].median is None


def test_kernel_density_matches_direct_formula(long):
    values = long.where(F.col("key").isin("a", "c"))
    out = D.kernel_density(values, points=16, tiebreak=("pos",)).collect()
    data = {}
    for r in values.collect():
        data.setdefault(r.key, []).append(r.value)
    allv = np.array([v for vs in data.values() for v in vs])
    grid = np.linspace(allv.min(), allv.max(), 16)
    for key, vs in data.items():
        v = np.array(vs)
        q1, q3 = np.quantile(v, [0.25, 0.75])
        lo = min(v.std(ddof=1), (q3 - q1) / 1.34) or v.std(ddof=1) or 1.0
        bw = 0.9 * lo * len(v) ** -0.2
        want = [np.mean(np.exp(-0.5 * ((x - v) / bw) ** 2)) / (bw * math.sqrt(2 * math.pi)) for x in grid]
        got = sorted((r.point, r.x, r.density) for r in out if r.key == key)
        assert [g[0] for g in got] == list(range(16))
        assert np.allclose([g[1] for g in got], grid)
        assert np.allclose([g[2] for g in got], want, rtol=1e-9)


def test_approx_quantiles_within_rank_error(long):
    out = approx_quantiles(long, "key", "value", [0.5]).where("key = 'a'").first()
    values = sorted(r.value for r in long.where("key = 'a'").collect())
    rank = values.index(out.value)
    assert abs(rank - 0.5 * len(values)) <= 0.01 * len(values) + 1


def test_histogram_counts(spark):
    rng = np.random.default_rng(2)
    vals = list(rng.uniform(0.03, 0.97, 200)) + [0.1, 0.2]
    df = spark.createDataFrame([(float(v),) for v in vals], "p double")
    bins = sorted(G.histogram(df, "p").collect())
    assert sum(b.n for b in bins) == len(vals)
    width = bins[0].hi - bins[0].lo
    # 202 values over about 0.94 want 9 bins of 0.104; the next nice width is 0.2.
    assert width == pytest.approx(0.2)
    for b in bins:
        inside = [v for v in vals if b.lo + 1e-12 < v <= b.hi + 1e-12 or (b is bins[0] and v == b.lo)]
        assert b.n == len(inside)


def test_linear_trend_band(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 100, 60)
    y = 3 + 2 * x + rng.normal(0, 5, 60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    pts = sorted(G.linear_trend(df, "x", "y").collect())
    slope, intercept = np.polyfit(x, y, 1)
    assert len(pts) == 80
    assert pts[0].fit == pytest.approx(intercept + slope * x.min())
    assert all(p.lower < p.fit < p.upper for p in pts)


def test_global_row_number_with_hot_key(spark):
    rows = [(("hot" if i % 3 else f"k{i:04d}"), i) for i in range(3000)] + [(None, -1)]
    df = spark.createDataFrame(rows, "name string, id int")
    numbered = O.global_row_number(df, [F.col("name").asc_nulls_last(), F.col("id").asc()], "rn",
                                   partitions=7).collect()
    ordered = sorted(numbered, key=lambda r: r.rn)
    assert [r.rn for r in ordered] == list(range(1, len(rows) + 1))
    keys = [((r.name is None), r.name or "", r.id) for r in ordered]
    assert keys == sorted(keys)
