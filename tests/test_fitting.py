"""Model fits recover the parameters of data simulated from the models.

Customers are drawn with a fixed seed; a fit is right when it picks the true
Erlang order and reaches at least the likelihood of the true parameters.
"""

import math

import numpy as np
import pytest

from clvforge.operators import fitting as FT

R, ALPHA, A, B = 0.8, 40.0, 0.7, 2.5


def simulate_bg(n: int, k: int, seed: int):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        lam = rng.gamma(R, 1.0 / ALPHA)
        p = rng.beta(A, B)
        T = float(rng.integers(300, 1000))
        t, times = 0.0, []
        while True:
            t += rng.gamma(k, 1.0 / lam)
            if t > T:
                break
            times.append(t)
            if rng.random() < p:
                break
        x = len(times)
        t_x = times[-1] if times else 0.0
        gaps = np.diff([0.0] + times)
        litt = float(np.sum(np.log(gaps))) if x else 0.0
        rows.append((x, t_x, T, litt))
    return rows


def _data(spark, rows):
    df = spark.createDataFrame(rows, "x long, t_x double, t_cal double, litt double")
    return FT.purchase_data(df)


def _ll_at(data, k, params, dropout=False):
    return FT.purchase_evaluator(data, dropout)([(k, np.log(params))])[0]


@pytest.mark.parametrize("true_k", [1, 3])
def test_bg_cnbd_recovers_k(spark, true_k):
    data = _data(spark, simulate_bg(3000, true_k, seed=7 + true_k))
    results = FT.fit_purchase(data, ks=range(1, 5))
    best = FT.best_fit(results)
    assert best.key == true_k
    truth = _ll_at(data, true_k, (R, ALPHA, A, B))
    assert best.log_likelihood >= truth - 1e-6
    # The reported total is the likelihood at the reported values.
    assert _ll_at(data, best.key, best.values) == pytest.approx(best.log_likelihood, rel=1e-9)


def test_fit_is_a_local_maximum(spark):
    data = _data(spark, simulate_bg(1500, 1, seed=3))
    best = FT.fit_purchase(data, ks=[1])[0]
    base = best.log_likelihood
    rng = np.random.default_rng(0)
    for _ in range(20):
        bumped = np.minimum(np.array(best.values) * np.exp(rng.normal(0, 0.02, 4)), FT.UPPER)
        assert _ll_at(data, 1, bumped) <= base + 0.01


def test_spend_fit_recovers_parameters(spark):
    rng = np.random.default_rng(11)
    p, q, g = 3.0, 4.0, 100.0
    rows = []
    for _ in range(4000):
        x = int(rng.integers(1, 15))
        nu = rng.gamma(q, 1.0 / g)
        m = float(np.mean(rng.gamma(p, 1.0 / nu, size=x)))
        rows.append((x, m))
    df = spark.createDataFrame(rows, "x long, m double")
    data = FT.spend_data(df)
    res = FT.fit_spend(data)
    truth = FT.spend_evaluator(data)([("s", np.log([p, q, g]))])[0]
    assert res.log_likelihood >= truth - 1e-6
    assert res.values[0] == pytest.approx(p, rel=0.15)
    assert res.values[1] == pytest.approx(q, rel=0.3)


def test_pareto_fit_beats_truth(spark):
    rng = np.random.default_rng(5)
    r, alpha, s, beta = 0.8, 40.0, 0.7, 60.0
    rows = []
    for _ in range(1500):
        lam = rng.gamma(r, 1.0 / alpha)
        mu = rng.gamma(s, 1.0 / beta)
        T = float(rng.integers(300, 1000))
        life = rng.exponential(1.0 / mu) if mu > 0 else math.inf
        end = min(T, life)
        t, times = 0.0, []
        while True:
            t += rng.exponential(1.0 / lam)
            if t > end:
                break
            times.append(t)
        rows.append((len(times), times[-1] if times else 0.0, T, 0.0))
    data = _data(spark, rows)
    res = FT.fit_pareto(data)
    truth = FT.pareto_evaluator(data)([("p", np.log([r, alpha, s, beta]))])[0]
    assert res.log_likelihood >= truth - 1e-6
    assert res.values[0] == pytest.approx(r, rel=0.25)
