"""Summaries and model scores on a small hand-built purchase log.

Expected values were worked out from the model formulas for these four
customers: a same-day merge with a long silence, a one-time buyer, a net
loss and a regular buyer who sets the cut-off.
"""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.functions.special import lgamma, lgamma_np, student_t_quantile
from clvforge.operators import cbs as C
from clvforge.operators import models as M
from clvforge.operators import pareto
from clvforge.operators.rollup import latest_order

LOG = [(1, "2019-01-01", "100"), (1, "2019-01-01", "50"), (1, "2019-01-31", "200"),
       (1, "2019-04-01", "100"), (2, "2019-03-01", "80"), (3, "2019-02-01", "40"),
       (3, "2019-06-01", "-100"), (4, "2019-10-02", "60"), (4, "2019-11-01", "60"),
       (4, "2019-12-01", "60"), (4, "2019-12-31", "60")]

SUMMARY = {1: (2, 90, 364, 7.495542, 450), 2: (0, 0, 305, 0.0, 80),
           3: (1, 120, 333, 4.787492, -60), 4: (3, 90, 90, 10.203592, 240)}

# Per customer: log-likelihood, P(alive), expected orders in 540 days, spend, CLV.
BG_SCORES = {1: (-12.162177, 0.172869, 0.502761, 183.333333, 92.172857),
             2: (-1.723732, 1.0, 0.999299, 100.0, 99.929919),
             3: (-7.351485, 0.437685, 0.890485, 50.0, 44.524225),
             4: (-14.580446, 0.865385, 7.705280, 85.0, 654.948771)}
# Per customer: MBG P(alive), MBG orders, BG k=2 log-likelihood, BG k=2 P(alive).
OTHER_SCORES = {1: (0.211799, 0.637083, -12.138782, 0.084325),
                2: (0.389179, 0.407088, -1.188850, 1.0),
                3: (0.521464, 1.104003, -7.002347, 0.464592),
                4: (0.887097, 8.329353, -14.317983, 0.865385)}


@pytest.fixture(scope="module")
def log(spark):
    rows = [(c, dt.date.fromisoformat(d), Decimal(p)) for c, d, p in LOG]
    # An extra null-profit row counts as a purchase day with no profit.
    rows.append((2, dt.date(2019, 3, 1), None))
    return spark.createDataFrame(rows, "company_key long, order_date date, profit decimal(18,2)")


@pytest.fixture(scope="module")
def scored(log):
    summary = C.cbs(log)
    k2 = M.PurchaseParams(0.8, 40, 0.7, 2.5, 2)
    p = M.DEFAULT_PURCHASE
    out = (C.average_spend(summary).select("company_key", "m").join(summary, "company_key")
           .select("company_key", "x", "t_x", "t_cal", "litt", "sales",
                   M.log_likelihood(p).alias("ll"), M.p_alive(p).alias("pa"),
                   M.expected_orders(p, 540).alias("eo"),
                   M.spend_expected_value(M.DEFAULT_SPEND).alias("spend"),
                   M.p_alive(p, True).alias("mpa"), M.expected_orders(p, 540, True).alias("meo"),
                   M.log_likelihood(k2).alias("ll2"), M.p_alive(k2).alias("pa2")))
    return {r["company_key"]: r for r in out.collect()}


def test_summary(scored):
    for key, (x, t_x, t_cal, litt, sales) in SUMMARY.items():
        r = scored[key]
        assert (r["x"], r["t_x"], r["t_cal"]) == (x, t_x, t_cal)
        assert r["litt"] == pytest.approx(litt, abs=1e-6)
        assert float(r["sales"]) == sales


def test_bg_scores(scored):
    for key, (ll, pa, eo, spend, clv) in BG_SCORES.items():
        r = scored[key]
        assert r["ll"] == pytest.approx(ll, abs=1e-6)
        assert r["pa"] == pytest.approx(pa, abs=1e-6)
        assert r["eo"] == pytest.approx(eo, abs=1e-6)
        assert r["spend"] == pytest.approx(spend, abs=1e-6)
        assert r["eo"] * r["spend"] == pytest.approx(clv, abs=1e-5)


def test_other_models(scored):
    for key, (mpa, meo, ll2, pa2) in OTHER_SCORES.items():
        r = scored[key]
        assert r["mpa"] == pytest.approx(mpa, abs=1e-6)
        assert r["meo"] == pytest.approx(meo, abs=1e-6)
        assert r["ll2"] == pytest.approx(ll2, abs=1e-6)
        assert r["pa2"] == pytest.approx(pa2, abs=1e-6)


def test_lgamma_matches_math(spark):
    values = [1e-8, 0.3, 0.8, 1.0, 2.5, 9.99, 10.0, 57.3, 1234.5, 1e6]
    df = spark.createDataFrame([(v,) for v in values], "z double")
    got = [r[0] for r in df.select(lgamma(F.col("z"))).collect()]
    for v, g in zip(values, got):
        assert g == pytest.approx(math.lgamma(v), rel=1e-13, abs=1e-12)
    assert np.allclose(lgamma_np(np.array(values)), [math.lgamma(v) for v in values], rtol=1e-13, atol=1e-12)


def test_student_t_quantile():
    # Known 97.5% quantiles of Student's t.
    assert student_t_quantile(0.975, 1) == pytest.approx(12.7062047, rel=1e-6)
    assert student_t_quantile(0.975, 10) == pytest.approx(2.2281389, rel=1e-6)
    assert student_t_quantile(0.975, 1000) == pytest.approx(1.9623391, rel=1e-6)


def test_frequent_buyer_gone_quiet_is_not_null(spark):
    # A company with 2,000 purchase days that stopped long ago.
    df = spark.createDataFrame([(2000, 2100, 9000)], "x long, t_x int, t_cal int")
    pa, eo = df.select(M.p_alive(M.DEFAULT_PURCHASE), M.expected_orders(M.DEFAULT_PURCHASE, 540)).first()
    assert pa is not None and 0.0 <= pa < 1e-10
    assert eo is not None and eo >= 0.0


def test_expected_orders_grow_with_horizon(spark):
    df = spark.createDataFrame([(x, tx, t) for x, tx, t in [(0, 0, 50), (3, 40, 100), (30, 900, 1000)]],
                               "x long, t_x int, t_cal int")
    cols = [M.expected_orders(M.DEFAULT_PURCHASE, h).alias(f"h{h}") for h in (30, 90, 540, 2000)]
    for row in df.select(*cols).collect():
        assert list(row) == sorted(row) and row[0] > 0


def test_total_likelihood_is_sum_of_rows(spark, sf0001):
    from clvforge.plans import model_jobs
    per_row = model_jobs.bgcnbd_log_likelihood(spark, sf0001).agg(F.sum("log_likelihood")).first()[0]
    total = model_jobs.bgnbd_log_likelihood(spark, sf0001).first()["log_likelihood"]
    assert total == pytest.approx(per_row, rel=1e-12)


def test_expected_repeats_by_age_matches_direct_sum(spark):
    # E[X(t)] = sum_m P(N >= m) V(m - 1 + delta) with N ~ NB(r, t/(alpha+t)).
    p = M.DEFAULT_PURCHASE
    t = 300.0
    z = t / (p.alpha + t)
    nb = [math.exp(math.lgamma(p.r + i) - math.lgamma(p.r) - math.lgamma(i + 1)
                   + p.r * math.log(1 - z) + i * math.log(z)) for i in range(20000)]
    tail = 1.0
    expected = 0.0
    for m in range(1, 20000):
        tail -= nb[m - 1]
        v = math.exp(math.lgamma(p.a) + math.lgamma(p.b + m) - math.lgamma(p.a + p.b + m)
                     - (math.lgamma(p.a) + math.lgamma(p.b) - math.lgamma(p.a + p.b)))
        expected += tail * v
    got = spark.range(1).select(M.expected_repeats_by_age(p, t, True)).first()[0]
    assert got == pytest.approx(expected, rel=1e-8)


def test_latest_order_ties_and_extreme_keys(spark):
    big = 2 ** 63 - 1
    rows = [(1, 5, 20200101), (1, 7, 20200101), (1, 9, 20191231),  # tie on the date: higher company
            (2, big, -5), (2, 3, -6),                               # negative date keys, largest key
            (3, 4, None), (3, 2, None),                              # no date at all
            (4, 8, None), (4, 1, 0),                                 # a date beats a missing one
            (5, 6, 2 ** 31 - 1), (5, 6, 2 ** 31 - 1)]                # repeated row, largest date
    df = spark.createDataFrame(rows, "customer_key long, company_key long, date_ordered_key int")
    got = {r.customer_key: (r.company_key, r.date_ordered_key) for r in latest_order(df, "customer_key").collect()}
    want = {}
    for c, k, d in rows:
        rank = (d if d is not None else -(2 ** 31) - 1, k)
        if c not in want or rank > want[c][0]:
            want[c] = (rank, (k, d))
    assert got == {c: v for c, (_, v) in want.items()}


def test_pareto_at_far_apart_parameters():
    """Where alpha and beta are orders of magnitude apart, against sums over a
    fine grid of dropout times."""
    r, alpha, s, beta = 0.8, 0.1, 0.7, 3000.0
    x, t_x, t = np.array([0.0, 4.0, 0.0]), np.array([0.0, 300.0, 0.0]), np.array([700.0, 700.0, 3.0])
    got = pareto.log_likelihood_np(x, t_x, t, r, alpha, s, beta)
    grid = np.concatenate([[0], np.geomspace(1e-9, 1, 400_001)])
    for i in range(3):
        out = t_x[i] + (t[i] - t_x[i]) * grid
        inside = np.trapezoid((alpha + out) ** -(r + x[i]) * s * (beta + out) ** -(s + 1), out)
        front = math.lgamma(r + x[i]) - math.lgamma(r) + r * math.log(alpha) + s * math.log(beta)
        assert got[i] == pytest.approx(front + math.log((alpha + t[i]) ** -(r + x[i]) * (beta + t[i]) ** -s + inside), rel=1e-7)
    chances = pareto.repeat_probabilities_np(4000, np.array([0.0, 3.0, 10.0]), r, alpha, s, beta)
    assert chances.sum(axis=1) == pytest.approx([1, 1, 1], abs=1e-9)
    bounds = [(r, a, s, b) for r in (1e-10, 1e4) for a in (1e-10, 1e4) for s in (1e-10, 1e4) for b in (1e-10, 1e4)]
    for p in bounds:
        assert np.isfinite(pareto.log_likelihood_np(x, t_x, t, *p)).all()
        assert np.isfinite(pareto.repeat_probabilities_np(7, t, *p)).all()
