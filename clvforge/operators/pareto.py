"""Pareto/NBD: per-customer log-likelihood and repeat-count probabilities.

The likelihood needs Gauss hypergeometric functions with customer-specific
arguments, which Spark SQL lacks, so the per-row work runs in Arrow-batched
pandas UDFs: NumPy sums the series for a whole batch at once while Spark
partitions the rows and aggregates the results. Parameters are passed as
columns, so one pass can score many candidate parameter vectors.

Likelihood (Schmittlein, Morrison and Colombo 1987), with A = r + s + x,
M = max(alpha, beta), w = s + 1 if alpha >= beta else r + x and
H(u) = 2F1(A, w; A + 1; |alpha - beta| / (M + u)) / (M + u)^A:

    L = G(r+x)/G(r) alpha^r beta^s [(alpha+T)^-(r+x) (beta+T)^-s + s/A (H(t_x) - H(T))]

The series is summed after Euler's transformation,
2F1(A, w; A+1; z) = (1 - z)^(1 - w) sum_j (A+1-w)_j / (A+1)_j z^j, whose terms
fall monotonically (each at most z^j), and the likelihood is kept in logs so
frequent buyers stay finite. Where z is near 1 and the series would be long, the
same term is integrated over the time of dropout at a fixed number of points, as
are the repeat-count probabilities.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions import special
from clvforge.functions.special import lgamma_np
from clvforge.operators.models import ParetoParams

# The UDFs below ship their NumPy code with each job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(special)

MAX_BLOCK = 512
# Above this z, the dropout time is integrated over instead.
SLOW = 0.9
# Places and weights on [0, 1], the fall (in logs) at which an integrand is left
# out, and the rows integrated together.
PANELS, POINTS = 32, 16
_x, _w = np.polynomial.legendre.leggauss(POINTS)
NODES = ((np.arange(PANELS)[:, None] + (_x + 1) / 2) / PANELS).ravel()
WEIGHTS = np.tile(_w / 2 / PANELS, PANELS)
FALL = 60.0
ROWS = 256
CALIBRATION_BINS = 7


def _sum_series(ratio, z, *args):
    """sum_j t_j with t_0 = 1 and t_{j+1} = t_j * ratio(j, *args) * z, per row.

    Terms are produced a block at a time (a running product along the block,
    the block doubling up to ``MAX_BLOCK``), so a slowly converging row costs
    one NumPy call per block rather than per term. Rows leave as soon as their
    terms stop mattering (and are falling), so a batch pays for its slow rows
    only, not for every row. For z up to ``SLOW`` that takes a few hundred terms.
    """
    z = np.asarray(z, dtype=float)
    total = np.ones_like(z)
    idx = np.nonzero(z > 0)[0]
    term = np.ones(len(idx))
    tot = np.ones(len(idx))
    zz = z[idx]
    parts = [np.asarray(a, dtype=float)[idx] for a in args]
    j, block = 0, 8
    while len(idx):
        js = np.arange(j, j + block, dtype=float)[None, :]
        steps = ratio(js, *[a[:, None] for a in parts]) * zz[:, None]
        terms = term[:, None] * np.cumprod(steps, axis=1)
        tot = tot + terms.sum(axis=1)
        term = terms[:, -1]
        going = ~((steps[:, -1] < 1.0) & (term <= 1e-17 * tot))
        if not going.all():
            total[idx[~going]] = tot[~going]
            idx, term, tot, zz = idx[going], term[going], tot[going], zz[going]
            parts = [a[going] for a in parts]
        j += block
        block = min(2 * block, MAX_BLOCK)
    return total


def _euler_series(a_plus_1_minus_w, a_plus_1, z):
    """sum_j (a+1-w)_j / (a+1)_j z^j for arrays; terms decrease monotonically."""
    return _sum_series(lambda j, p, q: (p + j) / (q + j), z, a_plus_1_minus_w, a_plus_1)


def _log_h(A, w, M, D, u):
    z = D / (M + u)
    series = _euler_series(A + 1.0 - w, A + 1.0, z)
    return (1.0 - w) * np.log1p(-z) + np.log(series) - A * np.log(M + u)


def _log_dropout(x, t_x, T_cal, r, alpha, s, beta):
    """ln of the integral of (alpha + t)^-(r + x) (beta + t)^-(s + 1) over the
    dropout time t from ``t_x`` to ``T_cal``."""
    least = np.minimum(alpha, beta)
    more_a, more_b = alpha - least, beta - least

    # In v = ln(least + t) the integrand is smooth, with a single peak.
    def log_value(v):
        e = np.exp(v)
        return v - (r + x) * np.log(e + more_a) - (s + 1) * np.log(e + more_b)

    low, high = np.log(least + t_x), np.log(least + T_cal)
    left, right = low, high
    for _ in range(50):
        middle = (left + right) / 2
        e = np.exp(middle)
        rising = 1 > (r + x) * e / (e + more_a) + (s + 1) * e / (e + more_b)
        left, right = np.where(rising, middle, left), np.where(rising, right, middle)
    peak = (left + right) / 2
    top = log_value(peak)
    ends = []
    for end in (low, high):
        near, far = peak, end
        for _ in range(40):
            middle = (near + far) / 2
            inside = top - log_value(middle) < FALL
            near, far = np.where(inside, middle, near), np.where(inside, far, middle)
        ends.append(np.where(top - log_value(end) < FALL, end, far))
    width = ends[1] - ends[0]
    values = np.exp(log_value(ends[0] + width * NODES) - top)
    with np.errstate(divide="ignore"):
        return (top + np.log(width * (values * WEIGHTS).sum(axis=1, keepdims=True)))[:, 0]


def _log_dropout_series(x, t_x, T_cal, r, alpha, s, beta):
    """The same as a difference of two series."""
    A = r + s + x
    M = np.maximum(alpha, beta)
    D = np.abs(alpha - beta)
    w = np.where(alpha >= beta, s + 1.0, r + x)
    h_tx = _log_h(A, w, M, D, t_x)
    h_T = _log_h(A, w, M, D, T_cal)
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = np.minimum(h_T - h_tx, 0.0)
        return np.where(T_cal > t_x, h_tx + np.log1p(-np.exp(gap)), -np.inf) - np.log(A)


def log_likelihood_np(x, t_x, T_cal, r, alpha, s, beta) -> np.ndarray:
    """Per-customer Pareto/NBD log-likelihood (NumPy, vectorised)."""
    x, t_x, T_cal = (np.asarray(v, dtype=float) for v in (x, t_x, T_cal))
    r, alpha, s, beta = (np.broadcast_to(np.asarray(v, dtype=float), x.shape) for v in (r, alpha, s, beta))
    slow = np.abs(alpha - beta) > SLOW * (np.maximum(alpha, beta) + t_x)
    dropout = np.empty(x.shape)
    for rows in np.array_split(np.flatnonzero(slow), slow.sum() // ROWS + 1):
        if len(rows):
            dropout[rows] = _log_dropout(*(v[rows, None] for v in (x, t_x, T_cal, r, alpha, s, beta)))
    fast = ~slow
    dropout[fast] = _log_dropout_series(*(v[fast] for v in (x, t_x, T_cal, r, alpha, s, beta)))
    term1 = -(r + x) * np.log(alpha + T_cal) - s * np.log(beta + T_cal)
    term2 = np.log(s) + dropout
    return (lgamma_np(r + x) - lgamma_np(r) + r * np.log(alpha) + s * np.log(beta)
            + np.logaddexp(term1, term2))


def repeat_probabilities_np(counts: int, t, r, alpha, s, beta) -> np.ndarray:
    """P(X(t) = x) for x below ``counts``: the probability of exactly ``x``
    repeat purchases in a period of length ``t``, a row per period.

    Given the time of dropout, purchases until then (or until ``t``) are
    negative binomial. The mean over that time is integrated over its log."""
    t = np.asarray(t, dtype=float)
    r, alpha, s, beta = (np.broadcast_to(np.asarray(v, dtype=float), t.shape) for v in (r, alpha, s, beta))
    out = np.zeros((len(t), counts))
    out[:, 0] = 1.0
    known = np.flatnonzero(t > 0)
    for rows in np.array_split(known, len(known) // ROWS + 1):
        t_, r_, alpha_, s_, beta_ = (v[rows, None] for v in (t, r, alpha, s, beta))
        # Whoever drops out before this has bought nothing.
        first = 1e-12 * np.minimum(t_, np.minimum(alpha_ / (r_ + 1), beta_ / (s_ + 1)))
        width = np.log(t_ / first)
        times = first * np.exp(width * NODES)
        weight = width * WEIGHTS * np.exp(np.log(s_) + np.log(times / beta_) - (s_ + 1) * np.log1p(times / beta_))
        times = np.concatenate([times, t_], axis=1)
        weight = np.concatenate([weight, np.exp(-s_ * np.log1p(t_ / beta_))], axis=1)
        each = np.exp(-r_ * np.log1p(times / alpha_))
        for x in range(counts):
            out[rows, x] = (weight * each).sum(axis=1)
            each = each * (r_ + x) / (x + 1) * times / (alpha_ + times)
        out[rows, 0] += -np.expm1(-s_ * np.log1p(first / beta_))[:, 0]
    return np.clip(out, 0.0, 1.0)


@F.pandas_udf(T.DoubleType())
def _ll_udf(x: pd.Series, t_x: pd.Series, t_cal: pd.Series, r: pd.Series, alpha: pd.Series,
            s: pd.Series, beta: pd.Series) -> pd.Series:
    return pd.Series(log_likelihood_np(x.to_numpy(float), t_x.to_numpy(float), t_cal.to_numpy(float),
                                       r.to_numpy(float), alpha.to_numpy(float),
                                       s.to_numpy(float), beta.to_numpy(float)))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _calibration_udf(t_cal: pd.Series, r: pd.Series, alpha: pd.Series, s: pd.Series,
                     beta: pd.Series) -> pd.Series:
    args = [v.to_numpy(float) for v in (t_cal, r, alpha, s, beta)]
    return pd.Series(list(repeat_probabilities_np(CALIBRATION_BINS, *args)))


def _param_cols(params):
    if isinstance(params, ParetoParams):
        return [F.lit(float(v)) for v in (params.r, params.alpha, params.s, params.beta)]
    return list(params)


def log_likelihood(params, x="x", t_x="t_x", t_cal="t_cal") -> Column:
    """Per-customer Pareto/NBD log-likelihood; ``params`` is a ParetoParams
    or four columns (r, alpha, s, beta)."""
    return _ll_udf(F.col(x), F.col(t_x), F.col(t_cal), *_param_cols(params))


def calibration_probabilities(params, t_cal="t_cal") -> Column:
    """Array of P(X(T) = x) for x = 0..6 per customer."""
    return _calibration_udf(F.col(t_cal), *_param_cols(params))
