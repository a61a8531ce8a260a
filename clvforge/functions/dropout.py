"""Expected purchases of customers whose dropout chance is Beta distributed.

A customer drops out after each purchase with a chance p ~ Beta(a, c), and makes
N purchases if it never does. Its expected purchases are the mean over p of
(1 - E[(1 - p)^N]) / p. The mean is integrated over ln(p / (1 - p)), where the
integrand is smooth at every scale, at a fixed number of points. Time and memory
therefore do not depend on the parameters, as those of a sum over N would.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions below are sent with each job, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PANELS, POINTS = 32, 16
_x, _w = np.polynomial.legendre.leggauss(POINTS)
NODES = ((np.arange(PANELS)[:, None] + (_x + 1) / 2) / PANELS).ravel()
WEIGHTS = np.tile(_w / 2 / PANELS, PANELS)
# Rows integrated together, the density's fall (in logs) at which it is left
# out, and the share of p's scale below which the integrand is constant.
ROWS = 256
FALL, FLAT = 90.0, 1e-11
# Up to this chance of staying, sums over purchases need few terms.
FEW_TERMS, TERMS = 0.5, 60


def _log_stay(s):
    """ln(1 - p) for p = 1 / (1 + exp(-s)); ln p is s more."""
    return np.minimum(-s, 0) - np.log1p(np.exp(-np.abs(s)))


def _log_density(s, a, c):
    """p^a (1 - p)^c in logs."""
    return a * s + (a + c) * _log_stay(s)


def _edge(a, c, end):
    """Where the density has fallen by FALL on the way from its mode to
    ``end``; ``end`` itself if it has not, or if the mode lies beyond."""
    mode = np.log(a) - np.log(c)
    top = _log_density(mode, a, c)
    near, far = mode, end.copy()
    for _ in range(16):
        middle = (near + far) / 2
        inside = top - _log_density(middle, a, c) < FALL
        near, far = np.where(inside, middle, near), np.where(inside, far, middle)
    reached = (top - _log_density(end, a, c) > FALL) & ((end < mode) == (end < 0))
    return np.where(reached, far, end), reached


def beta_mean(value, a, c, scale):
    """Mean of ``value(p, ln(1 - p), rows)`` over p ~ Beta(a, c) for arrays of
    a and c. ``value`` must be constant for p well below 1 / ``scale``."""
    a, c, scale = (np.asarray(v, dtype=float) for v in (a, c, scale))
    out = np.empty(len(a))
    for start in range(0, len(a), ROWS):
        rows = slice(start, start + ROWS)
        a_, c_ = a[rows, None], c[rows, None]
        low, low_cut = _edge(a_, c_, np.log(FLAT) - np.log(scale[rows, None] + c_ + 1))
        high, high_cut = _edge(a_, c_, np.log(a_ + 3) - np.log(FLAT))
        s = np.concatenate([low, low + (high - low) * NODES, high], axis=1)
        log_q = _log_stay(s)
        weight = a_ * s + (a_ + c_) * log_q
        top = weight.max(axis=1, keepdims=True)
        weight = np.exp(weight - top)
        weight[:, 1:-1] *= (high - low) * WEIGHTS
        # Beyond the ends the density is a plain power of p or 1 - p.
        weight[:, :1] = np.where(low_cut, 0, weight[:, :1] / a_)
        weight[:, -1:] = np.where(high_cut, 0, weight[:, -1:] / c_)
        values = value(np.exp(s + log_q), log_q, rows)
        out[rows] = (weight * values).sum(axis=1) / weight.sum(axis=1)
    return out


def expected_purchases(rho, w, a, c) -> np.ndarray:
    """For N negative binomial with shape ``rho`` and odds ``w`` (its mean is
    rho w)."""
    rho, w, a, c = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (rho, w, a, c)))
    w = np.maximum(w, 0)

    def value(p, _, rows):
        return -np.expm1(-rho[rows, None] * np.log1p(w[rows, None] * p)) / p

    return beta_mean(value, a, c, (rho + 1) * w)


def purchase_range(alive, rho, w, a, c, levels) -> tuple[np.ndarray, np.ndarray]:
    """For the number N of purchases of ``expected_purchases``, which happen
    with chance ``alive``: P(N >= 1), and for each level the smallest n with
    P(N <= n) at least that high.

    P(N >= n) is the chance that n - 1 purchases pass without dropout, times
    that of n purchases without any; both are stepped up from n = 1."""
    alive, rho, w, a, c = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(alive, rho, w, a, c))
    some = np.empty(len(alive))
    found = np.zeros((len(alive), len(levels)), dtype="i8")
    open_rows, n = np.arange(len(alive)), 0
    stay = np.ones(len(alive))
    log_each = -rho * np.log1p(w)
    below = np.exp(log_each)  # P(fewer than n + 1 purchases without dropout)
    while len(open_rows):
        more = alive[open_rows] * stay * np.clip(1 - below, 0, 1)  # P(N >= n + 1)
        if n == 0:
            some[:] = more
        short = 1 - more[:, None] < np.array(levels)
        found[open_rows] += short
        going = short.any(axis=1)
        open_rows, stay, log_each, below = open_rows[going], stay[going], log_each[going], below[going]
        n += 1
        a_, c_, rho_, w_ = (v[open_rows] for v in (a, c, rho, w))
        stay = stay * (c_ + n - 1) / (a_ + c_ + n - 1)
        log_each = log_each + np.log((rho_ + n - 1) / n * w_ / (1 + w_))
        below = below + np.exp(log_each)
    return some, found


def _tails(r, w, k):
    """P(N >= k j) for j = 1..TERMS and each of ``w``."""
    i = np.arange(k * TERMS)
    steps = np.log(r + i[:-1]) - np.log(i[1:]) + np.log(w)[:, None] - np.log1p(w)[:, None]
    first = -r * np.log1p(w)[:, None]
    each = np.exp(np.concatenate([first, first + np.cumsum(steps, axis=1)], axis=1))
    return np.clip(1 - np.cumsum(each, axis=1)[:, k - 1::k], 0, 1)


def new_customer_purchases(age, r, alpha, a, b, k: int) -> np.ndarray:
    """Expected repeat purchases of new customers within ``age`` days when
    only every k-th event of the timing process is a purchase."""
    age = np.asarray(age, dtype=float)
    out, later = np.zeros(len(age)), age > 0
    w = age[later] / alpha
    if k == 1:
        out[later] = expected_purchases(r, w, a, b)
        return out
    tails = _tails(r, w, k)
    turns = np.exp(2j * np.pi * np.arange(1, k) / k)

    def value(p, log_q, rows):
        own = w[rows, None]
        q = np.exp(log_q)
        few = np.zeros_like(p)
        for j in range(TERMS - 1, -1, -1):
            few = few * q + tails[rows, j, None]
        # With more terms: the sum over multiples of k is a mean over the k-th
        # roots of one. The root 1 is split off so that nothing cancels.
        log_q = np.maximum(log_q, np.log(FEW_TERMS))
        q, p = np.exp(log_q), np.maximum(-np.expm1(log_q), 1e-300)
        y = np.exp(log_q / k)
        even = [(log_q**n / d) * (1 - k**-n) for n, d in ((2, 24), (4, -2880), (6, 181440))]
        near = -np.expm1(sum(even) - log_q / 2 * (1 - 1 / k))
        exact = p * y / (q * k * np.maximum(-np.expm1(log_q / k), 1e-300))
        one = np.where(log_q > -0.2, near, 1 - exact)
        stay = -r * np.log1p(own * -np.expm1(log_q / k))
        many = (-np.expm1(stay) + one * np.exp(stay)) / p
        for turn in turns:
            at = y * turn
            many -= ((1 + own * (1 - at)) ** -r * at / (1 - at)).real / (q * k)
        return np.where(np.exp(log_q) <= FEW_TERMS * (1 + 1e-12), few, many)

    out[later] = beta_mean(value, np.full(len(w), a), np.full(len(w), b), (r + 1) * w)
    return out


@F.pandas_udf(T.DoubleType())
def expected_purchases_udf(rho: pd.Series, w: pd.Series, a: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(expected_purchases(rho, w, a, c))


def new_customer_purchases_udf(r: float, alpha: float, a: float, b: float, k: int):
    """``new_customer_purchases`` as a function of a column of ages."""
    @F.pandas_udf(T.DoubleType())
    def purchases(age: pd.Series) -> pd.Series:
        return pd.Series(new_customer_purchases(age, r, alpha, a, b, k))

    return purchases


def purchase_range_udf(levels: list[float]):
    """``purchase_range`` as a struct: ``any_order``, and ``counts`` by level."""
    @F.pandas_udf("any_order double, counts array<bigint>")
    def ranges(alive: pd.Series, rho: pd.Series, w: pd.Series, a: pd.Series, c: pd.Series) -> pd.DataFrame:
        some, counts = purchase_range(alive, rho, w, a, c, levels)
        return pd.DataFrame({"any_order": some, "counts": list(counts)})

    return ranges
