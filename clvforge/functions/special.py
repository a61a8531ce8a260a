"""Special functions as Spark column expressions and as NumPy functions.

Spark SQL has no log-gamma, so it is built here from ``log`` and arithmetic:
the argument is shifted up to at least 10 with the recurrence
lnG(z) = lnG(z + 10) - ln(z (z + 1) ... (z + 9)), and the Stirling series is
summed there. Absolute error stays below 1e-13 for all positive arguments, and
everything runs inside whole-stage code generation.

The NumPy twins evaluate the same terms on the driver for small parameter-only
tables (for example a histogram of purchase counts).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
SHIFT = 10

# Stirling series coefficients B_2k / (2k (2k - 1)) for 1/z, 1/z^3, ..., 1/z^11.
STIRLING_COEFFICIENTS = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0,
                         1.0 / 1188.0, -691.0 / 360360.0)


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _stirling(z: Column) -> Column:
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = F.lit(STIRLING_COEFFICIENTS[-1])
    for coefficient in reversed(STIRLING_COEFFICIENTS[:-1]):
        series = series * inv2 + F.lit(coefficient)
    return (z - 0.5) * F.log(z) - z + F.lit(HALF_LOG_2PI) + series * inv


def lgamma(value) -> Column:
    """ln Gamma(z) for z > 0 as a column expression."""
    z = _col(value).cast("double")
    product = z
    for i in range(1, SHIFT):
        product = product * (z + float(i))
    return F.when(z >= SHIFT, _stirling(z)).otherwise(_stirling(z + float(SHIFT)) - F.log(product))


def lbeta(a, b) -> Column:
    """ln B(a, b) for positive a and b."""
    a, b = _col(a), _col(b)
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def log_add_exp(x: Column, y: Column) -> Column:
    """ln(e^x + e^y) without overflow."""
    return F.greatest(x, y) + F.log1p(F.exp(-F.abs(x - y)))


def lgamma_np(z) -> np.ndarray:
    """ln Gamma(z) for positive z, vectorised, same method as ``lgamma``."""
    z = np.asarray(z, dtype=float)
    small = z < SHIFT
    shifted = np.where(small, z + SHIFT, z)
    inv = 1.0 / shifted
    inv2 = inv * inv
    series = np.full_like(shifted, STIRLING_COEFFICIENTS[-1])
    for coefficient in reversed(STIRLING_COEFFICIENTS[:-1]):
        series = series * inv2 + coefficient
    value = (shifted - 0.5) * np.log(shifted) - shifted + HALF_LOG_2PI + series * inv
    if np.any(small):
        product = np.ones_like(z)
        for i in range(SHIFT):
            product = product * np.where(small, z + i, 1.0)
        value = value - np.where(small, np.log(product), 0.0)
    return value


def lbeta_np(a, b) -> np.ndarray:
    return lgamma_np(a) + lgamma_np(b) - lgamma_np(np.asarray(a) + np.asarray(b))


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t distribution, by bisection on its CDF.

    The CDF uses the regularised incomplete beta function evaluated with a
    continued fraction (Lentz's method), so no external library is needed.
    """
    if df <= 0:
        raise ValueError("degrees of freedom must be positive")
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def student_t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * regularized_incomplete_beta(x, df / 2.0, 0.5)
    return 1.0 - tail if t > 0 else tail


def regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(x, a, b) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(1.0 - x, b, a) / b


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    result = d
    for m in range(1, 500):
        m2 = 2 * m
        numerator = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + numerator * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + numerator / c
        c = c if abs(c) > tiny else tiny
        result *= d * c
        numerator = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + numerator * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + numerator / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        result *= step
        if abs(step - 1.0) < 1e-15:
            break
    return result
