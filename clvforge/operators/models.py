"""Customer-base model formulas as Spark column expressions.

The BG/CNBD-k family covers three models with one set of formulas:
``dropout_at_first = False`` is BG/CNBD-k (BG/NBD when ``k = 1``) and
``dropout_at_first = True`` is MBG/CNBD-k, where a customer may also drop out
right after the first purchase. Purchase gaps are Erlang-k with a
Gamma(r, alpha) rate; the chance of dropping out after a purchase is
Beta(a, b). Gamma-Gamma is the spend model.

All terms are evaluated in log space where they could overflow, so frequent
buyers who went quiet long ago get a probability near 0 rather than an error.
Every scorer is a projection without a shuffle, and the parameters enter the
plan as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.functions.dropout import expected_purchases_udf, new_customer_purchases_udf, purchase_range_udf
from clvforge.functions.special import lbeta, lgamma, log_add_exp

CAP = 10000.0


@dataclass(frozen=True)
class PurchaseParams:
    """Parameters of the BG/CNBD-k family (``k = 1`` is BG/NBD)."""
    r: float
    alpha: float
    a: float
    b: float
    k: int = 1

    def as_dict(self) -> dict:
        return {"k": self.k, "r": self.r, "alpha": self.alpha, "a": self.a, "b": self.b}


@dataclass(frozen=True)
class SpendParams:
    """Gamma-Gamma spend parameters."""
    p: float
    q: float
    gamma: float


@dataclass(frozen=True)
class ParetoParams:
    """Pareto/NBD parameters: purchase rate Gamma(r, alpha), dropout rate Gamma(s, beta)."""
    r: float
    alpha: float
    s: float
    beta: float


# Frozen parameters used by the fixed-parameter jobs and as defaults.
DEFAULT_PURCHASE = PurchaseParams(r=0.8, alpha=40.0, a=0.7, b=2.5, k=1)
REGULAR_PURCHASE = PurchaseParams(r=0.6, alpha=3.0, a=2.0, b=240.0, k=2)
DEFAULT_SPEND = SpendParams(p=3.0, q=4.0, gamma=100.0)
DEFAULT_PARETO = ParetoParams(r=0.8, alpha=40.0, s=0.7, beta=60.0)


def _d(col) -> Column:
    return (col if isinstance(col, Column) else F.col(col)).cast("double")


def _log_s(n: Column, u: Column, k: int) -> Column:
    """ln S with S = sum_{j<k} (n)_j / j! u^j; S >= 1."""
    term = F.lit(1.0)
    total = F.lit(1.0)
    for j in range(1, k):
        term = term * (n + float(j - 1)) / float(j) * u
        total = total + term
    return F.log(total)


def _parts(params: PurchaseParams, dropout_at_first: bool, x="x", t_x="t_x", t_cal="t_cal"):
    x, t_x, T = _d(x), _d(t_x), _d(t_cal)
    r, alpha, a, b, k = params.r, params.alpha, params.a, params.b, params.k
    delta = 1.0 if dropout_at_first else 0.0
    n = F.lit(r) + F.lit(float(k)) * x
    u = (T - t_x) / (F.lit(alpha) + T)
    log_s = _log_s(n, u, k)
    log_ratio = F.log(F.lit(alpha) + T) - F.log(F.lit(alpha) + t_x)
    has_d = (x + delta) > 0
    # b + x + delta - 1 > 0 whenever has_d holds, since b > 0.
    log_d = F.lit(math.log(a)) - F.log(F.lit(b) + x + (delta - 1.0)) + n * log_ratio
    return x, t_x, T, n, log_s, log_d, has_d


def log_likelihood(params: PurchaseParams, dropout_at_first: bool = False,
                   x="x", t_x="t_x", t_cal="t_cal", litt="litt") -> Column:
    """Per-customer log-likelihood of the BG/CNBD-k (or MBG/CNBD-k) model."""
    x, t_x, T, n, log_s, log_d, has_d = _parts(params, dropout_at_first, x, t_x, t_cal)
    r, alpha, a, b, k = params.r, params.alpha, params.a, params.b, params.k
    delta = 1.0 if dropout_at_first else 0.0
    log_sum = F.when(has_d, log_add_exp(log_s, log_d)).otherwise(log_s)
    ll = (F.lit(float(k - 1)) * _d(litt)
          - x * F.lit(math.lgamma(k))
          + lbeta(F.lit(a), F.lit(b) + x + delta) - F.lit(_lbeta(a, b))
          + F.lit(r * math.log(alpha) - math.lgamma(r))
          + lgamma(n) - n * F.log(F.lit(alpha) + T) + log_sum)
    return ll


def likelihood_row_part(params: PurchaseParams, dropout_at_first: bool = False,
                        x="x", t_x="t_x", t_cal="t_cal") -> Column:
    """The terms of ``log_likelihood`` that depend on recency and age:
    -n ln(alpha + T) + ln(S + D). The remaining terms depend on ``x`` alone
    (or are constants) and can be totalled from a histogram of ``x``."""
    x_, _, T, n, log_s, log_d, has_d = _parts(params, dropout_at_first, x, t_x, t_cal)
    log_sum = F.when(has_d, log_add_exp(log_s, log_d)).otherwise(log_s)
    return log_sum - n * F.log(F.lit(params.alpha) + T)


def _lbeta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def p_alive(params: PurchaseParams, dropout_at_first: bool = False,
            x="x", t_x="t_x", t_cal="t_cal") -> Column:
    """P(still active) = S / (S + D), in [0, 1]."""
    _, _, _, _, log_s, log_d, has_d = _parts(params, dropout_at_first, x, t_x, t_cal)
    return F.when(has_d, F.lit(1.0) / (F.lit(1.0) + F.exp(log_d - log_s))).otherwise(F.lit(1.0))


def expected_orders(params: PurchaseParams, horizon, dropout_at_first: bool = False,
                    x="x", t_x="t_x", t_cal="t_cal") -> Column:
    """Expected purchase days in the next ``horizon`` days (a number or column).

    P(alive) times the mean, over the chance p ~ Beta(a, b + x + delta) of
    dropping out after a purchase, of the purchases until then. Without
    dropout, their number would be negative binomial with shape r + x and mean
    (r + x) h / (k alpha + T); see ``functions.dropout``.
    """
    x_, T = _d(x), _d(t_cal)
    h = _d(horizon if isinstance(horizon, Column) else F.lit(float(horizon)))
    delta = 1.0 if dropout_at_first else 0.0
    odds = h / (F.lit(params.k * params.alpha) + T)
    purchases = expected_purchases_udf(F.lit(params.r) + x_, odds, F.lit(params.a), F.lit(params.b + delta) + x_)
    return F.when(h > 0, p_alive(params, dropout_at_first, x, t_x, t_cal) * purchases).otherwise(F.lit(0.0))


def order_range(params: PurchaseParams, horizon: float, levels: list[float], x="x", t_x="t_x", t_cal="t_cal") -> Column:
    """The chance of any purchase day within ``horizon`` days (``any_order``),
    and the number of purchase days that is not exceeded with the chance of
    each level (``counts``)."""
    odds = F.lit(float(horizon)) / (F.lit(params.k * params.alpha) + _d(t_cal))
    return purchase_range_udf(levels)(p_alive(params, False, x, t_x, t_cal), F.lit(params.r) + _d(x), odds, F.lit(params.a),
                                      F.lit(params.b) + _d(x))


def expected_repeats_by_age(params: PurchaseParams, age, dropout_at_first: bool = False) -> Column:
    """Unconditional expected repeat purchases by age ``t`` of a new customer
    (k = 1); 0 for t <= 0."""
    t = _d(age if isinstance(age, Column) else F.lit(float(age)))
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    delta = 1.0 if dropout_at_first else 0.0
    scale = math.exp(_lbeta(a, b + delta) - _lbeta(a, b))
    purchases = expected_purchases_udf(F.lit(r), t / F.lit(alpha), F.lit(a), F.lit(b + delta))
    return F.when(t > 0, F.lit(scale) * purchases).otherwise(F.lit(0.0))


def corrected_orders(scored: DataFrame, params: PurchaseParams, horizon) -> DataFrame:
    """``scored`` (with ``t_cal`` and ``expected_orders``) and a column
    ``corrected_orders``.

    For k > 1 the expectation per company is approximate. One factor for all
    companies makes it add up to what the model expects of them together: the
    repeat purchases of new companies by age T + h, less those by age T. Both
    depend on the age alone, so they are worked out once per age in days."""
    if params.k == 1:
        return scored.withColumn("corrected_orders", F.col("expected_orders"))
    h = _d(horizon if isinstance(horizon, Column) else F.lit(float(horizon)))
    ages = (scored.select(_d("t_cal").alias("age"), h.alias("h"), "expected_orders").groupBy("age", "h")
            .agg(F.count("*").alias("n"), F.sum("expected_orders").alias("expected")))
    purchases = new_customer_purchases_udf(params.r, params.alpha, params.a, params.b, params.k)
    growth = purchases(F.col("age") + F.col("h")) - purchases(F.col("age"))
    expected, together = ages.agg(F.sum("expected"), F.sum(F.col("n") * growth)).first()
    factor = together / expected if expected else 1.0
    return scored.withColumn("corrected_orders", F.col("expected_orders") * F.lit(factor))


def spend_expected_value(params: SpendParams, m="m", x="x") -> Column:
    """Expected profit per future purchase, shrunk from ``m`` towards the
    population mean p gamma / (q - 1); null when p x + q - 1 <= 0."""
    m_, x_ = _d(m), _d(x)
    denom = F.lit(params.p) * x_ + F.lit(params.q - 1.0)
    return F.when(denom > 0, F.lit(params.p) * (F.lit(params.gamma) + m_ * x_) / denom)


def spend_log_likelihood(params: SpendParams, m="m", x="x") -> Column:
    """Gamma-Gamma log-likelihood of one customer with x > 0 and m > 0."""
    m_, x_ = _d(m), _d(x)
    p, q, g = params.p, params.q, params.gamma
    px = F.lit(p) * x_
    return (lgamma(px + q) - lgamma(px) - F.lit(math.lgamma(q)) + F.lit(q * math.log(g))
            + (px - 1.0) * F.log(m_) + px * F.log(x_) - (px + q) * F.log(F.lit(g) + m_ * x_))
