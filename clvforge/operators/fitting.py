"""Maximum-likelihood fits as distributed aggregations.

A likelihood evaluation is one Spark aggregate over the kept summary: every
candidate parameter vector becomes one ``sum`` column of the same aggregate,
so a single pass over the data scores a whole finite-difference stencil (and,
for the purchase models, all Erlang orders ``k`` at once). Only the totals -
one number per candidate - reach the driver, where a small bounded
Levenberg-Marquardt search in log-parameter space proposes the next point.

Terms that depend on ``x`` alone (the log-gamma and log-beta parts) are
totalled from a histogram of ``x``. Its size is bounded by the number of
calendar days in the history (``x`` counts distinct purchase days), so it is a
small, fixed-size table however many customers there are.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.functions.special import lbeta_np, lgamma_np
from clvforge.operators import models as M
from clvforge.session import keep

UPPER = M.CAP
LOWER = 1e-10
MAX_HISTOGRAM = 2_000_000


@dataclass
class FitResult:
    names: tuple
    values: tuple
    log_likelihood: float
    converged: bool
    passes: int
    key: object = None
    at_bound: list = field(default_factory=list)

    def as_dict(self) -> dict:
        return dict(zip(self.names, self.values))


def _stencil(n: int, h: float):
    offsets = [np.zeros(n)]
    for i in range(n):
        for sign in (1.0, -1.0):
            e = np.zeros(n)
            e[i] = sign * h
            offsets.append(e)
    for i in range(n):
        for j in range(i + 1, n):
            e = np.zeros(n)
            e[i] = h
            e[j] = h
            offsets.append(e)
    return offsets


def _derivatives(values, n: int, h: float):
    f0 = values[0]
    g = np.zeros(n)
    H = np.zeros((n, n))
    plus = {}
    for i in range(n):
        fp, fm = values[1 + 2 * i], values[2 + 2 * i]
        plus[i] = fp
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    idx = 1 + 2 * n
    for i in range(n):
        for j in range(i + 1, n):
            H[i, j] = H[j, i] = (values[idx] - plus[i] - plus[j] + f0) / (h * h)
            idx += 1
    return f0, g, H


@dataclass
class _State:
    u: np.ndarray
    f: float = -math.inf
    g: np.ndarray | None = None
    H: np.ndarray | None = None
    lam: float = 1e-3
    trial: np.ndarray | None = None
    done: bool = False
    converged: bool = False
    small_steps: int = 0


def maximize(evaluate, starts: dict, n: int, lower: float = math.log(LOWER),
             upper: float = math.log(UPPER), h: float = 1e-4, max_passes: int = 120,
             gain_limit: float = 1e-5) -> dict:
    """Maximise several objectives over box-bounded log-parameters together.

    ``evaluate`` takes a list of ``(key, u)`` pairs and returns their values
    from one distributed pass. ``starts`` maps each key to its start vector.
    A search ends when two steps in a row gain less than ``gain_limit``,
    however large the objective. Returns ``{key: (u, f, converged, passes)}``;
    a search still under way after ``max_passes`` has not converged.
    """
    offsets = _stencil(n, h)
    states = {key: _State(u=np.clip(np.asarray(u0, float), lower, upper)) for key, u0 in starts.items()}
    for s in states.values():
        s.trial = s.u.copy()
    passes = 0
    while passes < max_passes:
        active = [k for k, s in states.items() if not s.done]
        if not active:
            break
        batch = [(k, states[k].trial + off) for k in active for off in offsets]
        values = evaluate(batch)
        passes += 1
        for i, key in enumerate(active):
            s = states[key]
            vals = [v if v is not None and math.isfinite(v) else -math.inf
                    for v in values[i * len(offsets):(i + 1) * len(offsets)]]
            f_new = vals[0]
            if f_new > s.f or s.g is None:
                if not all(math.isfinite(v) for v in vals):
                    s.lam *= 8.0
                    if s.g is None:
                        s.done = True
                        continue
                else:
                    gain = f_new - s.f if s.g is not None else math.inf
                    f0, g, H = _derivatives(vals, n, h)
                    s.u, s.f, s.g, s.H = s.trial.copy(), f0, g, H
                    s.lam = max(s.lam / 4.0, 1e-10)
                    s.small_steps = s.small_steps + 1 if gain < gain_limit else 0
                    if s.small_steps >= 2 or _projected_gradient(s.u, g, lower, upper) < 1e-7:
                        s.done = s.converged = True
                        continue
            else:
                s.lam *= 8.0
                if s.lam > 1e12:
                    s.done = s.converged = True
                    continue
            s.trial = _step(s, lower, upper)
            if np.allclose(s.trial, s.u, rtol=0, atol=1e-12):
                s.done = s.converged = True
    return {k: (s.u, s.f, s.converged, passes) for k, s in states.items()}


def _projected_gradient(u, g, lower, upper) -> float:
    pg = g.copy()
    pg[(u <= lower + 1e-12) & (g < 0)] = 0.0
    pg[(u >= upper - 1e-12) & (g > 0)] = 0.0
    return float(np.max(np.abs(pg))) if len(pg) else 0.0


def _step(s: _State, lower, upper) -> np.ndarray:
    u, g, H = s.u, s.g, s.H
    free = ~(((u <= lower + 1e-12) & (g < 0)) | ((u >= upper - 1e-12) & (g > 0)))
    step = np.zeros_like(u)
    if free.any():
        A = -H[np.ix_(free, free)]
        gf = g[free]
        scale = np.maximum(np.abs(np.diag(A)), 1e-8)
        lam = s.lam
        for _ in range(60):
            try:
                K = A + lam * np.diag(scale)
                np.linalg.cholesky(K)
                step[free] = np.linalg.solve(K, gf)
                break
            except np.linalg.LinAlgError:
                lam = max(lam * 8.0, 1e-6)
        s.lam = lam
        # Keep single steps moderate in log space.
        biggest = np.max(np.abs(step))
        if biggest > 5.0:
            step *= 5.0 / biggest
    return np.clip(u + step, lower, upper)


def _at_bound(names, values) -> list:
    return [name for name, v in zip(names, values) if v >= UPPER * (1 - 1e-9)]


# ----------------------------------------------------------------- purchase models

PURCHASE_NAMES = ("r", "alpha", "a", "b")
PURCHASE_START = (1.0, 3.0, 1.0, 3.0)


@dataclass
class PurchaseData:
    """Everything a BG/CNBD-k likelihood needs: weighted ``(x, t_x, t_cal)``
    patterns (kept), a histogram of ``x``, the customer count and total litt."""
    patterns: DataFrame
    xs: np.ndarray
    counts: np.ndarray
    customers: float
    litt_total: float


def _spread(df: DataFrame) -> DataFrame:
    """Spread a kept fitting table over all cores: each pass multiplies every
    row by the number of candidates, so the work is CPU-bound, while the
    table itself is small in bytes and would otherwise land in few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def purchase_data(summary: DataFrame) -> PurchaseData:
    patterns = keep(_spread(summary.groupBy("x", "t_x", "t_cal")
                            .agg(F.count(F.lit(1)).cast("double").alias("w"))))
    hist = (patterns.groupBy("x").agg(F.sum("w").alias("c"))
            .orderBy("x").limit(MAX_HISTOGRAM + 1).collect())
    if len(hist) > MAX_HISTOGRAM:
        raise ValueError("histogram of x is larger than expected for day-level summaries")
    litt_total = summary.agg(F.sum("litt")).first()[0] or 0.0
    xs = np.array([float(row["x"]) for row in hist])
    counts = np.array([float(row["c"]) for row in hist])
    return PurchaseData(patterns, xs, counts, float(counts.sum()), float(litt_total))


def purchase_total(data: PurchaseData, params: M.PurchaseParams, dropout_at_first: bool,
                   row_total: float) -> float:
    """Complete the total log-likelihood from the per-row sum and the x histogram."""
    r, alpha, a, b, k = params.r, params.alpha, params.a, params.b, params.k
    delta = 1.0 if dropout_at_first else 0.0
    xs, c = data.xs, data.counts
    x_terms = (-xs * math.lgamma(k) + lbeta_np(a, b + xs + delta) + lgamma_np(r + k * xs))
    constant = data.customers * (-(math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
                                 + r * math.log(alpha) - math.lgamma(r))
    return float(row_total + np.dot(c, x_terms) + constant + (k - 1) * data.litt_total)


MAX_K = 12


def _sql_double(value: float) -> str:
    return repr(float(value)) + "D"


def _candidate_array(rows: list[tuple], names: tuple) -> str:
    """Candidate parameter vectors as one SQL array-of-struct literal."""
    structs = []
    for i, row in enumerate(rows):
        fields = ", ".join(f"'{n}', {_sql_double(v)}" for n, v in zip(names, row))
        structs.append(f"named_struct('id', {i}, {fields})")
    return f"array({', '.join(structs)})"


def _candidates(rows: list[tuple], names: tuple):
    """Candidate parameter vectors exploded next to each data row.

    They are written as one array-of-struct literal (a single expression sent
    to the JVM), so one aggregate scores every candidate, grouped by candidate
    id. The array is passed to generated code by reference, so later passes
    with new values reuse the compiled code.
    """
    return F.expr(f"explode({_candidate_array(rows, names)})").alias("p")


def _view(df: DataFrame) -> str:
    """Register a kept fitting table under a unique temporary view name."""
    name = f"clvforge_fit_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    return name


def _s_sum_sql(max_k: int = MAX_K) -> str:
    """S = sum_{j<k} (n)_j / j! u^j written out term by term for k up to
    ``max_k``; terms beyond the row's k are masked. Each term is the previous
    one times (n + j - 1) / j * u, so generated code shares the products."""
    terms, term = [], "1.0D"
    for j in range(1, max_k):
        term = f"({term} * (n + {j - 1}.0D) / {j}.0D * u)"
        terms.append(f"CASE WHEN k > {j}.5D THEN {term} ELSE 0.0D END")
    return "(1.0D + " + " + ".join(terms) + ")"


_PURCHASE_PASS = """
SELECT id, sum(v) AS v FROM (
  SELECT id, w * (CASE WHEN has_d THEN greatest(log_s, log_d) + log1p(exp(-abs(log_s - log_d)))
                       ELSE log_s END - n * lat) AS v
  FROM (
    SELECT id, w, n, lat,
           ln(""" + _s_sum_sql() + """) AS log_s,
           ln(a) - ln(b + xd + ({delta} - 1.0D)) + n * (lat - ltx) AS log_d,
           (xd + {delta}) > 0 AS has_d
    FROM (
      SELECT p.id AS id, w, CAST(x AS DOUBLE) AS xd, p.k AS k, p.a AS a, p.b AS b,
             p.r + p.k * CAST(x AS DOUBLE) AS n,
             (CAST(t_cal AS DOUBLE) - CAST(t_x AS DOUBLE)) / (p.alpha + CAST(t_cal AS DOUBLE)) AS u,
             ln(p.alpha + CAST(t_cal AS DOUBLE)) AS lat,
             ln(p.alpha + CAST(t_x AS DOUBLE)) AS ltx
      FROM {view} LATERAL VIEW explode({candidates}) c AS p
    )
  )
) GROUP BY id"""


def purchase_evaluator(data: PurchaseData, dropout_at_first: bool):
    """One distributed pass per call: the total log-likelihood of every
    ``(k, log-parameters)`` candidate, written as one SQL statement over the
    kept patterns (one call into the JVM per pass)."""
    spark = data.patterns.sparkSession
    view = _view(data.patterns)
    delta = "1.0D" if dropout_at_first else "0.0D"

    def evaluate(batch):
        rows = []
        params = []
        for k, u in batch:
            r, alpha, a, b = (float(v) for v in np.exp(u))
            params.append(M.PurchaseParams(r, alpha, a, b, int(k)))
            rows.append((float(k), r, alpha, a, b))
        sql = _PURCHASE_PASS.format(delta=delta, view=view,
                                    candidates=_candidate_array(rows, ("k", "r", "alpha", "a", "b")))
        sums = dict(spark.sql(sql).collect())
        out = []
        for i, p in enumerate(params):
            v = sums.get(i)
            ok = v is not None and math.isfinite(v)
            out.append(purchase_total(data, p, dropout_at_first, v) if ok else None)
        return out
    return evaluate


def fit_purchase(data: PurchaseData, ks=range(1, 13), dropout_at_first: bool = False,
                 max_passes: int = 120) -> list[FitResult]:
    """Fit the (M)BG/CNBD-k model for each ``k``; one result per k."""
    evaluate = purchase_evaluator(data, dropout_at_first)
    starts = {int(k): np.log(PURCHASE_START) for k in ks}
    found = maximize(evaluate, starts, 4, max_passes=max_passes)
    keys = sorted(found)
    values = {k: tuple(float(min(v, UPPER)) for v in np.exp(found[k][0])) for k in keys}
    # Report every total recomputed at exactly the returned values, in one pass.
    totals = evaluate([(k, np.log(values[k])) for k in keys])
    results = []
    for k, total in zip(keys, totals):
        _, f, converged, passes = found[k]
        results.append(FitResult(PURCHASE_NAMES, values[k], total if total is not None else f,
                                 converged, passes, key=k, at_bound=_at_bound(PURCHASE_NAMES, values[k])))
    return results


def best_fit(results: list[FitResult]) -> FitResult:
    return max(results, key=lambda res: res.log_likelihood)


# -------------------------------------------------------------------- spend model

SPEND_NAMES = ("p", "q", "gamma")
SPEND_START = (1.0, 1.0, 1.0)


@dataclass
class SpendData:
    rows: DataFrame
    xs: np.ndarray
    counts: np.ndarray
    n: float
    mean_m: float = 1.0


def spend_data(average_spend: DataFrame) -> SpendData:
    rows = keep(_spread(average_spend.where((F.col("x") > 0) & (F.col("m") > 0))
                        .groupBy("x", "m").agg(F.count(F.lit(1)).cast("double").alias("w"))))
    hist = rows.groupBy("x").agg(F.sum("w").alias("c")).orderBy("x").limit(MAX_HISTOGRAM + 1).collect()
    if len(hist) > MAX_HISTOGRAM:
        raise ValueError("histogram of x is larger than expected for day-level summaries")
    xs = np.array([float(r["x"]) for r in hist])
    counts = np.array([float(r["c"]) for r in hist])
    total_m = rows.agg(F.sum(F.col("w") * F.col("m"))).first()[0] or 0.0
    n = float(counts.sum())
    return SpendData(rows, xs, counts, n, total_m / n if n else 1.0)


def spend_total(data: SpendData, p: float, q: float, g: float, row_total: float) -> float:
    px = p * data.xs
    x_terms = lgamma_np(px + q) - lgamma_np(px)
    return float(row_total + np.dot(data.counts, x_terms)
                 + data.n * (q * math.log(g) - math.lgamma(q)))


_SPEND_PASS = """
SELECT p.id AS id,
       sum(w * ((p.p * CAST(x AS DOUBLE) - 1.0D) * ln(m) + p.p * CAST(x AS DOUBLE) * ln(CAST(x AS DOUBLE))
                - (p.p * CAST(x AS DOUBLE) + p.q) * ln(p.gamma + m * CAST(x AS DOUBLE)))) AS v
FROM {view} LATERAL VIEW explode({candidates}) c AS p
GROUP BY p.id"""


def spend_evaluator(data: SpendData):
    """Total Gamma-Gamma log-likelihood of each candidate, one SQL pass per call."""
    spark = data.rows.sparkSession
    view = _view(data.rows)

    def evaluate(batch):
        rows = [tuple(float(v) for v in np.exp(u)) for _, u in batch]
        if data.n == 0:
            return [0.0 for _ in batch]
        sql = _SPEND_PASS.format(view=view, candidates=_candidate_array(rows, SPEND_NAMES))
        sums = dict(spark.sql(sql).collect())
        out = []
        for i, prm in enumerate(rows):
            v = sums.get(i)
            out.append(spend_total(data, *prm, v) if v is not None and math.isfinite(v) else None)
        return out
    return evaluate


def fit_spend(data: SpendData, max_passes: int = 120) -> FitResult:
    evaluate = spend_evaluator(data)
    # Start where the population mean spend p gamma / (q - 1) equals the
    # observed mean, with p = 1 and q = 2.
    start = (1.0, 2.0, min(max(data.mean_m, 1e-6), UPPER))
    found = maximize(evaluate, {"spend": np.log(start)}, 3, max_passes=max_passes)
    u, f, converged, passes = found["spend"]
    values = tuple(float(min(v, UPPER)) for v in np.exp(u))
    total = evaluate([("spend", np.log(values))])[0]
    return FitResult(SPEND_NAMES, values, total if total is not None else f, converged, passes,
                     key="spend", at_bound=_at_bound(SPEND_NAMES, values))


# ---------------------------------------------------------------- Pareto/NBD

PARETO_NAMES = ("r", "alpha", "s", "beta")
PARETO_START = (1.0, 1.0, 1.0, 1.0)


def pareto_evaluator(data: PurchaseData):
    from clvforge.operators import pareto as P

    part = P.log_likelihood([F.col("p.r"), F.col("p.alpha"), F.col("p.s"), F.col("p.beta")])

    def evaluate(batch):
        rows = [tuple(float(v) for v in np.exp(u)) for _, u in batch]
        exploded = data.patterns.select("x", "t_x", "t_cal", "w", _candidates(rows, PARETO_NAMES))
        sums = dict(exploded.groupBy(F.col("p.id").alias("id"))
                    .agg(F.sum(F.col("w") * part).alias("v")).collect())
        return [sums.get(i) if sums.get(i) is not None and math.isfinite(sums.get(i)) else None
                for i in range(len(rows))]
    return evaluate


def fit_pareto(data: PurchaseData, max_passes: int = 120) -> FitResult:
    """Maximum-likelihood Pareto/NBD parameters over the kept patterns."""
    evaluate = pareto_evaluator(data)
    found = maximize(evaluate, {"pnbd": np.log(PARETO_START)}, 4, max_passes=max_passes)
    u, f, converged, passes = found["pnbd"]
    values = tuple(float(min(v, UPPER)) for v in np.exp(u))
    total = evaluate([("pnbd", np.log(values))])[0]
    return FitResult(PARETO_NAMES, values, total if total is not None else f, converged, passes,
                     key="pnbd", at_bound=_at_bound(PARETO_NAMES, values))
