"""Fitted and corrected forecasts against direct sums at the reported parameters,
and reports, files and reconciliation beside them."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.functions.dropout import expected_purchases, new_customer_purchases
from clvforge.operators import cbs, eventlog
from clvforge.operators import models as M
from clvforge.plans import export_jobs, fit_jobs, model_jobs
from clvforge.sources import sinks
from clvforge.sources.tables import Tables
from compare import assert_same_rows
from conftest import duck


def purchases(rho, w, a, c):
    """Direct sum of NB(i; rho, w / (1 + w)) times sum over m < i of B(a, c + m) / B(a, c)."""
    i = np.arange(1, int((rho + 12 * math.sqrt(rho) + 60) * (1 + w)) + 10)
    log_weight = -rho * math.log1p(w) + np.cumsum(math.log(w / (1 + w)) + np.log(rho + i - 1) - np.log(i))
    stay = np.cumprod(np.concatenate([[1], (c + i[:-1] - 1) / (a + c + i[:-1] - 1)]))
    return float(np.sum(np.exp(log_weight) * np.cumsum(stay)))


def new_purchases(age, p):
    """Direct sum over j of B(a, b + j - 1) / B(a, b) times P(N >= k j)."""
    w = age / p.alpha
    i = np.arange(int((p.r + 12 * math.sqrt(p.r) + 60) * (1 + w)) + 50)
    steps = math.log(w / (1 + w)) + np.log(p.r + i[:-1]) - np.log(i[1:])
    each = np.exp(-p.r * math.log1p(w) + np.concatenate([[0], np.cumsum(steps)]))
    tails = np.cumsum(each[::-1])[::-1][p.k::p.k]
    j = np.arange(1, len(tails))
    return float(np.sum(tails * np.cumprod(np.concatenate([[1], (p.b + j - 1) / (p.a + p.b + j - 1)]))))


def alive(p, x, t_x, t):
    n, u = p.r + p.k * x, (t - t_x) / (p.alpha + t)
    s = sum(math.prod(n + i for i in range(j)) / math.factorial(j) * u**j for j in range(p.k))
    d = p.a / (p.b + x - 1) * ((p.alpha + t) / (p.alpha + t_x)) ** n if x else 0
    return s / (s + d)


def orders(p, x, t_x, t, h):
    return alive(p, x, t_x, t) * purchases(p.r + x, h / (p.k * p.alpha + t), p.a, p.b + x)


def spend(p, m, x):
    return p.p * (p.gamma + m * x) / (p.p * x + p.q - 1) if p.p * x + p.q > 1 else None


def reported(spark, path):
    """Fitted parameters and further values of a published report, by model."""
    found = {}
    for model, name, value in sinks.read_published(spark, path).collect():
        found.setdefault(model, {})[name] = value
    purchase = {n: found["purchase"][n] for n in ("r", "alpha", "a", "b")}
    params = M.PurchaseParams(**purchase, k=int(found["purchase"].get("k", 1)))
    return found, params, [M.SpendParams(*(found[s][n] for n in ("p", "q", "gamma"))) for s in ("spend", "spend_repeat") if s in found]


def test_expected_purchases_equal_direct_sums():
    rng = np.random.default_rng(3)
    for rho, w, a, c in 10 ** rng.uniform([-2, -3, -3, -3], [3, 2.5, 4, 4], (60, 4)):
        assert expected_purchases([rho], w, a, c)[0] == pytest.approx(purchases(rho, w, a, c), rel=1e-9)
    for k in (1, 2, 3, 12):
        for r, alpha, a, b in 10 ** rng.uniform([-1, -1, -2, -2], [2, 3, 3, 3], (10, 4)):
            p = M.PurchaseParams(r, alpha, a, b, k)
            assert new_customer_purchases([700], r, alpha, a, b, k)[0] == pytest.approx(new_purchases(700, p), rel=1e-8, abs=1e-10)


def test_parameters_at_their_bounds():
    ends = [(r, w, a, c) for r in (1e-10, 1e4) for w in (0, 1e-9, 5e12) for a in (1e-10, 1e4) for c in (1e-10, 1e4)]
    found = expected_purchases(*np.array(ends).T)
    assert np.isfinite(found).all() and (found >= 0).all()
    # With next to no dropout, all purchases happen.
    assert expected_purchases([1e4], 5e12, 1e-10, 1e4)[0] == pytest.approx(5e16, rel=1e-6)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_regular_buyers(spark, sf0001, k):
    p = M.PurchaseParams(0.6, 3.0, 2.0, 240.0, k)
    summary = {r["company_key"]: (r["x"], r["t_x"], r["t_cal"]) for r in model_jobs.company_cbs(spark, sf0001).collect()}
    rows = model_jobs.regular_expected_orders(spark, sf0001, p).collect()
    want = {key: orders(p, *s, 540) for key, s in summary.items()}
    together = sum(new_purchases(t + 540, p) - (new_purchases(t, p) if t else 0) for _, _, t in summary.values())
    factor = together / sum(want.values()) if k > 1 else 1
    assert len(rows) == len(summary)
    for key, x, expected, corrected in rows:
        assert x == summary[key][0] and expected == pytest.approx(want[key], rel=1e-9)
        assert corrected == pytest.approx(want[key] * factor, rel=1e-8)


def test_order_range(spark, sf0001):
    p = M.DEFAULT_PURCHASE
    summary = {r["company_key"]: (r["x"], r["t_x"], r["t_cal"]) for r in model_jobs.company_cbs(spark, sf0001).collect()}
    rows = model_jobs.company_order_range(spark, sf0001).collect()
    assert len(rows) == len(summary)
    for key, x, any_order, *counts in rows:
        t = summary[key][2]
        z, c, rho = 540 / (p.alpha + t + 540), p.b + x, p.r + x
        i = np.arange(3000 + 20 * x)
        each = np.exp(rho * math.log1p(-z) + np.concatenate([[0], np.cumsum(np.log(z) + np.log(rho + i[:-1]) - np.log(i[1:]))]))
        stay = np.cumprod(np.concatenate([[1], (c + i[:-1]) / (p.a + c + i[:-1])]))
        reach = alive(p, *summary[key]) * stay[:-1] * np.cumsum(each[::-1])[::-1][1:]  # P(N >= 1), P(N >= 2), ...
        assert any_order == pytest.approx(reach[0], rel=1e-9)
        assert sum(reach) == pytest.approx(orders(p, *summary[key], 540), rel=1e-6)
        for level, n in zip((0.1, 0.5, 0.9), counts):
            assert 1 - reach[n] >= level - 1e-9 and (n == 0 or 1 - reach[n - 1] < level + 1e-9)


def check_scores(rows, summary, p, s, old):
    """Model columns of a value table at the reported parameters."""
    for r in rows:
        x, t_x, t, m = summary[r[0]]
        expected = orders(p, x, t_x, t, 540)
        assert r["est_orders540"] == pytest.approx(expected, rel=1e-8)
        assert r["active"] == (pytest.approx(alive(p, x, t_x, t), rel=1e-8) if x else None)
        value = spend(s, m, x)
        assert r["clv540"] == (None if value is None else pytest.approx(expected * value, rel=1e-8))
        both = None not in (r["clv540"], r[old])
        assert r["clv_avg"] == (pytest.approx((r["clv540"] + float(r[old])) / 2) if both else None)


def with_spend(rows):
    return {r[0]: (r["x"], r["t_x"], r["t_cal"], max(float(r["sales"]) / r["x"], 0) if r["x"] else 0) for r in rows}


def test_company_clv_follows_from_its_report(spark, sf0001, scratch):
    rows = fit_jobs.company_clv_table(spark, sf0001, f"{scratch}/clv").collect()
    _, p, (s,) = reported(spark, f"{scratch}/clv/company_clv_parameters")
    check_scores(rows, with_spend(model_jobs.company_cbs(spark, sf0001).collect()), p, s, "clv540_old")
    assert sorted(map(str, rows)) == sorted(map(str, sinks.read_published(spark, f"{scratch}/clv/company_clv").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_businesses(spark, data_root, scratch, folder):
    rows = fit_jobs.registered_clv_table(spark, f"{data_root}/{folder}", f"{scratch}/registered-{folder}").collect()
    fixed = [(r["number"], r["companies"], r["transactions"], r["profit_to_date"], r["clv540_old"]) for r in rows]
    assert_same_rows(fixed, duck(f"{data_root}/{folder}").execute(fit_jobs.REGISTERED_COMPANY_FIXED_SQL).fetchall())
    found, _, _ = reported(spark, f"{scratch}/registered-{folder}/registered_company_clv_parameters")
    assert {"k", "r", "log_likelihood"} <= set(found["purchase"]) and "log_likelihood" in found["spend"]


def test_numbers_are_padded_and_blanks_left_out(spark):
    # Made-up registration numbers.
    cvrs = ["12345678", " 2345678", "02345678 ", "123456789", "  ", "", None, "DK 1"]
    dim = spark.createDataFrame(list(enumerate(cvrs)), "company_key long, cvr string")
    assert dict(map(tuple, fit_jobs.registered_numbers(dim).collect())) == {
        0: "12345678", 1: "02345678", 2: "02345678", 3: "123456789", 7: "0000DK 1"}


def test_backtest(spark, sf0001, scratch):
    rows = fit_jobs.clv_backtest(spark, sf0001, f"{scratch}/backtest").collect()
    fixed = [tuple(r)[:4] for r in rows]
    assert_same_rows(fixed, duck(sf0001).execute(fit_jobs.BACKTEST_FIXED_SQL).fetchall())
    found, p, spends = reported(spark, f"{scratch}/backtest/company_clv_backtest_report")
    summary = {r[0]: r for r in model_jobs.company_cbs_holdout(spark, sf0001).collect()}
    for r in rows:
        c = summary[r["company_key"]]
        x, expected = c["x"], orders(p, c["x"], c["t_x"], c["t_cal"], c["t_star"])
        assert r["expected_orders"] == pytest.approx(expected, rel=1e-8)
        for s, m, got in zip(spends, (max(float(c["sales"]) / x, 0) if x else 0, r["repeat_spend"]),
                             (r["expected_profit"], r["expected_profit_repeat"])):
            value = spend(s, m, x)
            assert got == (None if value is None else pytest.approx(expected * value, rel=1e-8))
    assert found["total"]["actual_profit"] == pytest.approx(float(sum(r["actual_profit"] for r in rows)))
    assert found["total"]["expected_profit"] == pytest.approx(sum(r["expected_profit"] or 0 for r in rows))


def test_comparison_file(spark, sf0001):
    lines = fit_jobs.cvr_clv_comparison_csv(spark, sf0001).orderBy("line_no").collect()
    rows = fit_jobs.cvr_clv_comparison_scored(spark, sf0001).collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(rows) + 2)) and lines[0]["line"] == fit_jobs.COMPARISON_HEADER

    def text(value):
        if value is None:
            return "NA"
        if isinstance(value, Decimal):
            return (f"{value:f}".rstrip("0").rstrip(".") if value % 1 else f"{value:.0f}").replace(".", ",")
        quoted = isinstance(value, str) and (value == "NA" or any(c in value for c in ';"\r\n'))
        return '"' + value.replace('"', '""') + '"' if quoted else str(value)

    fixed = sorted(";".join(text(r[c]) for c in ("cvr", "company_name", "rep_transactions", "sum_profit")) for r in rows)
    assert fixed == sorted(";".join(r["line"].rsplit(";", 5)[:1]) for r in lines[1:])
    total = sum(float(r["line"].rsplit(";", 5)[1].replace(",", ".")) for r in lines[1:])
    assert total == pytest.approx(sum(r["est_orders540"] for r in rows), rel=1e-13)


def test_reconciliation(spark):
    money = Decimal("1.50")
    exported = [(1, "a", 2, money, None), (1, "b", 2, money, money), (2, "a", 3, money, money), (None, "a", 4, money, money),
                (4, "a", 5, None, None)]
    rolled = [(1, money, None), (3, money, money), (4, None, money)]
    lines = spark.createDataFrame(exported, "company_key long, file_name string, line_no int,"
                                  " cltv_todate_profit decimal(18,2), cltv_togo540_profit decimal(18,2)")
    rollup = spark.createDataFrame(rolled, "company_key long, cltv_todate_profit decimal(28,2), cltv_togo540_profit decimal(28,2)")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in export_jobs.reconcile_exports(lines, rollup).collect()}
    assert got == {(1, "a", 2): ("same", money, money, None, None, None), (1, "b", 2): ("changed", money, money, money, None, None),
                   (2, "a", 3): ("export only", money, None, money, None, None),
                   (3, None, None): ("rollup only", None, money, None, money, None),
                   (4, "a", 5): ("changed", None, None, None, money, None)}


def test_reconciliation_reports_counts(spark, sf0001, scratch):
    rows = export_jobs.cltv_export_reconciliation(spark, sf0001, f"{scratch}/reconciliation")
    report = sinks.read_published(spark, f"{scratch}/reconciliation/cltv_export_reconciliation_report")
    assert dict(map(tuple, report.collect())) == dict(map(tuple, rows.groupBy("status").count().collect()))


def test_value_history_equals_jobs_on_what_was_loaded(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = model_jobs.company_value_history(spark, sf0001).cache()
    last = eventlog.company_event_log(t.order_fact, t.company_dim).agg(F.max("order_date")).first()[0]
    ends = [dt.date(y, m, d) for y in range(2016, 2026) for m, d in ((3, 31), (6, 30), (9, 30), (12, 31)) if dt.date(y, m, d) <= last]
    assert {r[0] for r in rows.select("snapshot").distinct().collect()} <= set(ends) and ends[-1] in {r["snapshot"] for r in rows.collect()}
    for end in (ends[3], ends[len(ends) // 2], ends[-1]):
        loaded = t.order_fact.where(F.col("loaded_at") < F.lit(end + dt.timedelta(days=1)))
        log = eventlog.company_event_log(loaded, t.company_dim).where(F.col("order_date") <= F.lit(end))
        want = model_jobs.score_summary(cbs.cbs(log, end), M.DEFAULT_PURCHASE, M.DEFAULT_SPEND).select(
            "company_key", F.col("rep_transactions") + 1, "active", "est_orders540", "sum_profit", "clv540")
        assert_same_rows([tuple(r) for r in rows.where(F.col("snapshot") == F.lit(end)).drop("snapshot").collect()],
                         [tuple(r) for r in want.collect()])
