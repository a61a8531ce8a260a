"""Weekly tracking, sampled timing patterns, frequency calibration and
approximate counts, each checked against a direct computation."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.operators import diagnostics as G
from clvforge.operators import models as M
from clvforge.plans import export_jobs, model_jobs, pareto_jobs

from conftest import duck

START = dt.date(2020, 1, 6)


@pytest.fixture(scope="module")
def log_rows():
    rng = np.random.default_rng(11)
    rows = []
    for company in range(1, 41):
        first = int(rng.integers(0, 120))
        days = {first} | {first + int(g) for g in rng.integers(1, 200, int(rng.integers(0, 8)))}
        for d in sorted(days):
            rows.append((company, START + dt.timedelta(days=d), Decimal("10.00")))
    # Odd rows: the same day twice, a null profit, and a one-day company on the last day.
    rows.append((1, rows[0][1], Decimal("5.00")))
    rows.append((2, START + dt.timedelta(days=150), None))
    rows.append((99, START + dt.timedelta(days=330), Decimal("1.00")))
    return rows


@pytest.fixture(scope="module")
def log(spark, log_rows):
    return spark.createDataFrame(log_rows, "company_key long, order_date date, profit decimal(18,2)")


def _brute_weeks(log_rows):
    start = min(d for _, d, _ in log_rows)
    end = max(d for _, d, _ in log_rows)
    last = ((end - start).days - 6) // 7
    days = defaultdict(set)
    for c, d, _ in log_rows:
        days[c].add(d)
    return start, last, days


def test_tracking_matches_per_company_sum(spark, log, log_rows):
    params = M.PurchaseParams(0.6, 30.0, 0.8, 2.5, 1)
    out = {r.period: r for r in G.tracking_incremental(log, params, True).collect()}
    start, last, days = _brute_weeks(log_rows)
    assert sorted(out) == list(range(last + 1))
    ages = spark.range(1, 7 * (last + 2) + 1).select(F.col("id").cast("int").alias("age"))
    e = {r.age: r.e for r in ages.select("age", M.expected_repeats_by_age(params, F.col("age"), True)
                                          .alias("e")).collect()}
    for p in range(last + 1):
        actual = sum(1 for ds in days.values() for d in ds
                     if d > min(ds) and (d - start).days // 7 == p)
        expected = 0.0
        for ds in days.values():
            age = 7 * (p + 1) - (min(ds) - start).days
            if age > 0:
                expected += e[age]
        assert out[p].actual == actual
        assert out[p].cumulative_expected == pytest.approx(expected, rel=1e-9, abs=1e-9)
    weekly = [out[p].expected for p in range(last + 1)]
    assert sum(weekly) == pytest.approx(out[last].cumulative_expected, rel=1e-9)


def test_timing_patterns_takes_whole_histories(log, log_rows):
    cutoff = START + dt.timedelta(days=100)
    first = G.timing_patterns(log, cutoff, 5, seed=7).collect()
    again = G.timing_patterns(log, cutoff, 5, seed=7).collect()
    chosen = {r.company_key for r in first}
    assert len(chosen) == 5
    assert sorted(first) == sorted(again)
    _, _, days = _brute_weeks(log_rows)
    for c in chosen:
        got = sorted((r.order_date, r.phase) for r in first if r.company_key == c)
        want = sorted((d, "Past" if d <= cutoff else "Future") for d in days[c])
        assert got == want


def test_frequency_calibration_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = sorted(pareto_jobs.frequency_calibration(spark, tables).collect())
    xs = [r.x for r in model_jobs.company_cbs(spark, tables).select("x").collect()]
    assert [r.bin for r in out] == list(range(8))
    for r in out:
        want = sum(1 for x in xs if min(x, 7) == r.bin)
        assert r.actual == want
        assert r.expected >= -1e-9
    assert sum(r.expected for r in out) == pytest.approx(len(xs), rel=1e-9)


def test_approximate_customer_counts(spark, sf001):
    got = {r.company_key: r for r in export_jobs.company_customer_count_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT company_key, count(*), count(DISTINCT customer_key) FROM order_fact "
        "WHERE company_key > 0 AND customer_key > 0 GROUP BY company_key").fetchall()
    assert len(got) == len(exact)
    for key, rows, customers in exact:
        assert got[key].rows == rows
        assert abs(got[key].customers - customers) <= max(1, 0.05 * customers)
