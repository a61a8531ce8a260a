"""Pareto/NBD jobs and the comparison of all purchase models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.operators import fitting as FT
from clvforge.operators import models as M
from clvforge.operators import pareto as P
from clvforge.plans import model_jobs
from clvforge.session import keep

BINS = P.CALIBRATION_BINS


def pnbd_log_likelihood(spark: SparkSession, tables_dir: str,
                        params: M.ParetoParams = M.DEFAULT_PARETO) -> DataFrame:
    """Per-company Pareto/NBD log-likelihood at given parameters."""
    s = model_jobs.company_cbs(spark, tables_dir)
    return s.select("company_key", P.log_likelihood(params).alias("log_likelihood"))


def pnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto/NBD parameters fitted to all company summaries."""
    data = FT.purchase_data(model_jobs.company_cbs(spark, tables_dir))
    res = FT.fit_pareto(data)
    r, alpha, s, beta = res.values
    return spark.createDataFrame(
        [(r, alpha, s, beta, float(res.log_likelihood), bool(res.converged), ",".join(res.at_bound))],
        "r double, alpha double, s double, beta double, log_likelihood double, "
        "converged boolean, at_bound string")


def frequency_calibration(spark: SparkSession, tables_dir: str,
                          params: M.ParetoParams = M.DEFAULT_PARETO) -> DataFrame:
    """Actual and Pareto/NBD-expected companies by calibration repeat count
    (0 to 6, and 7 for 7 or more)."""
    s = model_jobs.company_cbs(spark, tables_dir)
    actual = (s.groupBy(F.least(F.col("x"), F.lit(BINS)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("actual")))
    probs = s.select(F.posexplode(P.calibration_probabilities(params)).alias("bin", "p"))
    expected = probs.groupBy(F.col("bin").cast("int").alias("bin")).agg(F.sum("p").alias("expected"))
    totals = s.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    listed = expected.collect()
    last = float(totals) - sum(r["expected"] for r in listed)
    table = spark.createDataFrame([(int(r["bin"]), float(r["expected"])) for r in listed] + [(BINS, last)],
                                  "bin int, expected double")
    bins = spark.range(BINS + 1).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(actual, "bin", "left").join(table, "bin", "left")
            .select("bin", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce("expected", F.lit(0.0)).alias("expected")))


def model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit BG/NBD, BG/CNBD-k, MBG/CNBD-k and Pareto/NBD on the same summaries
    and mark the one with the lowest AIC."""
    summary = keep(model_jobs.company_cbs(spark, tables_dir))
    data = FT.purchase_data(summary)
    # The three fits are independent series of small jobs; run side by side
    # they share the cluster instead of waiting on each other.
    with ThreadPoolExecutor(max_workers=3) as pool:
        bg_job = pool.submit(FT.fit_purchase, data, range(1, 13), False)
        mbg_job = pool.submit(FT.fit_purchase, data, range(1, 13), True)
        pnbd_job = pool.submit(FT.fit_pareto, data)
        bg_all, mbg_all, pnbd = bg_job.result(), mbg_job.result(), pnbd_job.result()
    bgnbd = next(r for r in bg_all if r.key == 1)
    bgk = FT.best_fit(bg_all)
    mbgk = FT.best_fit(mbg_all)
    rows = [("bgnbd", 1, 4, bgnbd.log_likelihood), ("bgcnbd_k", int(bgk.key), 5, bgk.log_likelihood),
            ("mbgcnbd_k", int(mbgk.key), 5, mbgk.log_likelihood), ("pnbd", 1, 4, pnbd.log_likelihood)]
    aics = [2 * p - 2 * ll for _, _, p, ll in rows]
    best = min(range(len(rows)), key=lambda i: aics[i])
    out = [(m, k, p, float(ll), float(aics[i]), i == best) for i, (m, k, p, ll) in enumerate(rows)]
    return spark.createDataFrame(
        out, "model string, k int, parameters int, log_likelihood double, aic double, best boolean")
