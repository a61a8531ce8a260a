"""Diagnostic jobs: distributions of model outputs, agreement between the
modelled and rolled-up estimates, and weekly purchase tracking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.operators import cbs as C
from clvforge.operators import cohorts
from clvforge.operators import diagnostics as G
from clvforge.operators import models as M
from clvforge.plans import fit_jobs, model_jobs
from clvforge.session import keep

SCATTER_LOW, SCATTER_HIGH, SCATTER_WIDTH = 0.0, 5000.0, 100.0


def histogram_p_alive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the companies' probability of still being active."""
    return G.histogram(model_jobs.bgcnbd_p_alive(spark, tables_dir), "p_alive")


def _estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_jobs.cvr_clv_comparison_scored(spark, tables_dir)


def estimate_scatter_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint distribution of modelled and rolled-up 540-day profit on a grid."""
    return G.scatter_bins(_estimates(spark, tables_dir), "clv540", "clv540_2",
                          SCATTER_LOW, SCATTER_HIGH, SCATTER_WIDTH)


def estimate_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of rolled-up on modelled profit with a 95% band."""
    rows = _estimates(spark, tables_dir)
    inside = rows.where(F.col("clv540").isNotNull() & F.col("clv540_2").isNotNull()
                        & F.col("clv540").between(SCATTER_LOW, SCATTER_HIGH)
                        & F.col("clv540_2").between(SCATTER_LOW, SCATTER_HIGH))
    return G.linear_trend(inside, "clv540", "clv540_2")


def clv_estimate_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of modelled and rolled-up profit per registration number."""
    return G.correlation(_estimates(spark, tables_dir), "clv540", "clv540_2")


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company purchase days, kept: the weekly series, regularity and timing
    diagnostics only need each company's distinct purchase days, and read
    them several times (bounds, first days, repeats), so the order lines
    are scanned and reduced once."""
    return keep(model_jobs.company_days(spark, tables_dir))


def incremental_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly repeat purchase days across all companies, with a running total."""
    return G.incremental_transactions(_days(spark, tables_dir))


def tracking_incremental(spark: SparkSession, tables_dir: str,
                         params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """Weekly actual repeat days beside the MBG/NBD expectation."""
    return G.tracking_incremental(_days(spark, tables_dir), params, True)


def purchase_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularity of purchase timing from each company's last two gaps."""
    return G.purchase_regularity(_days(spark, tables_dir))


def timing_patterns(spark: SparkSession, tables_dir: str, n: int = 30,
                    cutoff: dt.date | None = None, seed: int = 42) -> DataFrame:
    """Purchase days of randomly chosen companies, tagged before/after the cutoff."""
    log = _days(spark, tables_dir)
    if cutoff is None:
        end = C.latest_date(log)
        cutoff = (end or dt.date(1970, 1, 1)) - dt.timedelta(days=540)
    return G.timing_patterns(log, cutoff, n, seed)


def company_cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, purchase days and profit per year of first purchase and year."""
    return cohorts.cohort_value(model_jobs.company_days(spark, tables_dir))


COMPANY_COHORT_VALUE_SQL = "WITH " + model_jobs._EVENT_LOG_CTE + """,
firsts AS (SELECT company_key, CAST(year(min(order_date)) AS INTEGER) AS cohort FROM log GROUP BY company_key),
sizes AS (SELECT cohort, count(*) AS companies FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, companies, CAST(unnest(range(cohort, (SELECT year(max(order_date)) FROM log) + 1)) AS INTEGER) AS year
  FROM sizes
),
bought AS (
  SELECT cohort, CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT company_key) AS buyers,
         count(DISTINCT (company_key, order_date)) AS purchase_days, sum(coalesce(profit, 0)) AS profit
  FROM log JOIN firsts USING (company_key) GROUP BY ALL
)
SELECT g.cohort, g.year, g.companies, coalesce(b.buyers, 0) AS buyers, coalesce(b.purchase_days, 0) AS purchase_days,
       CAST(coalesce(b.profit, 0) AS DECIMAL(28,2)) AS profit,
       CAST(sum(coalesce(b.profit, 0)) OVER (PARTITION BY g.cohort ORDER BY g.year) AS DECIMAL(28,2)) AS cumulative_profit
FROM grid g LEFT JOIN bought b USING (cohort, year)"""

INCREMENTAL_TRANSACTIONS_SQL = "WITH " + model_jobs._EVENT_LOG_CTE + """,
bounds AS (SELECT min(order_date) AS s, max(order_date) AS e FROM log),
days AS (SELECT DISTINCT company_key, order_date FROM log),
firsts AS (SELECT company_key, min(order_date) AS f FROM days GROUP BY company_key),
rep AS (
  SELECT CAST(floor((d.order_date - (SELECT s FROM bounds)) / 7) AS INTEGER) AS period
  FROM days d JOIN firsts USING (company_key) WHERE d.order_date > firsts.f
),
periods AS (SELECT CAST(unnest(range(0, ((e - s) - 6) // 7 + 1)) AS INTEGER) AS period FROM bounds),
counts AS (SELECT period, count(*) AS repeats FROM rep GROUP BY period)
SELECT p.period, CAST((SELECT s FROM bounds) + 7 * p.period AS DATE) AS period_start,
       CAST(coalesce(c.repeats, 0) AS BIGINT) AS repeats,
       CAST(sum(coalesce(c.repeats, 0)) OVER (ORDER BY p.period) AS BIGINT) AS cumulative
FROM periods p LEFT JOIN counts c USING (period)"""

PURCHASE_REGULARITY_SQL = "WITH " + model_jobs._EVENT_LOG_CTE + """,
days AS (SELECT DISTINCT company_key, order_date FROM log),
ranked AS (
  SELECT company_key, order_date,
         row_number() OVER (PARTITION BY company_key ORDER BY order_date DESC) AS rn
  FROM days
),
per AS (
  SELECT company_key,
         max(order_date) FILTER (WHERE rn = 1) AS d1,
         max(order_date) FILTER (WHERE rn = 2) AS d2,
         max(order_date) FILTER (WHERE rn = 3) AS d3
  FROM ranked WHERE rn <= 3 GROUP BY company_key HAVING count(*) >= 3
),
u AS (SELECT CAST(d1 - d2 AS DOUBLE) / ((d1 - d2) + (d2 - d3)) AS u FROM per),
agg AS (SELECT CAST(count(*) AS BIGINT) AS companies, avg((u - 0.5) * (u - 0.5)) AS v FROM u)
SELECT companies, v, CASE WHEN v > 0 THEN (1 - 4 * v) / (8 * v) END AS regularity FROM agg"""


ESTIMATE_SCATTER_BINS_SQL = fit_jobs._CVR_MODEL_CTE + """
SELECT CAST(least(floor(clv540 / 100), 49) AS INTEGER) AS bin_model,
       CAST(least(floor(CAST(clv540_2 AS DOUBLE) / 100), 49) AS INTEGER) AS bin_rollup,
       CAST(count(*) AS BIGINT) AS n
FROM comparison
WHERE clv540 BETWEEN 0 AND 5000 AND clv540_2 BETWEEN 0 AND 5000
GROUP BY 1, 2"""

CLV_ESTIMATE_CORRELATION_SQL = fit_jobs._CVR_MODEL_CTE + """
SELECT CAST(count(*) FILTER (WHERE clv540 IS NOT NULL AND clv540_2 IS NOT NULL) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE clv540 IS NULL OR clv540_2 IS NULL) AS BIGINT) AS skipped,
       CASE WHEN regr_sxx(CAST(clv540_2 AS DOUBLE), clv540) > 0 AND regr_syy(CAST(clv540_2 AS DOUBLE), clv540) > 0
            THEN regr_sxy(CAST(clv540_2 AS DOUBLE), clv540)
                 / sqrt(regr_sxx(CAST(clv540_2 AS DOUBLE), clv540) * regr_syy(CAST(clv540_2 AS DOUBLE), clv540))
       END AS correlation
FROM comparison"""
