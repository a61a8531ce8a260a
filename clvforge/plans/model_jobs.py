"""Purchase-log, summary and fixed-parameter scoring jobs.

Every job reads the warehouse tables of one folder. Jobs that score with given
parameters are pure projections over the per-company summary; jobs that fit
parameters live in ``fit_jobs``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvforge.operators import cbs as C
from clvforge.operators import eventlog as E
from clvforge.operators import models as M
from clvforge.operators import rollup as R
from clvforge.operators.cohorts import known_summaries
from clvforge.operators.joins import join_small
from clvforge.plans import rollup_jobs as rollup_sql
from clvforge.session import keep
from clvforge.sources import sinks
from clvforge.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON = 540
CURVE_HORIZONS = (90, 180, 360, 540, 720)


def event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company purchase log: valid, known company; real order date; profit."""
    t = Tables(spark, tables_dir)
    return E.company_event_log(t.order_fact, t.company_dim)


def customer_company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's stays at companies, so that any past day's customers can
    be assigned."""
    t = Tables(spark, tables_dir)
    return E.customer_stays(t.order_fact, t.company_dim, t.customer_dim)


def order_fact_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows the company models reject, with the first failing check."""
    t = Tables(spark, tables_dir)
    return E.order_fact_quarantine(t.order_fact, t.company_dim)


def company_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company purchase days, reduced from the order lines before the company lookup."""
    t = Tables(spark, tables_dir)
    return E.company_purchase_days(t.order_fact, t.company_dim)


def company_cbs(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Per-company frequency, recency, age, log-gap sum and profit."""
    return C.cbs_from_days(company_days(spark, tables_dir), cutoff)


def company_cbs_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company summary, kept (checkpointed or cached) for the several
    model fits that read it."""
    return keep(company_cbs(spark, tables_dir))


def order_fact_quarantine_table(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Rejected order lines written to the ``order_fact_quarantine`` table
    (replaced whole), with the count per reason logged; returns the table."""
    out = output_dir or sinks.output_root(spark)
    table = sinks.publish_table(order_fact_quarantine(spark, tables_dir), f"{out}/order_fact_quarantine")
    counts = {r["reason"]: r["rows"] for r in E.quarantine_counts(table).collect()}
    log.info("rejected order lines per reason: %s", counts)
    return table


def company_cbs_holdout(spark: SparkSession, tables_dir: str,
                        cutoff: dt.date | None = None) -> DataFrame:
    """Calibration summary at a cutoff plus the purchases that followed."""
    return C.cbs_holdout_from_days(company_days(spark, tables_dir), cutoff)


def company_average_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average profit per repeat purchase day, floored at zero."""
    return C.average_spend(company_cbs(spark, tables_dir))


def bgcnbd_log_likelihood(spark: SparkSession, tables_dir: str,
                          params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """Per-company BG/CNBD-k log-likelihood at given parameters."""
    s = company_cbs(spark, tables_dir)
    return s.select("company_key", M.log_likelihood(params).alias("log_likelihood"))


def bgnbd_log_likelihood(spark: SparkSession, tables_dir: str,
                         params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """Total BG/NBD log-likelihood of all company summaries."""
    params = M.PurchaseParams(params.r, params.alpha, params.a, params.b, 1)
    s = company_cbs(spark, tables_dir)
    return s.agg(F.count(F.lit(1)).alias("companies"),
                 F.sum(M.log_likelihood(params)).alias("log_likelihood"))


def _p_alive_frame(summary: DataFrame, params, dropout_at_first: bool, null_one_timers: bool):
    pa = M.p_alive(params, dropout_at_first)
    if null_one_timers:
        pa = F.when(F.col("x") > 0, pa)
    return summary.select("company_key", "x", pa.alias("p_alive"))


def bgcnbd_p_alive(spark: SparkSession, tables_dir: str,
                   params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """P(still active) per company; null for one-time buyers."""
    return _p_alive_frame(company_cbs(spark, tables_dir), params, False, True)


def mbgcnbd_p_alive(spark: SparkSession, tables_dir: str,
                    params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """P(still active) under MBG/CNBD-k; one-time buyers get a value too."""
    return _p_alive_frame(company_cbs(spark, tables_dir), params, True, False)


def bgcnbd_expected_orders(spark: SparkSession, tables_dir: str,
                           params: M.PurchaseParams = M.DEFAULT_PURCHASE,
                           horizon: int = HORIZON) -> DataFrame:
    """Expected purchase days per company in the next ``horizon`` days."""
    s = company_cbs(spark, tables_dir)
    return s.select("company_key", M.expected_orders(params, horizon).alias("expected_orders"))


def company_order_range(spark: SparkSession, tables_dir: str, params: M.PurchaseParams = M.DEFAULT_PURCHASE,
                        horizon: int = HORIZON) -> DataFrame:
    """Each company's chance of buying again within the horizon, and the 10%,
    50% and 90% quantiles of its purchase days there."""
    found = company_cbs(spark, tables_dir).select("company_key", "x", M.order_range(params, horizon, [0.1, 0.5, 0.9]).alias("r"))
    counts = [F.col("r.counts")[i].alias(name) for i, name in enumerate(("low", "median", "high"))]
    return found.select("company_key", "x", "r.any_order", *counts)


def regular_expected_orders(spark: SparkSession, tables_dir: str, params: M.PurchaseParams = M.REGULAR_PURCHASE,
                            horizon: int = HORIZON) -> DataFrame:
    """Expected purchase days of companies that buy at regular intervals, as
    they are and corrected to the forecast for all companies together."""
    scored = keep(company_cbs(spark, tables_dir).select(
        "company_key", "x", "t_cal", M.expected_orders(params, horizon).alias("expected_orders")))
    return M.corrected_orders(scored, params, horizon).drop("t_cal")


def mbgcnbd_expected_orders(spark: SparkSession, tables_dir: str,
                            params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """Expected purchase days over each company's own holdout, beside the actual."""
    h = company_cbs_holdout(spark, tables_dir)
    return h.select("company_key", "t_star",
                    M.expected_orders(params, F.col("t_star"), True).alias("expected_orders"),
                    "x_star")


def spend_expected_value(spark: SparkSession, tables_dir: str,
                         params: M.SpendParams = M.DEFAULT_SPEND) -> DataFrame:
    """Expected profit per future purchase for every company."""
    sp = company_average_spend(spark, tables_dir)
    return sp.select("company_key", "m", "x", M.spend_expected_value(params).alias("expected_spend"))


def score_summary(summary: DataFrame, purchase: M.PurchaseParams, spend: M.SpendParams,
                         horizon: int = HORIZON, key: str = "company_key") -> DataFrame:
    """Model columns per summary row: repeats, profit, expected orders,
    activity (null for one-time buyers) and modelled profit over the horizon.

    The average spend is computed in the same projection as the scores, so
    scoring is one narrow stage with no join back to the summary."""
    return (summary
            .withColumn("m", average_spend_column())
            .select(key,
                    F.col("x").alias("rep_transactions"),
                    F.col("sales").alias("sum_profit"),
                    M.expected_orders(purchase, horizon).alias("est_orders540"),
                    F.when(F.col("x") > 0, M.p_alive(purchase)).alias("active"),
                    M.spend_expected_value(spend).alias("expected_spend"))
            .withColumn("clv540", F.col("est_orders540") * F.col("expected_spend"))
            .drop("expected_spend"))


def average_spend_column():
    """``m``: profit per repeat purchase day, 0 for one-time buyers, floored at 0."""
    return (F.when(F.col("x") > 0,
                   F.greatest(F.col("sales").cast("double") / F.col("x"), F.lit(0.0)))
            .otherwise(F.lit(0.0)))


def company_model_clv(spark: SparkSession, tables_dir: str,
                      purchase: M.PurchaseParams = M.DEFAULT_PURCHASE,
                      spend: M.SpendParams = M.DEFAULT_SPEND) -> DataFrame:
    """Modelled 540-day profit per company at given parameters."""
    return score_summary(company_cbs(spark, tables_dir), purchase, spend)


def blend(scored: DataFrame, rollup: DataFrame, key: str = "company_key", extra=()) -> DataFrame:
    """Model estimate beside the roll-up estimate per ``key``; both must exist.
    ``extra`` columns of the roll-up follow the key."""
    rolled = rollup.select(key, *extra, F.col("cltv_togo540_profit").alias("clv540_old"))
    return (scored.join(rolled, key)
            .select(key, *extra,
                    (F.col("rep_transactions") + 1).cast("bigint").alias("transactions"),
                    "active", "est_orders540",
                    F.col("sum_profit").alias("profit_to_date"),
                    "clv540", "clv540_old",
                    ((F.col("clv540") + F.col("clv540_old").cast("double")) / 2.0).alias("clv_avg")))


def company_clv_scored(spark: SparkSession, tables_dir: str,
                       purchase: M.PurchaseParams = M.DEFAULT_PURCHASE,
                       spend: M.SpendParams = M.DEFAULT_SPEND,
                       horizon: int = HORIZON) -> DataFrame:
    """Company CLV table at frozen parameters: model and roll-up blended."""
    t = Tables(spark, tables_dir)
    summary = C.cbs_from_days(E.company_purchase_days(t.order_fact, t.company_dim))
    scored = score_summary(summary, purchase, spend, horizon)
    rollup = R.company_rollup(t.order_fact, t.company_dim, t.customer_dim)
    return blend(scored, rollup)


def company_value_history(spark: SparkSession, tables_dir: str, purchase: M.PurchaseParams = M.DEFAULT_PURCHASE,
                          spend: M.SpendParams = M.DEFAULT_SPEND, horizon: int = HORIZON) -> DataFrame:
    """What the company model would have said at the end of every quarter,
    knowing only the orders loaded by then."""
    t = Tables(spark, tables_dir)
    summaries = known_summaries(t.order_fact, t.company_dim).withColumn("at", F.struct("company_key", "snapshot"))
    scored = score_summary(summaries, purchase, spend, horizon, key="at")
    return scored.select("at.*", (F.col("rep_transactions") + 1).alias("transactions"), "active", "est_orders540",
                         F.col("sum_profit").alias("profit_to_date"), "clv540")


def clv_horizon_curve(spark: SparkSession, tables_dir: str, horizons=CURVE_HORIZONS,
                      purchase: M.PurchaseParams = M.DEFAULT_PURCHASE,
                      spend: M.SpendParams = M.DEFAULT_SPEND) -> DataFrame:
    """Total expected purchase days and profit for several horizons.

    Each company's expected orders are computed once per horizon in one
    projection, then every horizon is totalled in a single global aggregate
    and reshaped to rows.
    """
    s = company_cbs(spark, tables_dir).withColumn("m", average_spend_column())
    per_company = s.select(M.spend_expected_value(spend).alias("value"),
                           *[M.expected_orders(purchase, h).alias(f"e{h}") for h in horizons])
    aggs = [F.count(F.lit(1)).alias("companies")]
    for h in horizons:
        aggs.append(F.sum(f"e{h}").alias(f"o{h}"))
        aggs.append(F.sum(F.col(f"e{h}") * F.col("value")).alias(f"p{h}"))
    totals = per_company.agg(*aggs)
    stack = ", ".join(f"{h}, o{h}, p{h}" for h in horizons)
    return totals.selectExpr(
        "companies",
        f"stack({len(horizons)}, {stack}) AS (horizon, expected_orders, expected_profit)"
    ).select(F.col("horizon").cast("int"), "companies", "expected_orders", "expected_profit")


def top_companies_by_clv(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k companies with the highest modelled 540-day profit."""
    rows = company_clv_scored(spark, tables_dir).where(F.col("clv540").isNotNull())
    return _top_k(rows, "clv540", k, ["company_key", "clv540", "clv_avg"])


def top_companies_by_p_alive(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k companies most likely to still buy."""
    rows = bgcnbd_p_alive(spark, tables_dir).where(F.col("p_alive").isNotNull())
    return _top_k(rows, "p_alive", k, ["company_key", "p_alive", "x"])


def _top_k(rows: DataFrame, value: str, k: int, cols) -> DataFrame:
    """Top k rows by ``value`` descending, ties by company key.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: every partition
    keeps only its own top k, so only k rows per partition reach the final
    task, however large the input.
    """
    top = rows.orderBy(F.col(value).desc(), F.col("company_key").asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col("company_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def company_clv_by_trade_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelled 540-day company profit shared out to trade codes by weight."""
    t = Tables(spark, tables_dir)
    scored = company_clv_scored(spark, tables_dir).select("company_key", "clv540")
    bridge = t.company_trade_code.select("company_key", "trade_code_key", "weighting_factor").distinct()
    codes = t.trade_code_dim.select("trade_code_key", "trade_code")
    joined = join_small(scored.join(bridge, "company_key"), codes, "trade_code_key")
    return (joined.groupBy("trade_code_key", "trade_code")
            .agg(F.count_distinct("company_key").alias("companies"),
                 F.sum("clv540").alias("clv540"),
                 F.sum(F.col("weighting_factor").cast("double") * F.col("clv540")).alias("weighted_clv540")))


def model_global_scalars(spark: SparkSession, tables_dir: str,
                         params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> DataFrame:
    """Mean MBG/CNBD-k activity over companies and the longest observation span.

    The two one-row aggregates are stacked and folded into one row, so no
    join is needed to put them side by side.
    """
    days = company_days(spark, tables_dir)
    mean_p = C.cbs_from_days(days).agg(F.avg(M.p_alive(params, True)).alias("mean_p_alive"))
    span = C.cbs_holdout_from_days(days).agg(F.max(F.col("t_cal") + F.col("t_star")).cast("int").alias("longest_span"))
    stacked = (mean_p.withColumn("longest_span", F.lit(None).cast("int"))
               .unionByName(span.withColumn("mean_p_alive", F.lit(None).cast("double"))))
    return stacked.agg(F.max("mean_p_alive").alias("mean_p_alive"),
                       F.max("longest_span").alias("longest_span"))


_EVENT_LOG_CTE = """
valid AS (
  SELECT f.*,
         CASE WHEN length(CAST(f.date_ordered_key AS VARCHAR)) = 8
                   AND f.date_ordered_key NOT IN (19000101, 99991231)
                   AND strftime(try_strptime(CAST(f.date_ordered_key AS VARCHAR), '%Y%m%d'), '%Y%m%d')
                       = CAST(f.date_ordered_key AS VARCHAR)
              THEN CAST(try_strptime(CAST(f.date_ordered_key AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
         f.company_key IN (SELECT company_key FROM company_dim) AS known
  FROM order_fact f
),
log AS (
  SELECT company_key, order_date, profit FROM valid
  WHERE company_key > 0 AND known AND order_date IS NOT NULL
)"""

CUSTOMER_COMPANY_HISTORY_SQL = "WITH " + _EVENT_LOG_CTE + """,
lines AS (
  SELECT customer_key, order_date AS day, company_key, coalesce(profit, 0) AS profit FROM valid
  WHERE company_key > 0 AND known AND order_date IS NOT NULL
        AND customer_key > 0 AND customer_key IN (SELECT customer_key FROM customer_dim)
),
days AS (SELECT customer_key, day, max(company_key) AS company_key, sum(profit) AS profit FROM lines GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN company_key IS DISTINCT FROM lag(company_key) OVER (PARTITION BY customer_key ORDER BY day)
                 THEN 1 ELSE 0 END AS moved FROM days
),
numbered AS (SELECT *, CAST(sum(moved) OVER (PARTITION BY customer_key ORDER BY day) AS INTEGER) AS stay FROM marked)
SELECT customer_key, stay, max(company_key) AS company_key, min(day) AS first_day, max(day) AS last_day,
       CAST(lead(min(day)) OVER (PARTITION BY customer_key ORDER BY stay) - 1 AS DATE) AS valid_to,
       count(*) AS order_days, CAST(sum(profit) AS DECIMAL(28,2)) AS profit
FROM numbered GROUP BY customer_key, stay"""

COMPANY_EVENT_LOG_SQL = "WITH " + _EVENT_LOG_CTE + """
SELECT company_key, order_date, profit FROM log"""

ORDER_FACT_QUARANTINE_SQL = "WITH " + _EVENT_LOG_CTE + """
SELECT order_id, date_ordered_key, customer_key, company_key, net_revenue, profit, loaded_at,
       CASE WHEN company_key <= 0 THEN 'company_key'
            WHEN NOT known THEN 'unknown_company'
            ELSE 'date' END AS reason
FROM valid
WHERE company_key <= 0 OR NOT known OR order_date IS NULL"""

_CBS_CTE = _EVENT_LOG_CTE + """,
cut AS (SELECT max(order_date) AS cutoff FROM log),
days AS (
  SELECT company_key, order_date, sum(coalesce(profit, 0)) AS day_profit
  FROM log WHERE order_date <= (SELECT cutoff FROM cut) GROUP BY company_key, order_date
),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY company_key ORDER BY order_date) AS gap
  FROM days
),
cbs AS (
  SELECT company_key, CAST(count(*) - 1 AS BIGINT) AS x,
         CAST(max(order_date) - min(order_date) AS INTEGER) AS t_x,
         CAST((SELECT cutoff FROM cut) - min(order_date) AS INTEGER) AS t_cal,
         coalesce(sum(ln(gap)), 0) AS litt,
         min(order_date) AS first_date,
         CAST(sum(day_profit) AS DECIMAL(28,2)) AS sales
  FROM gaps GROUP BY company_key
)"""

COMPANY_CBS_SQL = "WITH " + _CBS_CTE + """
SELECT * FROM cbs"""

COMPANY_CBS_HOLDOUT_SQL = "WITH " + _EVENT_LOG_CTE + """,
bounds AS (SELECT max(order_date) AS end_date, max(order_date) - INTERVAL 540 DAY AS cutoff FROM log),
days AS (
  SELECT company_key, order_date, sum(coalesce(profit, 0)) AS day_profit
  FROM log GROUP BY company_key, order_date
),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY company_key ORDER BY order_date) AS gap
  FROM days
),
b AS (SELECT CAST(cutoff AS DATE) AS cutoff, CAST(end_date AS DATE) AS end_date FROM bounds)
SELECT company_key,
       CAST(count(*) FILTER (WHERE order_date <= (SELECT cutoff FROM b)) - 1 AS BIGINT) AS x,
       CAST(max(order_date) FILTER (WHERE order_date <= (SELECT cutoff FROM b))
            - min(order_date) AS INTEGER) AS t_x,
       CAST((SELECT cutoff FROM b) - min(order_date) AS INTEGER) AS t_cal,
       coalesce(sum(ln(gap)) FILTER (WHERE order_date <= (SELECT cutoff FROM b)), 0) AS litt,
       min(order_date) AS first_date,
       CAST(coalesce(sum(day_profit) FILTER (WHERE order_date <= (SELECT cutoff FROM b)), 0) AS DECIMAL(28,2)) AS sales,
       CAST((SELECT end_date FROM b) - (SELECT cutoff FROM b) AS INTEGER) AS t_star,
       CAST(count(*) FILTER (WHERE order_date > (SELECT cutoff FROM b)) AS BIGINT) AS x_star,
       CAST(coalesce(sum(day_profit) FILTER (WHERE order_date > (SELECT cutoff FROM b)), 0) AS DECIMAL(28,2)) AS sales_star
FROM gaps
GROUP BY company_key
HAVING min(order_date) <= (SELECT cutoff FROM b)"""

COMPANY_AVERAGE_SPEND_SQL = "WITH " + _CBS_CTE + """
SELECT company_key, x, sales,
       CASE WHEN x > 0 THEN greatest(CAST(sales AS DOUBLE) / x, 0.0) ELSE 0.0 END AS m
FROM cbs"""

# Per-company BG/NBD terms at r = 0.8, alpha = 40, a = 0.7, b = 2.5.
_BG_TERMS = """
terms AS (
  SELECT company_key, x, t_x, t_cal, litt, sales,
         ln(0.7) - ln(2.5 + x - 1) + (0.8 + x) * (ln(40 + t_cal) - ln(40 + t_x)) AS log_d
  FROM cbs
)"""

BGCNBD_P_ALIVE_SQL = "WITH " + _CBS_CTE + "," + _BG_TERMS + """
SELECT company_key, x,
       CASE WHEN x > 0 THEN 1.0 / (1.0 + exp(least(log_d, 700))) END AS p_alive
FROM terms"""

BGCNBD_LOG_LIKELIHOOD_SQL = "WITH " + _CBS_CTE + "," + _BG_TERMS + """
SELECT company_key,
       lgamma(0.7) + lgamma(2.5 + x) - lgamma(0.7 + 2.5 + x)
       - (lgamma(0.7) + lgamma(2.5) - lgamma(3.2))
       + 0.8 * ln(40) - lgamma(0.8) + lgamma(0.8 + x) - (0.8 + x) * ln(40 + t_cal)
       + CASE WHEN x > 0 THEN greatest(0, log_d) + ln(1 + exp(-abs(log_d))) ELSE 0 END
         AS log_likelihood
FROM terms"""

BGNBD_LOG_LIKELIHOOD_SQL = "WITH ll AS (" + BGCNBD_LOG_LIKELIHOOD_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS companies, sum(log_likelihood) AS log_likelihood FROM ll"""

MBGCNBD_P_ALIVE_SQL = "WITH " + _CBS_CTE + """
SELECT company_key, x,
       1.0 / (1.0 + exp(least(ln(0.7) - ln(2.5 + x) + (0.8 + x) * (ln(40 + t_cal) - ln(40 + t_x)), 700)))
         AS p_alive
FROM cbs"""

SPEND_EXPECTED_VALUE_SQL = "WITH avg_spend AS (" + COMPANY_AVERAGE_SPEND_SQL + """)
SELECT company_key, m, x,
       CASE WHEN 3.0 * x + 4.0 - 1.0 > 0 THEN 3.0 * (100.0 + m * x) / (3.0 * x + 4.0 - 1.0) END
         AS expected_spend
FROM avg_spend"""


def _expected_orders_sql(src: str, key: str, horizon: str, dropout_at_first: bool,
                         prefix: str = "eo", params: M.PurchaseParams = M.DEFAULT_PURCHASE) -> str:
    """CTEs ending in ``{prefix}_out(key, expected_orders, p_alive)`` that state
    expected purchase days over ``horizon`` (a SQL expression over ``src``)
    for the rows of ``src`` (which has x, t_x, t_cal), by summing the series
    term by term with window sums. DuckDB dialect."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    delta = 1.0 if dropout_at_first else 0.0
    has_d = "TRUE" if dropout_at_first else "x > 0"
    return f"""
{prefix}_base AS (
  SELECT {key}, x, t_x, t_cal, CAST({horizon} AS DOUBLE) AS h,
         {r} + x AS rho, {b} + x + {delta} AS c,
         CAST({horizon} AS DOUBLE) / ({alpha} + t_cal + CAST({horizon} AS DOUBLE)) AS z,
         ln({a}) - ln({b} + x + {delta} - 1) + ({r} + x) * (ln({alpha} + t_cal) - ln({alpha} + t_x)) AS log_d
  FROM {src}
),
{prefix}_terms AS (
  SELECT {key}, rho, c, z,
         unnest(generate_series(1, CAST(ceil((rho + 10 * sqrt(rho) + 40) / (1 - z)) AS BIGINT))) AS i
  FROM {prefix}_base WHERE h > 0
),
{prefix}_logs AS (
  SELECT {key}, i,
         rho * ln(1 - z) + sum(ln(z * (rho + i - 1) / i)) OVER w AS lnnb,
         coalesce(sum(ln((c + i - 1) / ({a} + c + i - 1))) OVER w_prev, 0) AS ln_r_prev
  FROM {prefix}_terms
  WINDOW w AS (PARTITION BY {key} ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_prev AS (PARTITION BY {key} ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
{prefix}_v AS (
  SELECT {key}, lnnb,
         sum(exp(ln_r_prev)) OVER (PARTITION BY {key} ORDER BY i
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM {prefix}_logs
),
{prefix}_series AS (SELECT {key}, sum(exp(lnnb + ln(v))) AS series FROM {prefix}_v GROUP BY {key}),
{prefix}_out AS (
  SELECT b.{key},
         CASE WHEN {has_d} THEN 1.0 / (1.0 + exp(least(b.log_d, 700))) ELSE 1.0 END AS p_alive,
         CASE WHEN b.h > 0 THEN (CASE WHEN {has_d} THEN 1.0 / (1.0 + exp(least(b.log_d, 700))) ELSE 1.0 END)
                                * s.series ELSE 0.0 END AS expected_orders
  FROM {prefix}_base b LEFT JOIN {prefix}_series s ON s.{key} IS NOT DISTINCT FROM b.{key}
)"""


BGCNBD_EXPECTED_ORDERS_SQL = "WITH " + _CBS_CTE + "," + _expected_orders_sql("cbs", "company_key", "540", False) + """
SELECT company_key, expected_orders FROM eo_out"""

MBGCNBD_EXPECTED_ORDERS_SQL = "WITH holdout AS (" + COMPANY_CBS_HOLDOUT_SQL + ")," + _expected_orders_sql(
    "holdout", "company_key", "t_star", True) + """
SELECT h.company_key, h.t_star, e.expected_orders, h.x_star
FROM holdout h JOIN eo_out e USING (company_key)"""

# Model columns per summary row at the frozen parameters (p = 3, q = 4, gamma = 100).
_MODEL_CLV_CTE = _CBS_CTE + "," + _expected_orders_sql("cbs", "company_key", "540", False) + """,
model AS (
  SELECT c.company_key, c.x AS rep_transactions, c.sales AS sum_profit,
         e.expected_orders AS est_orders540,
         CASE WHEN c.x > 0 THEN e.p_alive END AS active,
         e.expected_orders * CASE WHEN 3.0 * c.x + 3.0 > 0 THEN 3.0 * (100.0 + (
             CASE WHEN c.x > 0 THEN greatest(CAST(c.sales AS DOUBLE) / c.x, 0.0) ELSE 0.0 END) * c.x)
             / (3.0 * c.x + 3.0) END AS clv540
  FROM cbs c JOIN eo_out e USING (company_key)
)"""

COMPANY_MODEL_CLV_SQL = "WITH " + _MODEL_CLV_CTE + """
SELECT company_key, rep_transactions, sum_profit, est_orders540, active, clv540 FROM model"""

COMPANY_CLV_SCORED_SQL = "WITH rollup AS (" + rollup_sql.COMPANY_ROLLUP_SQL + "), " + _MODEL_CLV_CTE + """
SELECT m.company_key, CAST(m.rep_transactions + 1 AS BIGINT) AS transactions, m.active, m.est_orders540,
       m.sum_profit AS profit_to_date, m.clv540, r.cltv_togo540_profit AS clv540_old,
       (m.clv540 + CAST(r.cltv_togo540_profit AS DOUBLE)) / 2 AS clv_avg
FROM model m JOIN rollup r USING (company_key)"""


def _cbs_cte_for(log: str, key: str, name: str) -> str:
    """CTEs ``{name}_days``, ``{name}_gaps`` and ``{name}`` summarising the
    purchase log CTE ``log`` per ``key`` up to its latest date."""
    return f"""
{name}_cut AS (SELECT max(order_date) AS cutoff FROM {log}),
{name}_days AS (
  SELECT {key}, order_date, sum(coalesce(profit, 0)) AS day_profit
  FROM {log} GROUP BY {key}, order_date
),
{name}_gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY {key} ORDER BY order_date) AS gap
  FROM {name}_days
),
{name} AS (
  SELECT {key}, CAST(count(*) - 1 AS BIGINT) AS x,
         CAST(max(order_date) - min(order_date) AS INTEGER) AS t_x,
         CAST((SELECT cutoff FROM {name}_cut) - min(order_date) AS INTEGER) AS t_cal,
         coalesce(sum(ln(gap)), 0) AS litt, min(order_date) AS first_date,
         CAST(sum(day_profit) AS DECIMAL(28,2)) AS sales
  FROM {name}_gaps GROUP BY {key}
)"""


def _spend_sql(m: str, x: str) -> str:
    """Expected spend at p = 3, q = 4, gamma = 100 (DuckDB)."""
    return f"CASE WHEN 3.0 * {x} + 3.0 > 0 THEN 3.0 * (100.0 + ({m}) * {x}) / (3.0 * {x} + 3.0) END"


_M_SQL = "CASE WHEN c.x > 0 THEN greatest(CAST(c.sales AS DOUBLE) / c.x, 0.0) ELSE 0.0 END"

CLV_HORIZON_CURVE_SQL = "WITH " + _CBS_CTE + "".join(
    "," + _expected_orders_sql("cbs", "company_key", str(h), False, prefix=f"eo{h}") for h in CURVE_HORIZONS) + "\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT {h} AS horizon, CAST(count(*) AS BIGINT) AS companies, sum(e.expected_orders) AS expected_orders,
       sum(e.expected_orders * {_spend_sql(_M_SQL, 'c.x')}) AS expected_profit
FROM cbs c JOIN eo{h}_out e USING (company_key)""" for h in CURVE_HORIZONS)

MODEL_GLOBAL_SCALARS_SQL = """
WITH p AS (""" + MBGCNBD_P_ALIVE_SQL + """),
h AS (""" + COMPANY_CBS_HOLDOUT_SQL + """)
SELECT (SELECT avg(p_alive) FROM p) AS mean_p_alive,
       (SELECT CAST(max(t_cal + t_star) AS INTEGER) FROM h) AS longest_span"""

TOP_COMPANIES_BY_P_ALIVE_SQL = """
WITH p AS (""" + BGCNBD_P_ALIVE_SQL + """),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY p_alive DESC, company_key ASC) AS INTEGER) AS rank,
         company_key, p_alive, x
  FROM p WHERE p_alive IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 100"""

TOP_COMPANIES_BY_CLV_SQL = """
WITH c AS (""" + COMPANY_CLV_SCORED_SQL + """),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY clv540 DESC, company_key ASC) AS INTEGER) AS rank,
         company_key, clv540, clv_avg
  FROM c WHERE clv540 IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 100"""

COMPANY_CLV_BY_TRADE_CODE_SQL = """
WITH c AS (""" + COMPANY_CLV_SCORED_SQL + """),
bridge AS (SELECT DISTINCT company_key, trade_code_key, weighting_factor FROM company_trade_code)
SELECT b.trade_code_key, d.trade_code, CAST(count(DISTINCT c.company_key) AS BIGINT) AS companies,
       sum(c.clv540) AS clv540, sum(CAST(b.weighting_factor AS DOUBLE) * c.clv540) AS weighted_clv540
FROM c JOIN bridge b USING (company_key) JOIN trade_code_dim d ON d.trade_code_key = b.trade_code_key
GROUP BY b.trade_code_key, d.trade_code"""
