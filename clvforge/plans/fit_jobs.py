"""Jobs that fit model parameters, and the production company CLV job.

Each fit keeps the per-company summary's distinct ``(x, t_x, t_cal)``
patterns once (checkpointed when a shared checkpoint folder is configured) and
runs its likelihood passes over that; see ``operators.fitting``.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.operators import cbs as C
from clvforge.operators import eventlog as E
from clvforge.operators import fitting as FT
from clvforge.operators import models as M
from clvforge.operators import rollup as R
from clvforge.operators.ordering import global_row_number
from clvforge.plans import model_jobs as MJ
from clvforge.plans import rollup_jobs as rollup_sql
from clvforge.plans.export_jobs import ordered_lines
from clvforge.session import keep
from clvforge.sources import european_csv as EC
from clvforge.sources import sinks
from clvforge.sources.tables import Tables

log = logging.getLogger(__name__)

ALL_K = tuple(range(1, 13))

_FIT_SCHEMA = "k int, r double, alpha double, a double, b double, log_likelihood double, at_bound string"


def _fit_row(res: FT.FitResult) -> tuple:
    r, alpha, a, b = res.values
    return (int(res.key), r, alpha, a, b, float(res.log_likelihood), ",".join(res.at_bound))


def fit_purchase_model(summary: DataFrame, dropout_at_first: bool = False,
                       ks=ALL_K) -> tuple[FT.FitResult, list[FT.FitResult]]:
    """Fit every ``k`` in ``ks`` and return the best fit and all fits."""
    data = FT.purchase_data(summary)
    results = FT.fit_purchase(data, ks, dropout_at_first)
    return FT.best_fit(results), results


def _purchase_params(res: FT.FitResult) -> M.PurchaseParams:
    r, alpha, a, b = res.values
    return M.PurchaseParams(r, alpha, a, b, int(res.key))


def bgcnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BG/CNBD-k fitted to all company summaries, k chosen by likelihood."""
    best, _ = fit_purchase_model(keep(MJ.company_cbs(spark, tables_dir)), False)
    return spark.createDataFrame([_fit_row(best)], _FIT_SCHEMA)


def mbgcnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MBG/CNBD-k fitted to all company summaries, k chosen by likelihood."""
    best, _ = fit_purchase_model(keep(MJ.company_cbs(spark, tables_dir)), True)
    return spark.createDataFrame([_fit_row(best)], _FIT_SCHEMA)


def bgnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain BG/NBD (k = 1) fitted to all company summaries."""
    best, _ = fit_purchase_model(MJ.company_cbs(spark, tables_dir), False, ks=(1,))
    row = _fit_row(best)[1:]
    return spark.createDataFrame(
        [row], "r double, alpha double, a double, b double, log_likelihood double, at_bound string")


def bgcnbd_k_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best BG/CNBD-k log-likelihood for every Erlang order k = 1..12."""
    _, results = fit_purchase_model(MJ.company_cbs(spark, tables_dir), False)
    rows = [_fit_row(res)[:6] for res in results]
    return spark.createDataFrame(
        rows, "k int, r double, alpha double, a double, b double, log_likelihood double")


def spend_fit_result(average_spend: DataFrame) -> FT.FitResult:
    return FT.fit_spend(FT.spend_data(average_spend))


def spend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gamma-Gamma spend model fitted to companies with x > 0 and m > 0."""
    data = FT.spend_data(MJ.company_average_spend(spark, tables_dir))
    res = FT.fit_spend(data)
    p, q, g = res.values
    return spark.createDataFrame(
        [(int(data.n), p, q, g, float(res.log_likelihood), ",".join(res.at_bound))],
        "n bigint, p double, q double, gamma double, log_likelihood double, at_bound string")


def report_rows(model: str, fit: FT.FitResult, **more: float) -> list[tuple[str, str, float]]:
    """Parameters, log-likelihood, whether the search converged (1 or 0) and
    further values of a fit as ``(model, name, value)``. Parameters at a bound
    have a row ``at_bound_NAME`` too."""
    values = fit.as_dict() | more | {"log_likelihood": fit.log_likelihood, "converged": fit.converged} | {f"at_bound_{n}": 1.0 for n in fit.at_bound}
    return [(model, name, float(value)) for name, value in values.items()]


def publish_report(spark: SparkSession, rows: list[tuple[str, str, float]], path: str) -> DataFrame:
    """The report as a table that replaces the last run's."""
    log.info("%s: %s", path, rows)
    return sinks.publish_table(spark.createDataFrame(rows, "model string, name string, value double"), path)


def model_report(purchase: FT.FitResult, spend: FT.FitResult) -> list[tuple[str, str, float]]:
    return report_rows("purchase", purchase, k=purchase.key) + report_rows("spend", spend)


def fit_and_score(summary: DataFrame, key: str = "company_key",
                  horizon: int = MJ.HORIZON) -> tuple[DataFrame, FT.FitResult, FT.FitResult]:
    """Fit both models on a kept summary and score every row.

    The purchase and spend fits are independent, so they run as concurrent
    Spark jobs from two driver threads and share the cluster.
    """
    summary = keep(summary)
    with ThreadPoolExecutor(max_workers=2) as pool:
        purchase_job = pool.submit(fit_purchase_model, summary, False)
        spend_job = pool.submit(spend_fit_result, C.average_spend(summary, key))
        purchase, _ = purchase_job.result()
        spend = spend_job.result()
    scored = MJ.score_summary(summary, _purchase_params(purchase),
                              M.SpendParams(*spend.values), horizon, key)
    return scored, purchase, spend


def company_clv_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      horizon: int = MJ.HORIZON) -> DataFrame:
    """Production job: fitted model CLV blended with the roll-up, published
    as the ``company_clv`` table (replaced whole), with a parameter report
    and the rejected order lines beside it."""
    t = Tables(spark, tables_dir)
    out = output_dir or sinks.output_root(spark)

    def publish_quarantine() -> None:
        quarantine = E.order_fact_quarantine(t.order_fact, t.company_dim)
        table = sinks.publish_table(quarantine, f"{out}/order_fact_quarantine")
        counts = E.quarantine_counts(table).collect()
        log.info("rejected order lines: %s", {r["reason"]: r["rows"] for r in counts})

    # The quarantine and the roll-up do not depend on the fits. The fits are
    # a series of small jobs that leave most cores idle between passes, so
    # the other two run beside them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        quarantine_job = pool.submit(publish_quarantine)
        rollup_job = pool.submit(
            lambda: keep(R.company_rollup(t.order_fact, t.company_dim, t.customer_dim), eager=True))
        summary = C.cbs_from_days(E.company_purchase_days(t.order_fact, t.company_dim))
        scored, purchase, spend = fit_and_score(summary, horizon=horizon)
        rollup = rollup_job.result()
        quarantine_job.result()
    result = MJ.blend(scored, rollup)
    publish_report(spark, model_report(purchase, spend), f"{out}/company_clv_parameters")
    return sinks.publish_table(result, f"{out}/company_clv")


def company_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended 540-day company CLV with fitted parameters (published table)."""
    return company_clv_table(spark, tables_dir)


def company_clv_scored_published(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 horizon: int = MJ.HORIZON) -> DataFrame:
    """The frozen-parameter CLV table, published whole like the fitted job."""
    out = output_dir or sinks.output_root(spark)
    return sinks.publish_table(MJ.company_clv_scored(spark, tables_dir, horizon=horizon), f"{out}/company_clv")


def company_clv_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frozen-parameter CLV table as others find it after a rerun: first
    published for 360 days, then for 540, and read from where it lies."""
    out = sinks.scratch_path(spark, "company_clv_published")
    for horizon in (360, MJ.HORIZON):
        company_clv_scored_published(spark, tables_dir, out, horizon)
    return sinks.read_published(spark, f"{out}/company_clv")


# ------------------------------------------------------------ by registration number

def cvr_event_log(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Purchase log keyed by the company's registration-number text; all
    companies without one form a single customer.

    Order lines are first reduced to company purchase days (a map-side
    partial aggregate), so the join to the company dimension moves day rows,
    not order lines, and a company with a large share of the orders does not
    skew it. Day profits sum to the same totals as the lines they came from.
    """
    days = E.company_purchase_days(order_fact, company_dim)
    cvrs = company_dim.select("company_key", "cvr")
    return days.join(cvrs, "company_key").select(
        "cvr", "order_date", F.col("day_profit").alias("profit"))


COMPARISON_HEADER = "cvr;CompanyName;rep_transactions;sum_profit;est_orders540;Active;clv540;clv540_2;clv_avg"


def _compare(scored: DataFrame, rollup: DataFrame) -> DataFrame:
    """A row per roll-up row, with that row's ``company_key``."""
    rolled = rollup.select(F.col("cvr").alias("r_cvr"), "company_key", "company_name",
                           F.col("cltv_togo540_profit").alias("clv540_2"))
    joined = scored.join(rolled, scored["cvr"].eqNullSafe(rolled["r_cvr"]))
    return joined.select(
        "cvr", "company_name", "rep_transactions", "sum_profit", "est_orders540", "active",
        "clv540", "clv540_2",
        ((F.col("clv540") + F.col("clv540_2").cast("double")) / 2.0).alias("clv_avg"), "company_key")


def _compare_scored(spark: SparkSession, tables_dir: str, purchase: M.PurchaseParams, spend: M.SpendParams) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = C.cbs(cvr_event_log(t.order_fact, t.company_dim), customer="cvr")
    scored = MJ.score_summary(summary, purchase, spend, key="cvr")
    return _compare(scored, R.company_rollup(t.order_fact, t.company_dim, t.customer_dim))


def cvr_clv_comparison_scored(spark: SparkSession, tables_dir: str,
                              purchase: M.PurchaseParams = M.DEFAULT_PURCHASE,
                              spend: M.SpendParams = M.DEFAULT_SPEND) -> DataFrame:
    """Model CLV per registration number at frozen parameters beside the roll-up."""
    return _compare_scored(spark, tables_dir, purchase, spend).drop("company_key")


def write_comparison(compared: DataFrame, path: str) -> str:
    """The comparison as a semicolon-separated file, ordered by registration
    number, company name and company key."""
    lines = compared.select("cvr", "company_name", "company_key", EC.render(compared.drop("company_key")).alias("line"))
    return sinks.write_lines(ordered_lines(lines, COMPARISON_HEADER, ["cvr", "company_name", "company_key"]), path)


def cvr_clv_comparison_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The comparison file at frozen parameters: its lines as read back from it."""
    path = output_dir or sinks.scratch_path(spark, "cvr_clv_comparison_csv")
    write_comparison(_compare_scored(spark, tables_dir, M.DEFAULT_PURCHASE, M.DEFAULT_SPEND), path)
    read = global_row_number(sinks.read_records(spark, path, ";"), ["part", "place"], "line_no")
    return read.select(F.col("line_no").cast("int").alias("line_no"), "line")


def cvr_clv_comparison(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Fitted model CLV per registration number beside the roll-up, also
    written as a semicolon-separated file with decimal commas, and the fitted
    parameters published as ``cvr_clv_comparison_parameters``."""
    t = Tables(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The roll-up does not depend on the fits; it runs beside them.
        rollup_job = pool.submit(
            lambda: keep(R.company_rollup(t.order_fact, t.company_dim, t.customer_dim), eager=True))
        summary = C.cbs(cvr_event_log(t.order_fact, t.company_dim), customer="cvr")
        scored, purchase, spend = fit_and_score(summary, key="cvr")
        rollup = rollup_job.result()
    out = output_dir or sinks.output_root(spark)
    publish_report(spark, model_report(purchase, spend), f"{out}/cvr_clv_comparison_parameters")
    # Kept once, so the export and the returned rows come from one computation.
    result = keep(_compare(scored, rollup), eager=True)
    write_comparison(result, f"{out}/cvr_clv_comparison-{uuid.uuid4().hex[:12]}")
    return result.drop("company_key")


# ------------------------------------------------------------ by registered business

def registered_numbers(company_dim: DataFrame) -> DataFrame:
    """``(company_key, number)``: the registration number without outer
    spaces, filled with zeros to eight characters. Companies without a number
    are left out."""
    text = F.trim("cvr")
    number = F.when(F.length(text) < 8, F.lpad(text, 8, "0")).otherwise(text)
    return company_dim.where(text != "").select("company_key", number.alias("number"))


def registered_clv_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fitted 540-day value of each registered business beside its companies'
    rolled-up value. Companies that share a number have one purchase history,
    in which a day counts once. The fitted parameters are published as
    ``registered_company_clv_parameters``."""
    t = Tables(spark, tables_dir)
    numbers = registered_numbers(t.company_dim)
    days = keep(E.company_purchase_days(t.order_fact, t.company_dim))
    end = days.agg(F.max("order_date")).first()[0]
    merged = (days.join(numbers, "company_key").groupBy("number", "order_date")
              .agg(F.sum("day_profit").alias("day_profit")))
    rollup = (R.company_rollup(t.order_fact, t.company_dim, t.customer_dim).join(numbers, "company_key").groupBy("number")
              .agg(F.count("*").alias("companies"), F.sum("cltv_togo540_profit").cast("decimal(28,2)").alias("cltv_togo540_profit")))
    with ThreadPoolExecutor(max_workers=1) as pool:
        rollup_job = pool.submit(lambda: keep(rollup, eager=True))
        scored, purchase, spend = fit_and_score(C.cbs_from_days(merged, end, "number"), key="number")
        rollup = rollup_job.result()
    out = output_dir or sinks.output_root(spark)
    publish_report(spark, model_report(purchase, spend), f"{out}/registered_company_clv_parameters")
    return MJ.blend(scored, rollup, "number", ["companies"])


def registered_company_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lifetime value per registered business."""
    return registered_clv_table(spark, tables_dir)


# ----------------------------------------------------------------- validation

def holdout_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """BG/NBD fitted on the calibration period, predicted against the holdout.
    Parameters and totals are published as ``holdout_validation_report``."""
    holdout = keep(MJ.company_cbs_holdout(spark, tables_dir))
    best, _ = fit_purchase_model(holdout, False, ks=(1,))
    expected = M.expected_orders(_purchase_params(best), F.col("t_star"))
    rows = keep(holdout.select("company_key", "x_star", "t_star", expected.alias("expected_orders"))
                .withColumn("error", F.col("expected_orders") - F.col("x_star")))
    totals = rows.agg(F.sum("x_star").alias("x_star"), F.sum("expected_orders").alias("expected_orders")).first().asDict()
    report = report_rows("purchase", best) + [("total", name, float(value or 0)) for name, value in totals.items()]
    publish_report(spark, report, f"{output_dir or sinks.output_root(spark)}/holdout_validation_report")
    return rows


def clv_backtest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each company's profit after the cut-off beside two forecasts made from
    the orders up to it.

    They differ in the average spend: ``expected_profit`` divides all profit by
    the repeat days, as the company CLV table does, ``expected_profit_repeat``
    leaves out the profit of the first day. Parameters of the three fits and
    the totals are published as ``company_clv_backtest_report``."""
    summary = keep(C.cbs_holdout_from_days(MJ.company_days(spark, tables_dir), first_profit=True))
    later = (F.col("sales") - F.col("first_profit")).cast("double") / F.col("x")
    summary = summary.select("*", MJ.average_spend_column().alias("all_spend"), F.when(
        F.col("x") > 0, F.greatest(later, F.lit(0.0))).otherwise(0.0).alias("repeat_spend"))
    with ThreadPoolExecutor(max_workers=3) as pool:
        purchase_job = pool.submit(fit_purchase_model, summary, False)
        spend_jobs = [pool.submit(spend_fit_result, summary.select("x", F.col(m).alias("m"))) for m in ("all_spend", "repeat_spend")]
        purchase, _ = purchase_job.result()
        spends = [job.result() for job in spend_jobs]
    params = _purchase_params(purchase)
    scored = keep(summary.withColumn("expected_orders", M.expected_orders(params, F.col("t_star"))))
    profit, profit_repeat = (F.col("expected_orders") * M.spend_expected_value(M.SpendParams(*fit.values), m)
                             for fit, m in zip(spends, ("all_spend", "repeat_spend")))
    rows = keep(M.corrected_orders(scored, params, F.col("t_star")).select(
        "company_key", "x_star", F.col("sales_star").alias("actual_profit"), "repeat_spend", "expected_orders",
        "corrected_orders", profit.alias("expected_profit"), profit_repeat.alias("expected_profit_repeat")))
    totals = rows.agg(*[F.sum(c).alias(c) for c in ("actual_profit", "expected_profit", "expected_profit_repeat")]).first().asDict()
    report = (report_rows("purchase", purchase, k=purchase.key) + report_rows("spend", spends[0])
              + report_rows("spend_repeat", spends[1]) + [("total", name, float(value or 0)) for name, value in totals.items()])
    publish_report(spark, report, f"{output_dir or sinks.output_root(spark)}/company_clv_backtest_report")
    return rows


def company_clv_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profit forecast against the profit that followed."""
    return clv_backtest(spark, tables_dir)


def company_clv_fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted purchase and spend parameters behind the company CLV table:
    chosen k, every parameter, both log-likelihoods, and which parameters sit
    at the 10,000 bound (``at_bound_NAME`` = 1.0)."""
    summary = keep(MJ.company_cbs(spark, tables_dir))
    purchase, _ = fit_purchase_model(summary, False)
    spend = spend_fit_result(C.average_spend(summary))
    return spark.createDataFrame(model_report(purchase, spend), "model string, name string, value double")


# What fitted jobs return apart from the columns that depend on the fit.
REGISTERED_COMPANY_FIXED_SQL = ("WITH rollup AS (" + rollup_sql.COMPANY_ROLLUP_SQL + "), " + MJ._EVENT_LOG_CTE + """,
numbers AS (
  SELECT company_key, CASE WHEN length(trim(cvr, ' ')) < 8 THEN lpad(trim(cvr, ' '), 8, '0') ELSE trim(cvr, ' ') END AS number
  FROM company_dim WHERE trim(cvr, ' ') <> ''
),
days AS (
  SELECT number, order_date, sum(coalesce(profit, 0)) AS profit FROM log JOIN numbers USING (company_key) GROUP BY ALL
),
bought AS (SELECT number, count(*) AS transactions, sum(profit) AS profit_to_date FROM days GROUP BY number),
rolled AS (
  SELECT number, count(*) AS companies, sum(cltv_togo540_profit) AS clv540_old FROM rollup JOIN numbers USING (company_key)
  GROUP BY number
)
SELECT number, companies, transactions, CAST(profit_to_date AS DECIMAL(28,2)) AS profit_to_date,
       CAST(clv540_old AS DECIMAL(28,2)) AS clv540_old
FROM bought JOIN rolled USING (number)""")

BACKTEST_FIXED_SQL = "WITH " + MJ._EVENT_LOG_CTE + """,
days AS (SELECT company_key, order_date, sum(coalesce(profit, 0)) AS profit FROM log GROUP BY ALL),
cut AS (SELECT max(order_date) - 540 AS c FROM log),
firsts AS (SELECT company_key, min(order_date) AS f FROM days GROUP BY company_key),
sums AS (
  SELECT company_key, count(*) FILTER (order_date > c) AS x_star,
         coalesce(sum(profit) FILTER (order_date > c), 0) AS actual_profit,
         count(*) FILTER (order_date <= c AND order_date > f) AS x,
         coalesce(sum(profit) FILTER (order_date <= c AND order_date > f), 0) AS later
  FROM days JOIN firsts USING (company_key), cut WHERE f <= c GROUP BY company_key
)
SELECT company_key, x_star, CAST(actual_profit AS DECIMAL(28,2)) AS actual_profit,
       CASE WHEN x > 0 THEN greatest(CAST(later AS DOUBLE) / x, 0) ELSE 0 END AS repeat_spend
FROM sums"""

_CVR_MODEL_CTE = ("WITH rollup AS (" + rollup_sql.COMPANY_ROLLUP_SQL + "), " + MJ._EVENT_LOG_CTE + """,
cvr_log AS (
  SELECT cp.cvr, l.order_date, l.profit FROM log l JOIN company_dim cp USING (company_key)
),""" + MJ._cbs_cte_for("cvr_log", "cvr", "cvr_cbs") + "," +
    MJ._expected_orders_sql("cvr_cbs", "cvr", "540", False, prefix="cvr_eo") + """,
cvr_model AS (
  SELECT c.cvr, c.x AS rep_transactions, c.sales AS sum_profit, e.expected_orders AS est_orders540,
         CASE WHEN c.x > 0 THEN e.p_alive END AS active,
         e.expected_orders * """ + MJ._spend_sql(MJ._M_SQL, "c.x") + """ AS clv540
  FROM cvr_cbs c JOIN cvr_eo_out e ON e.cvr IS NOT DISTINCT FROM c.cvr
),
comparison AS (
  SELECT m.cvr, r.company_name, m.rep_transactions, m.sum_profit, m.est_orders540, m.active, m.clv540,
         r.cltv_togo540_profit AS clv540_2,
         (m.clv540 + CAST(r.cltv_togo540_profit AS DOUBLE)) / 2 AS clv_avg
  FROM cvr_model m JOIN rollup r ON r.cvr IS NOT DISTINCT FROM m.cvr
)""")

CVR_CLV_COMPARISON_SCORED_SQL = _CVR_MODEL_CTE + """
SELECT * FROM comparison"""
