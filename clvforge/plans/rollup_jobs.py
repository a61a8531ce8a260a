"""Roll-up jobs: customer value summed into companies, trade codes and
registration numbers. Each job reads the warehouse tables of one folder.

The SQL constants state, in plain SQL over the same tables, what each job
returns; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvforge.operators import rollup as R
from clvforge.sources.tables import CUSTOMER_MART_MEASURES, Tables


def customer_latest_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's company: that of its latest order to a known company."""
    t = Tables(spark, tables_dir)
    return R.latest_company(t.order_fact, t.company_dim, t.customer_dim)


def company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """To-date and 540-day customer profit summed into the latest company."""
    t = Tables(spark, tables_dir)
    return R.company_rollup(t.order_fact, t.company_dim, t.customer_dim)


def company_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers the roll-up assigns to each company."""
    t = Tables(spark, tables_dir)
    return R.company_customer_count(t.order_fact, t.company_dim, t.customer_dim)


def company_industry_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """360-day roll-up per company, one row per trade code of the company."""
    t = Tables(spark, tables_dir)
    return R.company_industry_clv(t.order_fact, t.company_dim, t.customer_dim,
                                  t.company_trade_code, t.trade_code_dim)


def trade_code_clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """360-day company value per trade code, plain and weighted."""
    t = Tables(spark, tables_dir)
    industry = R.company_industry_clv(t.order_fact, t.company_dim, t.customer_dim,
                                      t.company_trade_code, t.trade_code_dim)
    return R.trade_code_clv_summary(industry, t.trade_code_dim)


def cvr_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company roll-up totalled per registration number."""
    return R.cvr_rollup(company_rollup(spark, tables_dir))


def shared_cvr_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies sharing a registration number with another company."""
    return R.shared_cvr_companies(Tables(spark, tables_dir).company_dim)


def unpivot_cltv_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-up's two value columns as long (key, value) rows."""
    return R.unpivot_measures(company_rollup(spark, tables_dir))


def customer_clv_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with the separate value mart attached."""
    t = Tables(spark, tables_dir)
    return R.customer_clv_left(t.customer_dim, t.customer_cltv, CUSTOMER_MART_MEASURES)


_LATEST_SQL = """
latest AS (
  SELECT customer_key, company_key, date_ordered_key FROM (
    SELECT f.customer_key, f.company_key, f.date_ordered_key,
           row_number() OVER (PARTITION BY f.customer_key
                              ORDER BY f.date_ordered_key DESC, f.company_key DESC) AS rn
    FROM order_fact f
    JOIN customer_dim c ON c.customer_key = f.customer_key
    WHERE f.company_key > 0 AND c.customer_key > 0 {customer_filter}
      AND f.company_key IN (SELECT company_key FROM company_dim)
  ) WHERE rn = 1
)"""

CUSTOMER_LATEST_COMPANY_SQL = "WITH " + _LATEST_SQL.format(customer_filter="") + """
SELECT customer_key, company_key, date_ordered_key FROM latest"""

COMPANY_ROLLUP_SQL = "WITH " + _LATEST_SQL.format(
    customer_filter="AND c.cltv_todate_revenue IS NOT NULL") + """
SELECT l.company_key, cp.company_name, cp.cvr,
       CAST(sum(c.cltv_todate_profit) AS DECIMAL(28,2)) AS cltv_todate_profit,
       CAST(sum(c.cltv_togo540_profit) AS DECIMAL(28,2)) AS cltv_togo540_profit
FROM latest l
JOIN customer_dim c ON c.customer_key = l.customer_key
JOIN company_dim cp ON cp.company_key = l.company_key
GROUP BY l.company_key, cp.company_name, cp.cvr"""

COMPANY_CUSTOMER_COUNT_SQL = "WITH " + _LATEST_SQL.format(
    customer_filter="AND c.cltv_todate_revenue IS NOT NULL") + """
SELECT company_key, CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count
FROM latest GROUP BY company_key"""

COMPANY_INDUSTRY_CLV_SQL = "WITH " + _LATEST_SQL.format(customer_filter="") + """,
sums AS (
  SELECT l.company_key, cp.company_name, cp.cvr,
         CAST(sum(c.cltv_todate_revenue) AS DECIMAL(28,2)) AS cltv_todate_revenue,
         CAST(sum(c.cltv_todate_profit) AS DECIMAL(28,2)) AS cltv_todate_profit,
         CAST(sum(c.cltv_togo360_revenue) AS DECIMAL(28,2)) AS cltv_togo360_revenue,
         CAST(sum(c.cltv_togo360_profit) AS DECIMAL(28,2)) AS cltv_togo360_profit
  FROM latest l
  JOIN customer_dim c ON c.customer_key = l.customer_key
  JOIN company_dim cp ON cp.company_key = l.company_key
  GROUP BY l.company_key, cp.company_name, cp.cvr
)
SELECT s.*, b.weighting_factor, b.trade_code_key, d.trade_code, d.trade_code_name, d.section
FROM sums s
JOIN company_trade_code b ON b.company_key = s.company_key
JOIN trade_code_dim d ON d.trade_code_key = b.trade_code_key"""

TRADE_CODE_CLV_SUMMARY_SQL = "WITH industry AS (" + COMPANY_INDUSTRY_CLV_SQL + """),
rows AS (SELECT DISTINCT company_key, trade_code_key, weighting_factor, cltv_togo360_profit FROM industry)
SELECT r.trade_code_key, d.trade_code, d.section,
       CAST(count(DISTINCT r.company_key) AS BIGINT) AS companies,
       CAST(sum(r.cltv_togo360_profit) AS DECIMAL(28,2)) AS profit360,
       CAST(sum(r.weighting_factor * r.cltv_togo360_profit) AS DECIMAL(38,6)) AS weighted_profit360,
       CAST(sum(r.weighting_factor) AS DECIMAL(25,4)) AS weight_total
FROM rows r JOIN trade_code_dim d ON d.trade_code_key = r.trade_code_key
GROUP BY r.trade_code_key, d.trade_code, d.section"""

CVR_ROLLUP_SQL = "WITH rollup AS (" + COMPANY_ROLLUP_SQL + """)
SELECT cvr, CAST(count(*) AS BIGINT) AS companies,
       CAST(count(DISTINCT company_name) AS BIGINT) AS names,
       CAST(sum(cltv_todate_profit) AS DECIMAL(28,2)) AS cltv_todate_profit,
       CAST(sum(cltv_togo540_profit) AS DECIMAL(28,2)) AS cltv_togo540_profit
FROM rollup GROUP BY cvr"""

SHARED_CVR_COMPANIES_SQL = """
WITH cleaned AS (
  SELECT company_key, regexp_replace(cvr, '^\\s+|\\s+$', '', 'g') AS cvr_clean, company_name
  FROM company_dim
), valid AS (SELECT * FROM cleaned WHERE cvr_clean IS NOT NULL AND cvr_clean <> ''),
counts AS (
  SELECT cvr_clean, CAST(count(*) AS BIGINT) AS companies,
         CAST(count(DISTINCT company_name) AS BIGINT) AS names
  FROM valid GROUP BY cvr_clean HAVING count(*) >= 2
)
SELECT v.company_key, v.cvr_clean, v.company_name, c.companies, c.names
FROM valid v JOIN counts c ON c.cvr_clean = v.cvr_clean"""

UNPIVOT_CLTV_MEASURES_SQL = "WITH rollup AS (" + COMPANY_ROLLUP_SQL + """)
SELECT company_key, 'CLTVtodateProfit' AS key, cltv_todate_profit AS value FROM rollup
UNION ALL
SELECT company_key, 'CLTVtogo540Profit' AS key, cltv_togo540_profit AS value FROM rollup"""

CUSTOMER_CLV_LEFT_SQL = """
SELECT c.customer_key, c.segment, c.company_name, c.cvr,
       m.cltv_todate_revenue, m.cltv_todate_profit, m.cltv_togo360_revenue,
       m.cltv_togo360_profit, m.cltv_togo720_revenue, m.cltv_togo720_profit
FROM customer_dim c LEFT JOIN customer_cltv m ON m.customer_key = c.customer_key"""
