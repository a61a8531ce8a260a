"""Roll precomputed customer lifetime value up to companies.

Each customer belongs to the company of its latest valid order. The latest
order is found with a ``max`` over ``(date_ordered_key, company_key)`` packed
into one exact decimal number (date times 10^19 plus company key; company keys
are positive 64-bit integers, so below 10^19). That keeps the aggregate a hash
aggregate with map-side partial aggregation - no sort of the order lines - so
order lines are reduced to one row per customer before anything is shuffled,
and a customer with a huge order history costs no more than any other. Ties on
the date go to the higher company key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.operators.joins import join_small

SUM_MONEY = "decimal(28,2)"

# Export header names of the two roll-up measures, in file column order.
ROLLUP_MEASURE_KEYS = {"cltv_todate_profit": "CLTVtodateProfit",
                       "cltv_togo540_profit": "CLTVtogo540Profit"}


_PACK = "10000000000000000000"
# Stands in for a missing date key: below every 32-bit integer.
_NO_DATE = -(2 ** 31) - 1


def latest_order(rows: DataFrame, key: str) -> DataFrame:
    """``(key, company_key, date_ordered_key)``: per ``key``, the row with the
    highest date key, ties going to the highest company key. Company keys must
    be positive; a missing date key sorts below every other."""
    date = F.coalesce(F.col("date_ordered_key").cast("decimal(11,0)"), F.lit(_NO_DATE).cast("decimal(11,0)"))
    packed = date * F.lit(_PACK).cast("decimal(20,0)") + F.col("company_key").cast("decimal(20,0)")
    top = rows.groupBy(key).agg(F.max(packed).alias("_top"))
    company = F.pmod(F.col("_top"), F.lit(_PACK).cast("decimal(20,0)"))
    day = F.expr(f"(_top - pmod(_top, CAST({_PACK} AS DECIMAL(20,0)))) div {_PACK}")
    return top.select(key, company.cast("bigint").alias("company_key"),
                      F.when(day != _NO_DATE, day.cast("int")).alias("date_ordered_key"))


def latest_company(order_fact: DataFrame, company_dim: DataFrame,
                   customer_dim: DataFrame, require_todate_revenue: bool = False) -> DataFrame:
    """``(customer_key, company_key, date_ordered_key)`` of each customer's
    latest order among orders booked to known, positive companies.

    Date keys are compared as integers, invalid keys included. Customers must
    have a positive key and exist in ``customer_dim``; with
    ``require_todate_revenue`` they also need a to-date revenue.
    """
    companies = company_dim.select("company_key").where(F.col("company_key") > 0).distinct()
    # Lines are first reduced to each customer's latest date per company (a
    # map-side partial aggregate), so the company lookup moves pairs, not
    # order lines. An inner join with the distinct keys keeps the optimizer
    # from moving the lookup below the aggregate as it would a semi-join.
    pairs = (order_fact.select("customer_key", "company_key", "date_ordered_key")
             .where((F.col("company_key") > 0) & (F.col("customer_key") > 0))
             .groupBy("customer_key", "company_key")
             .agg(F.max("date_ordered_key").alias("date_ordered_key")))
    latest = latest_order(pairs.join(companies, "company_key", "inner"), "customer_key")
    customers = customer_dim.where(F.col("customer_key") > 0)
    if require_todate_revenue:
        customers = customers.where(F.col("cltv_todate_revenue").isNotNull())
    return latest.join(customers.select("customer_key"), "customer_key", "left_semi")


def _assigned_measures(order_fact, company_dim, customer_dim, measures, require_todate_revenue):
    assigned = latest_company(order_fact, company_dim, customer_dim, require_todate_revenue)
    values = customer_dim.select("customer_key", *measures)
    return assigned.join(values, "customer_key")


def company_rollup(order_fact: DataFrame, company_dim: DataFrame, customer_dim: DataFrame,
                   measures=("cltv_todate_profit", "cltv_togo540_profit"),
                   require_todate_revenue: bool = True, with_customer_count: bool = False) -> DataFrame:
    """Sum of the assigned customers' measures per company, with the
    company's name and registration number. Null values are skipped and an
    all-null sum stays null. Companies keep their own key even when they share
    a name or registration number."""
    measures = list(measures)
    rows = _assigned_measures(order_fact, company_dim, customer_dim, measures, require_todate_revenue)
    aggs = [F.sum(m).cast(SUM_MONEY).alias(m) for m in measures]
    if with_customer_count:
        aggs.append(F.count_distinct("customer_key").alias("customer_count"))
    sums = rows.groupBy("company_key").agg(*aggs)
    names = company_dim.select("company_key", "company_name", "cvr")
    out = sums.join(names, "company_key")
    extra = ["customer_count"] if with_customer_count else []
    return out.select("company_key", "company_name", "cvr", *measures, *extra)


def company_customer_count(order_fact: DataFrame, company_dim: DataFrame,
                           customer_dim: DataFrame) -> DataFrame:
    """Distinct customers the roll-up assigns to each company."""
    assigned = latest_company(order_fact, company_dim, customer_dim, require_todate_revenue=True)
    return (assigned.groupBy("company_key")
            .agg(F.count_distinct("customer_key").alias("customer_count")))


INDUSTRY_MEASURES = ("cltv_todate_revenue", "cltv_todate_profit",
                     "cltv_togo360_revenue", "cltv_togo360_profit")


def company_industry_clv(order_fact: DataFrame, company_dim: DataFrame, customer_dim: DataFrame,
                         company_trade_code: DataFrame, trade_code_dim: DataFrame,
                         require_todate_revenue: bool = False) -> DataFrame:
    """360-day roll-up fanned out to each company's trade codes.

    Companies are summed first and fanned out afterwards, so the bridge
    multiplies company rows, not customer rows. The weighting factor is
    reported but not applied: summing across codes counts a company once per
    code. The trade-code dimension is broadcast when its row count is small.
    """
    rollup = company_rollup(order_fact, company_dim, customer_dim, INDUSTRY_MEASURES,
                            require_todate_revenue=require_todate_revenue)
    codes = trade_code_dim.select("trade_code_key", "trade_code", "trade_code_name", "section")
    bridge = company_trade_code.select("company_key", "trade_code_key", "weighting_factor")
    return (join_small(rollup.join(bridge, "company_key"), codes, "trade_code_key")
            .select("company_key", "company_name", "cvr", *INDUSTRY_MEASURES,
                    "weighting_factor", "trade_code_key", "trade_code", "trade_code_name", "section"))


def trade_code_clv_summary(industry: DataFrame, trade_code_dim: DataFrame) -> DataFrame:
    """360-day value per trade code, as reported and weighted by share.

    Identical industry rows (repeated bridge rows) count once.
    """
    rows = industry.select("company_key", "trade_code_key", "weighting_factor",
                           "cltv_togo360_profit").distinct()
    weighted = F.col("weighting_factor") * F.col("cltv_togo360_profit")
    sums = (rows.groupBy("trade_code_key")
            .agg(F.count_distinct("company_key").alias("companies"),
                 F.sum("cltv_togo360_profit").cast(SUM_MONEY).alias("profit360"),
                 F.sum(weighted).cast("decimal(38,6)").alias("weighted_profit360"),
                 F.sum("weighting_factor").cast("decimal(25,4)").alias("weight_total")))
    codes = trade_code_dim.select("trade_code_key", "trade_code", "section")
    return (join_small(sums, codes, "trade_code_key")
            .select("trade_code_key", "trade_code", "section", "companies", "profit360",
                    "weighted_profit360", "weight_total"))


def cvr_rollup(rollup: DataFrame) -> DataFrame:
    """Roll-up totals per registration number as stored; null is one group."""
    return (rollup.groupBy("cvr")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count_distinct("company_name").alias("names"),
                 F.sum("cltv_todate_profit").cast(SUM_MONEY).alias("cltv_todate_profit"),
                 F.sum("cltv_togo540_profit").cast(SUM_MONEY).alias("cltv_togo540_profit")))


def shared_cvr_companies(company_dim: DataFrame) -> DataFrame:
    """Companies whose trimmed registration number is held by two or more rows."""
    cleaned = (company_dim
               .withColumn("cvr_clean", F.regexp_replace(F.col("cvr"), r"^\s+|\s+$", ""))
               .where(F.col("cvr_clean").isNotNull() & (F.col("cvr_clean") != "")))
    counts = (cleaned.groupBy("cvr_clean")
              .agg(F.count(F.lit(1)).alias("companies"),
                   F.count_distinct("company_name").alias("names"))
              .where(F.col("companies") >= 2))
    return (cleaned.join(counts, "cvr_clean")
            .select("company_key", "cvr_clean", "company_name", "companies", "names"))


def unpivot_measures(rollup: DataFrame, id_col: str = "company_key",
                     names: dict | None = None) -> DataFrame:
    """Measure columns as ``(key, value)`` rows; null values stay as rows."""
    names = names or ROLLUP_MEASURE_KEYS
    renamed = rollup.select(id_col, *[F.col(c).alias(k) for c, k in names.items()])
    return renamed.unpivot([id_col], list(names.values()), "key", "value")


def customer_clv_left(customer_dim: DataFrame, customer_cltv: DataFrame,
                      measures) -> DataFrame:
    """Every customer with the separate value mart attached; customers without
    a mart row keep null measures."""
    mart = customer_cltv.select("customer_key", *measures)
    return (customer_dim.select("customer_key", "segment", "company_name", "cvr")
            .join(mart, "customer_key", "left"))
