"""From order lines to the company purchase log the models read.

An order line enters the log when its company is a real, known company and its
date key is a real calendar date. Every other line is set aside with the first
reason it fails, so that log plus quarantine account for every input row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import parse_date_key

REASON_COMPANY_KEY = "company_key"
REASON_UNKNOWN_COMPANY = "unknown_company"
REASON_DATE = "date"


def known_companies(company_dim: DataFrame) -> DataFrame:
    """Distinct company keys of the dimension, as a lookup side."""
    return company_dim.select("company_key").where(F.col("company_key").isNotNull()).distinct()


def _flag_known(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """order_fact with a boolean ``known`` telling whether its company exists.

    A left join against the distinct key list keeps every order row once; the
    dimension is the small side, so adaptive execution broadcasts it when its
    measured size allows and otherwise sort-merge joins it.
    """
    keys = known_companies(company_dim).withColumn("known", F.lit(True))
    return (order_fact.join(keys, "company_key", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def rejection_reason(company_key: Column, known: Column, date_key: Column) -> Column:
    """First failing check of an order line, or null when the line is good."""
    return (F.when(company_key <= 0, F.lit(REASON_COMPANY_KEY))
            .when(~known, F.lit(REASON_UNKNOWN_COMPANY))
            .when(parse_date_key(date_key).isNull(), F.lit(REASON_DATE)))


def classify_orders(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Every order row with ``order_date`` and ``reason`` (null when accepted)."""
    flagged = _flag_known(order_fact, company_dim)
    return (flagged
            .withColumn("order_date", parse_date_key(F.col("date_ordered_key")))
            .withColumn("reason", rejection_reason(F.col("company_key"), F.col("known"),
                                                   F.col("date_ordered_key"))))


def company_event_log(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Purchase log ``(company_key, order_date, profit)``; repeats stay repeated.

    Only the needed columns are read from the order table, and the key filter
    reaches the Parquet scan.
    """
    orders = (order_fact.select("company_key", "date_ordered_key", "profit")
              .where(F.col("company_key") > 0))
    keys = known_companies(company_dim)
    return (orders.join(keys, "company_key", "left_semi")
            .withColumn("order_date", parse_date_key(F.col("date_ordered_key")))
            .where(F.col("order_date").isNotNull())
            .select("company_key", "order_date", "profit"))


def company_purchase_days(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """The purchase log reduced to ``(company_key, order_date, day_profit,
    day_rows)``, equal to ``cbs.purchase_days(company_event_log(...))``.

    Order lines are summed per company and date key first - a map-side
    partial aggregate, so the company lookup moves day rows rather than order
    lines, and a company holding a large share of the lines brings at most
    one row per calendar day. A valid date key names exactly one date, so
    the sums per date key are the sums per day. The lookup is an inner join
    with the distinct key list rather than a semi-join, which the optimizer
    would move below the aggregate and so back onto the order lines.
    """
    keyed = (order_fact.select("company_key", "date_ordered_key", "profit")
             .where(F.col("company_key") > 0)
             .groupBy("company_key", "date_ordered_key")
             .agg(F.sum(F.coalesce(F.col("profit"), F.lit(0))).alias("day_profit"),
                  F.count(F.lit(1)).alias("day_rows")))
    return (keyed.join(known_companies(company_dim), "company_key", "inner")
            .withColumn("order_date", parse_date_key(F.col("date_ordered_key")))
            .where(F.col("order_date").isNotNull())
            .select("company_key", "order_date", "day_profit", "day_rows"))


def customer_stays(order_fact: DataFrame, company_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Which company each customer bought for, from when until when.

    A customer belongs to the highest company key among its orders of a day. A
    stay is a run of order days at one company and is valid until the day before
    the next one begins. Order lines are first summed per customer, company and
    day; then a customer has at most one row per calendar day."""
    lines = (order_fact.where((F.col("company_key") > 0) & (F.col("customer_key") > 0))
             .groupBy("customer_key", "company_key", "date_ordered_key").agg(F.sum(F.coalesce("profit", F.lit(0))).alias("profit"))
             .withColumn("day", parse_date_key(F.col("date_ordered_key"))).where(F.col("day").isNotNull()))
    days = (lines.join(known_companies(company_dim), "company_key")
            .join(customer_dim.select("customer_key").distinct(), "customer_key")
            .groupBy("customer_key", "day").agg(F.max("company_key").alias("company_key"), F.sum("profit").alias("profit")))
    in_order = Window.partitionBy("customer_key").orderBy("day")
    moved = ~F.col("company_key").eqNullSafe(F.lag("company_key").over(in_order))
    stays = (days.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(in_order).cast("int"))
             .groupBy("customer_key", "stay").agg(
                 F.max("company_key").alias("company_key"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").alias("order_days"), F.sum("profit").cast("decimal(28,2)").alias("profit")))
    following = F.lead("first_day").over(Window.partitionBy("customer_key").orderBy("stay"))
    return stays.select("customer_key", "stay", "company_key", "first_day", "last_day",
                        F.date_sub(following, 1).alias("valid_to"), "order_days", "profit")


def order_fact_quarantine(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Order rows the company models reject, unchanged, with the first reason."""
    cols = order_fact.columns
    return (classify_orders(order_fact, company_dim)
            .where(F.col("reason").isNotNull())
            .select(*cols, "reason"))


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
