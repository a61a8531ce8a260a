"""Companies followed over time: by the year of their first purchase, and as
they were known at the end of each quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import parse_date_key
from clvforge.operators.eventlog import known_companies
from clvforge.session import keep

MONEY = "decimal(28,2)"


def cohort_value(days: DataFrame) -> DataFrame:
    """``(cohort, year, companies, buyers, purchase_days, profit,
    cumulative_profit)`` from purchase days (``company_key``, ``order_date``,
    ``day_profit``).

    Every cohort has a row for each year from its own to the last year of any
    purchase, also for years in which none of it bought."""
    by_year = (days.groupBy("company_key", F.year("order_date").alias("year"))
               .agg(F.count("*").alias("days"), F.sum("day_profit").alias("profit")))
    # At most one row per company and calendar year.
    joined = by_year.withColumn("cohort", F.min("year").over(Window.partitionBy("company_key")))
    bought = keep(joined.groupBy("cohort", "year").agg(
        F.count("*").alias("buyers"), F.sum("days").alias("purchase_days"), F.sum("profit").alias("profit")))
    last = bought.agg(F.max("year")).first()[0]
    # In its first year, a cohort's buyers are all its companies.
    grid = (bought.where("cohort = year")
            .select("cohort", F.col("buyers").alias("companies"), F.explode(F.sequence("cohort", F.lit(last).cast("int"))).alias("year")))
    so_far = Window.partitionBy("cohort").orderBy("year")
    return (grid.join(bought, ["cohort", "year"], "left").na.fill(0, ["buyers", "purchase_days"])
            .withColumn("profit", F.coalesce("profit", F.lit(0)).cast(MONEY))
            .select("cohort", "year", "companies", "buyers", "purchase_days", "profit",
                    F.sum("profit").over(so_far).cast(MONEY).alias("cumulative_profit")))


def known_summaries(order_fact: DataFrame, company_dim: DataFrame) -> DataFrame:
    """``(company_key, snapshot, x, t_x, t_cal, sales)``: each company's purchase
    summary on the last day of every quarter, from the orders loaded by then.

    An order counts from the quarter in which its day lies or it was loaded,
    whichever is later. Per company and quarter, only what became known in it
    is added up; running totals over at most one row a quarter do the rest, so
    no order is copied to later snapshots."""
    day = parse_date_key(F.col("date_ordered_key"))
    known = F.greatest(day, F.to_date("loaded_at"))
    quarter_end = F.last_day(F.add_months(F.trunc(known, "quarter"), 2))
    lines = (order_fact.where(F.col("company_key") > 0).select("company_key", day.alias("day"), quarter_end.alias("snapshot"), "profit")
             .where(F.col("day").isNotNull()).groupBy("company_key", "day", "snapshot")
             .agg(F.sum(F.coalesce("profit", F.lit(0))).alias("profit"))
             .join(known_companies(company_dim), "company_key"))
    lines = keep(lines)
    last = lines.agg(F.max("day")).first()[0]
    days = (lines.groupBy("company_key", "day").agg(F.min("snapshot").alias("snapshot")).groupBy("company_key", "snapshot")
            .agg(F.count("*").alias("days"), F.min("day").alias("first"), F.max("day").alias("last")))
    new = (lines.groupBy("company_key", "snapshot").agg(F.sum("profit").alias("profit"))
           .join(days, ["company_key", "snapshot"], "left"))
    # Every quarter's end from a company's first one on, as months apart.
    ends = F.sequence(F.trunc("start", "month"), F.trunc(F.lit(last), "month"), F.expr("interval 3 months"))
    grid = (new.groupBy("company_key").agg(F.min("snapshot").alias("start")).where(F.col("start") <= F.lit(last))
            .select("company_key", F.explode(ends).alias("month")).select("company_key", F.last_day("month").alias("snapshot"))
            .where(F.col("snapshot") <= F.lit(last)))
    so_far = Window.partitionBy("company_key").orderBy("snapshot")
    first, latest = F.min("first").over(so_far), F.max("last").over(so_far)
    return (grid.join(new, ["company_key", "snapshot"], "left")
            .select("company_key", "snapshot", (F.sum("days").over(so_far) - 1).alias("x"), F.datediff(latest, first).alias("t_x"),
                    F.datediff("snapshot", first).alias("t_cal"), F.sum("profit").over(so_far).cast(MONEY).alias("sales")))
