"""Customer-by-sufficient-statistic (CBS) summaries of a purchase log.

One row per customer (here: company, or registration number) with the numbers
the purchase models need: repeat purchase days ``x``, recency ``t_x``, age
``t_cal``, the sum of log gaps ``litt`` and total profit ``sales``.

Plan shape: a partial-then-final aggregation to purchase days (the heavy order
rows never cross the network unaggregated), one window over each customer's
days (at most one row per calendar day, so a hot customer stays bounded) and a
final aggregation that reuses the window's partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.session import keep

SUM_MONEY = "decimal(28,2)"


def purchase_days(event_log: DataFrame, customer: str = "company_key") -> DataFrame:
    """One row per customer and purchase day with the day's profit (null as 0)
    and its number of rows."""
    return (event_log
            .groupBy(customer, "order_date")
            .agg(F.sum(F.coalesce(F.col("profit"), F.lit(0))).alias("day_profit"),
                 F.count(F.lit(1)).alias("day_rows")))


def latest_date(event_log: DataFrame) -> dt.date | None:
    """Latest order date of the whole log (a single scalar)."""
    return event_log.agg(F.max("order_date")).first()[0]


def _days_with_gaps(days: DataFrame, customer: str) -> DataFrame:
    w = Window.partitionBy(customer).orderBy("order_date")
    return days.withColumn("gap", F.datediff(F.col("order_date"),
                                              F.lag("order_date").over(w)))


def _summary_columns(cutoff: Column, in_cal: Column) -> list[Column]:
    first = F.min(F.when(in_cal, F.col("order_date")))
    last = F.max(F.when(in_cal, F.col("order_date")))
    return [
        (F.count(F.when(in_cal, F.lit(1))) - 1).cast("bigint").alias("x"),
        F.datediff(last, first).cast("int").alias("t_x"),
        F.datediff(cutoff, first).cast("int").alias("t_cal"),
        F.coalesce(F.sum(F.when(in_cal & F.col("gap").isNotNull(), F.log(F.col("gap")))),
                   F.lit(0.0)).alias("litt"),
        first.alias("first_date"),
        F.coalesce(F.sum(F.when(in_cal, F.col("day_profit"))), F.lit(0)).cast(SUM_MONEY).alias("sales"),
    ]


def cbs(event_log: DataFrame, cutoff: dt.date | None = None,
        customer: str = "company_key") -> DataFrame:
    """Calibration summary up to ``cutoff`` (default: the log's latest date).

    Rows after the cutoff are ignored; customers first buying after it are
    absent. Always ``0 <= t_x <= t_cal``.
    """
    return cbs_from_days(purchase_days(event_log, customer), cutoff, customer)


def cbs_from_days(days: DataFrame, cutoff: dt.date | None = None,
                  customer: str = "company_key") -> DataFrame:
    """``cbs`` from purchase days already reduced (``customer``,
    ``order_date``, ``day_profit``), one row per customer and day."""
    if cutoff is None:
        # Keep the day-level table (far smaller than the order lines) so the
        # latest date and the summary come from one scan of the orders.
        days = keep(days)
        cutoff = days.agg(F.max("order_date")).first()[0]
    cut = F.lit(cutoff).cast("date")
    days = days.where(F.col("order_date") <= cut)
    return (_days_with_gaps(days, customer)
            .groupBy(customer)
            .agg(*_summary_columns(cut, F.lit(True))))


def cbs_holdout(event_log: DataFrame, cutoff: dt.date | None = None,
                holdout_days: int = 540, customer: str = "company_key") -> DataFrame:
    """Calibration summary at ``cutoff`` plus what followed up to the log's end.

    ``end`` is the latest date of the log and the cutoff defaults to ``end``
    minus ``holdout_days``. ``t_star`` is the same for every row; ``x_star`` and
    ``sales_star`` count purchase days and profit in (cutoff, end].
    """
    return cbs_holdout_from_days(purchase_days(event_log, customer), cutoff, holdout_days, customer)


def cbs_holdout_from_days(days: DataFrame, cutoff: dt.date | None = None, holdout_days: int = 540,
                          customer: str = "company_key", first_profit: bool = False) -> DataFrame:
    """``cbs_holdout`` from purchase days already reduced, one row per
    customer and day. ``first_profit`` adds the profit of the first day."""
    days = keep(days)
    end = days.agg(F.max("order_date")).first()[0]
    if end is None:
        end = dt.date(1970, 1, 1)
    if cutoff is None:
        cutoff = end - dt.timedelta(days=holdout_days)
    cut = F.lit(cutoff).cast("date")
    in_cal = F.col("order_date") <= cut
    after = F.col("order_date") > cut
    t_star = (end - cutoff).days
    # The first day is the one without a gap before it.
    first = [F.sum(F.when(F.col("gap").isNull(), F.col("day_profit"))).cast(SUM_MONEY).alias("first_profit")] * first_profit
    return (_days_with_gaps(days, customer)
            .groupBy(customer)
            .agg(*_summary_columns(cut, in_cal),
                 F.count(F.when(after, F.lit(1))).cast("bigint").alias("x_star"),
                 F.coalesce(F.sum(F.when(after, F.col("day_profit"))), F.lit(0))
                 .cast(SUM_MONEY).alias("sales_star"), *first)
            .where(F.col("first_date").isNotNull())
            .withColumn("t_star", F.lit(t_star).cast("int"))
            .select(customer, "x", "t_x", "t_cal", "litt", "first_date", "sales",
                    "t_star", "x_star", "sales_star", *["first_profit"] * first_profit))


def average_spend(summary: DataFrame, customer: str = "company_key") -> DataFrame:
    """Average profit per repeat purchase day, floored at zero.

    ``sales`` includes the first purchase day while ``x`` counts repeats only,
    so the value is deliberately inflated (double at ``x = 1``), as the spend
    model's production use expects.
    """
    m = F.when(F.col("x") > 0,
               F.greatest(F.col("sales").cast("double") / F.col("x"), F.lit(0.0))).otherwise(F.lit(0.0))
    return summary.select(customer, "x", "sales", m.alias("m"))

