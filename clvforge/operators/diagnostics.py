"""Model diagnostics as tables: histograms, binned scatter, least-squares
trend with a confidence band, correlation, weekly repeat-purchase series,
purchase-timing regularity and sampled timing patterns.

Everything that grows with the data is an aggregate; only bounded results
(per-bin counts, a handful of totals, one row per week of history) are
shaped on the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.special import student_t_quantile
from clvforge.operators import models as M


def nice_width(raw: float) -> float:
    """Smallest number of the form 1, 2 or 5 times a power of ten that is at
    least ``raw``."""
    if raw <= 0:
        return 1.0
    power = 10.0 ** math.floor(math.log10(raw))
    for mult in (1.0, 2.0, 5.0, 10.0):
        width = mult * power
        if width >= raw * (1 - 1e-12):
            return width
    return 10.0 * power


def histogram(values: DataFrame, col: str) -> DataFrame:
    """``(lo, hi, n)`` per bin, empty bins included: about ceil(log2 n + 1)
    bins of a nice width, right-closed, the first also holding its lower edge."""
    spark = values.sparkSession
    vals = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    n, lo, hi = vals.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    if not n:
        return spark.createDataFrame([], "lo double, hi double, n bigint")
    bins_wanted = math.ceil(math.log2(n) + 1)
    width = nice_width((hi - lo) / bins_wanted) if hi > lo else nice_width(abs(lo) * 0.1 or 1.0)
    start = math.floor(lo / width + 1e-9) * width
    stop = math.ceil(hi / width - 1e-9) * width
    nbins = max(1, int(round((stop - start) / width)))
    idx = F.ceil((F.col("v") - F.lit(start)) / F.lit(width) - F.lit(1e-9)) - 1
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(nbins - 1)).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select((F.lit(start) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def scatter_bins(rows: DataFrame, x: str, y: str, low: float = 0.0, high: float = 5000.0,
                 width: float = 100.0) -> DataFrame:
    """Counts on a grid of ``width`` cells over [low, high]^2; rows outside
    are dropped first and the top edge falls in the last cell."""
    last = int(round((high - low) / width)) - 1
    inside = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()
                        & F.col(x).between(low, high) & F.col(y).between(low, high))

    def cell(c):
        return F.least(F.floor((F.col(c).cast("double") - low) / width), F.lit(last)).cast("int")

    return (inside.groupBy(cell(x).alias("bin_model"), cell(y).alias("bin_rollup"))
            .agg(F.count(F.lit(1)).alias("n")))


def linear_trend(rows: DataFrame, x: str, y: str, points: int = 80, level: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` at ``points`` evenly spaced x
    values, with a ``level`` confidence band for the mean; no rows when fewer
    than three points or no spread in x."""
    spark = rows.sparkSession
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    s = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(xs).alias("mx"), F.avg(ys).alias("my"),
        F.min(xs).alias("lo"), F.max(xs).alias("hi"),
        F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy"),
        F.regr_sxy(ys, xs).alias("sxy")).first()
    schema = "point int, x double, fit double, lower double, upper double"
    n = s["n"]
    if n is None or n < 3 or not s["sxx"]:
        return spark.createDataFrame([], schema)
    slope = s["sxy"] / s["sxx"]
    intercept = s["my"] - slope * s["mx"]
    sigma = math.sqrt(max((s["syy"] - s["sxy"] ** 2 / s["sxx"]) / (n - 2), 0.0))
    t = student_t_quantile(1 - (1 - level) / 2, n - 2)
    out = []
    for i in range(points):
        xi = s["lo"] + (s["hi"] - s["lo"]) * i / (points - 1)
        fit = intercept + slope * xi
        half = t * sigma * math.sqrt(1.0 / n + (xi - s["mx"]) ** 2 / s["sxx"])
        out.append((i, xi, fit, fit - half, fit + half))
    return spark.createDataFrame(out, schema)


def correlation(rows: DataFrame, x: str, y: str) -> DataFrame:
    """``n`` complete rows, ``skipped`` others, and Pearson's r (null when n < 2
    or a column is constant)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return rows.agg(
        F.count(F.when(both, F.lit(1))).alias("n"),
        F.count(F.when(~both, F.lit(1))).alias("skipped"),
        F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))).alias("correlation"))


# ------------------------------------------------------------ weekly series

def _log_bounds(event_log: DataFrame):
    return event_log.agg(F.min("order_date"), F.max("order_date")).first()


def repeat_days(event_log: DataFrame) -> DataFrame:
    """Distinct (company, day) pairs after each company's first purchase day,
    with that first day."""
    days = event_log.select("company_key", "order_date").distinct()
    first = days.groupBy("company_key").agg(F.min("order_date").alias("first_date"))
    return days.join(first, "company_key").where(F.col("order_date") > F.col("first_date"))


def _weekly_frame(spark, start: dt.date, end: dt.date):
    last = ((end - start).days - 6) // 7
    return last, spark.range(max(last + 1, 0)).select(F.col("id").cast("int").alias("period"))


def incremental_transactions(event_log: DataFrame) -> DataFrame:
    """Repeat purchase days per complete week of history, with a running
    total. The weekly table has one row per week of the history (a bounded
    size), so the running total is a small window."""
    spark = event_log.sparkSession
    start, end = _log_bounds(event_log)
    if start is None:
        return spark.createDataFrame([], "period int, period_start date, repeats bigint, cumulative bigint")
    last, periods = _weekly_frame(spark, start, end)
    period = F.floor(F.datediff(F.col("order_date"), F.lit(start)) / 7).cast("int")
    counts = repeat_days(event_log).groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("repeats"))
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return (periods.join(counts, "period", "left")
            .select("period", F.date_add(F.lit(start), F.col("period") * 7).alias("period_start"),
                    F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"))
            .withColumn("cumulative", F.sum("repeats").over(w).cast("bigint")))


def tracking_incremental(event_log: DataFrame, params: M.PurchaseParams,
                         dropout_at_first: bool = True) -> DataFrame:
    """Weekly actual repeat days beside the model's expectation.

    The expectation for a company first buying on day f is E(t) at age
    t = start + 7(p + 1) - f. E depends on age only, so it is evaluated once
    per age (ages span the history in days), cohorts of equal first day are
    counted, and each cohort is spread over the weeks after its first day.
    """
    spark = event_log.sparkSession
    start, end = _log_bounds(event_log)
    schema = "period int, actual bigint, expected double, cumulative_expected double"
    if start is None:
        return spark.createDataFrame([], schema)
    last, periods = _weekly_frame(spark, start, end)
    if last < 0:
        return spark.createDataFrame([], schema)
    actual = incremental_transactions(event_log).select("period", F.col("repeats").alias("actual"))
    cohorts = (event_log.groupBy("company_key").agg(F.min("order_date").alias("first_date"))
               .groupBy("first_date").agg(F.count(F.lit(1)).alias("companies")))
    max_age = 7 * (last + 1) + 1
    ages = (spark.range(1, max_age + 1).select(F.col("id").cast("int").alias("age"))
            .withColumn("e", M.expected_repeats_by_age(params, F.col("age"), dropout_at_first)))
    offset = F.datediff(F.col("first_date"), F.lit(start))
    # Weeks p whose end lies after the cohort's first day: age = 7(p+1) - offset > 0.
    first_week = F.greatest(F.floor(offset / 7).cast("int"), F.lit(0))
    spread = (cohorts.select("companies", offset.alias("offset"),
                             F.explode(F.sequence(first_week, F.lit(last))).alias("period"))
              .withColumn("age", (F.col("period") + 1) * 7 - F.col("offset"))
              .where(F.col("age") > 0))
    cum = (spread.join(ages, "age").groupBy("period")
           .agg(F.sum(F.col("companies") * F.col("e")).alias("cumulative_expected")))
    w = Window.orderBy("period")
    return (periods.join(cum, "period", "left").join(actual, "period", "left")
            .select("period", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce("cumulative_expected", F.lit(0.0)).alias("cumulative_expected"))
            .withColumn("expected", F.col("cumulative_expected")
                        - F.coalesce(F.lag("cumulative_expected").over(w), F.lit(0.0)))
            .select("period", "actual", "expected", "cumulative_expected"))


def purchase_regularity(event_log: DataFrame) -> DataFrame:
    """Wheat-Morrison regularity from each company's last two gaps:
    u = last / (last + previous); v = mean (u - 0.5)^2; k = (1 - 4v) / (8v).

    The window only sees one company's distinct purchase days, at most one
    row per calendar day, so a very active company stays bounded.
    """
    days = event_log.select("company_key", "order_date").distinct()
    w = Window.partitionBy("company_key").orderBy(F.col("order_date").desc())
    last3 = days.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 3)
    per = (last3.groupBy("company_key")
           .agg(F.count(F.lit(1)).alias("days"),
                F.max(F.when(F.col("rn") == 1, F.col("order_date"))).alias("d1"),
                F.max(F.when(F.col("rn") == 2, F.col("order_date"))).alias("d2"),
                F.max(F.when(F.col("rn") == 3, F.col("order_date"))).alias("d3"))
           .where(F.col("days") >= 3))
    g1 = F.datediff("d1", "d2").cast("double")
    g2 = F.datediff("d2", "d3").cast("double")
    u = g1 / (g1 + g2)
    stats = per.agg(F.count(F.lit(1)).alias("companies"),
                    F.avg((u - 0.5) * (u - 0.5)).alias("v"))
    v = F.col("v")
    return stats.select("companies", "v",
                        F.when(v > 0, (F.lit(1.0) - 4 * v) / (8 * v)).alias("regularity"))


def timing_patterns(event_log: DataFrame, cutoff: dt.date, n: int = 30, seed: int = 42) -> DataFrame:
    """Every purchase day of ``n`` companies picked uniformly at random
    (repeatably for a seed), tagged Past (on or before ``cutoff``) or Future.

    Companies are ranked by a seeded hash of their key and the first ``n``
    taken with a distributed top-n, so the pick needs no driver-side list.
    """
    companies = event_log.select("company_key").distinct()
    chosen = (companies.withColumn("_h", F.xxhash64(F.col("company_key"), F.lit(seed)))
              .orderBy("_h", "company_key").limit(n).select("company_key"))
    days = event_log.select("company_key", "order_date").distinct()
    phase = F.when(F.col("order_date") <= F.lit(cutoff), F.lit("Past")).otherwise(F.lit("Future"))
    # At most n chosen keys, so the broadcast side is bounded by the argument.
    return (days.join(F.broadcast(chosen), "company_key")
            .select("company_key", "order_date", phase.alias("phase")))

