"""Distribution summaries of value measures: counts, means, exact medians,
kernel density curves and approximate quantiles, all as table rows.

Long ``(key, value)`` input is used throughout, so any number of measures is
handled by the same plan. Per-measure statistics are one row per measure
(a handful), while work that grows with the data - density contributions,
ranks - stays distributed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.operators.quantiles import exact_quantiles
from clvforge.session import keep

GRID_POINTS = 512
# Bandwidths beyond which a Gaussian kernel term exp(-z^2 / 2) underflows to
# exactly 0 in double precision (exp(-745) is below the smallest double).
KERNEL_REACH = 40.0
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def profile(long: DataFrame, keys: list[str], tiebreak=()) -> DataFrame:
    """``key, n, nulls, mean, median`` for every measure key in ``keys``."""
    long = keep(long)
    counts = (long.groupBy("key")
              .agg(F.count("value").alias("n"),
                   F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
                   F.avg(F.col("value").cast("double")).alias("mean")))
    spark = long.sparkSession
    all_keys = spark.createDataFrame([(k,) for k in keys], "key string")
    medians = exact_quantiles(long, "key", "value", [0.5], tiebreak).select(
        "key", F.col("value").alias("median"))
    return (all_keys.join(counts, "key", "left").join(medians, "key", "left")
            .select("key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    "mean", "median"))


def bandwidths(values: DataFrame, tiebreak=()) -> list[tuple]:
    """Silverman's rule per measure with at least two values:
    0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to sd and then 1 when
    the minimum is 0. Returns ``(key, n, bw)`` rows (one per measure)."""
    stats = values.groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                      F.stddev_samp(F.col("value").cast("double")).alias("sd"))
    quart = (exact_quantiles(values, "key", "value", [0.25, 0.75], tiebreak)
             .groupBy("key").agg(
                 (F.max_by("value", "q") - F.min_by("value", "q")).alias("iqr")))
    rows = stats.join(quart, "key").where(F.col("n") >= 2).collect()
    out = []
    for row in rows:
        sd = row["sd"] or 0.0
        lo = min(sd, (row["iqr"] or 0.0) / 1.34)
        if lo == 0:
            lo = sd if sd else 1.0
        out.append((row["key"], int(row["n"]), 0.9 * lo * row["n"] ** -0.2))
    return out


def kernel_density(values: DataFrame, points: int = GRID_POINTS, tiebreak=()) -> DataFrame:
    """Gaussian kernel density per measure on a shared grid of ``points``
    from the smallest to the largest value of all measures.

    Each task adds up the kernels of its values in one array per measure and
    hands on at most ``points`` rows for each. Values further than
    ``KERNEL_REACH`` bandwidths from a grid point are left out there: the kernel
    is below the smallest double and adds exactly 0.
    """
    spark = values.sparkSession
    values = keep(values.where(F.col("value").isNotNull()))
    bws = bandwidths(values, tiebreak)
    if not bws:
        return spark.createDataFrame([], "key string, point int, x double, density double")
    lo, hi = values.agg(F.min(F.col("value").cast("double")), F.max(F.col("value").cast("double"))).first()
    grid = np.linspace(lo, hi, points)
    widths = {key: bw for key, _, bw in bws}

    def add_up(frames):
        sums = {key: np.zeros(points) for key in widths}
        for frame in frames:
            for key, own in frame.groupby("key")["value"]:
                if key not in widths:
                    continue
                v, bw = np.sort(own.to_numpy()), widths[key]
                first = np.searchsorted(v, grid - KERNEL_REACH * bw)
                last = np.searchsorted(v, grid + KERNEL_REACH * bw, side="right")
                for at in np.flatnonzero(last > first):
                    z = (grid[at] - v[first[at]:last[at]]) / bw
                    sums[key][at] += np.exp(z * z * -0.5).sum()
        for key, own in sums.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"key": key, "point": used, "s": own[used]})

    sums = (values.select("key", F.col("value").cast("double").alias("value"))
            .mapInPandas(add_up, "key string, point int, s double").groupBy("key", "point").agg(F.sum("s").alias("s")))
    # One row per measure and grid point.
    every = spark.createDataFrame([(key, float(n), bw) for key, n, bw in bws], "key string, n double, bw double").select(
        "*", F.posexplode(F.array(*map(F.lit, grid.tolist()))).alias("point", "x"))
    return (every.join(sums, ["key", "point"], "left")
            .select("key", "point", "x",
                    (F.coalesce(F.col("s"), F.lit(0.0)) * INV_SQRT_2PI / (F.col("n") * F.col("bw"))).alias("density")))
