"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` keeps all of a group's values in one task. The
exact version here range-sorts ``(group, value)`` across many tasks and counts
rows per partition and group. These counts tell in which partition, and at which
place there, a needed rank lies, so the values themselves move once. Quantiles
use linear interpolation between order statistics (the usual "type 7"
definition; the median of an even count is the mean of the two middle values).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.session import keep


def exact_quantiles(df: DataFrame, key: str, value: str, probs, tiebreak=(),
                    partitions: int | None = None) -> DataFrame:
    """``(key, q, value, n)`` for each group with at least one non-null value.

    For few groups, such as the measures of a table: the places of their ranks
    are sent to every task."""
    spark = df.sparkSession
    vals = df.select(key, F.col(value).cast("double").alias("_v"), *tiebreak).where(F.col("_v").isNotNull())
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_last(), F.col("_v").asc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    ranged = keep(vals.repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)
                  .select(key, "_v", F.monotonically_increasing_id().alias("_at")))
    # Per partition and group: how many rows, and where they start.
    cells = (ranged.groupBy(key, F.shiftright("_at", 33).alias("_pid"))
             .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_at").alias("_start")))
    so_far = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = (cells.withColumn("_before", F.sum("_cnt").over(so_far) - F.col("_cnt"))
             .withColumn("n", F.sum("_cnt").over(Window.partitionBy(key))))
    rank = (F.col("n") - 1) * F.col("q")
    picks = (_with_probs(cells, probs)
             .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor(rank), F.ceil(rank)))))
             .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_cnt")))
             .select("q", "n", "_rank", (F.col("_start") + F.col("_rank") - F.col("_before")).alias("_at")))
    low, high = F.min_by("_v", "_rank"), F.max_by("_v", "_rank")
    return (ranged.join(F.broadcast(picks), "_at").groupBy(key, "q", "n")
            .agg((low + (rank - F.min("_rank")) * (high - low)).alias("value")))


def _with_probs(totals: DataFrame, probs) -> DataFrame:
    """Each row once per probability, built as an array column."""
    arr = F.array(*[F.lit(float(q)) for q in probs])
    return totals.select("*", F.explode(arr).alias("q"))


def approx_quantiles(df: DataFrame, key: str, value: str, probs,
                     relative_error: float = 0.001) -> DataFrame:
    """``(key, q, n, value)`` from Spark's mergeable quantile sketch; every
    value is an actual data value with rank error at most
    ``relative_error * n``. Partial sketches are merged, so memory per group
    stays bounded however many values it holds."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    arr = F.percentile_approx(F.col(value), [float(q) for q in probs], accuracy)
    agg = (df.where(F.col(value).isNotNull()).groupBy(key)
           .agg(F.count(F.lit(1)).alias("n"), arr.alias("_values")))
    return agg.select(key, "n", F.posexplode("_values").alias("_i", "value")).select(
        key, F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("_i") + 1).alias("q"),
        "n", "value")
