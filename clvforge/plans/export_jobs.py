"""Jobs over the semicolon-separated company value exports, and jobs that
produce such exports (and the comma-separated order extract).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.operators import distributions as D
from clvforge.operators import ordering as O
from clvforge.operators import quantiles as Q
from clvforge.operators import rollup as R
from clvforge.plans import rollup_jobs
from clvforge.session import keep
from clvforge.sources import european_csv as EC
from clvforge.sources import sinks
from clvforge.sources.tables import ORDER_FACT, Tables

log = logging.getLogger(__name__)

MEASURE_KEYS = ["CLTVtodateProfit", "CLTVtogo540Profit"]
PROFILE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
RANGE_LOW, RANGE_HIGH, MARKER = -100.0, 5000.0, 130.0
# Sketches of up to 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def cltv_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed company value rows of every readable export line."""
    return EC.load_exports(Tables(spark, tables_dir).cltv_export_lines)


def cltv_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot be read, with the first failing check."""
    return EC.quarantine_exports(Tables(spark, tables_dir).cltv_export_lines)


def export_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid export rows as long ``(key, value)`` rows, nulls kept, with the
    line's position as a tie-breaker for ordering."""
    rows = cltv_export_load(spark, tables_dir)
    return R.unpivot_measures(rows.withColumn("_line", F.struct("file_name", "line_no")),
                              "_line", R.ROLLUP_MEASURE_KEYS).select(
        "key", "value", F.col("_line.file_name").alias("file_name"),
        F.col("_line.line_no").alias("line_no"))


def clv_distribution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean and exact median of each export measure."""
    return D.profile(export_measures(spark, tables_dir), MEASURE_KEYS,
                     tiebreak=("file_name", "line_no"))


def density_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density curve of each export measure (512 points)."""
    values = export_measures(spark, tables_dir).where(F.col("value").isNotNull())
    return D.kernel_density(values, tiebreak=("file_name", "line_no"))


def density_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of values in [-100, 5000] only, with the 130 marker on each row."""
    values = export_measures(spark, tables_dir).where(
        F.col("value").between(RANGE_LOW, RANGE_HIGH))
    return (D.kernel_density(values, tiebreak=("file_name", "line_no"))
            .withColumn("marker", F.lit(MARKER)))


def clv_measure_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the roll-up's two measures (mergeable sketch)."""
    long = rollup_jobs.unpivot_cltv_measures(spark, tables_dir)
    return (Q.approx_quantiles(long, "key", "value", PROFILE_QUANTILES)
            .select("key", "q", "n", F.col("value").cast("decimal(28,2)")))


def company_customer_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers and exact order rows per company.

    HyperLogLog sketches merge map-side, so a company with a huge order history
    needs no more memory than any other, and one with few customers takes a few
    bytes for each of them.
    """
    orders = Tables(spark, tables_dir).order_fact
    return (orders.where((F.col("company_key") > 0) & (F.col("customer_key") > 0))
            .groupBy("company_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", SKETCH_BITS)).alias("customers")))


def ordered_lines(rows: DataFrame, header: str, order: list[str]) -> DataFrame:
    """``(line_no, line)``: the header, then the given lines in ``order``
    (code-point order, nulls last)."""
    first = rows.sparkSession.createDataFrame([(1, header)], "line_no int, line string")
    numbered = O.global_row_number(rows, order, "rn")
    return first.unionByName(numbered.select((F.col("rn") + 1).cast("int").alias("line_no"), "line"))


def rollup_lines(rollup: DataFrame) -> DataFrame:
    """The roll-up as export lines, by company name and key."""
    shown = rollup.select("company_key", "company_name", "cvr", "cltv_todate_profit", "cltv_togo540_profit")
    return ordered_lines(shown.select("company_name", "company_key", EC.render(shown).alias("line")), EC.EXPORT_HEADER,
                         ["company_name", "company_key"])


def company_rollup_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Company roll-up rendered as semicolon export lines, also written out."""
    lines = rollup_lines(rollup_jobs.company_rollup(spark, tables_dir))
    target = output_dir or sinks.scratch_path(spark, "company_rollup_csv")
    sinks.write_lines(lines, target)
    return lines


def order_extract(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order lines of known companies with name and registration number,
    written as comma-separated text and returned as read back from it."""
    t = Tables(spark, tables_dir)
    companies = t.company_dim.select("company_key", "company_name", "cvr")
    rows = (t.order_fact.where(F.col("company_key") > 0).join(companies, "company_key")
            .select("date_ordered_key", "company_key", "company_name", "cvr", "customer_key",
                    "order_id", "net_revenue", "profit"))
    target = output_dir or sinks.scratch_path(spark, "order_extract")
    sinks.write_csv(rows, target)
    by_name = {f.name: f for f in ORDER_FACT.fields}
    schema = T.StructType([
        by_name["date_ordered_key"], by_name["company_key"],
        T.StructField("company_name", T.StringType()), T.StructField("cvr", T.StringType()),
        by_name["customer_key"], by_name["order_id"], by_name["net_revenue"], by_name["profit"]])
    return sinks.read_csv(spark, target, schema)


def company_rollup_with_export(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The company roll-up, also written as a semicolon-separated file with
    decimal commas, NA for null, sorted by company name with nulls last."""
    rollup = keep(rollup_jobs.company_rollup(spark, tables_dir))
    sinks.write_lines(rollup_lines(rollup), output_dir or sinks.scratch_path(spark, "company_rollup"))
    return rollup


def reconcile_exports(exported: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every exported line with a company beside that company's rolled-up
    values, and every rolled-up company without a line.

    Two joins instead of a full outer one: a company may be on any number of
    lines, and only a one-sided join can split such a company between tasks."""
    lines = exported.where(F.col("company_key").isNotNull()).select(
        "company_key", "file_name", "line_no", F.col("cltv_todate_profit").alias("export_todate"),
        F.col("cltv_togo540_profit").alias("export_togo540"))
    rolled = rollup.select("company_key", F.lit(True).alias("rolled"), F.col("cltv_todate_profit").alias("rollup_todate"),
                           F.col("cltv_togo540_profit").alias("rollup_togo540"))
    unlisted = rolled.join(lines.select("company_key").distinct(), "company_key", "left_anti")
    both = lines.join(rolled, "company_key", "left").unionByName(unlisted, allowMissingColumns=True)
    same = (F.col("export_todate").eqNullSafe(F.col("rollup_todate"))
            & F.col("export_togo540").eqNullSafe(F.col("rollup_togo540")))
    status = (F.when(F.col("rolled").isNull(), "export only").when(F.col("file_name").isNull(), "rollup only")
              .when(same, "same").otherwise("changed"))
    change = (F.col("rollup_togo540") - F.col("export_togo540")).cast("decimal(28,2)")
    return both.select("company_key", "file_name", "line_no", status.alias("status"), "export_todate", "rollup_todate",
                       "export_togo540", "rollup_togo540", change.alias("change540"))


def cltv_export_reconciliation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The stored exports beside today's roll-up. The number of rows per
    status is published as ``cltv_export_reconciliation_report``."""
    exported = keep(cltv_export_load(spark, tables_dir))
    rollup = keep(rollup_jobs.company_rollup(spark, tables_dir))
    rows = keep(reconcile_exports(exported, rollup))
    report = sinks.publish_table(rows.groupBy("status").agg(F.count("*").alias("rows")),
                                 f"{output_dir or sinks.output_root(spark)}/cltv_export_reconciliation_report")
    log.info("export lines per status: %s", dict(map(tuple, report.collect())))
    return rows


ORDER_EXTRACT_SQL = """
SELECT f.date_ordered_key, f.company_key, c.company_name, c.cvr, f.customer_key, f.order_id,
       f.net_revenue, f.profit
FROM order_fact f JOIN company_dim c ON c.company_key = f.company_key
WHERE f.company_key > 0"""
