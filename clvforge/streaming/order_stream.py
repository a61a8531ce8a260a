"""Incremental company purchase log, purchase summaries and latest companies.

Order lines arrive as files in a folder (the warehouse's load batches, in
``loaded_at`` order). Each stream reads them with a declared schema and
appends, per micro-batch, a small delta to its output table:

* the purchase log and the quarantine: the batch's accepted lines and its
  rejected lines with their first failing check;
* purchase days: the batch's per-company, per-day profit and row counts;
* latest companies: each customer's latest ``(date_ordered_key, company_key)``
  within the batch.

Every delta is written to its own ``batch_id`` partition with dynamic
partition overwrite, so a batch replayed after a crash replaces its own
output instead of adding to it; together with the stream checkpoint this is
exactly-once. Nothing is dropped for lateness: a line loaded months after its
order day lands in a later delta, and readers fold all deltas together
(``sum`` for days, ``max`` for latest orders), so late lines update their
company or customer exactly like on-time ones. The folded state is bounded by
companies times calendar days (or by customers), not by order lines.

A long-running stream adds one delta per micro-batch, so reading every delta
would cost more and more over time. ``compact_purchase_days`` and
``compact_latest_company`` fold the deltas up to the newest batch into a new
snapshot folder beside the table (``<table>_snapshots/through_<batch>``);
readers then read the newest snapshot plus only the deltas of later batches,
which partition pruning skips to. Compaction writes new folders only and can
run while the stream is appending: it folds batches that are already written,
and a replayed batch rewrites its delta with the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvforge.functions.dates import parse_date_key
from clvforge.operators import cbs as C
from clvforge.operators import eventlog as E
from clvforge.operators import rollup as R
from clvforge.sources.tables import ORDER_FACT

PURCHASE_LOG = "purchase_log"
QUARANTINE = "quarantine"
PURCHASE_DAYS = "purchase_days"
LATEST = "latest_company"


def read_order_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files under ``folder``, oldest file first."""
    reader = spark.readStream.schema(ORDER_FACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's delta as partition ``batch_id`` of ``table``;
    rewriting the same batch replaces only its own partition."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_table(spark: SparkSession, path: str, schema: str, after: int | None = None,
                through: int | None = None) -> DataFrame:
    """Deltas of ``path`` with ``after < batch_id <= through`` (either bound optional)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if after is not None:
        df = df.where(F.col("batch_id") > after)
    if through is not None:
        df = df.where(F.col("batch_id") <= through)
    return df.drop("batch_id")


def _snapshot_root(output_dir: str, table: str) -> str:
    return os.path.join(output_dir, f"{table}_snapshots")


def _newest_snapshot(spark: SparkSession, output_dir: str, table: str) -> tuple[int, str] | None:
    """``(batch, path)`` of the newest complete snapshot of ``table``, if any."""
    root = _snapshot_root(output_dir, table)
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        done = f"{root}/{name}/_SUCCESS"
        if name.startswith("through_") and fs.exists(_fs(spark, done)[1]):
            found.append((int(name[len("through_"):]), f"{root}/{name}"))
    return max(found) if found else None


def _folded(spark: SparkSession, output_dir: str, table: str, schema: str, fold,
            through: int | None = None) -> DataFrame:
    """Newest snapshot plus later deltas (up to ``through``), folded."""
    snapshot = _newest_snapshot(spark, output_dir, table)
    after = snapshot[0] if snapshot else None
    rows = _read_table(spark, os.path.join(output_dir, table), schema, after, through)
    if snapshot:
        rows = spark.read.schema(schema).parquet(snapshot[1]).unionByName(rows)
    return fold(rows)


def _compact(spark: SparkSession, output_dir: str, table: str, schema: str, fold) -> int | None:
    path = os.path.join(output_dir, table)
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    newest = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    snapshot = _newest_snapshot(spark, output_dir, table)
    if newest is None or (snapshot and snapshot[0] >= newest):
        return snapshot[0] if snapshot else None
    folded = _folded(spark, output_dir, table, schema, fold, through=newest)
    target = os.path.join(_snapshot_root(output_dir, table), f"through_{newest:012d}")
    folded.write.mode("errorifexists").parquet(target)
    return int(newest)


# --------------------------------------------------------------- purchase log

def start_event_log_stream(orders: DataFrame, company_dim: DataFrame, output_dir: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append accepted lines to ``output_dir/purchase_log`` and rejected lines
    with their reason to ``output_dir/quarantine``."""
    classified = E.classify_orders(orders, company_dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _append_batch(batch.where(F.col("reason").isNull())
                      .select("company_key", "order_date", "profit"),
                      os.path.join(output_dir, PURCHASE_LOG), batch_id)
        _append_batch(batch.where(F.col("reason").isNotNull()).select(*ORDER_FACT.names, "reason"),
                      os.path.join(output_dir, QUARANTINE), batch_id)
        batch.unpersist()

    return _start(classified, handle, checkpoint, available_now)


def read_event_log_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Purchase log and quarantine together, with a rejected flag and reason."""
    log = _read_table(spark, os.path.join(output_dir, PURCHASE_LOG),
                      "company_key bigint, order_date date, profit decimal(18,2)")
    bad_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_FACT.fields)
    bad = _read_table(spark, os.path.join(output_dir, QUARANTINE), bad_schema + ", reason string")
    accepted = log.select("company_key", "order_date", "profit", F.lit(False).alias("rejected"),
                          F.lit(None).cast("string").alias("reason"))
    rejected = bad.select("company_key", parse_date_key(F.col("date_ordered_key")).alias("order_date"),
                          "profit", F.lit(True).alias("rejected"), "reason")
    return accepted.unionByName(rejected)


# ---------------------------------------------------------- purchase summaries

DAY_SCHEMA = "company_key bigint, order_date date, day_profit decimal(38,2), day_rows bigint"


def start_purchase_day_stream(orders: DataFrame, company_dim: DataFrame, output_dir: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's per-company, per-day profit to ``output_dir/purchase_days``."""
    log = E.company_event_log(orders, company_dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = C.purchase_days(batch).select(
            "company_key", "order_date", F.col("day_profit").cast("decimal(38,2)").alias("day_profit"),
            F.col("day_rows").cast("bigint").alias("day_rows"))
        _append_batch(days, os.path.join(output_dir, PURCHASE_DAYS), batch_id)

    return _start(log, handle, checkpoint, available_now)


def _fold_days(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("company_key", "order_date")
            .agg(F.sum("day_profit").cast("decimal(38,2)").alias("day_profit"),
                 F.sum("day_rows").cast("bigint").alias("day_rows")))


def current_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything seen so far, folded into one row per company and purchase day."""
    return _folded(spark, output_dir, PURCHASE_DAYS, DAY_SCHEMA, _fold_days)


def compact_purchase_days(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the purchase-day deltas into a new snapshot; returns the last
    batch it covers (None when nothing has arrived yet)."""
    return _compact(spark, output_dir, PURCHASE_DAYS, DAY_SCHEMA, _fold_days)


def current_cbs(spark: SparkSession, output_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """The company summary as of every line seen so far."""
    days = current_days(spark, output_dir)
    return C.cbs(days.select("company_key", "order_date", F.col("day_profit").alias("profit")), cutoff)


# ----------------------------------------------------------- latest companies

LATEST_SCHEMA = "customer_key bigint, company_key bigint, date_ordered_key int"


def start_latest_company_stream(orders: DataFrame, company_dim: DataFrame, customer_dim: DataFrame,
                                output_dir: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Append each batch's latest order per customer to ``output_dir/latest_company``."""
    companies = company_dim.select("company_key").where(F.col("company_key") > 0).distinct()
    customers = customer_dim.select("customer_key").where(F.col("customer_key") > 0)
    valid = (orders.where((F.col("company_key") > 0) & (F.col("customer_key") > 0))
             .join(companies, "company_key", "left_semi")
             .join(customers, "customer_key", "left_semi")
             .select("customer_key", "company_key", "date_ordered_key"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_batch(_latest(batch), os.path.join(output_dir, LATEST), batch_id)

    return _start(valid, handle, checkpoint, available_now)


def _latest(rows: DataFrame) -> DataFrame:
    return R.latest_order(rows, "customer_key")


def current_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each customer's latest company over every line seen so far."""
    return _folded(spark, output_dir, LATEST, LATEST_SCHEMA, _latest)


def compact_latest_company(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the latest-company deltas into a new snapshot; returns the last
    batch it covers (None when nothing has arrived yet)."""
    return _compact(spark, output_dir, LATEST, LATEST_SCHEMA, _latest)

