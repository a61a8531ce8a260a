"""Streams over order lines arriving as files: results equal the batch jobs,
late lines are taken, and a replayed batch is not counted twice."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from clvforge.operators import cbs as C
from clvforge.operators import eventlog as E
from clvforge.streaming import order_stream as S
from compare import assert_same_rows

COMPANIES = [(10, "Ten", "1"), (20, "Twenty", "2")]
CUSTOMERS = [(1,), (2,), (3,)]


def _orders(spark, rows):
    return spark.createDataFrame(
        [(i, d, cu, co, Decimal("1.00"), None if p is None else Decimal(p), dt.datetime(2020, 1, 1) + dt.timedelta(days=i))
         for i, (d, cu, co, p) in enumerate(rows)],
        "order_id long, date_ordered_key int, customer_key long, company_key long, "
        "net_revenue decimal(18,2), profit decimal(18,2), loaded_at timestamp")


# Three load batches; the third holds a line loaded long after its order day
# and a line for an older date that must not move its customer.
BATCHES = [
    [(20190101, 1, 10, "5"), (20190105, 1, 10, "7"), (20190105, 2, 20, None), (0, 2, 20, "1")],
    [(20190301, 1, 20, "3"), (20190301, 1, 20, "3"), (20190302, 3, -1, "2"), (20190401, 3, 99, "2")],
    [(20180101, 2, 10, "9"), (20190102, 1, 10, "4"), (20230230, 2, 10, "1")],
]


def _deliver(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start=start):
        _orders(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"load_{i:03d}"))


def test_streams_equal_batch_results_across_restart(spark, scratch):
    root = os.path.join(scratch, "stream-test")
    incoming, out, ckpt = (os.path.join(root, n) for n in ("incoming", "out", "ckpt"))
    company_dim = spark.createDataFrame(COMPANIES, "company_key long, company_name string, cvr string")
    customer_dim = spark.createDataFrame(CUSTOMERS, "customer_key long")

    def run():
        stream = S.read_order_stream(spark, incoming + "/*", max_files_per_trigger=1)
        for start, name in ((S.start_event_log_stream, "log"), (S.start_purchase_day_stream, "days")):
            start(stream, company_dim, out, f"{ckpt}/{name}").awaitTermination()
        S.start_latest_company_stream(stream, company_dim, customer_dim, out,
                                      f"{ckpt}/latest").awaitTermination()

    _deliver(spark, incoming, BATCHES[:2])
    run()
    # Fold the first two batches into snapshots; later reads add only newer deltas.
    assert S.compact_purchase_days(spark, out) == 1
    assert S.compact_latest_company(spark, out) == 1
    _deliver(spark, incoming, BATCHES[2:], start=2)
    run()
    run()  # nothing new: output must not change

    everything = _orders(spark, [r for b in BATCHES for r in b])
    log = E.company_event_log(everything, company_dim)
    got = S.read_event_log_outputs(spark, out)
    assert_same_rows([tuple(r)[:3] for r in got.where(~F.col("rejected")).collect()],
                     [tuple(r) for r in log.collect()])
    quarantine = E.order_fact_quarantine(everything, company_dim)
    assert sorted(r.reason for r in got.where("rejected").collect()) == \
        sorted(r.reason for r in quarantine.collect())
    assert_same_rows([tuple(r) for r in S.current_cbs(spark, out).collect()],
                     [tuple(r) for r in C.cbs(log).collect()])
    latest = {r.customer_key: (r.company_key, r.date_ordered_key) for r in S.current_latest(spark, out).collect()}
    assert latest == {1: (20, 20190301), 2: (10, 20230230)}
    # A second compaction covers every batch and leaves the results unchanged.
    before = sorted(tuple(r) for r in S.current_cbs(spark, out).collect())
    assert S.compact_purchase_days(spark, out) == 2
    assert S.compact_purchase_days(spark, out) == 2
    assert S.compact_latest_company(spark, out) == 2
    assert sorted(tuple(r) for r in S.current_cbs(spark, out).collect()) == before
    assert {r.customer_key: (r.company_key, r.date_ordered_key)
            for r in S.current_latest(spark, out).collect()} == latest
