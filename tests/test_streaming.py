"""Stream merges survive a stop and restart with the same final rows."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from patronage.operators import cleaning, eda, rfm, segments
from patronage.operators.rfm import customer_rfm
from patronage.plans import jobs
from patronage.sources.tables import segment_scheme
from patronage.streaming import arrivals

from helpers import lines, ts

STREAM_JOBS = {"dedup": jobs.arrivals_dedup_stream, "months": jobs.arrivals_monthly_trends}


def _split_arrivals(spark, data_root, out_dir):
    src = spark.read.parquet(f"{data_root}/sf0.001/line_arrivals.parquet")
    # One file per group of delivery batches, so the stream sees several epochs.
    src = src.withColumn("part", (F.col("batch_id") % 4))
    feed = f"{out_dir}/feed"
    for p in range(4):
        src.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{feed}/p{p}")
    return src.drop("part"), feed


def test_merge_restart_and_upsert(spark, data_root, out_dir):
    src, feed = _split_arrivals(spark, data_root, out_dir)
    history = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    state_root = f"{out_dir}/state"
    arrivals.run_merge(spark.readStream.schema(arrivals.ARRIVAL_SCHEMA).option("recursiveFileLookup", "true")
                       .option("maxFilesPerTrigger", "1").parquet(feed), state_root, history=history,
                       track_customers=True, stop_after_batches=2)
    state = arrivals.run_merge(spark.readStream.schema(arrivals.ARRIVAL_SCHEMA).option("recursiveFileLookup", "true")
                               .option("maxFilesPerTrigger", "1").parquet(feed), state_root, history=history,
                               track_customers=True)
    held = arrivals.held_lines(spark, state)
    expected = cleaning.working_table(history.unionByName(src.drop("arrived_at", "batch_id")))
    assert held.count() == expected.count()
    assert held.exceptAll(expected).count() == 0 and expected.exceptAll(held).count() == 0
    progress = arrivals.last_merged_batch(spark, state).collect()
    assert len(progress) >= 2
    upserted = arrivals.current_customer_rfm(arrivals.latest_customers(spark, state))
    batch = customer_rfm(expected)
    a = {r["CustomerID"]: (r["frequency"], round(r["monetary"], 4), r["recency_days"]) for r in upserted.collect()}
    b = {r["CustomerID"]: (r["frequency"], round(r["monetary"], 4), r["recency_days"]) for r in batch.collect()}
    assert a == b


def test_dedup_stream_restart(spark, data_root, out_dir):
    src, feed = _split_arrivals(spark, data_root, out_dir)
    def reader():
        return (spark.readStream.schema(arrivals.ARRIVAL_SCHEMA)
                .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(feed))
    root = f"{out_dir}/dedup"
    arrivals.dedup_arrivals(reader(), root, stop_after_batches=2)
    arrivals.dedup_arrivals(reader(), root)
    got = arrivals.deduplicated_arrivals(spark, root)
    cols = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    want = src.groupBy(*cols).agg(
        F.min(F.struct("arrived_at", "batch_id")).alias("f"), F.count(F.lit(1)).alias("deliveries")
    ).select(*cols, F.col("f.arrived_at").alias("first_arrived_at"), F.col("f.batch_id").alias("first_batch_id"),
             "deliveries")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_months_and_segments_stay_current(spark, data_root, out_dir):
    src, feed = _split_arrivals(spark, data_root, out_dir)
    history = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    reader = (spark.readStream.schema(arrivals.ARRIVAL_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", "2").parquet(feed))
    state = arrivals.run_merge(reader, f"{out_dir}/state", history=history, track_customers=True)
    expected = cleaning.working_table(history.unionByName(src.drop("arrived_at", "batch_id"))).persist()
    months = [(r.month, r.transactions, round(r.revenue, 4)) for r in arrivals.current_months(spark, state).collect()]
    assert months == [(r.month, r.transactions, round(r.revenue, 4)) for r in eda.monthly_trends(expected).collect()]
    scheme = segment_scheme(spark)
    segmented = segments.customer_segments(rfm.rfm_scores(rfm.customer_rfm_exact(expected).drop("last_purchase")), scheme)
    assert arrivals.current_segment_counts(spark, state, scheme).collect() == segments.segment_counts(segmented, scheme).collect()


def test_small_batch_touches_only_its_own_buckets(spark, out_dir):
    state = arrivals.MergeState(out_dir)
    merger = arrivals.ArrivalMerger(state, track_customers=True)
    sale = lambda invoice, customer, day, price: (invoice, "a", "x", 1, day and ts(day), price, customer, "V")
    merger.seed(lines(spark, [sale(str(c), c, "2025-01-01 10:00", 2.0) for c in range(500)]))
    # One customer buys, on a known and on a new invoice; a line without a date comes twice.
    rows = [sale("7", 7, "2025-01-01 10:00", 3.0), sale("900", 7, "2025-02-01 10:00", 1.0), sale("901", 7, None, 1.0)]
    for epoch in (0, 0, 1):  # the first epoch is replayed
        merger(lines(spark, rows).selectExpr("*", "timestamp_ntz'2025-03-01 00:00:00' arrived_at", "1L batch_id"), epoch)
    held = spark.read.parquet(state.customers)
    assert held.where("epoch = 0").select("bucket").distinct().count() == 1 and held.where("epoch = 1").count() == 0
    now = {r.CustomerID: (r.frequency, float(r.monetary)) for r in arrivals.latest_customers(spark, state).collect()}
    assert now == {c: (3, 7.0) if c == 7 else (1, 2.0) for c in range(500)}
    assert arrivals.held_lines(spark, state).count() == 503
    assert [tuple(r) for r in arrivals.current_months(spark, state).collect()] == [("2025-01", 500, 1003.0), ("2025-02", 1, 1.0)]


def test_arrivals_stored_as_a_file_or_as_a_folder(spark, out_dir):
    rows = [(str(n % 20), "a", "x", 1, ts(f"2025-0{1 + n % 2}-01 10:00"), 2.0, n % 5, "V") for n in range(60)]
    stored = lines(spark, rows).selectExpr("*", "timestamp_ntz'2025-03-01 00:00:00' arrived_at", "1L batch_id")
    stored.repartition(3).write.parquet(f"{out_dir}/folder/line_arrivals.parquet")
    stored.coalesce(1).write.parquet(f"{out_dir}/parts")
    os.mkdir(f"{out_dir}/file")
    shutil.copyfile(*glob.glob(f"{out_dir}/parts/part-*"), f"{out_dir}/file/line_arrivals.parquet")
    for kind in ("folder", "file"):
        copies = STREAM_JOBS["dedup"](spark, f"{out_dir}/{kind}").collect()
        assert len(copies) == 20 and {r.deliveries for r in copies} == {3}
        months = STREAM_JOBS["months"](spark, f"{out_dir}/{kind}").collect()
        assert [tuple(r) for r in months] == [("2025-01", 10, 20.0), ("2025-02", 10, 20.0)]
