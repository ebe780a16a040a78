import datetime as dt
import math

import pytest

from patronage.operators.rfm import customer_rfm_as_of
from patronage.operators.snapshots import rfm_snapshot_series
from patronage.operators.stats import _exact_mwu_tail
from patronage.plans.bundles import result_rows
from patronage.sources.tables import segment_scheme
from patronage.streaming.arrivals import ArrivalMerger, MergeState

from helpers import lines, ts


def test_exact_tail_of_fully_separated_groups_is_never_zero():
    assert _exact_mwu_tail(8, 1000, 8000) == pytest.approx(1 / math.comb(1008, 8), rel=1e-12)
    assert _exact_mwu_tail(8, 50_000_000, 4e8) == pytest.approx(1 / math.comb(50_000_008, 8), rel=1e-12)


def test_reference_dates_do_not_depend_on_the_session_time_zone(spark):
    w = lines(spark, [("1", "a", "x", 1, ts("2025-01-01 00:30"), 2.0, 7, "V"),
                      ("2", "a", "x", 1, ts("2024-12-31 20:00"), 2.0, 8, "V")])
    dates = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 2, 1))],
                                  "snapshot_id bigint, as_of timestamp_ntz")
    before, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append((sorted(customer_rfm_as_of(w, dates).select("snapshot_id", "CustomerID", "recency_days").collect()),
                         rfm_snapshot_series(w, dates, segment_scheme(spark)).select("snapshot_id", "segment", "customers").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
    assert sum(r.customers for r in seen[0][1] if r.snapshot_id == 1) == 1


def test_stream_survives_batches_that_add_nothing(spark, out_dir):
    sale = ("1", "a", "x", 1, ts("2025-01-01 10:00"), 2.0, 7, "V")
    cancelled = ("C2", "a", "x", -1, ts("2025-01-02 10:00"), 2.0, 7, "V")
    state = MergeState(out_dir)
    merger = ArrivalMerger(state, track_customers=True)
    merger.seed(lines(spark, [sale]))
    for epoch, row in enumerate([sale, cancelled, cancelled]):
        batch = lines(spark, [row]).selectExpr("*", "timestamp_ntz'2025-01-03 00:00:00' arrived_at", "1L batch_id")
        merger(batch, epoch)
    assert spark.read.parquet(state.held).count() == 1


def test_bundles_return_every_row(spark):
    rows = result_rows({"a": spark.range(2), "b": spark.sql("select 1.5D x")}).collect()
    assert sorted(map(tuple, rows)) == [("a", '{"id":0}'), ("a", '{"id":1}'), ("b", '{"x":1.5}')]
