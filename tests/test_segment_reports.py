"""Reports across segments, and estimated figures against exact ones; all lines are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import charts, eda, rfm, segments, snapshots
from patronage.sources.tables import segment_scheme

from helpers import lines, ts


def sale(invoice, customer, day, price, country="Norway", quantity=1):
    return (invoice, "a", None, quantity, ts(day), price, customer, country)


def test_countries_and_months_of_segments(spark):
    w = lines(spark, [
        sale("1", 1, "2025-01-03", 2.5, "Norway"), sale("2", 1, "2025-02-01", 4.0, "France"), sale("2", 1, "2025-02-01", 1.0, "France"),
        sale("3", 2, "2025-01-05", 8.0, None),
        sale("4", 3, "2025-01-09", 1.0, "Spain"), sale("5", 3, "2025-01-09", 1.0, "France"),
        sale("6", 4, "2025-02-02", 3.0, "Spain"), sale("7", 4, "2025-02-03", 3.0, None),
    ])
    segmented = spark.createDataFrame(
        [(1, "Champions", 7.5), (2, "Lost Customers", 8.0), (3, "Champions", 2.0), (4, "Champions", 6.0)],
        "CustomerID bigint, segment string, monetary double",
    )
    # The latest stated country counts, and of two at one time the first by name.
    assert {tuple(r) for r in segments.country_segment_mix(w, segmented).collect()} == {
        ("France", "Champions", 2, 9.5), ("Spain", "Champions", 1, 6.0), (None, "Lost Customers", 1, 8.0)
    }
    assert {tuple(r) for r in segments.monthly_segment_revenue(w, segmented).collect()} == {
        ("2025-01", "Champions", 3, 4.5), ("2025-01", "Lost Customers", 1, 8.0), ("2025-02", "Champions", 3, 11.0)
    }


def test_moves_between_snapshots(spark):
    w = lines(spark, [
        sale("1", 1, "2025-01-10", 10.0), sale("2", 2, "2025-02-20", 100.0),
        sale("3", 1, "2025-03-05", 100.0), sale("4", 1, "2025-03-06", 100.0),
    ])
    # Numbers of snapshots need not follow their dates.
    dates = spark.createDataFrame(
        [(7, dt.datetime(2025, 2, 1)), (9, dt.datetime(2025, 3, 1)), (8, dt.datetime(2025, 4, 1))], "snapshot_id bigint, as_of timestamp_ntz"
    )
    # One customer scores 3, 3, 3. Of two, each better value scores 4, each worse 2, and ties 3.
    assert {tuple(r) for r in snapshots.segment_migration(w, dates, segment_scheme(spark)).collect()} == {
        (7, 9, "Average Customers", "Average Customers", 1), (7, 9, "New", "Loyal Customers", 1),
        (9, 8, "Average Customers", "Loyal Customers", 1), (9, 8, "Loyal Customers", "At-Risk Customers", 1),
    }


@pytest.fixture(scope="module")
def customers(spark):
    """2,000 customers with all metrics from 1 to 2,000, each in an order of its own."""
    value = [(F.col("id") * k % 2003 % 2000 + 1) for k in (1, 5, 7)]
    return spark.range(1, 2001).select(
        F.col("id").alias("CustomerID"), value[0].alias("recency_days"), F.col("id").alias("frequency"),
        F.col("id").cast("double").alias("monetary"), F.when(F.col("id") % 2 == 0, "Champions").otherwise("Lost Customers").alias("segment"),
        F.when(F.col("id") % 2 == 0, 1).otherwise(5).alias("segment_order"),
    )


def test_estimated_medians_and_quartiles(customers):
    exact, near = rfm.rfm_summary(customers).first(), rfm.approx_rfm_summary(customers).first()
    assert near.asDict().keys() == exact.asDict().keys()
    for name, value in exact.asDict().items():
        assert near[name] == pytest.approx(value, abs=20 if name.startswith("median") else 1e-9)
    boxes = [{r.segment: r for r in f(customers).collect()} for f in (charts.segment_box_stats, charts.approx_segment_box_stats)]
    for segment, box in boxes[0].items():
        other = boxes[1][segment]
        # Values of a segment are 2 apart, so a hundredth of its 1,000 ranks is 20.
        assert all(abs(box[c] - other[c]) <= 20 for c in ("q1", "median", "q3"))
        assert (other.customers, other.outliers, other.iqr) == (1000, 0, other.q3 - other.q1)


def test_estimated_counts_and_distribution(spark):
    start = F.lit("2025-01-01").cast("timestamp_ntz")
    w = spark.range(20_000).select(
        (F.col("id") % 9000).cast("string").alias("InvoiceNo"), F.lit("a").alias("StockCode"), F.lit("b").alias("Description"),
        (F.col("id") % 1000 + 1).cast("int").alias("Quantity"), start.alias("InvoiceDate"), (F.col("id") % 4 + 0.5).cast("double").alias("UnitPrice"),
        (F.col("id") % 3000).alias("CustomerID"), (F.col("id") % 30).cast("string").alias("Country"),
    )
    exact, near = eda.dataset_summary(w).first().asDict(), eda.approx_dataset_summary(w).first().asDict()
    assert near.keys() == exact.keys()
    for name in ("customers", "invoices", "countries"):
        assert near.pop(name) == pytest.approx(exact.pop(name), rel=0.05)
    assert [near.pop(c) for c in ("first_date", "last_date")] == [exact.pop(c) for c in ("first_date", "last_date")]
    assert near == pytest.approx(exact)
    rows = [{r.column_name: r for r in f(w).collect()} for f in (eda.numeric_distribution, eda.approx_numeric_distribution)]
    for name, value in rows[0].items():
        for column in ("count", "mean", "stddev", "min", "max"):
            assert rows[1][name][column] == pytest.approx(value[column])
    quantity = rows[1]["Quantity"].asDict()
    assert [quantity[c] for c in list(quantity)[5:8]] == pytest.approx([250, 500, 750], abs=10)


def test_quartiles_of_a_column_share_one_sketch(spark):
    w = lines(spark, [sale(str(i), i, "2025-01-03", float(i), quantity=10 * i) for i in range(1, 5)])
    found = eda.approx_numeric_distribution(w)
    assert [(r.q25, r.median, r.q75) for r in found.collect()] == [(10.0, 20.0, 30.0), (1.0, 2.0, 3.0)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("partial_percentile_approx(") == 2
