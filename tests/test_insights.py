"""Insights and chart data of six made-up customers, with values worked out by hand.

Two segments are empty, and the other three tie in size.
"""

import numpy as np
import pytest

from patronage.operators import charts, cleaning, insights, stats
from patronage.operators.customer_reports import cancellation_rate_by_customer
from patronage.plans.bundles import insight_results
from patronage.sources.tables import segment_scheme

from helpers import lines, ts

CUSTOMERS = [
    (1, 1, 4, 100.0, 5, 5, 5, "Champions"), (2, 3, 6, 300.0, 5, 5, 4, "Champions"),
    (3, 10, 2, 50.0, 3, 3, 4, "Loyal Customers"), (4, 20, 2, 50.0, 3, 3, 4, "Loyal Customers"),
    (5, 100, 1, 10.0, 1, 1, 1, "Lost Customers"), (6, 200, 1, 30.0, 1, 1, 2, "Lost Customers"),
]


@pytest.fixture(scope="module")
def segmented(spark):
    return spark.createDataFrame(
        CUSTOMERS,
        "CustomerID bigint, recency_days bigint, frequency bigint, monetary double, "
        "recency_score int, frequency_score int, monetary_score int, segment string",
    ).join(segment_scheme(spark).drop("min_score_total"), "segment").persist()


def test_shares_and_ranking(spark, segmented):
    shares = insights.segment_shares(stats.segment_profiles(segmented, segment_scheme(spark)))
    assert [tuple(r)[2:] for r in shares.collect()] == [
        (2, 33.33, 5.0, 5.0, 200.0, 200.0), (2, 33.33, 2.0, 2.0, 50.0, 50.0), (0, 0.0, None, None, None, None),
        (0, 0.0, None, None, None, None), (2, 33.33, 1.0, 1.0, 20.0, 20.0),
    ]
    ranking = insights.segment_ranking(shares).first()
    assert (ranking.strongest_segment, ranking.weakest_segment) == ("Champions", "Lost Customers")
    assert (ranking.largest_segment, ranking.smallest_segment) == ("Champions", "Average Customers")


def test_characteristics(spark, segmented):
    rows = [tuple(r)[2:] for r in insights.segment_characteristics(segmented, segment_scheme(spark)).collect()]
    none = (0, 6, None, None, None, None)
    assert rows == [(2, 6, 2.0, 5.0, 5.0, 4.5), (2, 6, 15.0, 3.0, 3.0, 4.0), none, none, (2, 6, 150.0, 1.0, 1.0, 1.5)]


def test_labels_at_their_limits(spark):
    r = [0.51, 0.5, 0.1, 0.0, -0.1, -0.5, None]
    labels = insights.correlation_labels(spark.createDataFrame([(str(k), x) for k, x in enumerate(r)], "pair string, r double"))
    assert [(x.label, x.direction) for x in labels.orderBy("pair").collect()] == [
        ("strong positive", "higher"), ("moderate positive", "higher"), ("weak (near-zero)", "higher"), ("weak (near-zero)", "higher"),
        ("moderate negative", "lower"), ("strong negative", "lower"), (None, None),
    ]
    tests = [spark.createDataFrame(rows, "metric string, p_value double") for rows in ([("a", 0.05), ("b", 0.049)], [("a", None)])]
    assert [r.significant for r in insights.significance_labels(*tests).collect()] == [False, True, None]


def test_digest_and_findings(spark, segmented):
    results = insight_results(segmented, segment_scheme(spark))
    r = np.corrcoef(np.array([c[1:4] for c in CUSTOMERS]).T)
    digest = stats.rfm_pearson(segmented).collect()
    assert [d.r for d in digest] == pytest.approx([r[0, 1], r[0, 2], r[1, 2]])
    found = {f.finding: (f.subject, f.value) for f in results["final_findings"].collect()}
    assert found.pop("strongest_pair") == ("frequency_vs_monetary", pytest.approx(r[1, 2]))
    assert found.pop("frequency_monetary_r") == (None, pytest.approx(r[1, 2]))
    assert found == {
        "total_customers": (None, 6.0), "total_revenue": (None, 540.0),
        "largest_segment": ("Champions", 2.0), "smallest_segment": ("Average Customers", 0.0),
        "highest_revenue_segment": ("Champions", 400.0), "lowest_revenue_segment": ("Average Customers", 0.0),
        "best_monetary_score_segment": ("Champions", 4.5),
    }


def test_box_stats_and_scatter(segmented):
    box = {r.segment: (r.q1, r.median, r.q3) for r in charts.segment_box_stats(segmented).collect()}
    assert box == {"Champions": (150.0, 200.0, 250.0), "Loyal Customers": (50.0, 50.0, 50.0), "Lost Customers": (15.0, 20.0, 25.0)}
    points = charts.scatter_points(segmented).collect()
    assert len(points) == 18 and {(p.x, p.y) for p in points if p.CustomerID == 2} == {(3.0, 6.0), (3.0, 300.0), (6.0, 300.0)}


def test_line_columns_and_cancellations(spark, segmented):
    day = ts("2025-01-01 10:00")
    w = lines(spark, [("1", "a", "x", 3, day, 1.5, 1, "N"), ("C2", "a", "x", -3, day, None, 1, "N"), ("C3", "a", "x", -3, day, 1.0, None, "N")])
    assert [r.revenue for r in cleaning.line_revenue(w).collect()] == [4.5, None, -3.0]
    assert [tuple(r) for r in cleaning.schema_profile(w.select("InvoiceNo", "InvoiceDate")).collect()] == [
        ("InvoiceNo", "string", 1), ("InvoiceDate", "timestamp_ntz", 2)
    ]
    assert [tuple(r) for r in cancellation_rate_by_customer(w, segmented).collect()] == [(1, "Champions", 2, 1, 0.5)]
