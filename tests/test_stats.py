import pytest
from pyspark.sql import functions as F

from patronage.operators import eda, insights, stats
from patronage.operators.stats import _exact_mwu_tail
from patronage.sources.tables import segment_scheme
from tests.helpers import lines, ts

SEGS = ["Champions", "Loyal Customers", "Average Customers", "At-Risk Customers", "Lost Customers"]


def ten(spark):
    rec = [1, 2, 10, 12, 30, 33, 60, 70, 120, 150]
    rows = [(i + 1, rec[i], 20 - i, 1000.0 - 50 * i, SEGS[i // 2]) for i in range(10)]
    return spark.createDataFrame(
        rows, "CustomerID bigint, recency_days bigint, frequency bigint, monetary double, segment string"
    )


def test_spearman_and_pearson(spark):
    sp = {r["pair"]: r["rho"] for r in stats.rfm_spearman(ten(spark)).collect()}
    assert sp["recency_days_vs_frequency"] == pytest.approx(-1)
    assert sp["recency_days_vs_monetary"] == pytest.approx(-1)
    assert sp["frequency_vs_monetary"] == pytest.approx(1)
    pe = {r["pair"]: r for r in stats.rfm_pearson(ten(spark)).collect()}
    assert pe["recency_days_vs_frequency"]["r"] == pytest.approx(-0.932277, abs=1e-6)
    assert 0 <= pe["recency_days_vs_frequency"]["p_value"] < 0.001


def test_kruskal_wallis_fixture(spark):
    kw = {r["metric"]: r for r in stats.kruskal_wallis(ten(spark), segment_scheme(spark)).collect()}
    assert kw["frequency"]["statistic"] == pytest.approx(8.727273, abs=1e-6)
    assert kw["frequency"]["df"] == 4 and kw["frequency"]["groups"] == 5
    assert kw["frequency"]["p_value"] == pytest.approx(0.068290, abs=1e-6)


def test_kruskal_wallis_fails_on_single_segment(spark):
    one = ten(spark).withColumn("segment", F.lit("Champions"))
    with pytest.raises(Exception, match="two non-empty segments"):
        stats.kruskal_wallis(one, segment_scheme(spark)).collect()
    lonely = ten(spark).where("CustomerID != 2")
    with pytest.raises(Exception, match="one customer"):
        stats.kruskal_wallis(lonely, segment_scheme(spark)).collect()


def test_mann_whitney_exact_fixture(spark):
    mw = {r["metric"]: r for r in stats.mann_whitney(ten(spark)).collect()}
    assert mw["frequency"]["statistic"] == 4 and mw["frequency"]["method"] == "exact"
    assert mw["frequency"]["p_value"] == pytest.approx(1 / 3)
    assert (mw["frequency"]["n_champions"], mw["frequency"]["n_lost"]) == (2, 2)


def test_exact_mann_whitney_distribution_matches_enumeration():
    import itertools

    n1, n2 = 3, 5
    counts = {}
    for pos in itertools.combinations(range(n1 + n2), n1):
        u = sum(p - i for i, p in enumerate(pos))
        counts[u] = counts.get(u, 0) + 1
    total = sum(counts.values())
    for u in range(n1 * n2 + 1):
        brute = sum(c for k, c in counts.items() if k >= u) / total
        assert _exact_mwu_tail(n1, n2, u) == pytest.approx(brute)


def test_mann_whitney_absent_when_group_empty(spark):
    assert stats.mann_whitney(ten(spark).where("segment != 'Lost Customers'")).count() == 0


def test_normality_fixture(spark):
    k2 = {r["metric"]: r for r in stats.rfm_normality(ten(spark)).collect()}
    assert k2["recency_days"]["statistic"] == pytest.approx(2.703314, abs=1e-5)
    assert k2["recency_days"]["p_value"] == pytest.approx(2.718281828 ** (-2.703314 / 2), rel=1e-5)


def test_profiles_and_revenue(spark):
    prof = {r["segment"]: r for r in stats.segment_profiles(ten(spark), segment_scheme(spark)).collect()}
    assert prof["Champions"]["frequency_mean"] == 19.5 and prof["Champions"]["monetary_mean"] == 975
    assert prof["Lost Customers"]["monetary_mean"] == 575
    pairs = [(3000, 2500), (1200, 1100), (800, 700), (300, 250), (100, 90)]
    rows = [(2 * i + j, 1, 1, float(pairs[i][j]), SEGS[i]) for i in range(5) for j in range(2)]
    seg = spark.createDataFrame(rows, "CustomerID bigint, recency_days bigint, frequency bigint, monetary double, segment string")
    rev = {r["segment"]: r for r in insights.segment_revenue(seg, segment_scheme(spark)).collect()}
    assert rev["Champions"]["revenue"] == 5500 and rev["Champions"]["monetary_median"] == 2750
    assert rev["Lost Customers"]["revenue"] == 190


def test_revenue_rounding_empty_segment_and_ties(spark):
    rows = [(1, 1, 1, 0.125, "Champions"), (2, 1, 1, 0.125, "Loyal Customers")]
    seg = spark.createDataFrame(rows, "CustomerID bigint, recency_days bigint, frequency bigint, monetary double, segment string")
    rev = {r["segment"]: r for r in insights.segment_revenue(seg, segment_scheme(spark)).collect()}
    assert rev["Champions"]["revenue"] == 0.13
    assert rev["Lost Customers"]["customers"] == 0 and rev["Lost Customers"]["monetary_mean"] is None
    rank = insights.revenue_ranking(seg, segment_scheme(spark)).first()
    assert rank["highest_revenue_segment"] == "Champions"
    assert rank["lowest_revenue_segment"] == "Average Customers"


def test_constant_column_gives_null_correlation(spark):
    d = ts("2025-01-01 00:00")
    df = lines(spark, [(str(i), "a", None, 2, d, float(i + 1), 1, "N") for i in range(4)])
    r = {(x["x"], x["y"]): x["r"] for x in eda.line_correlations(df).collect()}
    assert r[("Quantity", "UnitPrice")] is None and r[("Quantity", "Quantity")] is None
    assert r[("UnitPrice", "UnitPrice")] == 1.0


def test_line_correlation_fixture_and_quartiles(spark):
    d = ts("2025-01-01 00:00")
    df = lines(spark, [(str(q), "a", None, q, d, 2.0 * q, 1, "N") for q in (1, 2, 3)])
    r = {(x["x"], x["y"]): x["r"] for x in eda.line_correlations(df).collect()}
    assert r[("Quantity", "revenue")] == pytest.approx(0.989743318610787)
    assert r[("UnitPrice", "revenue")] == pytest.approx(0.989743318610787)
    q = lines(spark, [(str(v), "a", None, v, d, 1.0, 1, "N") for v in (1, 2, 4, 10)])
    got = {x["column_name"]: x for x in eda.numeric_distribution(q).collect()}["Quantity"]
    assert (got["q25"], got["median"], got["q75"]) == (1.75, 3.0, 5.5)
