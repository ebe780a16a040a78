import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import ranking, rfm, segments
from patronage.sources.tables import segment_scheme
from tests.helpers import lines, rfm_table, ts


def ladder(spark):
    rows = []
    dates = ["2011-12-05", "2011-11-05", "2011-10-05", "2011-09-05", "2011-08-05"]
    for i in range(1, 6):
        for k in range(i):
            inv = f"{'C' if k == 0 and i == 3 else ''}{i}{k}"
            rows.append((inv, "S", "D", 1, ts(dates[i - 1] + " 00:00"), float(10 * i), i, "X"))
    return lines(spark, rows)


def test_ladder_metrics_scores_and_segments(spark):
    t = rfm.customer_rfm_exact(ladder(spark))
    scored = rfm.rfm_scores(t.drop("last_purchase"))
    seg = segments.customer_segments(scored, segment_scheme(spark))
    got = {r["CustomerID"]: r for r in seg.collect()}
    assert [got[i]["recency_days"] for i in range(1, 6)] == [0, 30, 61, 91, 122]
    assert [got[i]["monetary"] for i in range(1, 6)] == [10, 40, 90, 160, 250]
    assert [(got[i]["recency_score"], got[i]["frequency_score"], got[i]["monetary_score"]) for i in range(1, 6)] == [
        (5, 1, 1), (4, 2, 2), (3, 3, 3), (2, 4, 4), (1, 5, 5)]
    assert [got[i]["segment"] for i in range(1, 6)] == ["Average Customers"] * 3 + ["Loyal Customers"] * 2


def test_frequency_counts_distinct_invoices_and_monetary_sums_lines(spark):
    d = ts("2011-06-15 00:00")
    df = lines(spark, [("X", "a", None, 2, d, 10.0, 1, "N"), ("X", "b", None, 3, d, 20.0, 1, "N"),
                       ("Y", "c", None, 5, d, 30.0, 1, "N")])
    r = rfm.customer_rfm(df, "2011-12-15 00:00:00").first()
    assert (r["frequency"], r["monetary"], r["recency_days"]) == (2, 230.0, 183)


def test_recency_is_floored_elapsed_days(spark):
    df = lines(spark, [("1", "a", None, 1, ts("2025-03-01 23:00"), 1.0, 1, "N")])
    assert rfm.customer_rfm(df, "2025-03-02 01:00:00").first()["recency_days"] == 0
    df2 = lines(spark, [("1", "a", None, 1, ts("2025-03-02 01:00"), 1.0, 1, "N")])
    assert rfm.customer_rfm(df2, "2025-03-01 23:00:00").first()["recency_days"] == -1


def test_null_customer_sets_reference_date_but_has_no_row(spark):
    df = lines(spark, [("1", "a", None, 1, ts("2025-03-01 00:00"), 1.0, 1, "N"),
                       ("2", "a", None, 1, ts("2025-03-11 00:00"), 1.0, None, "N")])
    rows = rfm.customer_rfm(df).collect()
    assert len(rows) == 1 and rows[0]["recency_days"] == 10


def test_recency_reversed_after_scoring(spark):
    t = rfm_table(spark, [(i, r, 1, 1.0) for i, r in enumerate([1, 1, 2, 3, 4])])
    got = [r["recency_score"] for r in rfm.rfm_scores(t).orderBy("CustomerID").collect()]
    assert got == [4, 4, 3, 2, 1]


def test_single_and_tied_customers_score_three(spark):
    one = rfm.rfm_scores(rfm_table(spark, [(1, 5, 2, 10.0)])).first()
    assert (one["recency_score"], one["frequency_score"], one["monetary_score"]) == (3, 3, 3)
    six = rfm.rfm_scores(rfm_table(spark, [(i, 5, 2, 10.0) for i in range(6)])).collect()
    assert {(r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in six} == {(3, 3, 3)}


def test_two_customers(spark):
    got = {r["CustomerID"]: (r["recency_score"], r["frequency_score"], r["monetary_score"])
           for r in rfm.rfm_scores(rfm_table(spark, [(1, 0, 1, 100.0), (2, 30, 1, 50.0)])).collect()}
    assert got == {1: (4, 3, 4), 2: (2, 3, 2)}


def test_exact_money_ties(spark):
    d = ts("2025-01-01 00:00")
    df = lines(spark, [("1", "a", None, 1, d, 0.1, 1, "N"), ("2", "a", None, 1, d, 0.2, 1, "N"),
                       ("3", "a", None, 1, d, 0.3, 2, "N")])
    t = rfm.customer_rfm_exact(df).drop("last_purchase")
    got = {r["CustomerID"]: r["monetary_score"] for r in rfm.rfm_scores(t).collect()}
    assert got[1] == got[2]


def test_midrank_nulls_are_left_out(spark):
    t = rfm_table(spark, [(1, 0, 1, 1.0), (2, 0, None, 1.0), (3, 0, 5, 1.0)])
    got = {r["CustomerID"]: (r["score_up"], r["score_down"]) for r in rfm.midrank_score(t, "frequency").collect()}
    assert got == {1: (2, 4), 2: (None, None), 3: (4, 2)}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_distributed_ranks_equal_a_plain_window(spark, parts):
    df = spark.range(400).select((F.col("id") % 97 * 3.5 + F.col("id") % 5 - 60).alias("v")).repartition(parts)
    ranks = ranking.running_counts(ranking.value_counts(df, {"v": F.col("v")}))
    w = Window.orderBy("v")
    plain = df.groupBy("v").count().select(
        "v", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("at_most"),
        "count",
    )
    a = {r["value"]: (r["below"], r["at_most"], r["n"]) for r in ranks.collect()}
    b = {r["v"]: (r["at_most"] - r["count"], r["at_most"], 400) for r in plain.collect()}
    assert a == b


def test_segment_thresholds(spark):
    scheme = segment_scheme(spark)
    rows = [(t, 0, 0, t) for t in range(3, 16)]
    df = spark.createDataFrame(rows, "CustomerID bigint, recency_score int, frequency_score int, monetary_score int")
    got = {r["CustomerID"]: r["segment"] for r in segments.customer_segments(df, scheme).collect()}
    assert got[3] == "Lost Customers" and got[4] == "At-Risk Customers" and got[6] == "At-Risk Customers"
    assert got[7] == "Average Customers" and got[10] == "Loyal Customers" and got[13] == "Champions"


def test_segment_counts_include_empty_and_ignore_unknown(spark):
    df = spark.createDataFrame(
        [(1, "Champions"), (2, "Champions"), (3, "Loyal Customers"), (4, "Mystery")], "CustomerID bigint, segment string"
    )
    got = [(r["segment"], r["customers"]) for r in segments.segment_counts(df, segment_scheme(spark)).collect()]
    assert got == [("Champions", 2), ("Loyal Customers", 1), ("Average Customers", 0),
                   ("At-Risk Customers", 0), ("Lost Customers", 0)]
