"""Operators refuse tables that are empty, lack columns or hold text for numbers."""

import pytest
from pyspark.sql import functions as F

from patronage.operators import insights, rfm, segments, stats
from patronage.operators.contracts import InputError
from patronage.sources.tables import segment_scheme

from helpers import lines, ts

SEGMENTED = (
    "CustomerID bigint, recency_days bigint, frequency bigint, monetary double, "
    "recency_score int, frequency_score int, monetary_score int, segment string"
)


def of_segmented(spark):
    scheme = segment_scheme(spark)
    return {
        "summary": rfm.rfm_summary,
        "approximate summary": rfm.approx_rfm_summary,
        "scores": rfm.rfm_scores,
        "one score": lambda df: rfm.midrank_score(df, "frequency"),
        "segments": lambda df: segments.customer_segments(df.drop("segment"), scheme),
        "counts": lambda df: segments.segment_counts(df, scheme),
        "pearson": stats.rfm_pearson,
        "spearman": stats.rfm_spearman,
        "normality": stats.rfm_normality,
        "profiles": lambda df: stats.segment_profiles(df, scheme),
        "kruskal": lambda df: stats.kruskal_wallis(df, scheme),
        "mann whitney": stats.mann_whitney,
        "characteristics": lambda df: insights.segment_characteristics(df, scheme),
        "revenue": lambda df: insights.segment_revenue(df, scheme),
    }


def test_empty_tables_fail_with_the_reason(spark):
    # One table is empty for the optimizer too, the other only once it is read.
    full = spark.createDataFrame([(1, 1, 1, 1.0, 1, 1, 1, "Champions")], SEGMENTED)
    for empty in (spark.createDataFrame([], SEGMENTED), full.where(F.rand() < 0), full.distinct().where("CustomerID > 5")):
        for name, operator in of_segmented(spark).items():
            with pytest.raises(Exception, match="must not be empty"):
                operator(empty).collect()
                pytest.fail(f"{name} took an empty table")
    with pytest.raises(Exception, match="the invoice line table must not be empty"):
        rfm.customer_rfm(lines(spark, [])).count()


def test_missing_columns_are_named_in_order(spark):
    line = lines(spark, [("1", "a", "x", 1, ts("2025-01-01 10:00"), 1.0, 1, "N")])
    with pytest.raises(InputError, match=r"missing required columns: \['InvoiceNo', 'Quantity', 'UnitPrice'\]"):
        rfm.customer_rfm(line.drop("UnitPrice", "Quantity", "InvoiceNo"), "2025-01-02")
    full = spark.createDataFrame([(1, 1, 1, 1.0, 1, 1, 1, "Champions")], SEGMENTED)
    for operator in of_segmented(spark).values():
        with pytest.raises(InputError, match=r"missing required columns: \['CustomerID'"):
            operator(full.drop("CustomerID"))


def test_text_for_numbers_is_refused(spark):
    full = spark.createDataFrame([(1, 1, 1, 1.0, 1, 1, 1, "Champions")], SEGMENTED)
    with pytest.raises(InputError, match="'monetary' of the customer table must be numeric"):
        stats.rfm_pearson(full.withColumn("monetary", F.col("monetary").cast("string")))
    with pytest.raises(InputError, match="'recency_score' of the scored customer table must be numeric"):
        segments.customer_segments(full.withColumn("recency_score", F.lit("5")), segment_scheme(spark))
