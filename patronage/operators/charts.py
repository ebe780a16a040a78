"""The data behind the charts: score histograms, spend box plots and scatter points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import exact_quantiles

SCATTER_PANELS = [
    ("frequency_vs_monetary", "frequency", "monetary"),
    ("recency_vs_monetary", "recency_days", "monetary"),
    ("recency_vs_frequency", "recency_days", "frequency"),
]


def score_distribution(scores: DataFrame) -> DataFrame:
    """Customers per (metric, score) for the three scores; unused scores absent."""
    stacked = scores.select(
        F.inline(
            F.array(
                F.struct(F.lit("recency").alias("metric"), F.col("recency_score").alias("score")),
                F.struct(F.lit("frequency").alias("metric"), F.col("frequency_score").alias("score")),
                F.struct(F.lit("monetary").alias("metric"), F.col("monetary_score").alias("score")),
            )
        )
    )
    return (
        stacked.where(F.col("score").isNotNull())
        .groupBy("metric", "score")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("metric", "score")
    )


def _box(segmented: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outliers from per-segment quartiles (a few rows, broadcast)."""
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    m = F.col("monetary").cast("double")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    with_q = segmented.select("segment", "segment_order", m.alias("m")).join(F.broadcast(q), "segment")
    per = with_q.groupBy("segment").agg(
        F.first("segment_order").alias("segment_order"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("m") >= low_fence, F.col("m"))).alias("_low"),
        F.max(F.when(F.col("m") <= high_fence, F.col("m"))).alias("_high"),
    )
    per = per.withColumn("lower_whisker", F.least(F.coalesce("_low", "q1"), F.col("q1"))).withColumn(
        "upper_whisker", F.greatest(F.coalesce("_high", "q3"), F.col("q3"))
    )
    outliers = with_q.join(
        F.broadcast(per.select("segment", "lower_whisker", "upper_whisker")), "segment"
    ).groupBy("segment").agg(
        F.count_if((F.col("m") < F.col("lower_whisker")) | (F.col("m") > F.col("upper_whisker")))
        .cast("bigint")
        .alias("outliers")
    )
    return per.join(F.broadcast(outliers), "segment").select(
        "segment", F.col("segment_order").cast("int").alias("segment_order"), "customers",
        "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers",
    ).orderBy("segment_order")


def segment_box_stats(segmented: DataFrame) -> DataFrame:
    """Spend quartiles (exact, interpolated), whiskers at 1.5 IQR and outlier counts
    per non-empty segment."""
    known = segmented.where(F.col("segment").isNotNull() & F.col("monetary").isNotNull())
    spend = {"m": F.col("monetary").cast("double")}
    q = exact_quantiles(known, spend, {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["segment"])
    return _box(known, q.select("segment", F.col("m_q1").alias("q1"), F.col("m_median").alias("median"), F.col("m_q3").alias("q3")))


def approx_segment_box_stats(segmented: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``segment_box_stats`` with quartiles from a fixed-size sketch per segment."""
    known = segmented.where(F.col("segment").isNotNull() & F.col("monetary").isNotNull())
    q = known.groupBy("segment").agg(
        F.percentile_approx(F.col("monetary").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select("segment", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _box(known, q)


def scatter_points(segmented: DataFrame) -> DataFrame:
    """Three points per customer, one per scatter panel, with its segment; unsampled."""
    return segmented.select(
        "CustomerID",
        "segment",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(panel).alias("panel"),
                        F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y"),
                    )
                    for panel, x, y in SCATTER_PANELS
                ]
            )
        ),
    ).select("panel", "CustomerID", "x", "y", "segment")
