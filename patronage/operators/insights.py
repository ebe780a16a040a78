"""Business-facing findings derived from the segmented table and the tests.

Each function returns a small result table; the heavy work (counts, sums,
medians, ranks) happens in the operators it builds on. Ties between segments
always go to the segment earlier in the scheme's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.contracts import require_segmented
from patronage.operators.ranking import exact_quantiles
from patronage.operators.segments import segment_dimension
from patronage.schema import MONEY_SUM_TYPE

PAIR_ORDER = ["recency_days_vs_frequency", "recency_days_vs_monetary", "frequency_vs_monetary"]


def _round2(c: Column) -> Column:
    """Round to 2 decimals, half away from zero, on the decimal value."""
    return F.round(c, 2).cast("double")


def _fail_when(cond: Column, message: str) -> Column:
    return F.when(cond, F.raise_error(F.lit(message)))


def _all_rows() -> Window:
    # The tables windowed here have one row per scheme segment (a handful).
    return Window.partitionBy()


def segment_shares(profiles: DataFrame) -> DataFrame:
    """Per segment: customers, percent of all customers (2 decimals), means and medians.

    Fails at run time when there are no customers.
    """
    total = F.sum("customers").over(_all_rows())
    share = F.col("customers").cast("decimal(38,0)") * F.lit(100) / total.cast("decimal(38,0)")
    return (
        profiles.withColumn("_total", total)
        .withColumn("_check", _fail_when(F.col("_total") == 0, "segment shares need at least one customer"))
        .select(
            "segment",
            "segment_order",
            "customers",
            F.coalesce(F.col("_check").cast("double"), _round2(share)).alias("share_percent"),
            "frequency_mean",
            "frequency_median",
            "monetary_mean",
            "monetary_median",
        )
        .orderBy("segment_order")
    )


def _first_by(value: Column, order: Column, pick_max: bool) -> Column:
    """The segment with the max (or min) value; ties to the lower segment_order."""
    if pick_max:
        key = F.when(value.isNotNull(), F.struct(value.alias("v"), (-order).alias("o")))
        return F.max_by(F.col("segment"), key)
    key = F.when(value.isNotNull(), F.struct(value.alias("v"), order.alias("o")))
    return F.min_by(F.col("segment"), key)


def segment_ranking(shares: DataFrame) -> DataFrame:
    """Strongest and weakest by mean spend (null means skipped), largest and smallest by customers."""
    o = F.col("segment_order")
    return shares.agg(
        _first_by(F.col("monetary_mean"), o, True).alias("strongest_segment"),
        _first_by(F.col("monetary_mean"), o, False).alias("weakest_segment"),
        _first_by(F.col("customers"), o, True).alias("largest_segment"),
        _first_by(F.col("customers"), o, False).alias("smallest_segment"),
    )


def segment_characteristics(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency days and mean of each score; all five rows."""
    segmented = require_segmented(segmented)
    per = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("recency_days_mean"),
        F.avg(F.col("recency_score").cast("double")).alias("recency_score_mean"),
        F.avg(F.col("frequency_score").cast("double")).alias("frequency_score_mean"),
        F.avg(F.col("monetary_score").cast("double")).alias("monetary_score_mean"),
    )
    joined = segment_dimension(scheme).join(per, "segment", "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "segment",
        "segment_order",
        "customers",
        F.sum("customers").over(_all_rows()).cast("bigint").alias("total_customers"),
        "recency_days_mean",
        "recency_score_mean",
        "frequency_score_mean",
        "monetary_score_mean",
    ).orderBy("segment_order")


def segment_revenue_exact(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Per segment: customers, exact decimal revenue and its share; mean and median spend."""
    segmented = require_segmented(segmented)
    known = segmented.join(segment_dimension(scheme).select("segment"), "segment", "left_semi")
    money = F.col("monetary").cast(MONEY_SUM_TYPE)
    per = known.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(money).alias("revenue_exact"),
        F.avg(money).alias("mean_exact"),
    )
    med = exact_quantiles(known, {"monetary": F.col("monetary").cast("double")}, {"median": 0.5}, ["segment"])
    joined = (
        segment_dimension(scheme)
        .join(per, "segment", "left")
        .join(med.withColumnRenamed("monetary_median", "median"), "segment", "left")
        .withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint"))
        .withColumn("revenue_exact", F.coalesce("revenue_exact", F.lit(0).cast(MONEY_SUM_TYPE)))
    )
    total = F.sum("revenue_exact").over(_all_rows())
    return joined.withColumn("total_exact", total).withColumn(
        "share_exact", F.try_divide(F.col("revenue_exact") * F.lit(100), F.col("total_exact"))
    )


def segment_revenue(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Customers, revenue, share of revenue, mean and median spend per segment, 2 decimals.

    Five rows in scheme order. Fails at run time unless total revenue is positive.
    """
    t = segment_revenue_exact(segmented, scheme)
    check = _fail_when(
        F.coalesce(F.col("total_exact"), F.lit(0)) <= 0, "segment revenue needs a positive total revenue"
    )
    return t.select(
        "segment",
        "segment_order",
        "customers",
        F.coalesce(check.cast("double"), _round2(F.col("revenue_exact"))).alias("revenue"),
        _round2(F.col("share_exact")).alias("revenue_share_percent"),
        _round2(F.col("mean_exact")).alias("monetary_mean"),
        _round2(F.col("median").cast("decimal(38,6)")).alias("monetary_median"),
    ).orderBy("segment_order")


def revenue_ranking(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Highest and lowest revenue segment (by rounded revenue), top share and totals."""
    t = segment_revenue_exact(segmented, scheme).withColumn("rounded", F.round("revenue_exact", 2))
    o = F.col("segment_order")
    return t.agg(
        _first_by(F.col("rounded"), o, True).alias("highest_revenue_segment"),
        _first_by(F.col("rounded"), o, False).alias("lowest_revenue_segment"),
        F.max(_round2(F.col("share_exact"))).alias("highest_revenue_share_percent"),
        F.sum("customers").cast("bigint").alias("total_customers"),
        _round2(F.sum("revenue_exact")).alias("total_revenue"),
    )


def correlation_labels(pearson: DataFrame) -> DataFrame:
    """Strength label and direction of each pair's Pearson r; null when r is null."""
    r = F.col("r")
    label = (
        F.when(r.isNull(), F.lit(None))
        .when(r > 0.5, "strong positive")
        .when(r > 0.1, "moderate positive")
        .when(r > -0.1, "weak (near-zero)")
        .when(r > -0.5, "moderate negative")
        .otherwise("strong negative")
    )
    direction = F.when(r.isNull(), F.lit(None)).when(r >= 0, "higher").otherwise("lower")
    return pearson.select("pair", "r", label.alias("label"), direction.alias("direction"))


def significance_labels(kruskal: DataFrame, mann_whitney: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row per comparison test row, significant when p < alpha."""
    kw = kruskal.select(F.lit("kruskal_wallis").alias("test"), "metric", "p_value")
    mw = mann_whitney.select(F.lit("mann_whitney").alias("test"), "metric", "p_value")
    return kw.unionByName(mw).withColumn("significant", F.col("p_value") < F.lit(alpha))


def statistical_digest(
    pearson: DataFrame, spearman: DataFrame, normality: DataFrame, kruskal: DataFrame, mann_whitney: DataFrame
) -> DataFrame:
    """Every test result in one table, flagging the pair with the largest |Pearson r|."""
    order = F.array_position(F.array(*[F.lit(p) for p in PAIR_ORDER]), F.col("pair"))
    pr = pearson.select(
        F.lit("pearson").alias("test"), F.col("pair").alias("subject"), F.col("r").alias("statistic"), "p_value",
        order.alias("_o"),
    )
    rest = [
        spearman.select(F.lit("spearman").alias("test"), F.col("pair").alias("subject"), F.col("rho").alias("statistic"), "p_value"),
        normality.select(F.lit("normality").alias("test"), F.col("metric").alias("subject"), "statistic", "p_value"),
        kruskal.select(F.lit("kruskal_wallis").alias("test"), F.col("metric").alias("subject"), "statistic", "p_value"),
        mann_whitney.select(F.lit("mann_whitney").alias("test"), F.col("metric").alias("subject"), "statistic", "p_value"),
    ]
    best = pr.where(F.col("statistic").isNotNull()).select(
        F.min_by("subject", F.struct((-F.abs("statistic")).alias("a"), F.col("_o").alias("o")))
    ).scalar()
    flagged = pr.select(
        "test", "subject", "statistic", "p_value",
        F.coalesce(F.col("subject") == best, F.lit(False)).alias("is_strongest"),
    )
    out = flagged
    for part in rest:
        out = out.unionByName(part.withColumn("is_strongest", F.lit(False)))
    return out


def final_findings(
    revenue_rank: DataFrame,
    seg_rank: DataFrame,
    seg_revenue: DataFrame,
    characteristics: DataFrame,
    digest: DataFrame,
    pearson: DataFrame,
) -> DataFrame:
    """The measured facts behind the report's findings as (finding, subject, value) rows."""

    rr = revenue_rank
    sizes = seg_revenue.select("segment", F.col("customers").cast("double").alias("size"),
                               F.col("revenue").alias("rounded_revenue"))
    ranked = seg_rank.select("largest_segment", "smallest_segment")

    def one(df: DataFrame, name: str, subject: Column, value: Column) -> DataFrame:
        return df.select(F.lit(name).alias("finding"), subject.cast("string").alias("subject"),
                         value.cast("double").alias("value"))

    def segment_fact(name: str, segment_col: str, source: DataFrame, value_col: str) -> DataFrame:
        picked = source.select(F.col(segment_col).alias("segment"))
        return one(
            picked.join(F.broadcast(sizes), "segment", "left"), name, F.col("segment"), F.col(value_col)
        )

    null_subject = F.lit(None).cast("string")
    parts = [
        one(rr, "total_customers", null_subject, F.col("total_customers")),
        one(rr, "total_revenue", null_subject, F.col("total_revenue")),
        segment_fact("largest_segment", "largest_segment", ranked, "size"),
        segment_fact("smallest_segment", "smallest_segment", ranked, "size"),
        segment_fact("highest_revenue_segment", "highest_revenue_segment", rr, "rounded_revenue"),
        segment_fact("lowest_revenue_segment", "lowest_revenue_segment", rr, "rounded_revenue"),
        one(
            digest.where((F.col("test") == "pearson") & F.col("is_strongest"))
            .agg(F.first("subject").alias("s"), F.first("statistic").alias("v")),
            "strongest_pair", F.col("s"), F.col("v"),
        ),
        one(
            pearson.where(F.col("pair") == "frequency_vs_monetary").agg(F.first("r").alias("v")),
            "frequency_monetary_r", null_subject, F.col("v"),
        ),
        one(
            characteristics.agg(
                _first_by(F.col("monetary_score_mean"), F.col("segment_order"), True).alias("s"),
                F.max("monetary_score_mean").alias("v"),
            ),
            "best_monetary_score_segment", F.col("s"), F.col("v"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
