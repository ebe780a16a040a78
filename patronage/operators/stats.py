"""Statistical tests over the segmented customer table.

Spark computes every count, moment, rank and rank sum; the test statistic and
its p-value are then a few column expressions on one result row per test.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import beta_two_sided_p, chi2_upper_tail, normal_two_sided_p
from patronage.operators.contracts import METRICS, require_customers, require_segmented
from patronage.operators.ranking import exact_quantiles, midrank, running_counts, stacked_values, value_counts
from patronage.operators.segments import segment_dimension

METRIC_PAIRS = [
    ("recency_days", "frequency"),
    ("recency_days", "monetary"),
    ("frequency", "monetary"),
]


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null (never an error) when
    either side is constant or fewer than two rows remain; clamped to [-1, 1]."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # least/greatest skip nulls, so the clamp applies only to a defined r.
    return F.when((F.count_if(both) >= 2) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pair_rows(wide: DataFrame, stat_name: str) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(f"{a}_vs_{b}").alias("pair"),
                F.col(f"n_{i}").cast("bigint").alias("n"),
                F.col(f"r_{i}").alias(stat_name),
            )
            for i, (a, b) in enumerate(METRIC_PAIRS)
        ]
    )
    out = wide.select(F.inline(rows))
    return out.withColumn("p_value", beta_two_sided_p(F.col(stat_name), F.col("n")))


def _pair_aggregate(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    aggs = []
    for i, (a, b) in enumerate(METRIC_PAIRS):
        x, y = F.col(cols[a]), F.col(cols[b])
        aggs.append(F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n_{i}"))
        aggs.append(guarded_corr(x, y).alias(f"r_{i}"))
    return df.agg(*aggs)


def rfm_pearson(segmented: DataFrame) -> DataFrame:
    """Pearson r, n and two-sided p for the three metric pairs, in one aggregate."""
    segmented = require_customers(segmented)
    wide = _pair_aggregate(segmented, {m: m for m in METRICS})
    return _pair_rows(wide, "r").select("pair", "n", "r", "p_value")


def rfm_spearman(segmented: DataFrame) -> DataFrame:
    """Spearman's rho (Pearson on mid-ranks) and two-sided p for the metric pairs.

    Takes one row per customer.
    """
    segmented = require_customers(segmented)
    values = {m: F.col(m).cast("double") for m in METRICS}
    ranks = running_counts(value_counts(segmented, values)).select("metric", "value", midrank().alias("rank"))
    ranked = (
        segmented.select("CustomerID", stacked_values(values))
        .join(ranks, ["metric", "value"])
        .groupBy("CustomerID")
        .agg(*[F.max(F.when(F.col("metric") == m, F.col("rank"))).alias(m) for m in METRICS])
    )
    return _pair_rows(_pair_aggregate(ranked, {m: m for m in METRICS}), "rho").select("pair", "n", "rho", "p_value")


def dagostino_k2(n: Column, g1: Column, b2: Column) -> Column:
    """D'Agostino-Pearson omnibus K^2 from population skewness g1 and kurtosis b2."""
    nd = n.cast("double")
    y = g1 * F.sqrt((nd + 1) * (nd + 3) / (6.0 * (nd - 2)))
    beta2 = 3.0 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3) / ((nd - 2) * (nd + 5) * (nd + 7) * (nd + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = F.lit(1.0) / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    z1 = delta * F.asinh(y / alpha)
    mean_b2 = 3.0 * (nd - 1) / (nd + 1)
    var_b2 = 24.0 * nd * (nd - 2) * (nd - 3) / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))
    x = (b2 - mean_b2) / F.sqrt(var_b2)
    sb1 = 6.0 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9)) * F.sqrt(
        6.0 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3))
    )
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1.0 + 4.0 / (sb1 * sb1)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.cbrt((1.0 - 2.0 / a) / denom)
    z2 = (term1 - term2) / F.sqrt(2.0 / (9.0 * a))
    return z1 * z1 + z2 * z2


def rfm_normality(segmented: DataFrame, min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson K^2 and p = exp(-K^2/2) per metric.

    Null, with n given, when a metric is constant or has fewer than ``min_n`` values.
    """
    segmented = require_customers(segmented)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.count(m).alias("n"),
                F.skewness(F.col(m).cast("double")).alias("g1"),
                (F.kurtosis(F.col(m).cast("double")) + F.lit(3.0)).alias("b2"),
            )
            for m in METRICS
        ]
    )
    defined = (F.col("n") >= min_n) & F.col("g1").isNotNull() & F.col("b2").isNotNull()
    return (
        segmented.agg(rows.alias("rows"))
        .select(F.inline("rows"))
        .withColumn("statistic", F.when(defined, dagostino_k2(F.col("n"), F.col("g1"), F.col("b2"))))
        .withColumn("p_value", F.exp(-F.col("statistic") / 2.0))
        .select("metric", "n", "statistic", "p_value", (F.col("p_value") >= 0.05).alias("is_normal_at_0_05"))
    )


def segment_profiles(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Per scheme segment: customers, and mean, exact median and sample deviation
    of frequency and monetary; empty segments get 0 and nulls."""
    segmented = require_segmented(segmented)
    known = segmented.join(segment_dimension(scheme).select("segment"), "segment", "left_semi")
    moments = known.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("frequency").cast("double")).alias("frequency_mean"),
        F.stddev_samp(F.col("frequency").cast("double")).alias("frequency_std"),
        F.avg(F.col("monetary").cast("double")).alias("monetary_mean"),
        F.stddev_samp(F.col("monetary").cast("double")).alias("monetary_std"),
    )
    values = {m: F.col(m).cast("double") for m in ("frequency", "monetary")}
    medians = exact_quantiles(known, values, {"median": 0.5}, ["segment"])
    return (
        segment_dimension(scheme)
        .join(moments, "segment", "left")
        .join(medians, "segment", "left")
        .select(
            "segment",
            "segment_order",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            "frequency_mean",
            "frequency_median",
            "frequency_std",
            "monetary_mean",
            "monetary_median",
            "monetary_std",
        )
        .orderBy("segment_order")
    )


def _rank_sums(df: DataFrame, metrics: tuple[str, ...], group: str) -> DataFrame:
    """Per (metric, group): size ``n_i``, mid-rank sum ``r_i`` and its part of the tie term.

    A value's row carries its counts per group, so ranks need no join back.
    """
    per_group = value_counts(df, {m: F.col(m).cast("double") for m in metrics}, (group,))
    per_value = per_group.groupBy("metric", "value").agg(
        F.sum("cnt").alias("cnt"), F.collect_list(F.struct(group, "cnt")).alias("groups")
    )
    t = F.col("cnt").cast("double")
    return (
        running_counts(per_value)
        .select("metric", midrank().alias("rank"), (t * t * t - t).alias("ties"), F.posexplode("groups").alias("i", "g"))
        .groupBy("metric", F.col(f"g.{group}").alias(group))
        .agg(
            F.sum("g.cnt").cast("double").alias("n_i"),
            F.sum(F.col("g.cnt") * F.col("rank")).alias("r_i"),
            F.sum(F.when(F.col("i") == 0, F.col("ties")).otherwise(0.0)).alias("ties"),
        )
    )


def kruskal_wallis(segmented: DataFrame, scheme: DataFrame, metrics: tuple[str, ...] = ("frequency", "monetary")) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per metric over the non-empty known segments.

    Fails at run time when fewer than two segments are non-empty or a
    non-empty segment has one customer.
    """
    segmented = require_segmented(segmented)
    known = segmented.join(segment_dimension(scheme).select("segment"), "segment", "left_semi")

    def per_metric(m: str) -> Column:
        def only(c: Column) -> Column:
            return F.when(F.col("metric") == m, c)

        return F.struct(
            F.lit(m).alias("metric"),
            F.count(only(F.lit(1))).alias("k"),
            F.sum(only(F.col("n_i"))).alias("big_n"),
            F.min(only(F.col("n_i"))).alias("min_n"),
            F.sum(only(F.col("r_i") * F.col("r_i") / F.col("n_i"))).alias("sum_r2n"),
            F.sum(only(F.col("ties"))).alias("ties"),
        )

    one = _rank_sums(known, metrics, "segment").agg(F.array(*[per_metric(m) for m in metrics]).alias("rows"))
    big_n = F.col("big_n")
    h_raw = F.lit(12.0) / (big_n * (big_n + 1)) * F.col("sum_r2n") - 3.0 * (big_n + 1)
    correction = F.lit(1.0) - F.try_divide(F.col("ties"), big_n * big_n * big_n - big_n)
    name = F.concat(F.lit("Kruskal-Wallis on "), F.col("metric"))
    check = F.when(
        F.col("k") < 2, F.raise_error(F.concat(name, F.lit(" needs at least two non-empty segments")))
    ).when(F.col("min_n") <= 1, F.raise_error(F.concat(name, F.lit(": a non-empty segment has one customer"))))
    return (
        one.select(F.inline("rows"))
        .select(
            "metric",
            F.col("k").cast("int").alias("groups"),
            (F.col("k") - 1).cast("int").alias("df"),
            F.coalesce(check.cast("double"), F.when(correction > 0, h_raw / correction)).alias("statistic"),
        )
        .withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("df")))
    )


@lru_cache(maxsize=8)
def _small_part_counts(parts: tuple[int, ...]) -> tuple[int, list[int]]:
    """The period D and the coefficients of the product of (1 - q^D) / (1 - q^a) over all parts a."""
    period = math.lcm(*parts)
    coef = np.array([1], dtype=object)
    for a in parts:
        wide = np.zeros(len(coef) + period - a, dtype=object)
        for shift in range(0, period, a):
            wide[shift : shift + len(coef)] += coef
        coef = wide
    return period, coef.tolist()


def _sums_up_to(total: int, parts: tuple[int, ...]) -> int:
    """In how many ways whole multiples of the parts add up to ``total``."""
    if total < 0:
        return 0
    period, coef = _small_part_counts(parts)
    k = len(parts) - 1
    return sum(coef[r] * math.comb((total - r) // period + k, k) for r in range(total % period, min(total, len(coef) - 1) + 1, period))


def _exact_mwu_tail(n1: int, n2: int, u: float) -> float:
    """P(U >= u) under the null with no ties, in whole numbers for groups of any size.

    By symmetry this is P(U <= n1 n2 - u). The arrangements with U = k are the
    coefficients of the product of (1 - q^(n+i)) / (1 - q^i) for i = 1..m, m being
    the smaller group and n the larger; the numerator has 2^m terms.
    """
    m, n = min(n1, n2), max(n1, n2)
    most = n1 * n2 - math.ceil(u - 1e-9)
    parts = (1, *range(1, m + 1))
    count = 0
    for chosen in range(1 << m):
        picked = [i for i in range(1, m + 1) if chosen >> (i - 1) & 1]
        count += (-1) ** len(picked) * _sums_up_to(most - sum(n + i for i in picked), parts)
    return float(Fraction(count, math.comb(n1 + n2, n1)))


def mann_whitney(
    segmented: DataFrame,
    first: str = "Champions",
    second: str = "Lost Customers",
    metrics: tuple[str, ...] = ("frequency", "monetary"),
) -> DataFrame:
    """Mann-Whitney U of ``first`` against ``second`` per metric, two-sided.

    Exact when the smaller group has at most 8 members and nothing ties
    (method 'exact'); otherwise the tie-corrected normal form with continuity
    correction (method 'normal'). No rows when either group is empty.

    Spark sums the ranks; the one row per metric that is left comes to the
    session, where the exact probability is counted in whole numbers.
    """
    segmented = require_segmented(segmented)
    sums = _rank_sums(segmented.where(F.col("segment").isin(first, second)), metrics, "segment")
    is_first = F.col("segment") == first
    rows = []
    for r in (
        sums.groupBy("metric")
        .agg(
            F.sum(F.when(is_first, F.col("n_i"))).alias("n1"),
            F.sum(F.when(~is_first, F.col("n_i"))).alias("n2"),
            F.sum(F.when(is_first, F.col("r_i"))).alias("r1"),
            F.sum("ties").alias("ties"),
        )
        .where("n1 > 0 and n2 > 0")
        .collect()
    ):
        u = r.r1 - r.n1 * (r.n1 + 1) / 2
        u_big = max(u, r.n1 * r.n2 - u)
        exact = None
        if min(r.n1, r.n2) <= 8 and r.ties == 0:
            exact = min(1.0, 2 * _exact_mwu_tail(int(r.n1), int(r.n2), u_big))
        n = r.n1 + r.n2
        sigma = math.sqrt(r.n1 * r.n2 / 12 * ((n + 1) - r.ties / (n * (n - 1))))
        z = (u_big - r.n1 * r.n2 / 2 - 0.5) / sigma if sigma else None
        rows.append((r.metric, int(r.n1), int(r.n2), u, exact, z))
    table = segmented.sparkSession.createDataFrame(
        sorted(rows), "metric string, n_champions bigint, n_lost bigint, statistic double, exact double, z double"
    )
    return table.select(
        "metric", "n_champions", "n_lost", "statistic",
        F.coalesce("exact", normal_two_sided_p(F.col("z"))).alias("p_value"),
        F.when(F.col("exact").isNotNull(), "exact").otherwise("normal").alias("method"),
    )
