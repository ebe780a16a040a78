"""Exact global ranks and quantiles without moving every row to one task.

Scores and rank tests need, for each value v of a column, ``below`` (values
< v) and ``at_most`` (values <= v) over all rows. A bare ``Window.orderBy``
would sort the whole column in one task. Instead:

1. Columns are stacked and reduced to ``(metric, value, cnt)``; a value held by
   a third of all rows is one row here, so repeated values never create skew.
2. Values fall into buckets of about 0.4 percent relative width. The bucket
   depends on the value alone, so every branch of the plan agrees on it.
3. A running count inside each bucket plus the bucket's offset gives the rank.
   The offsets run over bucket totals, a few thousand rows whatever the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of ln(1 + |value|).
BUCKETS_PER_UNIT = 256
# ln(1 + largest double), so that infinite values get a bucket too.
LARGEST_LOG = 710.0


def stacked_values(values: dict[str, Column]) -> Column:
    """One (metric, value) row per entry; the columns must share one type."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values.items()]))


def value_counts(df: DataFrame, values: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, metric, value, cnt)`` over the non-null values of all given columns."""
    return (
        df.select(*keys, stacked_values(values))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "metric", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def running_counts(counts: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Add exact ``below``, ``at_most`` and ``n`` to one row per (keys, value).

    ``n`` counts the values of the row's key group. Null keys form a group.
    """
    size = F.least(F.log1p(F.abs(F.col("value").cast("double"))), F.lit(LARGEST_LOG))
    bucket = F.floor(F.signum(F.col("value").cast("double")) * size * BUCKETS_PER_UNIT)
    bucketed = counts.withColumn("_bucket", bucket)
    per_key = Window.partitionBy(*[f"_of_{k}" for k in keys])
    offsets = (
        bucketed.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_of_bucket"))
        .agg(F.sum("cnt").alias("_total"))
        .withColumn("_before", F.sum("_total").over(per_key.orderBy("_of_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("n", F.sum("_total").over(per_key))
        .drop("_total")
    )
    same = reduce(
        Column.__and__,
        [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys],
        F.col("_bucket") == F.col("_of_bucket"),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_most = F.col("_inside") + F.coalesce("_before", F.lit(0))
    return (
        bucketed.withColumn("_inside", F.sum("cnt").over(inside))
        .join(offsets, same)
        .select(*counts.columns, (at_most - F.col("cnt")).alias("below"), at_most.alias("at_most"), "n")
    )


def midrank() -> Column:
    """Mean of the 1-based ranks that equal values span: (below + at_most + 1) / 2."""
    return (F.col("below") + F.col("at_most") + F.lit(1)).cast("double") / F.lit(2.0)


def score_starts(df: DataFrame, values: dict[str, Column], keys: Sequence[str] = (), levels: int = 5) -> DataFrame:
    """The smallest value of each score 2..levels, as columns ``<metric>_<score>``, per key group.

    A value's score is floor(levels (below + at_most) / (2 n)) + 1, at most
    ``levels``, in whole numbers. It never falls as values grow, so these few
    starts score every row without a join on values.
    """
    return starts_of_counts(value_counts(df, values, keys), list(values), keys, levels)


def starts_of_counts(counts: DataFrame, metrics: Sequence[str], keys: Sequence[str] = (), levels: int = 5) -> DataFrame:
    """``score_starts`` from the rows of ``value_counts``, which may have been kept from earlier."""
    ranked = running_counts(counts, (*keys, "metric"))
    reached = F.lit(levels) * (F.col("below") + F.col("at_most"))
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                F.when((F.col("metric") == m) & (reached >= F.lit(2 * (level - 1)) * F.col("n")), F.col("value"))
            ).alias(f"{m}_{level}")
            for m in metrics
            for level in range(2, levels + 1)
        ]
    )


def score_from_starts(value: Column, metric: str, levels: int = 5) -> Column:
    """1..levels by the ``score_starts`` columns next to the value; null for a null value."""
    passed = [
        F.when(value >= F.col(f"{metric}_{level}"), F.lit(1)).otherwise(F.lit(0)) for level in range(2, levels + 1)
    ]
    return F.when(value.isNotNull(), reduce(Column.__add__, passed, F.lit(1)))


def with_score_starts(df: DataFrame, starts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Put the starts of a row's key group next to it; without keys, the one row of starts."""
    if keys:
        return df.join(starts, list(keys), "left")
    return df.withColumn("_starts", starts.select(F.struct("*")).scalar()).select(*df.columns, "_starts.*")


def quantile(p: float, metric: str | None = None) -> Column:
    """Aggregate over ``running_counts`` rows: the linearly interpolated quantile.

    Over n sorted values it sits at position p (n - 1), counted from 0. A value
    covers the positions from ``below`` to ``at_most`` - 1.
    """
    chosen = F.lit(True) if metric is None else F.col("metric") == metric
    place = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")

    def value_at(position: Column) -> Column:
        covered = chosen & (F.col("below") <= position) & (position < F.col("at_most"))
        return F.max(F.when(covered, F.col("value").cast("double")))

    low = value_at(F.floor(place))
    return low + F.max(F.when(chosen, place - F.floor(place))) * (value_at(F.ceil(place)) - low)


def exact_quantiles(
    df: DataFrame, values: dict[str, Column], probs: dict[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles of several columns per key group, as ``<metric>_<name of probability>``."""
    ranked = running_counts(value_counts(df, values, keys), (*keys, "metric"))
    return ranked.groupBy(*keys).agg(
        *[quantile(p, m).alias(f"{m}_{name}") for m in values for name, p in probs.items()]
    )
