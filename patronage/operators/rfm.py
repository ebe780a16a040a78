"""Recency, frequency and monetary value per customer, and their 1-5 scores.

Aggregation runs in two steps: lines to invoices (shuffled on customer and
invoice, which spreads evenly), then invoices to customers with map-side
partial aggregation. A wholesale account holding a large share of all lines
therefore never lands in one reduce task, and ``frequency`` (distinct
invoices) is an exact count without a distinct aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.expressions import line_amount, whole_days_between
from patronage.operators.contracts import require_customers, require_lines, require_table
from patronage.operators.ranking import exact_quantiles, score_from_starts, score_starts, with_score_starts
from patronage.schema import MONEY_SUM_TYPE


def invoice_totals(w: DataFrame) -> DataFrame:
    """One row per (CustomerID, InvoiceNo): latest line time and exact amount."""
    return (
        w.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", "InvoiceNo", "InvoiceDate", line_amount().alias("amount"))
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.max("InvoiceDate").alias("last_line"), F.sum("amount").alias("amount"))
    )


def customer_totals(w: DataFrame) -> DataFrame:
    """Per customer: last purchase, distinct invoices and exact decimal spend."""
    return (
        invoice_totals(w)
        .groupBy("CustomerID")
        .agg(
            F.max("last_line").alias("last_purchase"),
            F.count(F.lit(1)).cast("bigint").alias("frequency"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("monetary"),
        )
    )


def reference_date_of(w: DataFrame) -> Column:
    """The latest InvoiceDate over all rows, as a scalar subquery evaluated once."""
    return w.select(F.max("InvoiceDate")).scalar()


def _as_column(reference_date: Column | dt.datetime | str | None, w: DataFrame) -> Column:
    if reference_date is None:
        return reference_date_of(w)
    if isinstance(reference_date, Column):
        return reference_date
    return F.lit(reference_date).cast("timestamp_ntz")


def customer_rfm_exact(
    w: DataFrame, reference_date: Column | dt.datetime | str | None = None, may_be_empty: bool = False
) -> DataFrame:
    """Customer RFM with ``monetary`` kept as an exact decimal, for scoring."""
    ref = _as_column(reference_date, w)
    w = require_lines(w, may_be_empty)
    # The reference date is placed in its own column first so that its scalar
    # subquery is evaluated once, not once per use.
    return (
        customer_totals(w)
        .withColumn("_ref", ref)
        .select(
            "CustomerID",
            "last_purchase",
            whole_days_between(F.col("last_purchase"), F.col("_ref")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_rfm(w: DataFrame, reference_date: Column | dt.datetime | str | None = None) -> DataFrame:
    """Per customer: last purchase, whole days since it, distinct invoices, total spend.

    The reference date defaults to the latest InvoiceDate of all rows of ``w``
    (a line without a customer still counts). Later purchases are not removed
    when a date is given, so recency can be negative.
    """
    return customer_rfm_exact(w, reference_date).withColumn("monetary", F.col("monetary").cast("double"))


def customer_rfm_as_of(w: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Customer RFM against each reference date of ``as_of_dates``.

    The customer totals are computed once and meet the dates as an array, so no
    join is needed. The dates travel as text, which no session time zone shifts.
    """
    snaps = as_of_dates.select("snapshot_id", F.col("as_of").cast("timestamp_ntz").cast("string").alias("as_of")).collect()
    if not snaps:
        return customer_rfm(w).select(
            F.lit(None).cast("bigint").alias("snapshot_id"), "*"
        ).where(F.lit(False))
    dates = F.array(
        *[
            F.struct(F.lit(r["snapshot_id"]).cast("bigint").alias("snapshot_id"),
                     F.lit(r["as_of"]).cast("timestamp_ntz").alias("as_of"))
            for r in snaps
        ]
    )
    totals = customer_totals(require_lines(w))
    return totals.select("*", F.inline(dates)).select(
        "snapshot_id",
        "CustomerID",
        "last_purchase",
        whole_days_between(F.col("last_purchase"), F.col("as_of")).alias("recency_days"),
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
    )


def midrank_score(df: DataFrame, column: str, key: str = "CustomerID") -> DataFrame:
    """Score ``column`` 1-5 by mid-rank position, both directions.

    ``score_up`` = floor(5 (below + at_most) / (2 n)) + 1 and ``score_down`` =
    6 - score_up. Nulls get null scores and are not counted in n.
    """
    df = require_table(df, "the customer table", [key], [column])
    starts = score_starts(df, {"v": F.col(column)})
    up = score_from_starts(F.col(column), "v")
    scored = with_score_starts(df.select(key, column), starts)
    return scored.select(key, column, up.alias("score_up"), (F.lit(6) - up).alias("score_down"))


def with_rfm_scores(customers: DataFrame, keys: tuple[str, ...] = (), starts: DataFrame | None = None) -> DataFrame:
    """Add the three scores; all other columns pass through.

    Known starts of the scores spare ranking the customers.

    Values are ranked at four exact decimals, so equal spends tie.
    """
    values = {m: F.col(m).cast(MONEY_SUM_TYPE) for m in ("recency_days", "frequency", "monetary")}
    score = {m: score_from_starts(v, m) for m, v in values.items()}
    starts = score_starts(customers, values, keys) if starts is None else starts
    return with_score_starts(customers, starts, keys).select(
        *customers.columns,
        (F.lit(6) - score["recency_days"]).alias("recency_score"),
        score["frequency"].alias("frequency_score"),
        score["monetary"].alias("monetary_score"),
    )


def rfm_scores(rfm: DataFrame, keys: tuple[str, ...] = (), may_be_empty: bool = False) -> DataFrame:
    """Recency, frequency and monetary scores 1-5, recency reversed.

    With ``keys`` (such as a snapshot id) customers are ranked within each key
    group. The customer table is checkpointed first, as ranking reads it twice.
    """
    # Without customers a group key, such as a snapshot, has no rows.
    base = require_customers(rfm, may_be_empty or bool(keys)).withColumn("monetary", F.col("monetary").cast(MONEY_SUM_TYPE)).checkpoint(eager=True)
    first = [*keys, "CustomerID", "recency_days", "frequency", "monetary"]
    scores = ["recency_score", "frequency_score", "monetary_score"]
    return (
        with_rfm_scores(base, keys)
        .withColumn("monetary", F.col("monetary").cast("double"))
        .select(*first, *scores, *[c for c in rfm.columns if c not in first])
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Customers, mean metrics, recency range and exact medians."""
    rfm = require_customers(rfm)
    means = rfm.agg(
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.min("recency_days").cast("bigint").alias("min_recency_days"),
        F.max("recency_days").cast("bigint").alias("max_recency_days"),
    )
    values = {m: F.col(m).cast("double") for m in ("frequency", "monetary")}
    medians = exact_quantiles(rfm, values, {"median": 0.5})
    return means.withColumn("_m", medians.select(F.struct("*")).scalar()).select(
        *means.columns,
        F.col("_m.frequency_median").alias("median_frequency"),
        F.col("_m.monetary_median").alias("median_monetary"),
    )


def approx_rfm_summary(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``rfm_summary`` with medians estimated within 1/accuracy rank error.

    The estimate holds a fixed-size sketch per partition instead of every value.
    """
    rfm = require_customers(rfm)
    return rfm.agg(
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.min("recency_days").cast("bigint").alias("min_recency_days"),
        F.max("recency_days").cast("bigint").alias("max_recency_days"),
        F.percentile_approx(F.col("frequency").cast("double"), 0.5, accuracy).alias("median_frequency"),
        F.percentile_approx(F.col("monetary").cast("double"), 0.5, accuracy).alias("median_monetary"),
    )
