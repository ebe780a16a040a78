"""Named customer segments from score totals, and per-segment counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.expressions import line_amount, month_key
from patronage.operators.contracts import require_scored, require_table


def scheme_rows(scheme: DataFrame) -> list[tuple[str, int, int]]:
    """The scheme's rows, highest threshold first; they become one CASE expression."""
    rows = scheme.select("segment", "segment_order", "min_score_total").collect()
    return sorted(((r[0], r[1], r[2]) for r in rows), key=lambda r: -r[2])


def segment_of(total: Column, rows: list[tuple[str, int, int]]) -> tuple[Column, Column]:
    """(segment, segment_order) of the row with the largest threshold not above ``total``."""
    label, order = None, None
    for name, seg_order, threshold in reversed(rows):
        cond = total >= F.lit(threshold)
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
        order = (
            F.when(cond, F.lit(seg_order)) if order is None else F.when(cond, F.lit(seg_order)).otherwise(order)
        )
    if label is None:
        return F.lit(None).cast("string"), F.lit(None).cast("int")
    return label, order.cast("int")


def customer_segments(scored: DataFrame, scheme: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Add ``segment`` and ``segment_order`` from the sum of the three scores.

    A null score counts 0. The labels are a CASE expression built from the
    scheme, so labelling is a narrow projection with no join.
    """
    scored = require_scored(scored, may_be_empty)
    total = sum(
        (F.coalesce(F.col(c), F.lit(0)) for c in ("recency_score", "frequency_score", "monetary_score")),
        F.lit(0),
    )
    label, order = segment_of(total, scheme_rows(scheme))
    return scored.withColumn("segment", label).withColumn("segment_order", order)


def segment_dimension(scheme: DataFrame) -> DataFrame:
    """The scheme's labels and orders, broadcast (it is a small fixed table)."""
    return F.broadcast(scheme.select("segment", "segment_order"))


def segment_counts(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Customers per scheme segment in order, zeros included; unknown labels ignored."""
    return count_by_segment(require_table(segmented, "the segmented customer table", ["CustomerID", "segment"]), scheme)


def count_by_segment(segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """``segment_counts`` of a table that may be empty."""
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return (
        segment_dimension(scheme)
        .join(counts, "segment", "left")
        .select("segment", "segment_order", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
        .orderBy("segment_order")
    )


def customer_country(w: DataFrame) -> DataFrame:
    """Each customer's country: the non-null Country of its latest line.

    Ties on time go to the smallest Country; null when no line has one. One
    ``min_by`` over (time descending, name) per customer, partially aggregated
    map-side, so a very large account never gathers its lines in one task.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    newest_first = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), epoch)
    ordering = F.when(F.col("Country").isNotNull(), F.struct(newest_first.alias("t"), F.col("Country").alias("c")))
    return (
        w.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min_by(F.col("Country"), ordering).alias("Country"))
    )


def country_segment_mix(w: DataFrame, segmented: DataFrame) -> DataFrame:
    """Customers and spend per (customer country, segment); null country is a group."""
    countries = customer_country(w)
    return (
        segmented.select("CustomerID", "segment", F.col("monetary").cast("decimal(38,4)").alias("m"))
        .join(countries, "CustomerID", "left")
        .groupBy("Country", "segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("m").cast("double").alias("revenue"),
        )
    )


def monthly_segment_revenue(w: DataFrame, segmented: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per (month, customer segment).

    Lines are first reduced to (customer, month, invoice) totals, so the join
    to segments carries invoices, not lines.
    """
    per_invoice = (
        w.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", month_key().alias("month"), "InvoiceNo", line_amount().alias("amount"))
        .groupBy("CustomerID", "month", "InvoiceNo")
        .agg(F.sum("amount").alias("amount"))
    )
    seg = segmented.select("CustomerID", "segment")
    per_invoice_seg = per_invoice.join(seg, "CustomerID")
    return (
        per_invoice_seg.groupBy("month", "segment", "InvoiceNo")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("month", "segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )
