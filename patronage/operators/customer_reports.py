"""Customer questions beyond segment sizes: regions, repeat purchases, cancellations, cohorts, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import is_cancellation, line_amount, month_key, whole_days_between
from patronage.operators.cleaning import deduplicate
from patronage.operators.ranking import (
    exact_quantiles,
    quantile,
    running_counts,
    score_from_starts,
    score_starts,
    value_counts,
    with_score_starts,
)
from patronage.operators.segments import customer_country, customer_segments
from patronage.schema import MONEY_SUM_TYPE


def customer_value_bands(w: DataFrame, segmented: DataFrame) -> DataFrame:
    """Customers and exact spend quartiles per (segment, customer country); no country is a group."""
    placed = segmented.select("CustomerID", "segment", "monetary").join(customer_country(w), "CustomerID", "left")
    pair = ["segment", "Country"]
    ranked = running_counts(value_counts(placed, {"monetary": F.col("monetary")}, pair), pair)
    return ranked.groupBy(*pair).agg(
        F.max("n").alias("customers"),
        quantile(0.25).alias("monetary_q1"),
        quantile(0.5).alias("monetary_median"),
        quantile(0.75).alias("monetary_q3"),
    )


def repeat_purchase_interval(w: DataFrame) -> DataFrame:
    """Per customer: distinct invoices and the exact median of whole days between neighbouring ones.

    An invoice's time is its earliest line. Invoices are put in order within each
    month, and a month's first one looks back at the customer's last earlier
    month, so an account with a third of all invoices is spread over its months.
    """
    invoices = (
        w.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.min("InvoiceDate").alias("at"))
        .withColumn("month", month_key("at"))
    )
    by_month = Window.partitionBy("CustomerID").orderBy("month")
    months = (
        invoices.groupBy("CustomerID", "month")
        .agg(F.max("at").alias("last"), F.count(F.lit(1)).alias("invoices"))
        .select("CustomerID", "month", "invoices", F.lag("last").over(by_month).alias("earlier"))
    )
    inside = Window.partitionBy("CustomerID", "month").orderBy("at", "InvoiceNo")
    before = F.coalesce(F.lag("at").over(inside), F.col("earlier"))
    gaps = invoices.join(months, ["CustomerID", "month"]).select(
        "CustomerID", whole_days_between(before, F.col("at")).alias("days")
    )
    medians = exact_quantiles(gaps, {"days": F.col("days")}, {"median": 0.5}, ["CustomerID"])
    return (
        months.groupBy("CustomerID")
        .agg(F.sum("invoices").alias("invoices"))
        .join(medians, "CustomerID", "left")
        .select("CustomerID", "invoices", F.col("days_median").alias("median_days"))
    )


def cancellation_rate_by_customer(lines: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per customer of the raw lines: distinct invoices, the cancelled ones, their share, and the segment."""
    return (
        lines.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", "InvoiceNo")
        .distinct()
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(is_cancellation()).alias("cancelled_invoices"))
        .join(segmented.select("CustomerID", "segment"), "CustomerID", "left")
        .select(
            "CustomerID", "segment", "invoices", "cancelled_invoices",
            (F.col("cancelled_invoices") / F.col("invoices")).alias("cancellation_rate"),
        )
    )


def cohort_retention(w: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many buy in each later month, and for how much."""
    monthly = (
        w.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", month_key().alias("month"))
        .agg(F.sum(line_amount()).alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    )

    def months(name: str) -> F.Column:
        return F.substring(name, 1, 4).cast("int") * 12 + F.substring(name, 6, 2).cast("int")

    per = monthly.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").cast("double").alias("revenue")
    )
    # Every customer of a cohort buys in its first month.
    whole = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    return per.withColumn("cohort_customers", whole.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", (months("month") - months("cohort_month")).alias("months_since"),
        "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "revenue",
    )


def revenue_concentration(customers: DataFrame) -> DataFrame:
    """The fewest customers who bring each tenth of all revenue, 10 to 90 percent.

    Takes exact spends. A running sum over distinct spends finds the one at which
    a share is reached; of the customers who tie there only as many count as needed.
    """
    counts = value_counts(customers, {"monetary": F.col("monetary").cast(MONEY_SUM_TYPE)})
    revenue = running_counts(counts.withColumn("cnt", (F.col("value") * F.col("cnt")).cast(MONEY_SUM_TYPE)))
    shares = revenue.select(
        "value", (F.col("n") - F.col("at_most")).alias("above"), F.col("cnt").alias("here"), F.col("n").alias("total"),
        F.explode(F.array(*[F.lit(p) for p in range(10, 100, 10)])).alias("revenue_percent"),
    )
    # What is missing when all larger spends are counted, in hundredths.
    missing = F.col("revenue_percent") * F.col("total") - 100 * F.col("above")
    reached = shares.withColumn("missing", missing).where((F.col("missing") > 0) & (F.col("missing") <= 100 * F.col("here")))
    needed = F.expr("missing div (100 * value)")
    needed = needed + F.when(needed * 100 * F.col("value") < F.col("missing"), 1).otherwise(0)
    found = running_counts(counts).select("value", (F.col("n") - F.col("at_most")).alias("larger"), "n")
    return reached.join(found, "value").select(
        "revenue_percent",
        (F.col("larger") + needed).cast("bigint").alias("customers"),
        (100 * (F.col("larger") + needed) / F.col("n")).cast("double").alias("customer_percent"),
        F.col("value").cast("double").alias("lowest_monetary"),
    )


def net_spend_segments(lines: DataFrame, segmented: DataFrame, scheme: DataFrame) -> DataFrame:
    """Each customer's segment by spend, and by spend less its cancelled lines.

    Only the monetary score changes. Repeated cancelled lines count once.
    """
    cancelled = (
        deduplicate(lines.where(is_cancellation()))
        .groupBy("CustomerID")
        .agg((-F.sum(line_amount())).cast(MONEY_SUM_TYPE).alias("cancelled"))
    )
    net = (
        segmented.withColumnRenamed("segment", "gross_segment")
        .join(cancelled, "CustomerID", "left")
        .withColumn("cancelled", F.coalesce("cancelled", F.lit(0).cast(MONEY_SUM_TYPE)))
        .withColumn("net", (F.col("monetary").cast(MONEY_SUM_TYPE) - F.col("cancelled")).cast(MONEY_SUM_TYPE))
    )
    scored = with_score_starts(net, score_starts(net, {"net": F.col("net")})).withColumn(
        "monetary_score", score_from_starts(F.col("net"), "net")
    )
    return customer_segments(scored, scheme).select(
        "CustomerID", "monetary", F.col("cancelled").cast("double").alias("cancelled_amount"),
        F.col("net").cast("double").alias("net_monetary"),
        F.col("gross_segment").alias("segment"), F.col("segment").alias("net_segment"),
    )
