"""Exploratory profile of the working table.

All results are global or low-cardinality aggregates with map-side partial
aggregation, so each is one scan plus a small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import clean_double, line_amount, month_key
from patronage.operators.ranking import quantile, running_counts, value_counts
from patronage.operators.stats import guarded_corr


def dataset_summary(w: DataFrame) -> DataFrame:
    """Lines, distinct customers, invoices and countries, date range, revenue, mean line values.

    Lines are first reduced to one row per (customer, invoice, country), so the
    exact distinct counts expand invoices instead of lines.
    """
    price = clean_double("UnitPrice")
    invoices = w.groupBy("CustomerID", "InvoiceNo", "Country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
        F.sum(line_amount()).alias("amount"),
        F.sum(F.col("Quantity").cast("double")).alias("quantity"),
        F.count("Quantity").alias("quantities"),
        F.sum(price).alias("price"),
        F.count(price).alias("prices"),
    )
    return invoices.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("invoices"),
        F.count_distinct("Country").cast("bigint").alias("countries"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("amount").cast("double").alias("total_revenue"),
        F.try_divide(F.sum("quantity"), F.sum("quantities")).alias("mean_quantity"),
        F.try_divide(F.sum("price"), F.sum("prices")).alias("mean_unit_price"),
    )


def approx_dataset_summary(w: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_summary`` with the distinct counts estimated by HyperLogLog++.

    One pass with fixed-size sketches instead of shuffling every distinct key;
    ``rsd`` is the target relative standard deviation.
    """
    return w.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("customers"),
        F.approx_count_distinct("InvoiceNo", rsd).cast("bigint").alias("invoices"),
        F.approx_count_distinct("Country", rsd).cast("bigint").alias("countries"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
        F.sum(line_amount()).cast("double").alias("total_revenue"),
        F.avg(F.col("Quantity").cast("double")).alias("mean_quantity"),
        F.avg(clean_double("UnitPrice")).alias("mean_unit_price"),
    )


def country_revenue(w: DataFrame) -> DataFrame:
    """Revenue of every non-null country, highest first, ranked 1, 2, ...

    Ties go to the smaller country name. The ranking window runs over one row
    per country, a small domain.
    """
    per = (
        w.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.sum(line_amount()).alias("rev"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("rev").desc(), F.col("Country").asc()))
    return per.select(
        "Country", F.col("rev").cast("double").alias("revenue"), rank.cast("int").alias("revenue_rank")
    ).orderBy("revenue_rank")


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def numeric_distribution(w: DataFrame, columns: tuple[str, ...] = ("Quantity", "UnitPrice")) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    Everything follows from how often each distinct value occurs, so the lines
    are read once. Quartiles interpolate linearly at position p (n - 1). A
    column without values has count 0 and nulls.
    """
    counts = value_counts(w, {c: clean_double(F.col(c).cast("double")) for c in columns})
    times = F.col("cnt").cast("double")
    means = counts.groupBy("metric").agg((F.sum(F.col("value") * times) / F.sum(times)).alias("mean"))
    off = F.col("value") - F.col("mean")
    found = (
        running_counts(counts)
        .join(means, "metric")
        .groupBy("metric")
        .agg(
            F.sum("cnt").alias("count"),
            F.first("mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(off * off * times), F.sum(times) - 1)).alias("stddev"),
            F.min("value").alias("min"),
            *[quantile(p).alias(name) for name, p in QUARTILES.items()],
            F.max("value").alias("max"),
        )
    )
    names = w.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, F.col("column_name") == F.col("metric"), "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", *QUARTILES, "max",
    )


def approx_numeric_distribution(
    w: DataFrame, columns: tuple[str, ...] = ("Quantity", "UnitPrice"), accuracy: int = 10_000
) -> DataFrame:
    """``numeric_distribution`` with quartiles from a fixed-size sketch (rank error 1/accuracy)."""

    def row(c: str) -> Column:
        v = clean_double(F.col(c).cast("double"))
        # One task merges the sketches of all others, so a column has one sketch for its three quartiles.
        quartiles = F.percentile_approx(v, [*QUARTILES.values()], accuracy)
        return F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"),
            *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max(v).alias("max"),
        )

    return w.agg(F.array(*[row(c) for c in columns]).alias("rows")).select(F.inline("rows"))


def monthly_trends(w: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per calendar month, ascending; empty months absent.

    Lines are first reduced to (month, invoice) totals, so the distinct count
    is a plain count after a well-spread shuffle.
    """
    per_invoice = (
        w.select(month_key().alias("month"), "InvoiceNo", line_amount().alias("amount"))
        .where(F.col("month").isNotNull())
        .groupBy("month", "InvoiceNo")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_invoice.groupBy("month")
        .agg(
            F.count("InvoiceNo").cast("bigint").alias("transactions"),
            F.sum("amount").cast("double").alias("revenue"),
        )
        .orderBy("month")
    )


def line_correlations(w: DataFrame) -> DataFrame:
    """Pearson matrix of quantity, unit price and revenue: nine (x, y, r) rows.

    Six distinct pairs in one aggregate; the diagonal is 1 when defined.
    """
    cols = {
        "Quantity": F.col("Quantity").cast("double"),
        "UnitPrice": clean_double("UnitPrice"),
        "revenue": F.col("Quantity").cast("double") * clean_double("UnitPrice"),
    }
    names = list(cols)
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            r = guarded_corr(cols[a], cols[b])
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"{a}|{b}"))
    wide = w.agg(*aggs)
    cells = []
    for a in names:
        for b in names:
            key = f"{a}|{b}" if names.index(a) <= names.index(b) else f"{b}|{a}"
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{key}`").alias("r")))
    return wide.select(F.inline(F.array(*cells)))
