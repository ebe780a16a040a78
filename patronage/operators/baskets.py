"""Items bought together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cross_sell_items(w: DataFrame, companions: int = 5) -> DataFrame:
    """For each item, the items that share the most invoices with it.

    An invoice holds each item once, so its pairs are bounded by the item range,
    not by its lines. Each pair is counted in one direction, with partial counts
    before the shuffle, and then read both ways. Ties go to the smaller code.
    """
    held = w.where(F.col("StockCode").isNotNull()).select("InvoiceNo", "StockCode").distinct()
    per_item = held.groupBy("StockCode").agg(F.count(F.lit(1)).alias("invoices"))
    other = held.withColumnRenamed("StockCode", "companion_code")
    pairs = (
        held.join(other, "InvoiceNo")
        .where(F.col("StockCode") < F.col("companion_code"))
        .groupBy("StockCode", "companion_code")
        .agg(F.count(F.lit(1)).alias("invoices_together"))
    )
    codes = F.array("StockCode", "companion_code")
    both = pairs.select(F.posexplode(codes).alias("i", "item"), codes.alias("codes"), "invoices_together").select(
        F.col("item").alias("StockCode"), F.get("codes", 1 - F.col("i")).alias("companion_code"), "invoices_together"
    )
    best = Window.partitionBy("StockCode").orderBy(F.col("invoices_together").desc(), "companion_code")
    top = both.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions)
    of_companion = per_item.toDF("companion_code", "companion_invoices")
    all_invoices = w.select(F.count_distinct("InvoiceNo")).scalar()
    return (
        top.join(per_item, "StockCode")
        .join(of_companion, "companion_code")
        .withColumn("confidence", F.col("invoices_together") / F.col("invoices"))
        .select(
            "StockCode", "companion_rank", "companion_code", "invoices_together", "confidence",
            (F.col("confidence") / (F.col("companion_invoices") / all_invoices)).alias("lift"),
        )
    )
