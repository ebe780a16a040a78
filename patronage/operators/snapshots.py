"""Customer segments at fixed past reference dates, and movement between them.

A snapshot at date d uses only purchases made strictly before d. Rather than
copying the lines once per snapshot, each line is tagged with the first
snapshot it belongs to; totals per (customer, first snapshot) are then carried
forward with a running window per customer (at most one row per snapshot), so
the work grows with the lines plus customers times snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import line_amount, whole_days_between
from patronage.operators.rfm import rfm_scores
from patronage.operators.segments import customer_segments, scheme_rows
from patronage.schema import MONEY_SUM_TYPE


def reference_dates(as_of_dates: DataFrame) -> list[tuple[int, str]]:
    """Snapshot ids and dates in order of date, as text that no time zone shifts."""
    rows = as_of_dates.select("snapshot_id", F.col("as_of").cast("timestamp_ntz").cast("string").alias("as_of")).collect()
    return sorted(((r["snapshot_id"], r["as_of"]) for r in rows), key=lambda r: (r[1], r[0]))


def snapshot_customers(w: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Per (snapshot, customer with a purchase before it): recency, frequency, exact spend."""
    snaps = reference_dates(as_of_dates)
    k = len(snaps)
    spark = w.sparkSession
    if k == 0:
        return spark.createDataFrame(
            [], "snapshot_id bigint, as_of timestamp_ntz, CustomerID bigint, recency_days bigint, "
                "frequency bigint, monetary decimal(38,4)"
        )
    dates = F.array(*[F.lit(d).cast("timestamp_ntz") for _, d in snaps])
    ids = F.array(*[F.lit(s).cast("bigint") for s, _ in snaps])
    # Index of the first snapshot whose date is after the line (k: none).
    first_idx = F.size(F.filter(dates, lambda d: d <= F.col("InvoiceDate")))
    lines = (
        w.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", "InvoiceNo", "InvoiceDate", line_amount().alias("amount"))
        .withColumn("idx", first_idx)
        .where(F.col("idx") < k)
    )
    money = lines.groupBy("CustomerID", "idx").agg(
        F.sum("amount").alias("amount"), F.max("InvoiceDate").alias("last_line"), F.lit(0).alias("new_invoices")
    )
    invoices = (
        lines.groupBy("CustomerID", "InvoiceNo")
        .agg(F.min("idx").alias("idx"))
        .groupBy("CustomerID", "idx")
        .agg(F.count(F.lit(1)).alias("new_invoices"))
    )
    steps = (
        money.unionByName(
            invoices.select(
                "CustomerID", "idx", F.lit(None).cast(money.schema["amount"].dataType).alias("amount"),
                F.lit(None).cast("timestamp_ntz").alias("last_line"), "new_invoices",
            )
        )
        .groupBy("CustomerID", "idx")
        .agg(F.sum("amount").alias("amount"), F.max("last_line").alias("last_line"),
             F.sum("new_invoices").alias("new_invoices"))
    )
    per_customer = Window.partitionBy("CustomerID").orderBy("idx")
    running = per_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = steps.select(
        "CustomerID",
        "idx",
        F.coalesce(F.lead("idx").over(per_customer), F.lit(k)).alias("next_idx"),
        F.sum("amount").over(running).alias("monetary"),
        F.max("last_line").over(running).alias("last_purchase"),
        F.sum("new_invoices").over(running).alias("frequency"),
    )
    expanded = carried.withColumn("s", F.explode(F.sequence(F.col("idx"), F.col("next_idx") - 1)))
    as_of = F.element_at(dates, F.col("s") + 1)
    return expanded.select(
        F.element_at(ids, F.col("s") + 1).alias("snapshot_id"),
        as_of.alias("as_of"),
        "CustomerID",
        whole_days_between(F.col("last_purchase"), as_of).alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast(MONEY_SUM_TYPE).alias("monetary"),
    )


def snapshot_segments(w: DataFrame, as_of_dates: DataFrame, scheme: DataFrame) -> DataFrame:
    """Per (snapshot, customer): scores ranked within the snapshot, and segment."""
    base = snapshot_customers(w, as_of_dates)
    scored = rfm_scores(base, keys=("snapshot_id",))
    return customer_segments(scored, scheme, may_be_empty=True)


def rfm_snapshot_series(w: DataFrame, as_of_dates: DataFrame, scheme: DataFrame) -> DataFrame:
    """Customers and spend per segment at each snapshot; all five segments, zeros included."""
    snaps = reference_dates(as_of_dates)
    rows = scheme_rows(scheme)
    spark = w.sparkSession
    grid = spark.createDataFrame(
        [(s, d, name, order) for s, d in snaps for name, order, _ in rows],
        "snapshot_id bigint, as_of string, segment string, segment_order int",
    ).withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))
    seg = snapshot_segments(w, as_of_dates, scheme)
    counts = seg.groupBy("snapshot_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("monetary").cast(MONEY_SUM_TYPE)).alias("revenue")
    )
    return (
        grid
        .join(counts, ["snapshot_id", "segment"], "left")
        .select(
            "snapshot_id", "as_of", "segment", "segment_order",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        )
        .orderBy("as_of", "snapshot_id", "segment_order")
    )


def _in_order(snapshots: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Add each snapshot's place ``pos`` in the order of dates."""
    order = [(s, i) for i, (s, _) in enumerate(reference_dates(as_of_dates))]
    return snapshots.join(snapshots.sparkSession.createDataFrame(order, "snapshot_id bigint, pos int"), "snapshot_id")


def segment_migration(w: DataFrame, as_of_dates: DataFrame, scheme: DataFrame) -> DataFrame:
    """Customers by (from segment, to segment) between consecutive snapshots.

    A customer absent from the earlier snapshot comes from 'New'. Once in, a
    customer stays in every later snapshot, so its row before is the one wanted.
    """
    ids = [s for s, _ in reference_dates(as_of_dates)]
    if not ids:
        ids = [None]
    before = Window.partitionBy("CustomerID").orderBy("pos")
    seg = _in_order(snapshot_segments(w, as_of_dates, scheme), as_of_dates)
    return (
        seg.select("snapshot_id", "pos", "segment", F.lag("segment").over(before).alias("earlier"))
        .where(F.col("pos") > 0)
        .groupBy(
            F.get(F.array(*[F.lit(i).cast("bigint") for i in ids]), F.col("pos") - 1).alias("from_snapshot_id"),
            F.col("snapshot_id").alias("to_snapshot_id"),
            F.coalesce("earlier", F.lit("New")).alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def segment_history(segmented: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Each customer's unbroken runs of snapshots with one segment, as dated periods.

    Takes the rows of ``snapshot_segments``. A period ends where the next one
    starts; the last has no end.
    """
    dates = F.array(*[F.lit(d).cast("timestamp_ntz") for _, d in reference_dates(as_of_dates)])
    by_date = Window.partitionBy("CustomerID").orderBy("pos")
    changed = ~F.col("segment").eqNullSafe(F.lag("segment").over(by_date))
    return (
        _in_order(segmented.select("snapshot_id", "CustomerID", "segment"), as_of_dates)
        .withColumn("changed", changed.cast("int"))
        .withColumn("run", F.sum("changed").over(by_date))
        .groupBy("CustomerID", "run", "segment")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("snapshots"))
        .select(
            "CustomerID", "segment", F.get(dates, F.col("first")).alias("valid_from"),
            F.get(dates, F.col("last") + 1).alias("valid_to"), "snapshots",
        )
    )
