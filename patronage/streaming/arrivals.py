"""Merging arriving invoice lines into stored tables with Structured Streaming.

Arrivals are read as a file stream, and ``foreachBatch`` merges each micro-batch (epoch)
into tables that are partitioned so that a batch reads and writes what it changes:

* ``held/epoch=<n>/invoice_month=<yyyy-MM>``: the epoch's new distinct valid lines. They
  are compared with the held lines of their own months only.
* ``months``: what the epoch adds to each month's invoices and revenue.
* ``customers/epoch=<n>/bucket=<b>``: all customers of the buckets that the epoch touches;
  the newest epoch of a bucket holds its current customers. ``invoices`` has the new
  invoices of each customer by bucket.
* ``values``: how the number of customers with each metric value changes. The sums of
  these changes rank every value without a look at the customers.

The history, when given, is epoch -1. An epoch writes only its own folders and reads only
those of earlier epochs, so one that is replayed after a stop writes the same rows again.
A progress table records the last ``batch_id``, the lines added and the buckets touched.
Late lines are never dropped; they land in their own month.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.expressions import line_amount, month_key, whole_days_between
from patronage.operators.cleaning import working_table
from patronage.operators.ranking import starts_of_counts
from patronage.operators.rfm import customer_totals, with_rfm_scores
from patronage.operators.segments import count_by_segment, customer_segments
from patronage.schema import LINE_COLUMNS, MONEY_SUM_TYPE

ARRIVAL_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID bigint, Country string, "
    "arrived_at timestamp_ntz, batch_id bigint"
)
BASE_EPOCH = -1
LAST_EPOCH = 1 << 62
# Customers of the stored table fall into this many parts; it cannot change once there is a table.
BUCKETS = 64
CUSTOMER_SCHEMA = "CustomerID bigint, last_purchase timestamp_ntz, frequency bigint, monetary decimal(38,4)"


def arrival_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving lines as a streaming DataFrame over parquet files in ``source_dir``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class MergeState:
    """Folders of one stored working table and its companions."""

    root: str

    @property
    def held(self) -> str:
        return f"{self.root}/held"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def months(self) -> str:
        return f"{self.root}/months"

    @property
    def customers(self) -> str:
        return f"{self.root}/customers"

    @property
    def invoices(self) -> str:
        return f"{self.root}/invoices"

    @property
    def values(self) -> str:
        return f"{self.root}/values"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoint"


def _before(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """What earlier epochs wrote to a table; None when there is no table yet."""
    if not _exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path).where(F.col("epoch") < epoch)


def _among(column: str, values: list) -> Column:
    """Whether a partition column has one of the values, null included."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _newest_buckets(spark: SparkSession, state: MergeState, epoch: int) -> Column:
    """Selects the partitions that held the current customers before an epoch."""
    newest = dict.fromkeys(range(BUCKETS), BASE_EPOCH)
    progress = _before(spark, state.progress, epoch)
    if progress is not None:
        touched = progress.select("epoch", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("epoch").alias("epoch"))
        newest |= {r.bucket: r.epoch for r in touched.collect()}
    held = [(F.col("epoch") == e) & F.col("bucket").isin([b for b, at in newest.items() if at == e]) for e in sorted({*newest.values()})]
    return reduce(Column.__or__, held)


class ArrivalMerger:
    """``foreachBatch`` handler merging each epoch into the stored tables.

    With ``track_customers`` it also keeps the customers (last purchase, distinct
    invoices, exact spend) and the number of customers with each value.
    """

    def __init__(self, state: MergeState, track_customers: bool = False):
        self.state = state
        self.track_customers = track_customers

    def seed(self, history: DataFrame | None) -> None:
        """Write the history's working table as epoch -1 (once)."""
        if history is None or _exists(history.sparkSession, f"{self.state.progress}/epoch={BASE_EPOCH}/_SUCCESS"):
            return
        lines = working_table(history).withColumn("invoice_month", month_key())
        self._merge(lines, BASE_EPOCH, history.select(F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("arrived_at")).limit(1))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self._merge(working_table(batch.select(*LINE_COLUMNS)).withColumn("invoice_month", month_key()), epoch, batch)

    def _merge(self, lines: DataFrame, epoch: int, batch: DataFrame) -> None:
        spark, state = lines.sparkSession, self.state
        before, known = _before(spark, state.held, epoch), None
        if before is not None:
            lines = lines.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else lines.cache()
            months = [r["invoice_month"] for r in lines.select("invoice_month").distinct().collect()]
            known = before.where(_among("invoice_month", months)).select(*LINE_COLUMNS, "invoice_month")
            lines = lines.join(known, [lines[c].eqNullSafe(known[c]) for c in known.columns], "left_anti")
        target = f"{state.held}/epoch={epoch}"
        lines.write.mode("overwrite").partitionBy("invoice_month").parquet(target)
        # An epoch that adds nothing leaves no file to take the schema from.
        added = spark.read.schema(lines.schema).parquet(target)
        self._add_months(added, known, epoch)
        buckets = self._add_customers(added, epoch) if self.track_customers else []
        stats = batch.agg(F.max("batch_id").alias("last_batch_id"), F.max("arrived_at").alias("last_arrived_at"))
        stats.select(
            "last_batch_id", "last_arrived_at", F.lit(added.count()).cast("bigint").alias("lines_added"),
            F.array(*[F.lit(b) for b in buckets]).cast("array<int>").alias("buckets"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{state.progress}/epoch={epoch}")

    def _add_months(self, added: DataFrame, known: DataFrame | None, epoch: int) -> None:
        """Write what the added lines change in each month; an invoice counts once a month."""
        invoices = added.where("invoice_month is not null").groupBy("invoice_month", "InvoiceNo").agg(F.sum(line_amount()).alias("amount"))
        new = F.lit(1)
        if known is not None:
            seen = known.select("invoice_month", "InvoiceNo", F.lit(0).alias("seen")).distinct()
            invoices = invoices.join(seen, ["invoice_month", "InvoiceNo"], "left")
            new = F.coalesce("seen", F.lit(1))
        invoices.groupBy("invoice_month").agg(
            F.sum(F.when(F.col("InvoiceNo").isNotNull(), new).otherwise(0)).alias("transactions"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.state.months}/epoch={epoch}")

    def _add_customers(self, added: DataFrame, epoch: int) -> list[int]:
        """Write the buckets of the added lines' customers anew; return their numbers."""
        spark, state = added.sparkSession, self.state
        bucket = F.pmod(F.xxhash64("CustomerID"), F.lit(BUCKETS)).cast("int")
        lines = added.where(F.col("CustomerID").isNotNull())
        touched = [r.bucket for r in lines.select(bucket.alias("bucket")).distinct().collect()]
        invoices = lines.select("CustomerID", "InvoiceNo", bucket.alias("bucket")).distinct()
        known, old = _before(spark, state.invoices, epoch), _before(spark, state.customers, epoch)
        if known is not None:
            known = known.where(F.col("bucket").isin(touched)).select("CustomerID", "InvoiceNo")
            invoices = invoices.join(known, ["CustomerID", "InvoiceNo"], "left_anti")
        path = f"{state.invoices}/epoch={epoch}"
        invoices.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        new = spark.read.schema(invoices.schema).parquet(path).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("new_invoices"))
        change = customer_totals(lines).drop("frequency").join(new, "CustomerID", "left").select(
            "CustomerID", F.col("last_purchase").alias("latest"), "new_invoices", F.col("monetary").alias("spent")
        )
        if old is None:
            old = spark.createDataFrame([], CUSTOMER_SCHEMA)
        else:
            old = old.where(_newest_buckets(spark, state, epoch) & F.col("bucket").isin(touched))
        changed = F.col("latest").isNotNull()
        customers = (
            old.select("CustomerID", "last_purchase", "frequency", "monetary")
            .join(change, "CustomerID", "full_outer")
            .select(
                "CustomerID",
                F.greatest("last_purchase", "latest").alias("last_purchase"),
                (F.coalesce("frequency", F.lit(0)) + F.coalesce("new_invoices", F.lit(0))).cast("bigint").alias("frequency"),
                (F.coalesce("monetary", F.lit(0)) + F.coalesce("spent", F.lit(0))).cast(MONEY_SUM_TYPE).alias("monetary"),
                changed.alias("changed"),
                F.when(changed & F.col("last_purchase").isNotNull(), F.struct("last_purchase", "frequency", "monetary")).alias("was"),
                bucket.alias("bucket"),
            )
        )
        path = f"{state.customers}/epoch={epoch}"
        customers.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        customers = spark.read.schema(customers.schema).parquet(path).where("changed")
        _value_changes(customers).coalesce(1).write.mode("overwrite").parquet(f"{state.values}/epoch={epoch}")
        return touched


def _value_changes(customers: DataFrame) -> DataFrame:
    """How the number of customers with each metric value changes. Recency is kept as the last purchase."""

    def values(held: str, change: int) -> list[Column]:
        at = F.col(f"{held}last_purchase")
        number = {m: F.col(f"{held}{m}").cast(MONEY_SUM_TYPE) for m in ("frequency", "monetary")}
        rows = [("recency_days", at, F.lit(None).cast(MONEY_SUM_TYPE)), *[(m, F.lit(None).cast("timestamp_ntz"), v) for m, v in number.items()]]
        return [F.struct(F.lit(m).alias("metric"), a.alias("at"), v.alias("value"), F.lit(change).alias("change")) for m, a, v in rows]

    return (
        customers.select(F.inline(F.array(*values("", 1), *values("was.", -1))))
        .where("at is not null or value is not null")
        .groupBy("metric", "at", "value")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def run_merge(
    stream: DataFrame,
    state_root: str,
    history: DataFrame | None = None,
    track_customers: bool = False,
    stop_after_batches: int | None = None,
) -> MergeState:
    """Merge every available arrival into the stored tables, then stop.

    Restarting with the same ``state_root`` resumes from the recorded stream
    progress. ``stop_after_batches`` stops early (used to exercise restarts).
    """
    state = MergeState(state_root.rstrip("/"))
    merger = ArrivalMerger(state, track_customers)
    merger.seed(history)
    writer = stream.writeStream.foreachBatch(merger).option("checkpointLocation", state.checkpoint)
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while True:
            progress = query.recentProgress
            done = len([p for p in progress if p.get("numInputRows", 0) > 0])
            if done >= stop_after_batches or not query.isActive:
                break
            query.awaitTermination(0.5)
        query.stop()
    return state


def held_lines(spark: SparkSession, state: MergeState) -> DataFrame:
    """Every line held by the stored working table, each distinct line once."""
    return spark.read.option("basePath", state.held).parquet(state.held).select(*LINE_COLUMNS)


def last_merged_batch(spark: SparkSession, state: MergeState) -> DataFrame:
    """The recorded merge progress, one row per epoch."""
    return _before(spark, state.progress, LAST_EPOCH).where(F.col("epoch") > BASE_EPOCH).orderBy("epoch")


def current_customer_rfm(customers: DataFrame, exact: bool = False) -> DataFrame:
    """Customer RFM from a stored customer table, recency against its latest purchase."""
    ref = customers.select(F.max("last_purchase")).scalar()
    money = F.col("monetary") if exact else F.col("monetary").cast("double")
    return customers.select(
        "CustomerID", "last_purchase", whole_days_between(F.col("last_purchase"), ref).alias("recency_days"),
        "frequency", money.alias("monetary"),
    )


def latest_customers(spark: SparkSession, state: MergeState) -> DataFrame:
    """The current customers of every bucket."""
    customers = _before(spark, state.customers, LAST_EPOCH)
    if customers is None:
        raise FileNotFoundError(f"no customer table under {state.customers}")
    return customers.where(_newest_buckets(spark, state, LAST_EPOCH)).select("CustomerID", "last_purchase", "frequency", "monetary")


def current_segment_counts(spark: SparkSession, state: MergeState, scheme: DataFrame) -> DataFrame:
    """Current segment sizes. The stored numbers of customers with each value give the scores,
    so the customers are read once and never ranked."""
    values = _before(spark, state.values, LAST_EPOCH).groupBy("metric", "at", "value").agg(F.sum("change").alias("cnt")).where("cnt > 0")
    values = values.checkpoint()
    latest = values.select(F.max("at")).scalar()
    days = whole_days_between(F.col("at"), F.col("latest")).cast(MONEY_SUM_TYPE)
    counts = (
        values.withColumn("latest", latest)
        .select("metric", F.coalesce("value", days).alias("value"), "cnt")
        .groupBy("metric", "value")
        .agg(F.sum("cnt").alias("cnt"))
    )
    starts = starts_of_counts(counts, ["recency_days", "frequency", "monetary"])
    scored = with_rfm_scores(current_customer_rfm(latest_customers(spark, state), exact=True), starts=starts)
    return count_by_segment(customer_segments(scored, scheme, may_be_empty=True), scheme)


def current_months(spark: SparkSession, state: MergeState) -> DataFrame:
    """Invoices and revenue of every month that has a line, from what each epoch added."""
    return (
        _before(spark, state.months, LAST_EPOCH)
        .groupBy(F.col("invoice_month").alias("month"))
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").cast("double").alias("revenue"))
        .orderBy("month")
    )


def dedup_arrivals(
    stream: DataFrame, state_root: str, stop_after_batches: int | None = None
) -> str:
    """Keep each distinct arriving line once, with its first arrival and delivery count.

    A stateful streaming aggregation keyed by the eight line columns (no
    watermark: a line is never dropped for lateness) emits changed keys each
    epoch; they are written to ``updates/epoch=<n>`` (rewritten on replay).
    """
    root = state_root.rstrip("/")
    agg = stream.groupBy(*LINE_COLUMNS).agg(
        F.min(F.struct("arrived_at", "batch_id")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/epoch={epoch}")

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{root}/_stream_checkpoint"
    )
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while True:
            done = len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
            if done >= stop_after_batches or not query.isActive:
                break
            query.awaitTermination(0.5)
        query.stop()
    return root


def deduplicated_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of every distinct line from the written updates."""
    updates = spark.read.option("basePath", f"{root}/updates").parquet(f"{root}/updates")
    latest = updates.groupBy(*LINE_COLUMNS).agg(
        F.max_by(F.struct("first", "deliveries"), F.col("epoch")).alias("s")
    )
    return latest.select(
        *LINE_COLUMNS,
        F.col("s.first.arrived_at").alias("first_arrived_at"),
        F.col("s.first.batch_id").alias("first_batch_id"),
        F.col("s.deliveries").cast("bigint").alias("deliveries"),
    )
