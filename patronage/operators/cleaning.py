"""Cleaning: missing values, repeated rows, invalid lines and the working table.

The working table (called W elsewhere) holds completed sales: one copy of each
repeated row, no cancellations, no non-positive quantity or price. Every
function here is a lazy plan; only ``require_fields`` runs a job, because it
must fail before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.expressions import (
    clean_double,
    is_cancellation,
    line_amount,
    null_safe_rules,
)
from patronage.schema import LINE_COLUMNS, REQUIRED_COLUMNS


class MissingValuesError(ValueError):
    """A column that later steps need has missing values."""


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, simple type name and 1-based position.

    Read from the schema alone; no job runs over the rows.
    """
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, position int")


def _missing_expr(df: DataFrame, name: str) -> F.Column:
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column, zeros included; NaN counts as missing in doubles.

    One aggregate pass with map-side partial counts, then unpivoted to rows.
    """
    columns = columns or list(df.columns)
    wide = df.agg(*[_missing_expr(df, c).alias(c) for c in columns])
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])
    )
    return wide.select(stacked)


def required_fields(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Missing counts of the columns every later step needs, in check order.

    Columns: column_name, check_order, missing, passed. The table is not changed.
    """
    required = required or REQUIRED_COLUMNS
    counts = null_counts(df, required)
    order = df.sparkSession.createDataFrame(
        [(c, i + 1) for i, c in enumerate(required)], "column_name string, check_order int"
    )
    return (
        F.broadcast(order)
        .join(counts, "column_name")
        .select(
            "column_name",
            "check_order",
            F.col("missing").cast("bigint").alias("missing"),
            (F.col("missing") == 0).alias("passed"),
        )
        .orderBy("check_order")
    )


def require_fields(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Fail naming the first column, in check order, that has a missing value.

    Runs one aggregate job. Returns ``df`` unchanged when all are present.
    """
    required = required or REQUIRED_COLUMNS
    missing_cols = [c for c in required if c not in df.columns]
    if missing_cols:
        raise MissingValuesError(f"missing required columns: {sorted(missing_cols)}")
    row = required_fields(df, required).collect()
    for r in sorted(row, key=lambda r: r["check_order"]):
        if r["missing"]:
            raise MissingValuesError(
                f"column {r['column_name']} has {r['missing']} missing values"
            )
    return df


def by_invoice(df: DataFrame) -> DataFrame:
    """The lines with those of an invoice in one partition, and so all copies of a line.

    Lines are sent on as they are read. Nearly all differ, so looking for copies before
    that would hold every line of an input file in memory and drop few. Sums per invoice
    that follow need no further shuffle.
    """
    return df.repartition("InvoiceNo")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus copies (a group of k equal rows adds k - 1).

    Nulls compare equal and text is compared exactly.
    """
    grouped = by_invoice(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    return grouped.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row exactly once (all columns equal, nulls equal).

    Copies meet in their invoice's partition, where a row is held once however often it comes.
    """
    return by_invoice(df).dropDuplicates()


def cancellation_flag(df: DataFrame) -> DataFrame:
    """Add ``is_cancellation``: the invoice number starts with upper-case ``C``."""
    return df.withColumn("is_cancellation", is_cancellation("InvoiceNo"))


def invalid_flags(df: DataFrame) -> DataFrame:
    """Add the three never-null rule flags and their union ``is_invalid``."""
    rules = null_safe_rules()
    return df.select("*", *[expr.alias(name) for name, expr in rules.items()])


def remove_invalid(df: DataFrame) -> DataFrame:
    """Keep lines whose ``is_invalid`` is false, repeats included.

    A null in a rule's column keeps the line unless another rule applies.
    """
    return df.where(~null_safe_rules()["is_invalid"])


def working_table(df: DataFrame) -> DataFrame:
    """The working table: distinct rows, then invalid lines removed.

    Filtering first is equivalent (the rules only read the row) and lets the
    predicate reach the scan, so the dedup shuffle carries only valid lines.
    """
    return deduplicate(remove_invalid(df.select(*LINE_COLUMNS)))


def line_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` = quantity times unit price, unrounded, as a double."""
    return df.withColumn("revenue", (F.col("Quantity") * clean_double("UnitPrice")).cast("double"))


def with_amount(df: DataFrame, name: str = "amount") -> DataFrame:
    """Add the exact decimal line amount used for every money total."""
    return df.withColumn(name, line_amount())


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """Row counts through cleaning and the rows each rule removes.

    Rule counts are over distinct rows and may overlap. One shuffle: distinct
    rows with their copy counts, then a single global aggregate.
    """
    rules = null_safe_rules()
    grouped = by_invoice(df).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    flagged = grouped.select("k", *[expr.alias(name) for name, expr in rules.items()])
    return flagged.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("deduplicated_rows"),
        F.count_if("r1_cancelled").cast("bigint").alias("r1_rows"),
        F.count_if("r2_nonpositive_quantity").cast("bigint").alias("r2_rows"),
        F.count_if("r3_nonpositive_price").cast("bigint").alias("r3_rows"),
        F.count_if("is_invalid").cast("bigint").alias("invalid_rows"),
    ).withColumn("valid_rows", F.col("deduplicated_rows") - F.col("invalid_rows"))
