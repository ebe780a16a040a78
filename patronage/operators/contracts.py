"""What an operator asks of its input table: columns, numbers, and at least one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS = ["recency_days", "frequency", "monetary"]
SCORES = ["recency_score", "frequency_score", "monetary_score"]


class InputError(ValueError):
    """A table lacks a column, or holds text where numbers are needed."""


def require_table(
    df: DataFrame, what: str, columns: Sequence[str], numeric: Sequence[str] = (), may_be_empty: bool = False
) -> DataFrame:
    """The table, or an error that says why ``what`` cannot be used.

    Missing columns, named in sorted order, and columns that are not numeric raise at
    once. A table without rows fails when the result is computed: the plan gets a branch
    that looks for one row and, without one, raises; so no job runs before that. A caller
    that has checked a table further up passes ``may_be_empty``.
    """
    missing = sorted({*columns, *numeric} - {*df.columns})
    if missing:
        raise InputError(f"{what} is missing required columns: {missing}")
    for column in numeric:
        if not isinstance(df.schema[column].dataType, T.NumericType):
            raise InputError(f"column {column!r} of {what} must be numeric")
    if may_be_empty:
        return df
    found = df.select(F.lit(1).alias("one")).limit(1).agg(F.count("one").alias("rows"))
    # No column of the branch is a plain null: a filter on it would let the optimizer drop the branch.
    refuse = F.when(F.col("rows") == 0, F.raise_error(F.lit(f"{what} must not be empty")))
    nothing = found.where(F.coalesce(refuse.cast("boolean"), F.lit(False)))
    return df.union(nothing.select(*[refuse.cast(f.dataType).alias(f.name) for f in df.schema]))


def require_lines(w: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Invoice lines that customers can be measured by."""
    columns, numbers = ["CustomerID", "InvoiceDate", "InvoiceNo"], ["Quantity", "UnitPrice"]
    return require_table(w, "the invoice line table", columns, numbers, may_be_empty)


def require_customers(customers: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Customers with their three metrics."""
    return require_table(customers, "the customer table", ["CustomerID"], METRICS, may_be_empty)


def require_scored(scored: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Customers with their three scores."""
    return require_table(scored, "the scored customer table", ["CustomerID"], SCORES, may_be_empty)


def require_segmented(segmented: DataFrame) -> DataFrame:
    """Customers with their three metrics and a segment."""
    return require_table(segmented, "the segmented customer table", ["CustomerID", "segment"], METRICS)
