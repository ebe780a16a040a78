"""Data-quality gates. A gate changes no rows; it returns one row of evidence
with a ``verified`` flag.

Schema checks read ``df.schema`` only. Row checks share one aggregate: the
table grouped by all its columns (one shuffle, repeats collapsed map-side),
from which null customers, surplus copies and invalid rows are all counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.expressions import null_safe_rules
from patronage.schema import CUSTOMER_METRIC_COLUMNS, LINE_COLUMNS

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Country"]
NUMBER_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMP = (T.TimestampType, T.TimestampNTZType)


def _str_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType if name in df.columns else None


def _is(df: DataFrame, name: str, kinds: tuple) -> bool:
    t = _type_of(df, name)
    return t is not None and isinstance(t, kinds)


def column_diff(df: DataFrame) -> tuple[list[str], list[str]]:
    missing = sorted(c for c in LINE_COLUMNS if c not in df.columns)
    extra = sorted(c for c in df.columns if c not in LINE_COLUMNS)
    return missing, extra


def row_checks(df: DataFrame) -> DataFrame:
    """One row: rows, null_customers, duplicate_rows and invalid_rows over all columns.

    The counts are null when one of the eight line columns is missing.
    """
    missing, _ = column_diff(df)
    if missing:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            "rows",
            *[F.lit(None).cast("bigint").alias(c) for c in ("null_customers", "duplicate_rows", "invalid_rows")],
        )
    invalid = null_safe_rules()["is_invalid"]
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    return grouped.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("CustomerID").isNull(), F.col("k"))), F.lit(0)).cast("bigint").alias("null_customers"),
        (F.coalesce(F.sum("k"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(invalid, F.col("k"))), F.lit(0)).cast("bigint").alias("invalid_rows"),
    )


def _rows_verified(missing: list[str], extra: list[str]) -> Column:
    ok = F.lit(not missing and not extra)
    return ok & F.coalesce(
        (F.col("null_customers") == 0) & (F.col("duplicate_rows") == 0) & (F.col("invalid_rows") == 0),
        F.lit(False),
    )


def gate_rows(df: DataFrame) -> DataFrame:
    """Eight columns exactly, and no null customer, repeated row or invalid row."""
    missing, extra = column_diff(df)
    return row_checks(df).select(
        _str_array(missing).alias("missing_columns"),
        _str_array(extra).alias("extra_columns"),
        "null_customers",
        "duplicate_rows",
        "invalid_rows",
        _rows_verified(missing, extra).alias("verified"),
    )


def _type_flags(df: DataFrame) -> dict[str, bool]:
    return {
        "date_is_timestamp": _is(df, "InvoiceDate", _TIMESTAMP),
        "quantity_is_integer": _is(df, "Quantity", _INTEGRAL),
        "customer_is_integer": _is(df, "CustomerID", _INTEGRAL),
        "price_is_numeric": _is(df, "UnitPrice", _NUMERIC),
        "numbers_numeric": all(_is(df, c, _NUMERIC) for c in NUMBER_COLUMNS),
    }


def _non_text_columns(df: DataFrame) -> list[str]:
    bad = _NUMERIC + _TIMESTAMP + (T.BooleanType,)
    return sorted(c for c in TEXT_COLUMNS if _is(df, c, bad))


def gate_types(df: DataFrame) -> DataFrame:
    """Declared types: timestamp date, integer quantity and customer, numeric price."""
    missing, extra = column_diff(df)
    f = _type_flags(df)
    names = ["date_is_timestamp", "quantity_is_integer", "customer_is_integer", "price_is_numeric"]
    ok = not missing and not extra and all(f[n] for n in names)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        _str_array(missing).alias("missing_columns"),
        _str_array(extra).alias("extra_columns"),
        *[F.lit(f[n]).alias(n) for n in names],
        "rows",
        F.lit(ok).alias("verified"),
    )


def gate_rows_and_types(df: DataFrame) -> DataFrame:
    """``gate_rows`` plus numeric, timestamp and text type checks."""
    missing, extra = column_diff(df)
    f = _type_flags(df)
    non_text = _non_text_columns(df)
    types_ok = f["numbers_numeric"] and f["date_is_timestamp"] and not non_text
    return row_checks(df).select(
        _str_array(missing).alias("missing_columns"),
        _str_array(extra).alias("extra_columns"),
        "null_customers",
        "duplicate_rows",
        "invalid_rows",
        F.lit(f["numbers_numeric"]).alias("numbers_numeric"),
        F.lit(f["date_is_timestamp"]).alias("date_is_timestamp"),
        _str_array(non_text).alias("non_text_columns"),
        (_rows_verified(missing, extra) & F.lit(types_ok)).alias("verified"),
    )


def gate_grain(df: DataFrame) -> DataFrame:
    """Still invoice-line grain: exact column order, no customer metrics, no null customer."""
    in_order = list(df.columns) == LINE_COLUMNS
    metrics = sorted(c for c in df.columns if c in CUSTOMER_METRIC_COLUMNS)
    if "CustomerID" in df.columns:
        base = df.agg(F.count_if(F.col("CustomerID").isNull()).cast("bigint").alias("null_customers"))
    else:
        base = df.agg(F.lit(None).cast("bigint").alias("null_customers"))
    return base.select(
        F.lit(in_order).alias("columns_in_order"),
        _str_array(metrics).alias("metric_columns"),
        "null_customers",
        (F.lit(in_order and not metrics) & F.coalesce(F.col("null_customers") == 0, F.lit(False))).alias("verified"),
    )


FINAL_CHECKS = ["rows_verified", "grain_verified", "types_verified", "row_count_matches", "source_unchanged"]


def gate_final(df: DataFrame, manifest_status: DataFrame | None, expected_rows: int | None = None) -> DataFrame:
    """Row, grain and type checks, the expected row count and unchanged source files.

    ``manifest_status`` is the extract manifest check (a ``status`` per file);
    the source is unchanged when every status is ``ok``.
    """
    missing, extra = column_diff(df)
    f = _type_flags(df)
    in_order = list(df.columns) == LINE_COLUMNS
    metrics = [c for c in df.columns if c in CUSTOMER_METRIC_COLUMNS]
    if manifest_status is None:
        unchanged = F.lit(True)
    else:
        unchanged = F.coalesce(
            manifest_status.select(F.bool_and(F.col("status") == "ok")).scalar(), F.lit(True)
        )
    checks = row_checks(df)
    expected = F.lit(expected_rows).cast("bigint")
    out = checks.select(
        "rows",
        expected.alias("expected_rows"),
        _rows_verified(missing, extra).alias("rows_verified"),
        (F.lit(in_order and not metrics) & F.coalesce(F.col("null_customers") == 0, F.lit(False))).alias(
            "grain_verified"
        ),
        F.lit(f["date_is_timestamp"] and f["numbers_numeric"]).alias("types_verified"),
        (F.col("rows") == expected).alias("row_count_matches"),
        unchanged.alias("source_unchanged"),
    )
    failed = F.filter(
        F.array(*[F.when(F.col(c) == F.lit(False), F.lit(c)) for c in FINAL_CHECKS]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("failed_checks", failed).withColumn("verified", F.size("failed_checks") == 0)
