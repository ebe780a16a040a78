"""Parquet tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.schema import DEFAULT_SEGMENTS, SEGMENT_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, name: str = "invoice_lines") -> DataFrame:
    """Read an invoice-line table (``invoice_lines`` by default)."""
    return read_table(spark, folder, name)


def segment_scheme(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The segment scheme table, or the default five segments without a folder."""
    if folder is not None:
        return read_table(spark, folder, "segment_scheme").select(
            "segment", "segment_order", "min_score_total"
        )
    return spark.createDataFrame(DEFAULT_SEGMENTS, SEGMENT_SCHEMA)
