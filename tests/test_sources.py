import pytest

from patronage.operators import cleaning
from tests.helpers import lines, ts

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def landing(spark, files):
    rows = [(name, i + 1, text) for name, content in files.items() for i, text in enumerate(content)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_required_guard_runs_before_write(spark, out_dir):
    df = lines(spark, [("1", "a", "x", 1, ts("2025-01-01 00:00"), 1.0, None, "N")])
    with pytest.raises(cleaning.MissingValuesError):
        cleaning.require_fields(df)
