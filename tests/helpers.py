import datetime as dt

from patronage.schema import LINE_SCHEMA


def lines(spark, rows):
    """Invoice lines from (invoice, stock, description, qty, date, price, customer, country) tuples."""
    return spark.createDataFrame(rows, LINE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rfm_table(spark, rows):
    """Customer metrics from (customer, recency_days, frequency, monetary) tuples."""
    return spark.createDataFrame(rows, "CustomerID bigint, recency_days bigint, frequency bigint, monetary double")
