"""Column names, types and fixed vocabularies shared by every job."""

from pyspark.sql import types as T

# The eight columns of an invoice line, in table order.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Columns that every later step needs, in the order they are checked.
REQUIRED_COLUMNS = ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "InvoiceNo"]

# Columns that only exist after aggregation to customers; a line table must not have them.
CUSTOMER_METRIC_COLUMNS = [
    "recency_days",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "segment",
    "last_purchase",
]

# The default segment scheme: label, order (1 = best) and lowest score total that earns it.
DEFAULT_SEGMENTS = [
    ("Champions", 1, 13),
    ("Loyal Customers", 2, 10),
    ("Average Customers", 3, 7),
    ("At-Risk Customers", 4, 4),
    ("Lost Customers", 5, 0),
]

SEGMENT_SCHEMA = "segment string, segment_order int, min_score_total int"

# Money is summed exactly at this decimal type; prices carry at most four decimals.
MONEY_TYPE = T.DecimalType(18, 4)
MONEY_SUM_TYPE = T.DecimalType(38, 4)

# Header line of the CSV extract files.
CSV_HEADER = ",".join(LINE_COLUMNS)
