"""Row-level expressions: flags, money, dates.

Each returns a ``Column`` built from Spark's own functions, so whole-stage code
generation covers them and no row ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.schema import MONEY_TYPE

def clean_double(c: Column | str) -> Column:
    """A double column with NaN turned into null, so it counts as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_cancellation(invoice: Column | str = "InvoiceNo") -> Column:
    """True when the invoice number, as text, starts with upper-case ``C``.

    Case-sensitive and untrimmed; never null.
    """
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(c.cast("string").startswith("C"), F.lit(False))


def null_safe_rules(
    invoice: str = "InvoiceNo", quantity: str = "Quantity", price: str = "UnitPrice"
) -> dict[str, Column]:
    """The three rules that make a line not a completed sale, each never null.

    r1: cancellation; r2: quantity <= 0 and not r1; r3: price <= 0. A null (or
    NaN price) operand makes its rule false.
    """
    r1 = is_cancellation(invoice)
    r2 = F.coalesce(F.col(quantity) <= 0, F.lit(False)) & ~r1
    r3 = F.coalesce(clean_double(F.col(price)) <= 0, F.lit(False))
    return {
        "r1_cancelled": r1,
        "r2_nonpositive_quantity": r2,
        "r3_nonpositive_price": r3,
        "is_invalid": r1 | r2 | r3,
    }


def line_amount(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Exact line amount as a decimal: quantity times price at four decimals.

    Summing decimals keeps totals independent of partitioning, so equal spends
    tie exactly (0.1 + 0.2 equals 0.3) and scores never flip between runs.
    """
    return F.col(quantity).cast("decimal(20,0)") * clean_double(F.col(price)).cast(MONEY_TYPE)


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        F.hour(ts).cast("bigint") * 3_600_000_000
        + F.minute(ts).cast("bigint") * 60_000_000
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0; the reverse is -1. Computed from calendar
    dates and time of day, so wall-clock (``TIMESTAMP_NTZ``) values are never
    shifted through a session time zone.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return (days - F.when(_micros_of_day(e) < _micros_of_day(s), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def month_key(ts: Column | str = "InvoiceDate") -> Column:
    """Calendar month of a wall-clock timestamp as ``yyyy-MM`` text."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")
