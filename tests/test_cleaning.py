import pytest
from pyspark.sql import functions as F

from patronage.operators import cleaning, quality
from tests.helpers import lines, ts

D = ts("2025-01-05 10:00")


def row(inv="1", qty=1, price=2.0, cust=1, desc="MUG", stock="A1", country="Norland"):
    return (inv, stock, desc, qty, D, price, cust, country)


def test_rules_are_null_safe_and_case_sensitive(spark):
    df = lines(spark, [row("c1"), row("C2"), row("3", qty=0), row("4", price=None), row("5", price=0.0),
                       row(" C6")])
    flags = {r["InvoiceNo"]: r for r in cleaning.invalid_flags(df).collect()}
    assert not flags["c1"]["is_invalid"]
    assert flags["C2"]["r1_cancelled"] and not flags["C2"]["r2_nonpositive_quantity"]
    assert flags["3"]["r2_nonpositive_quantity"]
    assert not flags["4"]["is_invalid"]
    assert flags["5"]["r3_nonpositive_price"]
    assert not flags[" C6"]["r1_cancelled"]
    kept = sorted(r["InvoiceNo"] for r in cleaning.remove_invalid(df).collect())
    assert kept == [" C6", "4", "c1"]


def test_negative_quantity_on_cancellation_is_r1_only(spark):
    r = cleaning.invalid_flags(lines(spark, [row("C9", qty=-3)])).first()
    assert r["r1_cancelled"] and not r["r2_nonpositive_quantity"] and r["is_invalid"]


def test_duplicates_count_surplus_copies_and_nulls_compare_equal(spark):
    df = lines(spark, [row(desc=None)] * 3 + [row("2")])
    d = cleaning.duplicate_count(df).first()
    assert (d["rows"], d["distinct_rows"], d["duplicate_rows"]) == (4, 2, 2)
    assert cleaning.deduplicate(df).count() == 2


def test_working_table_is_idempotent_and_order_free(spark):
    df = lines(spark, [row(), row(), row("C1"), row("2", qty=-1), row("3", desc=" PADDED ")])
    w = cleaning.working_table(df)
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, cleaning.working_table(w).collect()))
    assert sorted(map(tuple, w.collect())) == sorted(
        map(tuple, cleaning.remove_invalid(cleaning.deduplicate(df)).collect())
    )
    assert {r["Description"] for r in w.collect()} == {"MUG", " PADDED "}


def test_required_fields_fails_naming_first_column(spark):
    df = lines(spark, [row(cust=None), row(qty=None)])
    with pytest.raises(cleaning.MissingValuesError, match="CustomerID"):
        cleaning.require_fields(df)
    counts = {r["column_name"]: r["missing"] for r in cleaning.required_fields(df).collect()}
    assert counts == {"CustomerID": 1, "InvoiceDate": 0, "Quantity": 1, "UnitPrice": 0, "InvoiceNo": 0}


def test_nan_price_counts_as_missing(spark):
    df = lines(spark, [row(price=float("nan")), row()])
    counts = {r["column_name"]: r["missing"] for r in cleaning.null_counts(df).collect()}
    assert counts["UnitPrice"] == 1 and counts["Description"] == 0


def test_funnel_counts_rules_over_distinct_rows(spark):
    df = lines(spark, [row(), row(), row("C1", qty=-1), row("2", qty=0, price=0.0)])
    f = cleaning.cleaning_funnel(df).first()
    assert (f["raw_rows"], f["deduplicated_rows"], f["r1_rows"], f["r2_rows"], f["r3_rows"]) == (4, 3, 1, 1, 1)
    assert (f["invalid_rows"], f["valid_rows"]) == (2, 1)


def test_gates(spark):
    good = lines(spark, [row(), row("2")])
    assert quality.gate_rows(good).first()["verified"]
    dup = lines(spark, [row(), row(), row("2")])
    g = quality.gate_rows(dup).first()
    assert not g["verified"] and g["duplicate_rows"] == 1
    bad = lines(spark, [row(), row("2"), row("C999", qty=-3)])
    assert quality.gate_rows(bad).first()["invalid_rows"] == 1
    extra = good.withColumn("note", F.lit("x"))
    for gate in (quality.gate_rows, quality.gate_types, quality.gate_rows_and_types):
        r = gate(extra).first()
        assert not r["verified"] and r["extra_columns"] == ["note"]
    grain = quality.gate_grain(good.withColumn("frequency", F.lit(1))).first()
    assert grain["metric_columns"] == ["frequency"] and not grain["verified"]
    missing = quality.gate_rows(good.drop("Country")).first()
    assert missing["missing_columns"] == ["Country"] and missing["duplicate_rows"] is None
    final = quality.gate_final(good, None, expected_rows=3).first()
    assert final["failed_checks"] == ["row_count_matches"] and not final["verified"]
