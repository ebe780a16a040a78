"""Jobs that write tables, resume, or run over several dates."""

import datetime as dt

import pytest

from patronage.operators import snapshots
from patronage.plans import jobs

from helpers import lines, ts


def sales(spark):
    return lines(spark, [(str(i), "a", "x", 1 + i % 3, ts(f"2025-0{1 + i % 6}-10 10:00"), 2.0 + i, i % 15, "V") for i in range(90)])


def test_periods_cover_every_snapshot_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    periods = jobs.segment_history_build(spark, folder)
    periods.createOrReplaceTempView("periods")
    jobs.rfm_snapshot_series(spark, folder).createOrReplaceTempView("series")
    wrong = spark.sql("""
        select s.snapshot_id, s.segment from series s left join periods p
          on p.segment = s.segment and p.valid_from <= s.as_of and (p.valid_to is null or p.valid_to > s.as_of)
        group by s.snapshot_id, s.segment, s.customers having count(p.CustomerID) <> s.customers""")
    assert wrong.count() == 0


def test_a_segment_left_and_entered_again_gives_two_periods(spark):
    day = [dt.datetime(2025, m, 1) for m in range(1, 5)]
    dates = spark.createDataFrame(list(enumerate(day)), "snapshot_id bigint, as_of timestamp_ntz")
    seen = spark.createDataFrame([(1, 7, "A"), (2, 7, "B"), (3, 7, "A")], "snapshot_id bigint, CustomerID bigint, segment string")
    got = sorted(tuple(r) for r in snapshots.segment_history(seen, dates).collect())
    assert [r[1:] for r in sorted(got, key=lambda r: r[2])] == [("A", day[1], day[2], 1), ("B", day[2], day[3], 1), ("A", day[3], None, 1)]


def test_second_load_of_extracts_adds_nothing(spark, data_root, out_dir):
    first = jobs.extract_history_load(spark, f"{data_root}/sf0.001", f"{out_dir}/h").collect()
    again = jobs.extract_history_load(spark, f"{data_root}/sf0.001", f"{out_dir}/h").collect()
    assert sum(r.new_lines for r in first) > 0 and sum(r.new_lines for r in again) == 0
    assert {r.file_name: r.parsed_lines for r in first} == {r.file_name: r.parsed_lines for r in again}


def test_normality_of_few_customers_is_undefined(spark):
    from patronage.operators.stats import rfm_normality

    few = spark.createDataFrame([(1, 2, 3, 4.0), (2, 5, 1, 9.0)], "CustomerID bigint, recency_days bigint, frequency bigint, monetary double")
    assert {(r.n, r.statistic, r.p_value, r.is_normal_at_0_05) for r in rfm_normality(few).collect()} == {(2, None, None, None)}
