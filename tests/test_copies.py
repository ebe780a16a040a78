"""Where jobs look for repeated lines, and how often."""

import re

import pytest

from patronage.plans import jobs
from patronage.sources.tables import segment_scheme

from helpers import lines, ts

SENT_ON = [
    "cleaning_funnel",
    "approx_numeric_distribution",
    "gate_grain",
    "line_correlations",
    "line_revenue",
    "approx_dataset_summary",
    "country_revenue",
    "numeric_distribution",
    "cohort_retention",
    "approx_rfm_summary",
]
STORED = ["monthly_segment_revenue", "country_segment_mix", "customer_value_bands"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Up to three invoices of 60 customers, every line twice, and the default segments."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (f"{c}-{n}", "a", None if c % 7 else 'a "red", pot', 1 + c % 5, ts(f"2025-0{1 + n}-{1 + c % 28:02} 10:00"), 1.5 * c, c, "V" if c % 2 else "W")
        for c in range(1, 61) for n in range(1 + c % 3)
    ]
    lines(spark, rows * 2).write.parquet(f"{root}/invoice_lines.parquet")
    segment_scheme(spark).write.parquet(f"{root}/segment_scheme.parquet")
    return root


@pytest.mark.parametrize("name", SENT_ON)
def test_lines_are_sent_on_before_copies_are_sought(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), (\w+)", plan)
    # A shuffle by all columns of a line would follow a search for copies in each input file.
    assert not [keys for keys, _ in shuffled_by if "StockCode" in keys]
    assert "REPARTITION_BY_COL" in [why for _, why in shuffled_by]


@pytest.mark.parametrize("name", STORED)
def test_report_searches_the_lines_for_copies_once(spark, folder, name):
    report = getattr(jobs, name)(spark, folder)
    assert report.count() > 0
    assert not [f for f in report.inputFiles() if "invoice_lines" in f]


def test_saved_text_table_is_compressed_and_unchanged(spark, folder):
    saved = jobs.working_table_build(spark, folder)
    assert all(f.endswith(".csv.gz") for f in saved.inputFiles())
    lines = jobs.working_table_reload(spark, folder)
    assert saved.count() == lines.count() and saved.exceptAll(lines).count() == 0


def test_tasks_that_hold_lines_get_few_unless_the_session_says_otherwise(spark, folder):
    sizes = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    for named, used in ({}, ["32m", "16m"]), (dict(zip(sizes, ["64m", "8m"])), ["64m", "8m"]):
        session = spark.newSession()
        for size, value in named.items():
            session.conf.set(size, value)
        jobs.deduplicated_table_build(session, folder)
        assert [session.conf.get(size) for size in sizes] == used
