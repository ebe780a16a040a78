"""One job per result: each takes a session and a data folder and returns a DataFrame.

A data folder holds ``<table>.parquet`` tables: ``invoice_lines``,
``segment_scheme``, ``as_of_dates``, ``line_arrivals``, ``landing_csv`` and
``file_manifest``. Jobs that write results put them below the session's
checkpoint folder and never inside or above the data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning, eda, insights, quality, rfm, segments, stats
from patronage.operators import baskets, charts, customer_reports, month_figures, snapshots
from patronage.operators.contracts import require_lines
from patronage.schema import LINE_COLUMNS, LINE_SCHEMA
from patronage.session import apply_recommended_conf, checkpoint_root, scratch_path
from patronage.sources import sinks
from patronage.sources.extracts import DATE_FORMAT
from patronage.sources.tables import read_lines, read_table, segment_scheme


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_lines(spark, folder)


def _working(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.working_table(_lines(spark, folder))


def _scheme(spark: SparkSession, folder: str) -> DataFrame:
    return segment_scheme(spark, folder)


def _reference_date(spark: SparkSession, folder: str):
    """Latest valid purchase time. Repeated rows do not change a maximum, so it
    is read from the valid raw lines without the working table's dedup shuffle."""
    return rfm.reference_date_of(cleaning.remove_invalid(_lines(spark, folder)))


def _rfm(spark: SparkSession, folder: str) -> DataFrame:
    # A look at the valid lines tells, before any shuffle, whether there are customers to measure.
    w = cleaning.working_table(require_lines(cleaning.remove_invalid(_lines(spark, folder))))
    return rfm.customer_rfm_exact(w, _reference_date(spark, folder), may_be_empty=True)


def _stored_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The working table without its items, for jobs that read it more than once.

    It is written below the checkpoint folder as Parquet, which takes a fraction of what
    another search for copies would shuffle.
    """
    out = scratch_path(spark, "sales")
    # A look at the valid lines tells, before any shuffle, whether there are customers to measure.
    w = cleaning.working_table(require_lines(cleaning.remove_invalid(_lines(spark, folder)))).drop("StockCode", "Description")
    sinks.write_table(w, out, [folder])
    return spark.read.schema(w.schema).parquet(out)


def _segmented(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """The segmented customer table, checkpointed: the tests and insights read it
    many times, and the checkpoint cuts the scoring plan's lineage.

    Sales that are stored already are not searched for copies again."""
    checkpoint_root(spark)
    customers = _rfm(spark, folder) if sales is None else rfm.customer_rfm_exact(sales, may_be_empty=True)
    scored = rfm.rfm_scores(customers.drop("last_purchase"), may_be_empty=True)
    return segments.customer_segments(scored, _scheme(spark, folder), may_be_empty=True).checkpoint(eager=True)


# Raw-table profile and cleaning -------------------------------------------------

def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.schema_profile(_lines(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_counts(_lines(spark, folder))


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.required_fields(cleaning.require_fields(_lines(spark, folder)))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_count(_lines(spark, folder))


def cancellation_flag(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cancellation_flag(_lines(spark, folder))


def invalid_flags(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.invalid_flags(_lines(spark, folder))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.line_revenue(_working(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_funnel(_lines(spark, folder))


def working_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Guard required fields, build the working table, write it as CSV and read it back."""
    lines = cleaning.require_fields(_lines(spark, folder))
    out = scratch_path(spark, "working_table")
    sinks.write_working_table(cleaning.working_table(lines), out, protected_paths=[folder])
    return sinks.read_working_table(spark, out)


def deduplicated_table_build(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "deduplicated")
    sinks.write_deduplicated(_lines(spark, folder), out, protected_paths=[folder])
    return spark.read.parquet(out)


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "valid_lines")
    sinks.write_valid(_lines(spark, folder), out, protected_paths=[folder])
    return spark.read.parquet(out)


def working_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the working table and read it back; Parquet keeps empty text and line breaks."""
    out = scratch_path(spark, "working_table")
    sinks.write_working_table(_working(spark, folder), out, protected_paths=[folder], fmt="parquet")
    return sinks.read_working_table(spark, out, fmt="parquet")


# Quality gates -------------------------------------------------------------------

def gate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gate_rows(_working(spark, folder))


def gate_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gate_types(_working(spark, folder))


def gate_rows_and_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gate_rows_and_types(_working(spark, folder))


def gate_grain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gate_grain(_working(spark, folder))


def gate_final(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.sources.extracts import manifest_check

    manifest = manifest_check(read_table(spark, folder, "landing_csv"), read_table(spark, folder, "file_manifest"))
    return quality.gate_final(_working(spark, folder), manifest)


# Exploration ---------------------------------------------------------------------

def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return eda.dataset_summary(_working(spark, folder))


def approx_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return eda.approx_dataset_summary(_working(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return eda.country_revenue(_working(spark, folder))


def numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return eda.numeric_distribution(_working(spark, folder))


def approx_numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return eda.approx_numeric_distribution(_working(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return eda.monthly_trends(_working(spark, folder))


def line_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return eda.line_correlations(_working(spark, folder))


def period_profile(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the figures of every month in ``output`` and profile all spans of months from them."""
    output = output or scratch_path(spark, "month_figures")
    sinks.check_destination(output, [folder])
    checkpoint_root(spark)
    month_figures.store_months(_working(spark, folder).checkpoint(eager=True), output)
    return month_figures.period_profile(spark, output)


# Customers, scores and segments --------------------------------------------------

def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return _rfm(spark, folder).withColumn("monetary", F.col("monetary").cast("double"))


def customer_rfm_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.customer_rfm_as_of(_working(spark, folder), read_table(spark, folder, "as_of_dates"))


def midrank_score(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.midrank_score(_rfm(spark, folder), "frequency")


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return rfm.rfm_scores(_rfm(spark, folder).drop("last_purchase"), may_be_empty=True)


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return rfm.rfm_summary(_rfm(spark, folder).checkpoint(eager=True))


def approx_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.approx_rfm_summary(_rfm(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_counts(_segmented(spark, folder), _scheme(spark, folder))


def country_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    sales = _stored_sales(spark, folder)
    return segments.country_segment_mix(sales, _segmented(spark, folder, sales))


def monthly_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    sales = _stored_sales(spark, folder)
    return segments.monthly_segment_revenue(sales, _segmented(spark, folder, sales))


# Statistics ------------------------------------------------------------------------

def rfm_pearson(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rfm_pearson(_segmented(spark, folder))


def rfm_spearman(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rfm_spearman(_segmented(spark, folder))


def rfm_normality(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rfm_normality(_segmented(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.segment_profiles(_segmented(spark, folder), _scheme(spark, folder))


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    return stats.kruskal_wallis(_segmented(spark, folder), _scheme(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mann_whitney(_segmented(spark, folder))


# Insights --------------------------------------------------------------------------

def segment_shares(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_shares(stats.segment_profiles(_segmented(spark, folder), _scheme(spark, folder)))


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_ranking(segment_shares(spark, folder))


def segment_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_characteristics(_segmented(spark, folder), _scheme(spark, folder))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_revenue(_segmented(spark, folder), _scheme(spark, folder))


def revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_ranking(_segmented(spark, folder), _scheme(spark, folder))


def correlation_labels(spark: SparkSession, folder: str) -> DataFrame:
    return insights.correlation_labels(rfm_pearson(spark, folder))


def significance_labels(spark: SparkSession, folder: str) -> DataFrame:
    seg, scheme = _segmented(spark, folder), _scheme(spark, folder)
    return insights.significance_labels(stats.kruskal_wallis(seg, scheme), stats.mann_whitney(seg))


def statistical_digest(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import statistics_results

    r = statistics_results(_segmented(spark, folder), _scheme(spark, folder))
    return r["statistical_digest"]


def final_findings(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import insight_results

    return insight_results(_segmented(spark, folder), _scheme(spark, folder))["final_findings"]


# Chart data ------------------------------------------------------------------------

def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return charts.score_distribution(rfm_scores(spark, folder))


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return charts.segment_box_stats(_segmented(spark, folder))


def approx_segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return charts.approx_segment_box_stats(_segmented(spark, folder))


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    return charts.scatter_points(_segmented(spark, folder))


# Point-in-time snapshots -------------------------------------------------------------

def rfm_snapshot_series(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.rfm_snapshot_series(
        _working(spark, folder), read_table(spark, folder, "as_of_dates"), _scheme(spark, folder)
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.segment_migration(
        _working(spark, folder), read_table(spark, folder, "as_of_dates"), _scheme(spark, folder)
    )


def segment_history_build(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every snapshot's segmented customers to ``output`` and return the dated periods."""
    from patronage.plans.pipeline import build_segment_history

    output = output or scratch_path(spark, "segment_snapshots")
    return build_segment_history(
        spark, _lines(spark, folder), read_table(spark, folder, "as_of_dates"), _scheme(spark, folder), output, [folder]
    )


# Customer reports --------------------------------------------------------------------

def customer_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    sales = _stored_sales(spark, folder)
    return customer_reports.customer_value_bands(sales, _segmented(spark, folder, sales))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.repeat_purchase_interval(_working(spark, folder))


def cancellation_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.cancellation_rate_by_customer(_lines(spark, folder), _segmented(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.cohort_retention(_working(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.revenue_concentration(rfm.customer_totals(_working(spark, folder)))


def net_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reports.net_spend_segments(_lines(spark, folder), _segmented(spark, folder), _scheme(spark, folder))


def cross_sell_items(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.cross_sell_items(_working(spark, folder))


# Bundles ---------------------------------------------------------------------------

def eda_bundle(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import eda_results, result_rows

    checkpoint_root(spark)
    return result_rows(eda_results(_working(spark, folder).checkpoint(eager=True)))


def statistics_bundle(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import result_rows, statistics_results

    return result_rows(statistics_results(_segmented(spark, folder), _scheme(spark, folder)))


def insights_bundle(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import insight_results, result_rows

    return result_rows(insight_results(_segmented(spark, folder), _scheme(spark, folder)))


def chart_bundle(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.plans.bundles import chart_results, result_rows

    return result_rows(chart_results(_segmented(spark, folder), _scheme(spark, folder)))


# CSV extracts -----------------------------------------------------------------------

def csv_extract_load(spark: SparkSession, folder: str, output: str | None = None, strict: bool = False) -> DataFrame:
    """The parsed lines; what was set aside is written to ``output``.

    ``quarantine`` holds lines that do not parse, ``rejected_files`` files with
    another header, ``empty_files`` those with only a header. In strict mode the
    first of the former two fails the job.
    """
    from patronage.sources.extracts import load_extracts, require_clean

    apply_recommended_conf(spark)
    load = load_extracts(read_table(spark, folder, "landing_csv"))
    if strict:
        require_clean(load)
    output = output or scratch_path(spark, "csv_extracts")
    for name in ("quarantine", "rejected_files", "empty_files"):
        sinks.write_table(getattr(load, name), f"{output}/{name}", [folder])
    return load.lines


def extract_history_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extracts: str | None = None,
    date_format: str = DATE_FORMAT,
    multi_line: bool = True,
) -> DataFrame:
    """Load the CSV files of the folder ``extracts`` into the history, and report per file.

    Without a folder the extracts are those of the ``landing_csv`` table. Files that fail the
    check against ``file_manifest`` add nothing. The lines that neither ``invoice_lines`` nor
    an earlier run with the same output holds are appended to ``output``/added_lines; lines
    that do not parse go to ``output``/quarantine. The extract files are only read.
    """
    from patronage.plans.pipeline import path_exists
    from patronage.sources import extract_files, extracts as parsing

    history = _lines(spark, folder).select(*LINE_COLUMNS)
    output = output or scratch_path(spark, "extract_history")
    added, protected = f"{output}/added_lines", [folder]
    if path_exists(spark, added):
        history = history.unionByName(spark.read.schema(LINE_SCHEMA).parquet(added))
    if extracts is None:
        records = read_table(spark, folder, "landing_csv")
        digests = parsing.file_digests(records)
    else:
        protected.append(extracts)
        records = extract_files.read_extract_files(spark, extracts, multi_line)
        digests = extract_files.stored_digests(spark, extracts)
    check = parsing.compare_files(digests, read_table(spark, folder, "file_manifest")).checkpoint(eager=True)
    sound = check.where("status = 'ok'").select("file_name")
    load = parsing.load_extracts(records.join(sound, "file_name", "left_semi"), date_format=date_format)
    new = parsing.new_history_lines(load.lines, history).checkpoint(eager=True)
    sinks.write_table(load.quarantine, f"{output}/quarantine", protected)
    sinks.write_table(new.select(*LINE_COLUMNS), added, protected, mode="append")
    return parsing.history_load_report(check, load, new)


def extract_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.sources.extracts import manifest_check

    apply_recommended_conf(spark)
    return manifest_check(read_table(spark, folder, "landing_csv"), read_table(spark, folder, "file_manifest"))


# Whole runs ---------------------------------------------------------------------------

def rfm_segmentation_run(
    spark: SparkSession, folder: str, output: str | None = None, reference_date: dt.datetime | str | None = None
) -> DataFrame:
    """The whole job over ``invoice_lines``, writing every result to ``output``.

    A run that stopped goes on when started again with the same output folder;
    without one, a new folder below the checkpoint folder is used.
    """
    from patronage.plans.pipeline import run_segmentation

    lines = _lines(spark, folder)
    output = output or scratch_path(spark, "segmentation_run")
    return run_segmentation(spark, lines, _scheme(spark, folder), output, [folder], reference_date)


def csv_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from the raw CSV extracts, writing its tables below the checkpoint folder."""
    from patronage.plans.pipeline import run_csv_segmentation

    apply_recommended_conf(spark)
    return run_csv_segmentation(
        spark,
        read_table(spark, folder, "landing_csv"),
        read_table(spark, folder, "file_manifest"),
        _scheme(spark, folder),
        scratch_path(spark, "csv_segmentation_run"),
        [folder],
    )


# Streams over arriving lines -----------------------------------------------------------

def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import arrival_stream

    apply_recommended_conf(spark)
    # The table is one file or a folder of them. Braces make its name a pattern, as a stream
    # refuses the plain path of a file.
    return arrival_stream(spark, f"{folder.rstrip('/')}/{{line_arrivals.parquet}}", "*")


def arrivals_merge(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import held_lines, run_merge

    state = run_merge(_arrivals(spark, folder), scratch_path(spark, "arrivals_merge"), history=_lines(spark, folder))
    return held_lines(spark, state)


def arrivals_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import current_months, run_merge

    return current_months(spark, run_merge(_arrivals(spark, folder), scratch_path(spark, "arrivals_months")))


def customer_rfm_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import current_customer_rfm, latest_customers, run_merge

    state = run_merge(
        _arrivals(spark, folder), scratch_path(spark, "customer_upsert"), history=_lines(spark, folder),
        track_customers=True,
    )
    return current_customer_rfm(latest_customers(spark, state))


def streaming_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import current_segment_counts, run_merge

    state = run_merge(
        _arrivals(spark, folder), scratch_path(spark, "segment_counts_stream"), history=_lines(spark, folder),
        track_customers=True,
    )
    return current_segment_counts(spark, state, _scheme(spark, folder))


def arrivals_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    from patronage.streaming.arrivals import dedup_arrivals, deduplicated_arrivals

    root = dedup_arrivals(_arrivals(spark, folder), scratch_path(spark, "arrivals_dedup"))
    return deduplicated_arrivals(spark, root)
