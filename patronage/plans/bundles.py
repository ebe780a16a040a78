"""Related results computed together over one shared, checkpointed input.

Each result is a few short jobs, so independent ones run side by side. ``keep``
decides where a finished result goes: by default its few rows come to the
session; the whole run writes every result to its output folder instead.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import charts, eda, insights, segments, stats

Build = Callable[[], DataFrame]
Keep = Callable[[str, Build], DataFrame]

# How many results are computed at the same time.
SIDE_BY_SIDE = 6


def few_rows(name: str, build: Build) -> DataFrame:
    """Compute a result of a few rows (one per segment, test, month or country) once."""
    df = build()
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def unchanged(name: str, build: Build) -> DataFrame:
    """Leave a result to be computed when it is read."""
    return build()


def at_once(builds: dict[str, Build], keep: Keep) -> dict[str, DataFrame]:
    """Keep independent results side by side; the first failure is raised."""
    # Jobs started in other threads keep the tags and settings of this one.
    run = inheritable_thread_target(SparkSession.active())(keep)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        jobs = {name: pool.submit(run, name, build) for name, build in builds.items()}
        return {name: job.result() for name, job in jobs.items()}


def eda_builds(w: DataFrame) -> dict[str, Build]:
    """The five exploratory results over one working table."""
    found = [eda.dataset_summary, eda.country_revenue, eda.numeric_distribution, eda.monthly_trends, eda.line_correlations]
    return {f.__name__: partial(f, w) for f in found}


def statistics_builds(segmented: DataFrame, scheme: DataFrame) -> dict[str, Build]:
    """Segment counts and every statistical test over one segmented table."""
    return {
        "segment_counts": partial(segments.segment_counts, segmented, scheme),
        "rfm_pearson": partial(stats.rfm_pearson, segmented),
        "rfm_spearman": partial(stats.rfm_spearman, segmented),
        "rfm_normality": partial(stats.rfm_normality, segmented),
        "segment_profiles": partial(stats.segment_profiles, segmented, scheme),
        "kruskal_wallis": partial(stats.kruskal_wallis, segmented, scheme),
        "mann_whitney": partial(stats.mann_whitney, segmented),
    }


def customer_insight_builds(segmented: DataFrame, scheme: DataFrame) -> dict[str, Build]:
    """The insights that read the segmented customers themselves."""
    found = [insights.segment_characteristics, insights.segment_revenue, insights.revenue_ranking]
    return {f.__name__: partial(f, segmented, scheme) for f in found}


def chart_builds(segmented: DataFrame, scheme: DataFrame) -> dict[str, Build]:
    """The data behind the four charts."""
    return {
        "score_distribution": partial(charts.score_distribution, segmented),
        "segment_counts": partial(segments.segment_counts, segmented, scheme),
        "segment_box_stats": partial(charts.segment_box_stats, segmented),
        "scatter_points": partial(charts.scatter_points, segmented),
    }


def digest_of(r: dict[str, DataFrame]) -> DataFrame:
    """All test results in one table."""
    tests = ["rfm_pearson", "rfm_spearman", "rfm_normality", "kruskal_wallis", "mann_whitney"]
    return insights.statistical_digest(*[r[t] for t in tests])


def derived_insights(r: dict[str, DataFrame], keep: Keep) -> dict[str, DataFrame]:
    """The insights that follow from the small statistics and insight tables in ``r``."""
    r = r | at_once(
        {
            "segment_shares": lambda: insights.segment_shares(r["segment_profiles"]),
            "statistical_digest": lambda: digest_of(r),
            "correlation_labels": lambda: insights.correlation_labels(r["rfm_pearson"]),
            "significance_labels": lambda: insights.significance_labels(r["kruskal_wallis"], r["mann_whitney"]),
        },
        keep,
    )
    r["segment_ranking"] = keep("segment_ranking", lambda: insights.segment_ranking(r["segment_shares"]))
    inputs = ["revenue_ranking", "segment_ranking", "segment_revenue", "segment_characteristics", "statistical_digest", "rfm_pearson"]
    r["final_findings"] = keep("final_findings", lambda: insights.final_findings(*[r[i] for i in inputs]))
    return r


INSIGHTS = [
    "segment_shares", "segment_ranking", "segment_characteristics", "segment_revenue", "revenue_ranking",
    "correlation_labels", "significance_labels", "statistical_digest", "final_findings",
]


def eda_results(w: DataFrame) -> dict[str, DataFrame]:
    return at_once(eda_builds(w), few_rows)


def statistics_results(segmented: DataFrame, scheme: DataFrame) -> dict[str, DataFrame]:
    r = at_once(statistics_builds(segmented, scheme), few_rows)
    return r | {"statistical_digest": digest_of(r)}


def insight_results(segmented: DataFrame, scheme: DataFrame) -> dict[str, DataFrame]:
    builds = statistics_builds(segmented, scheme) | customer_insight_builds(segmented, scheme)
    r = derived_insights(at_once(builds, few_rows), few_rows)
    return {name: r[name] for name in INSIGHTS}


def chart_results(segmented: DataFrame, scheme: DataFrame) -> dict[str, DataFrame]:
    return at_once(chart_builds(segmented, scheme), unchanged)


def result_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All rows of all results: the result's name and the row as JSON."""
    parts = [df.select(F.lit(name).alias("result"), F.to_json(F.struct("*")).alias("row")) for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
