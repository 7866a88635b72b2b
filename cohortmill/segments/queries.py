"""Segment reports over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import DEFAULT_SEGMENT, KEY_COLUMNS
from cohortmill.operators.segments import select_segment
from cohortmill.operators.sizing import materialize
from cohortmill.plans.sandbox import Sandbox
from cohortmill.segments import audience, membership, what_if
from cohortmill.segments.fan_out import curate_segments
from cohortmill.sources.datasets import read_dataset, read_degrees, read_results

# Commonly used lower bounds for segment filters.
BOUND_GRID = {
    "age": range(20, 61, 10),
    "education_level": range(0, 9, 2),
    "raw_score": range(100, 501, 50),
}


def multi_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per result and matching saved segment."""
    return _read_tagged_results(spark, data_dir).select(
        "segment_id", "result_id", "user_id", "subtest_id", *KEY_COLUMNS
    )


def multi_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each saved segment into a separate snapshot and return the status of each segment."""
    results_df = read_results(spark, data_dir)
    degrees_df = read_degrees(spark, data_dir)
    saved_segments_df = read_dataset(spark, data_dir, "saved_segments")
    return curate_segments(
        results_df, degrees_df, saved_segments_df, Sandbox(spark).root, "2026-01-15"
    )


def segment_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender, country, minimum age and minimum score of each non-empty saved segment."""
    return membership.summarize_segments(_read_tagged_results(spark, data_dir))


def segment_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring respondents per saved segment and subtest."""
    return membership.rank_top_scorers(_read_tagged_results(spark, data_dir))


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents shared by pairs of saved segments to identify redundant or conflicting segments."""
    return membership.compute_overlap(_read_tagged_results(spark, data_dir))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results removed by each filter of the default segment."""
    return what_if.compute_filter_funnel(read_results(spark, data_dir), DEFAULT_SEGMENT)


def request_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results that match the filters of each logged request."""
    return what_if.dry_run_requests(
        read_results(spark, data_dir), read_dataset(spark, data_dir, "run_requests")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment size per gender and country for every combination of bounds in ``BOUND_GRID``."""
    sizes_df = what_if.sweep(
        read_results(spark, data_dir), ["gender", "country"], BOUND_GRID
    )
    return sizes_df.withColumnsRenamed(
        {"age": "age_min", "education_level": "education_min", "raw_score": "score_min"}
    )


def segment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly respondent churn for the default segment."""
    return audience.compute_weekly_churn(
        select_segment(read_results(spark, data_dir), DEFAULT_SEGMENT)
    )


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct respondents per gender and country, by month and overall, from materialized monthly sketches."""
    group_cols = ["gender", "country"]
    return audience.reach(
        materialize(
            audience.build_monthly_sketches(read_results(spark, data_dir), group_cols)
        ),
        group_cols,
    )


def _read_tagged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = membership.parse_valid_segments(
        read_dataset(spark, data_dir, "saved_segments")
    )
    return membership.tag_segments(read_results(spark, data_dir), segments)
