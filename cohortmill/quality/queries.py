"""Profiling, cleaning and audit queries over the results in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import DEFAULT_SEGMENT, KEY_COLUMNS
from cohortmill.operators.sizing import even_files
from cohortmill.plans.sandbox import Sandbox
from cohortmill.quality import audit, cleaning, profile
from cohortmill.quality.outliers import clip_outliers
from cohortmill.sources.datasets import read_degrees, read_results


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value counts, distinct counts and ranges for every column of the results."""
    return profile.profile_columns(read_results(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and quality metrics for detecting bad or missing deliveries."""
    return profile.compute_daily_trend(read_results(spark, data_dir), DEFAULT_SEGMENT)


def deduplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each result. Rows without an ID are written to a sandbox."""
    results = read_results(spark, data_dir)
    even_files(cleaning.unidentified(results)).write.parquet(
        Sandbox(spark).path("unidentified")
    )
    return cleaning.deduplicate(results)


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete results with a degree description and quarantine the rest with reasons; return both as stored."""
    results = read_results(spark, data_dir)
    degrees = read_degrees(spark, data_dir)
    return cleaning.load_with_quarantine(
        results, degrees, KEY_COLUMNS, Sandbox(spark).path("screened")
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with at least 0.1% of all results, which is enough to skew a segment."""
    return audit.find_heavy_hitters(
        read_results(spark, data_dir), "user_id"
    ).withColumnRenamed("key_rows", "estimated_rows")


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the results, stratified by gender and country."""
    return audit.stratified_sample(
        read_results(spark, data_dir), ["gender", "country"], "result_id"
    )


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores removed from each subtest by iterative three-sigma clipping."""
    scores = read_results(spark, data_dir).select(
        "result_id", "subtest_id", "raw_score"
    )
    return clip_outliers(scores, group="subtest_id", value="raw_score")
