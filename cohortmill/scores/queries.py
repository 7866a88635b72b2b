"""Score statistics queries over the results in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import DEFAULT_SEGMENT
from cohortmill.scores import comparison, correlation, cube, norms, sittings
from cohortmill.sources.datasets import read_results


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by gender, country, age band and education, with all subtotals."""
    return cube.build_demographic_cube(read_results(spark, data_dir))


def score_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the norm table for every subtest by gender and age band."""
    return norms.build_norm_table(read_results(spark, data_dir))


def score_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's percentile rank within its subtest and age band, making raw scores comparable."""
    return norms.compute_percentile_ranks(read_results(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per subtest and country, for choosing a score threshold that selects a target share."""
    return norms.estimate_score_percentiles(
        read_results(spark, data_dir), ["subtest_id", "country"]
    )


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default segment, ignoring its score filter, with all other results on each subtest."""
    return comparison.compare_with_rest(
        read_results(spark, data_dir), DEFAULT_SEGMENT.without("raw_score")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subtest's month-over-month score drift and the share above the default score threshold."""
    return comparison.compute_monthly_drift(
        read_results(spark, data_dir), DEFAULT_SEGMENT.value_of("raw_score")
    )


def sitting_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised composite index of every sitting."""
    return sittings.compute_composite_index(read_results(spark, data_dir))


def retest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's score change between consecutive sittings of a subtest."""
    return sittings.compute_retest_changes(read_results(spark, data_dir))


def subtest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise subtest correlations to identify subtests that measure the same skill."""
    return correlation.compute_correlations(read_results(spark, data_dir))
