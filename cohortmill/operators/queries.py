"""Standalone queries that each apply one step of the daily jobs to all results in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.assessments import (
    DEFAULT_SEGMENT,
    GENDER_LABELS,
    KEY_COLUMNS,
    SUMMARY_QUERY,
    describe,
)
from cohortmill.functions.codes import to_int_code, label
from cohortmill.functions.predicates import greater_than, equals, is_missing
from cohortmill.operators import summaries
from cohortmill.operators.checks import build_quality_report, build_scoped_report
from cohortmill.operators.enrich import (
    enrich,
    enrich_as_of,
    compute_lookup_coverage,
    reshape,
)
from cohortmill.operators.segments import select_segment
from cohortmill.sources.datasets import read_dataset, read_degrees, read_results
from cohortmill.sources.tables import query


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results whose gender is exactly 'f' and country is exactly 'US'."""
    return read_results(spark, data_dir).where(
        equals("gender", "f") & equals("country", "US")
    )


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results strictly above the three default thresholds, for any gender and country."""
    return read_results(spark, data_dir).where(
        greater_than("age", 30)
        & greater_than("education_level", 6)
        & greater_than("raw_score", 300)
    )


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the default segment, unchanged."""
    return select_segment(read_results(spark, data_dir), DEFAULT_SEGMENT)


def column_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results with one column replaced, one appended, one renamed and two dropped."""
    return reshape(
        read_results(spark, data_dir),
        derive={
            "gender": label("gender", GENDER_LABELS, only="f"),
            "education_code": to_int_code("education_level"),
        },
        rename={"raw_score": "score"},
        drop=["received_at", "remarks"],
    )


def code_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's gender code and its label."""
    return read_results(spark, data_dir).select(
        "result_id", "gender", label("gender", GENDER_LABELS).alias("label")
    )


def code_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's education level and the integer code used as its lookup key."""
    code = to_int_code("education_level").alias("education_code")
    return read_results(spark, data_dir).select("result_id", "education_level", code)


def lookup_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all results with the description of their education code."""
    return enrich(
        read_results(spark, data_dir), read_degrees(spark, data_dir), "education_level"
    )


def label_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results with gender labels, integer education codes and education descriptions."""
    reshaped_df = reshape(
        read_results(spark, data_dir),
        derive={"education_code": to_int_code("education_level")},
        rename={"raw_score": "score"},
        drop=["received_at", "remarks"],
    )
    return describe(reshaped_df, read_degrees(spark, data_dir))


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with the education label in effect when the test was taken."""
    return enrich_as_of(
        read_results(spark, data_dir).select(
            "result_id", "education_level", "taken_at"
        ),
        read_dataset(spark, data_dir, "degree_revisions"),
        key="education_level",
        at="taken_at",
        valid_from="valid_from",
        values=["revision_id", "description"],
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results."""
    return summaries.row_count(read_results(spark, data_dir))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per key column, and results whose gender or country differs from the default segment."""
    results_df = read_results(spark, data_dir)
    missing_conditions = {
        f"missing_{name}": is_missing(results_df, name) for name in KEY_COLUMNS
    }
    mismatch_conditions = {
        f"other_{name}": F.col(name) != DEFAULT_SEGMENT.value_of(name)
        for name in ("gender", "country")
    }
    return summaries.count_where(results_df, missing_conditions | mismatch_conditions)


def column_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum age, education level and score."""
    return summaries.column_minimums(
        read_results(spark, data_dir), ["age", "education_level", "raw_score"]
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysts' verification query on the unfiltered results."""
    return query(spark, SUMMARY_QUERY, results=read_results(spark, data_dir))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the results are not empty."""
    return _run_checks_on_raw_results(spark, data_dir, "non_empty")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate's five missing value checks on the unfiltered results."""
    return _run_checks_on_raw_results(spark, data_dir, "not_null")


def check_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate's gender and country checks on the unfiltered results."""
    return _run_checks_on_raw_results(spark, data_dir, "constant")


def check_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate's three lower bound checks on the unfiltered results."""
    return _run_checks_on_raw_results(spark, data_dir, "floor")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full quality gate on the raw results (expected to fail) and the default segment (must pass)."""
    scopes = {"raw": F.lit(True), "segment": DEFAULT_SEGMENT.matches()}
    return build_scoped_report(
        read_results(spark, data_dir), DEFAULT_SEGMENT.gate(), scopes
    )


def check_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per education code that the lookup join would duplicate or leave without a description."""
    coverage_df = compute_lookup_coverage(
        read_results(spark, data_dir),
        read_degrees(spark, data_dir),
        key="education_level",
        value="description",
        counts={"segment_rows": DEFAULT_SEGMENT.matches()},
    )
    return coverage_df.withColumnRenamed("code", "education_code")


def _run_checks_on_raw_results(
    spark: SparkSession, data_dir: str, check_name: str
) -> DataFrame:
    checks = [check for check in DEFAULT_SEGMENT.gate() if check.name == check_name]
    return build_quality_report(read_results(spark, data_dir), checks)
