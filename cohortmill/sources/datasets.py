"""Input dataset schemas and readers. Each dataset is a ``<dataset>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources.storage import join_path

RESULT_SCHEMA = (
    "result_id bigint, user_id bigint, sitting_id bigint, subtest_id bigint, gender string, age double, "
    "country string, education_level double, raw_score double, taken_at timestamp_ntz, "
    "received_at timestamp_ntz, remarks string"
)
DEGREE_SCHEMA = "education_level int, description string"

# Timestamps are in UTC and stored without a time zone.
SCHEMAS = {
    "assessments": RESULT_SCHEMA,
    "assessment_changes": f"change_id bigint, change_type string, changed_at timestamp_ntz, {RESULT_SCHEMA}",
    "csv_uploads": "upload_id bigint, site string, object_key string, uploaded_at timestamp_ntz, csv_text string",
    "degree_codes": DEGREE_SCHEMA,
    "degree_revisions": f"revision_id bigint, {DEGREE_SCHEMA}, valid_from timestamp_ntz",
    "saved_segments": "segment_id bigint, segment_name string, payload string",
    "run_requests": "run_id bigint, workflow string, origin string, requested_at timestamp_ntz, payload string",
    "run_events": (
        "event_id bigint, run_id bigint, workflow string, event_type string, step_name string, attempt int, "
        "event_at timestamp_ntz, received_at timestamp_ntz, error_name string, cause string"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assessment results, with one row per delivered subtest result."""
    return read_dataset(spark, data_dir, "assessments")


def read_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps education codes to descriptions."""
    return read_dataset(spark, data_dir, "degree_codes")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed: corrections, withdrawals and late-arriving records not yet applied to the results."""
    return read_dataset(spark, data_dir, "assessment_changes")
