"""Jobs and reports over the uploaded CSV files in a folder of datasets."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import DEFAULT_SEGMENT
from cohortmill.plans.sandbox import Sandbox, aborts_logged
from cohortmill.sources.datasets import read_dataset, read_degrees
from cohortmill.uploads import screening
from cohortmill.uploads.raw_zone import curate_raw_zone
from cohortmill.uploads.reader import LINE_SCHEMA, read_uploads


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all uploads into one typed DataFrame, flagging malformed lines."""
    return read_uploads(_load_uploads(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload."""
    return screening.infer_types(_load_uploads(spark, data_dir))


def upload_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and the line counts it is based on."""
    return screening.verdicts(_load_uploads(spark, data_dir))


def upload_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads in which a site added, dropped or reordered columns."""
    return screening.detect_header_changes(_load_uploads(spark, data_dir))


def curate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the default segment from the latest version of each uploaded file and return the written snapshot."""
    sandbox, run_date = Sandbox(spark), "2026-03-01"
    uploads = _load_uploads(spark, data_dir)
    degrees = read_degrees(spark, data_dir)
    with aborts_logged():
        curate_raw_zone(
            uploads,
            degrees,
            DEFAULT_SEGMENT,
            sandbox.root,
            sandbox.path("malformed"),
            run_date,
        )
    return sandbox.snapshot_rows(
        run_date, f"upload_id bigint, {LINE_SCHEMA}, description string"
    )


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "csv_uploads")
