"""Operational reports over the request and event logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.monitoring import alarms, lineage, runs
from cohortmill.sources.datasets import read_dataset


def failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs per workflow and five-minute window, and flag windows that breach the alarm threshold."""
    return alarms.count_failures(_read_run_events(spark, data_dir))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alarm transition, raised or cleared, that would have notified the on-call engineer."""
    return alarms.detect_state_transitions(_read_run_events(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the outcome of every run from its events."""
    return runs.summarize_run_outcomes(_read_run_events(spark, data_dir))


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts, successful retries and durations for each workflow step."""
    return runs.compute_step_reliability(_read_run_events(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed attempts by error, with the number of runs and workflows affected."""
    return runs.summarize_failure_causes(_read_run_events(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that violated the limit of one concurrent run per job."""
    return runs.find_overlapping_attempts(_read_run_events(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that each workflow needs to backfill."""
    return lineage.find_missing_dates(
        _read_run_requests(spark, data_dir), _read_run_events(spark, data_dir)
    )


def snapshot_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that were silently overwritten by a different segment."""
    return lineage.find_snapshot_overwrites(
        _read_run_requests(spark, data_dir), _read_run_events(spark, data_dir)
    )


def published_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published table's load history by run, flagging backfills that left it with stale data."""
    return lineage.build_table_history(
        _read_run_requests(spark, data_dir), _read_run_events(spark, data_dir)
    )


def _read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_events")


def _read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_requests")
