"""Queries that replay a folder of datasets through the streaming jobs in several batches, restarting partway through.

Each function runs its job in a sandbox and returns the stored output after the last batch is processed.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import (
    CURATED_SCHEMA,
    DEFAULT_SEGMENT,
    KEY_COLUMNS,
    RESULT_CHANGES,
)
from cohortmill.operators.sizing import materialize_summary
from cohortmill.plans.sandbox import Sandbox
from cohortmill.segments.membership import parse_valid_segments
from cohortmill.sources.datasets import (
    read_changes,
    read_dataset,
    read_degrees,
    read_results,
)
from cohortmill.sources.keyed_tables import estimate_table_layout
from cohortmill.sources.storage import read_parquet_folder
from cohortmill.sources.tables import read_table
from cohortmill.streaming import alerts
from cohortmill.streaming.replay import StreamReplay
from cohortmill.streaming.results import (
    start_curation_stream,
    start_dedup_stream,
    start_merge_stream,
    start_summary_stream,
)
from cohortmill.streaming.runtime import read_batches
from cohortmill.streaming.uploads import UploadStore


def curate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the default segment as results arrive, partitioning the output by arrival date."""
    replay = StreamReplay(spark)
    root = Sandbox(spark).root
    degrees = read_degrees(spark, data_dir)
    results = replay.stream_unordered(data_dir, "assessments", "received_at")
    replay.run(
        lambda runner: start_curation_stream(
            runner, results, degrees, DEFAULT_SEGMENT, root
        )
    )
    return read_batches(spark, root, f"{CURATED_SCHEMA}, arrival_date date")


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the assessments. Rows that differ only in arrival time count as duplicates."""
    replay = StreamReplay(spark)
    root = Sandbox(spark).path("distinct")
    results = replay.stream_unordered(data_dir, "assessments", "received_at").drop(
        "received_at"
    )
    replay.run(lambda runner: start_dedup_stream(runner, results, root))
    return read_batches(spark, root, results.schema)


def upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored results after the change feed has been applied to them batch by batch."""
    replay = StreamReplay(spark)
    table = Sandbox(spark).load_keyed_table(
        read_results(spark, data_dir), RESULT_CHANGES.key
    )
    changes = replay.stream(read_changes(spark, data_dir), "received_at")
    replay.run(lambda runner: start_merge_stream(runner, changes, table))
    return table.rows()


def segment_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the row count and minimum values of every saved segment as results arrive."""
    replay = StreamReplay(spark)
    sandbox = Sandbox(spark)
    segments = materialize_summary(
        parse_valid_segments(read_dataset(spark, data_dir, "saved_segments"))
    )
    results = replay.stream_unordered(
        data_dir, "assessments", "received_at", [*KEY_COLUMNS, "received_at"]
    )
    replay.run(
        lambda runner: start_summary_stream(
            runner, results, segments, sandbox.table, sandbox.location
        )
    )
    return read_table(spark, sandbox.table)


def upload_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads and return the lines of the latest valid version of each file."""
    replay = StreamReplay(spark)
    sandbox = Sandbox(spark)
    num_partitions, num_buckets = estimate_table_layout(
        read_dataset(spark, data_dir, "csv_uploads")
    )
    store = UploadStore(
        sandbox.table, sandbox.path("uploads"), num_partitions, num_buckets
    )
    uploads = replay.stream_unordered(data_dir, "csv_uploads", "uploaded_at")
    replay.run(lambda runner: store.ingest(runner, uploads))
    return store.lines(spark).select(
        "object_key", "line_no", "upload_id", "result_id", *KEY_COLUMNS
    )


def failure_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's failure metric for every closed five-minute window."""
    replay = StreamReplay(spark)
    sandbox = Sandbox(spark)
    events = _event_stream(replay, data_dir)
    replay.run(
        lambda runner: alerts.start_failure_monitor(
            runner, events, sandbox.path("windows"), sandbox.path("late")
        )
    )
    return read_parquet_folder(spark, sandbox.path("windows"), alerts.WINDOW_SCHEMA)


def alarm_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state transitions of the streaming failure alarm."""
    replay = StreamReplay(spark)
    path = Sandbox(spark).path("alarms")
    events = _event_stream(replay, data_dir)
    replay.run(lambda runner: alerts.start_alarm_monitor(runner, events, path))
    return read_parquet_folder(spark, path, alerts.ALARM_SCHEMA)


def overdue_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose run never started, hung or missed its deadline, which the failure alarm cannot detect."""
    replay = StreamReplay(spark)
    root = Sandbox(spark).path("overdue")
    requests = replay.stream(
        read_dataset(spark, data_dir, "run_requests").drop("payload"), "requested_at"
    )
    events = _event_stream(replay, data_dir)
    replay.run(
        lambda runner: alerts.start_deadline_monitor(runner, requests, events, root)
    )
    return read_batches(spark, root, alerts.OVERDUE_SCHEMA)


def _event_stream(replay: StreamReplay, data_dir: str) -> DataFrame:
    return replay.stream(
        read_dataset(replay.spark, data_dir, "run_events").drop("cause"), "received_at"
    )
