"""Tests for streaming job guarantees across micro-batches and crash recovery."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortmill.assessments import CURATED_SCHEMA, DEFAULT_SEGMENT
from cohortmill.plans.sandbox import Sandbox
from cohortmill.segments.membership import parse_valid_segments
from cohortmill.session import session_settings
from cohortmill.sources.datasets import SCHEMAS, read_dataset
from cohortmill.sources.storage import read_parquet_folder
from cohortmill.sources.tables import read_table
from cohortmill.streaming import alerts, sql
from cohortmill.streaming.replay import StreamReplay
from cohortmill.streaming.results import (
    start_curation_stream,
    start_dedup_stream,
    start_merge_stream,
    start_summary_stream,
)
from cohortmill.streaming.runtime import StreamRunner, read_batches
from cohortmill.streaming.uploads import UploadStore
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import SEGMENT_MEMBER_ROW, NOON


class CrashingRunner(StreamRunner):
    """Stream runner that fails after writing a micro-batch but before committing it to the checkpoint."""

    def for_each_batch(self, name, stream, handler, **options):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().for_each_batch(name, stream, handle_and_crash, **options)


class InputFolder:
    """Parquet source directory for a streaming job."""

    def __init__(self, spark, base_dir, dataset):
        self.dataset = dataset
        self.folder = base_dir / dataset
        self.checkpoint = str(base_dir / "checkpoint")
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[dataset]).parquet(
            str(self.folder)
        )

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            made_up.make_arrow_table(self.dataset, rows),
            self.folder / f"{file_index}.parquet",
        )

    def feed(self, rows, start_job, crash=True):
        """Write one input batch and run the job. By default, crash the first attempt and then restart."""
        self.land(rows)
        if crash:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job(CrashingRunner(self.checkpoint, state_partitions=2))[
                    0
                ].awaitTermination()
        for query in start_job(StreamRunner(self.checkpoint, state_partitions=2)):
            query.awaitTermination()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def timestamp_at_minute(minute):
    return NOON + timedelta(minutes=minute)


def closing(event_id, minute, workflow="a", event_type="RUN_SUCCEEDED", delay=0):
    timestamps = {
        "event_at": timestamp_at_minute(minute),
        "received_at": timestamp_at_minute(minute + delay),
    }
    return {
        "event_id": event_id,
        "run_id": event_id,
        "workflow": workflow,
        "event_type": event_type,
        **timestamps,
    }


def test_curation_stream_appends_exactly_once_despite_crashes(spark, tmp_path, out):
    source = InputFolder(spark, tmp_path, "assessments")
    degrees_df = made_up.make_degrees_df(spark)
    for rows in (
        [SEGMENT_MEMBER_ROW, SEGMENT_MEMBER_ROW],
        [{**SEGMENT_MEMBER_ROW, "gender": "m"}],
        [SEGMENT_MEMBER_ROW, {**SEGMENT_MEMBER_ROW, "received_at": None}],
    ):
        source.feed(
            rows,
            lambda runner: start_curation_stream(
                runner, source.stream, degrees_df, DEFAULT_SEGMENT, out
            ),
        )
    stored_df = read_batches(spark, out, f"{CURATED_SCHEMA}, arrival_date date").select(
        "gender", "arrival_date"
    )
    assert_same_rows(
        stored_df.collect(), [("Female", NOON.date())] * 3 + [("Female", None)]
    )


def test_deduplication_state_survives_crashes(spark, tmp_path, out):
    source = InputFolder(spark, tmp_path, "assessments")
    incomplete_row = {"age": made_up.NAN}
    rescored_row = {**SEGMENT_MEMBER_ROW, "raw_score": 1.0}
    for rows in (
        [SEGMENT_MEMBER_ROW, SEGMENT_MEMBER_ROW, incomplete_row],
        [incomplete_row, rescored_row, SEGMENT_MEMBER_ROW],
    ):
        source.feed(rows, lambda runner: start_dedup_stream(runner, source.stream, out))
    assert_same_rows(
        read_batches(spark, out, "raw_score double").collect(),
        [(400.0,), (None,), (1.0,)],
    )
    state_df = spark.read.format("statestore").load(f"{source.checkpoint}/distinct")
    assert state_df.select("key.*").dtypes == [("_digest", "binary")]


def test_summary_is_current_after_each_batch_despite_crashes(spark, tmp_path, out):
    source = InputFolder(spark, tmp_path, "assessments")
    table = Sandbox(spark).table
    segments = parse_valid_segments(
        made_up.make_df(spark, "saved_segments", [{"segment_id": 1, "payload": "{}"}])
    )
    for record_count, age in [(1, 50.0), (2, 40.0)]:
        rows = [{**SEGMENT_MEMBER_ROW, "age": age}]
        source.feed(
            rows,
            lambda runner: start_summary_stream(
                runner, source.stream, segments, table, out
            ),
        )
        assert read_table(spark, table).collect() == [(1, record_count, age, 400.0, 7)]


def test_late_changes_do_not_override_newer_upserts_or_deletes(spark, tmp_path):
    def make_change(change_id, result_id, minute, raw_score=None):
        change_type = "upsert" if raw_score else "delete"
        version = {"change_id": change_id, "changed_at": timestamp_at_minute(minute)}
        return {
            **version,
            "change_type": change_type,
            "result_id": result_id,
            "raw_score": raw_score,
        }

    source = InputFolder(spark, tmp_path, "assessment_changes")
    table = Sandbox(spark).load_keyed_table(
        made_up.results(spark, {}, {}, {}), "result_id"
    )
    for changes, expected in [
        ([make_change(1, 1, 5, 1.0), make_change(2, 2, 5)], [(1, 1.0), (3, 400.0)]),
        (
            [
                make_change(3, 1, 4, 2.0),
                make_change(4, 2, 4, 2.0),
                make_change(5, 9, 4),
            ],
            [(1, 1.0), (3, 400.0)],
        ),
        (
            [
                make_change(6, 2, 6, 3.0),
                make_change(7, 9, 3, 3.0),
                make_change(1, 1, 5, 1.0),
            ],
            [(1, 1.0), (2, 3.0), (3, 400.0)],
        ),
    ]:
        source.feed(
            changes, lambda runner: start_merge_stream(runner, source.stream, table)
        )
        assert_same_rows(
            spark.table(table.name).select("result_id", "raw_score").collect(), expected
        )


def test_only_newer_valid_upload_replaces_file(spark, tmp_path, out):
    def make_upload(version, *lines):
        text = "\n".join(["gender,age,country,education_level,raw_score", *lines])
        return {
            "upload_id": version,
            "object_key": "a.csv",
            "uploaded_at": timestamp_at_minute(version),
            "csv_text": text,
        }

    source = InputFolder(spark, tmp_path, "csv_uploads")
    valid_line = "f,40,US,7,400"
    store = UploadStore(Sandbox(spark).table, out)
    for uploads, expected in [
        ([make_upload(2, valid_line, valid_line)], [(2, 1), (2, 2)]),
        (
            [make_upload(1, valid_line), make_upload(4, valid_line, "f,40")],
            [(2, 1), (2, 2)],
        ),
        ([make_upload(3, valid_line), make_upload(5)], [(3, 1)]),
    ]:
        source.feed(uploads, lambda runner: store.ingest(runner, source.stream))
        assert_same_rows(
            spark.table(store.table).select("upload_id", "line_no").collect(), expected
        )
    quarantined_df = store.quarantined(spark).select("upload_id", "reason")
    assert_same_rows(quarantined_df.collect(), [(4, "malformed"), (5, "empty")])


def test_window_emits_once_and_accepts_events_within_allowed_lateness(
    spark, tmp_path, out
):
    source = InputFolder(spark, tmp_path, "run_events")
    failure = closing(1, 0, event_type="RUN_FAILED", delay=10)
    for events, expected in [
        ([failure, closing(2, 10, "b")], []),
        (
            [
                failure,
                closing(3, 0, delay=10),
                closing(4, 1, delay=11),
                closing(5, 15, "b"),
            ],
            [("a", NOON, 2, 1, True)],
        ),
    ]:
        source.feed(
            events,
            lambda runner: alerts.start_failure_monitor(
                runner, source.stream, out, f"{out}-late"
            ),
            crash=False,
        )
        assert (
            read_parquet_folder(spark, out, alerts.WINDOW_SCHEMA).collect() == expected
        )
    assert read_parquet_folder(spark, f"{out}-late", "event_id bigint").collect() == [
        (4,)
    ]


def test_idle_workflow_alarm_clears_after_restart(spark, tmp_path, out):
    source = InputFolder(spark, tmp_path, "run_events")
    failures = [
        closing(1, 1, event_type="RUN_FAILED"),
        closing(2, 5, event_type="RUN_FAILED"),
    ]
    transitions = [
        ("a", timestamp_at_minute(0), "ALARM"),
        ("a", timestamp_at_minute(10), "OK"),
    ]
    for events, expected in [
        ([*failures, closing(3, 24, "b")], transitions[:1]),
        ([closing(4, 25, "b")], transitions),
    ]:
        source.feed(
            events,
            lambda runner: alerts.start_alarm_monitor(runner, source.stream, out),
            crash=False,
        )
        assert_same_rows(
            read_parquet_folder(spark, out, alerts.ALARM_SCHEMA).collect(), expected
        )


def test_pending_requests_survive_crashes_until_both_streams_advance(
    spark, tmp_path, out
):
    requests = InputFolder(spark, tmp_path, "run_requests")
    events = InputFolder(spark, tmp_path, "run_events")
    just_after_cutoff = 30 + 1 / 60e6
    for request_minutes, terminal_events, expected in [
        (
            {1: 0, 2: 0, 3: 0, 4: 90},
            [closing(1, 15), closing(2, 16), closing(9, 30)],
            [],
        ),
        ({4: 90}, [closing(10, just_after_cutoff)], [(2,), (3,)]),
    ]:
        requests.land(
            [
                {
                    "run_id": run_id,
                    "workflow": "a",
                    "requested_at": timestamp_at_minute(minute),
                }
                for run_id, minute in request_minutes.items()
            ]
        )
        events.feed(
            terminal_events,
            lambda runner: alerts.start_deadline_monitor(
                runner, requests.stream, events.stream, out
            ),
        )
        assert_same_rows(read_batches(spark, out, "run_id bigint").collect(), expected)


def test_retains_only_last_two_pending_request_snapshots(spark, tmp_path, out):
    requests = InputFolder(spark, tmp_path, "run_requests")
    events = InputFolder(spark, tmp_path, "run_events")
    for i in range(3):
        events.feed(
            [closing(i, i)],
            lambda runner: alerts.start_deadline_monitor(
                runner, requests.stream, events.stream, out
            ),
            crash=False,
        )
    retained_batches = sorted(
        path.name for path in tmp_path.glob("checkpoint/undecided/batch*")
    )
    assert retained_batches == ["batch_id=1", "batch_id=2"]


@pytest.mark.parametrize("file_count, batches_per_start", [(1, [2, 1]), (12, [1, 2])])
def test_replay_splits_input_across_restart(
    spark, tmp_path, file_count, batches_per_start
):
    results_df = made_up.results(
        spark, *({"received_at": timestamp_at_minute(minute)} for minute in range(100))
    )
    results_df.repartition(file_count).write.parquet(
        str(tmp_path / "assessments.parquet")
    )
    replay, runs = StreamReplay(spark), []
    files_df = replay.stream_unordered(
        str(tmp_path), "assessments", "received_at"
    ).select("_metadata.file_path")

    def start_job(runner):
        runs.append([])
        return [
            runner.for_each_batch(
                "files",
                files_df,
                lambda batch_df, _: runs[-1].append(batch_df.collect()),
            )
        ]

    replay.run(start_job)
    rows = [row for batches in runs for batch in batches for row in batch]
    assert [
        len(list(filter(None, batches))) for batches in runs
    ] == batches_per_start and len(rows) == 100
    assert all((str(tmp_path) in row.file_path) == (file_count > 1) for row in rows)


def test_alarms_are_independent_of_batch_count(spark, awkward_dir, out):
    replay = StreamReplay(spark, deliveries=9)
    events_df = replay.stream(
        read_dataset(spark, awkward_dir, "run_events"), "received_at"
    )
    replay.run(lambda runner: alerts.start_alarm_monitor(runner, events_df, out))
    assert_matches_sql(
        read_parquet_folder(spark, out, alerts.ALARM_SCHEMA),
        sql.ALARM_TRANSITIONS_STREAM,
        awkward_dir,
    )


def test_state_partition_count_scales_with_square_root_of_input_size(
    spark, monkeypatch
):
    events_df = made_up.make_df(spark, "run_events", [closing(1, 0)])
    cores = spark.sparkContext.defaultParallelism

    def get_partition_counts(size_mb):
        monkeypatch.setattr(
            "cohortmill.streaming.replay.input_bytes", lambda _: size_mb * 2**20
        )
        replay = StreamReplay(spark)
        partition_counts = set()
        replay.stream(events_df, "received_at")
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(1000 * cores)}
        ):
            replay.run(
                lambda runner: partition_counts.add(runner.state_partitions) or []
            )
        return partition_counts

    sizes_mb = [0, 2 * cores, 4 * cores**2, 400 * cores**2]
    assert list(map(get_partition_counts, sizes_mb)) == [
        {1},
        {cores},
        {2 * cores},
        {20 * cores},
    ]
