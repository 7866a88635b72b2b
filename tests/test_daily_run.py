"""Tests for request resolution and end-to-end runs from CSV files to the published table."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortmill import cli
from cohortmill.assessments import DEFAULT_SEGMENT, assessment_segment
from cohortmill.errors import (
    DataQualityError,
    EmptySegmentError,
    EmptySnapshotError,
    InvalidRequestError,
    ReconciliationError,
    SchemaChangeError,
)
from cohortmill.monitoring.alarms import detect_state_transitions
from cohortmill.monitoring.run_log import RunLog, SimulatedClock, read_run_log
from cohortmill.plans import daily
from cohortmill.plans.curate import as_read
from cohortmill.plans.publish import publish, publish_rows
from cohortmill.plans.request_log import column_of, resolve_requests
from cohortmill.plans.requests import (
    REQUEST_DEFAULTS,
    Deployment,
    resolve_parameters,
    resolve_request,
)
from cohortmill.plans.sandbox import Sandbox
from cohortmill.segments.fan_out import curate_segments, segment_root
from cohortmill.sources.datasets import read_dataset
from cohortmill.sources.snapshots import read_snapshot
from cohortmill.sources.tables import table_exists, read_table
from tests import made_up

DEPLOYMENT = Deployment("store://bucket")

RESULTS_CSV = """record,gender,age,country,education_level,raw_score,device
1,f,31,US,7.0,301,tablet
2,f,30,US,7.0,301,tablet
3,f,45,US,10.0,400,
4,f,45,US,NaN,400,phone
5,f,45,US,7.0,NA,phone
6,m,26,US,5.0,201,phone
"""


@pytest.fixture
def deployment(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / REQUEST_DEFAULTS["rawKey"]).write_text(RESULTS_CSV)
    (tmp_path / REQUEST_DEFAULTS["degreesKey"]).write_text(
        "education_level,description\n5,five\n7,seven\n"
    )
    return Deployment(
        str(tmp_path),
        defaults={"databaseName": Sandbox(spark).database},
        retry_wait_seconds=0,
    )


def test_scheduled_event_resolves_to_default_segment_and_current_utc_date():
    local_evening = datetime(2026, 1, 15, 20, tzinfo=timezone(timedelta(hours=-8)))
    event = {
        "time": "2020-01-01T12:00:00Z",
        "detail": {"filterGender": "m"},
        "filterAgeMin": None,
    }
    request = resolve_request(event, DEPLOYMENT, local_evening)
    assert (request.run_date, request.segment) == (date(2026, 1, 16), DEFAULT_SEGMENT)
    assert (request.snapshot_root, request.table) == (
        "store://bucket/curated",
        "assessment_db.battery_filtered",
    )
    assert len(request.parameters.values) == 13


def test_overrides_accept_numbers_or_strings_but_cannot_change_bucket():
    event = {
        "filterGender": "m",
        "filterAgeMin": 25.5,
        "filterEducationMin": "4",
        "rawBucket": "x",
        "rawKey": "a.csv",
    }
    for payload in (event, json.dumps(event)):
        request = resolve_request(payload, DEPLOYMENT)
        assert request.segment == assessment_segment("m", age_min=25.5, education_min=4)
        assert request.results_path == "store://bucket/a.csv"


@pytest.mark.parametrize(
    "event",
    [
        "{'filterGender': 'm'}",
        "[]",
        '{"filterAgeMin": NaN}',
        {"filterAgeMin": "forty"},
        {"filterAgeMin": True},
        {"filterRawScoreMin": "1e999"},
        {"executionDate": "2026-02-30"},
        {"curatedPrefix": "../other-bucket"},
        {"curatedPrefix": ""},
        {"tableName": "a; b"},
    ],
    ids=str,
)
def test_invalid_request_is_rejected_before_spark_is_used(event):
    with pytest.raises(InvalidRequestError):
        daily.run(None, DEPLOYMENT, event)


def test_request_log_resolution_matches_single_request_resolution(spark, awkward_dir):
    requests_df = read_dataset(spark, awkward_dir, "run_requests")
    resolved = {
        row.run_id: row.asDict()
        for row in resolve_requests(requests_df, DEPLOYMENT.bucket).collect()
    }
    for request in requests_df.collect():
        if resolved[request.run_id]["readable"]:
            parameters = resolve_parameters(
                request.payload, DEPLOYMENT, request.requested_at
            ).values
            assert parameters == {
                key: resolved[request.run_id][column_of(key)] for key in parameters
            }
        else:
            with pytest.raises(InvalidRequestError):
                resolve_parameters(request.payload, DEPLOYMENT)


def test_run_infers_types_and_passes_unknown_columns_through(spark, deployment):
    report = daily.run(spark, deployment, '{"executionDate": "2026-1-5"}')
    assert (
        report.curated.path == f"{deployment.bucket}/curated/year=2026/month=01/day=05"
    )
    assert (
        report.curated.filtered_rows,
        report.curated.joined_rows,
        report.published_rows,
    ) == (2, 2, 2)
    assert sorted(read_table(spark, report.request.table).collect()) == [
        (1, "Female", 31.0, "US", 7.0, 301.0, "tablet", "seven"),
        (3, "Female", 45.0, "US", 10.0, 400.0, None, None),
    ]


def write_raw_results(deployment, *lines):
    text = "\n".join(["record,gender,age,country,education_level,raw_score", *lines])
    Path(deployment.bucket, REQUEST_DEFAULTS["rawKey"]).write_text(text)


def test_run_publishes_doubles_regardless_of_inferred_types(spark, deployment):
    for excluded_line in ["2,m,30,US,7,400", "2,m,30.5,US,7.5,400", "2,f,40,US,7,NA"]:
        write_raw_results(deployment, "1,f,31,US,7,301", excluded_line)
        published_df = read_table(spark, daily.run(spark, deployment, {}).request.table)
        assert {
            dict(published_df.dtypes)[name]
            for name in ("age", "education_level", "raw_score")
        } == {"double"}
        assert published_df.collect() == [
            (1, "Female", 31.0, "US", 7.0, 301.0, "seven")
        ]


def test_incompatible_schema_is_rejected_before_snapshot_is_overwritten(
    spark, deployment
):
    write_raw_results(deployment, "1,f,31,US,7,301")
    request = daily.run(spark, deployment, {"executionDate": "2026-01-15"}).request
    write_raw_results(deployment, "first,f,31,US,7,301", "second,f,32,US,7,301")
    with pytest.raises(SchemaChangeError, match="record"):
        daily.run(spark, deployment, {"executionDate": "2026-01-15"}, evolve=True)
    for stored_df in (
        read_table(spark, request.table),
        read_snapshot(spark, request.snapshot_root, request.run_date),
    ):
        assert [row.record for row in stored_df.collect()] == [1]


def test_run_reports_overrides_ignored_keys_counts_and_schema(
    spark, deployment, caplog
):
    event = {"filterRawScoreMin": 350, "filtergender": "m"}
    with caplog.at_level("INFO", "cohortmill"):
        report = daily.run(
            spark,
            deployment,
            event,
            count_raw=True,
            cache_segment=False,
            snapshot_layout=as_read,
        )
    assert "override: filterRawScoreMin is '350' instead of '300'" in caplog.messages
    assert {
        ("parameter", "filterGender", "f"),
        ("override", "filterRawScoreMin", "300"),
        ("ignored", "filtergender", "m"),
        ("count", "raw", "6"),
        ("count", "published", "1"),
        ("schema", "raw_score", "double"),
    } < set(report.to_frame(spark).collect())


def test_failed_run_triggers_alarm(spark, deployment, tmp_path):
    log = RunLog(
        spark,
        str(tmp_path / "events"),
        "nightly",
        clock=SimulatedClock(made_up.NOON + timedelta(minutes=1)),
    )
    with pytest.raises(EmptySegmentError):
        daily.run(spark, deployment, {"filterCountry": "QQ"}, log=log)
    events_df = read_run_log(spark, log.path)
    assert set(events_df.select("event_type", "error_name").collect()) == {
        ("RUN_STARTED", None),
        ("STEP_STARTED", None),
        ("STEP_FAILED", "EmptySegmentError"),
        ("RUN_FAILED", "EmptySegmentError"),
    }
    assert min(detect_state_transitions(events_df).collect()) == (
        "nightly",
        made_up.NOON,
        "ALARM",
        1,
    )


def test_output_override_does_not_create_default_directory_or_table(spark, deployment):
    male_filters = {
        "filterGender": "m",
        "filterAgeMin": 25,
        "filterEducationMin": 4,
        "filterRawScoreMin": 200,
    }
    report = daily.run(
        spark, deployment, {**male_filters, "curatedPrefix": "men", "tableName": "men"}
    )
    assert [
        row.gender for row in read_table(spark, report.request.table).collect()
    ] == ["Male"]
    assert not table_exists(spark, resolve_request({}, deployment).table)
    assert not Path(deployment.bucket, "curated").exists()


def test_rejected_runs_leave_table_and_snapshot_unchanged(spark, deployment):
    event = {"executionDate": "2026-01-15", "filterRawScoreMin": 350}
    request = daily.run(spark, deployment, event).request
    with pytest.raises(EmptySegmentError):
        daily.run(spark, deployment, {**event, "filterCountry": "QQ"})
    with pytest.raises(DataQualityError, match="description failed on 1 rows"):
        daily.run(
            spark,
            deployment,
            {**event, "filterRawScoreMin": 300},
            require_description=True,
        )
    with pytest.raises(EmptySnapshotError):
        publish(
            spark,
            request.snapshot_root,
            "2026-01-16",
            request.table,
            request.table_location,
        )
    with pytest.raises(EmptySnapshotError):
        publish_rows(
            read_table(spark, request.table).limit(0),
            request.table,
            request.table_location,
        )
    for stored_df in (
        read_table(spark, request.table),
        read_snapshot(spark, request.snapshot_root, request.run_date),
    ):
        assert [row.record for row in stored_df.collect()] == [3]


def test_failed_spark_job_is_retried(spark):
    columns = iter([F.raise_error("stopped on purpose"), F.lit("done")])
    assert (
        daily.run_with_retry(lambda: spark.range(1).select(next(columns)).first()[0], 0)
        == "done"
    )


@pytest.mark.parametrize(
    "error, attempts", [(ReconciliationError, 2), (EmptySegmentError, 1)]
)
def test_retries_once_unless_error_is_non_retryable(error, attempts):
    calls = []

    def failing_job():
        calls.append(1)
        raise error

    with pytest.raises(error):
        daily.run_with_retry(failing_job, 0)
    assert len(calls) == attempts


def test_each_saved_segment_has_its_own_snapshot_root(spark, tmp_path):
    payloads = ["{}", '{"filterGender": "m"}', '{"filterCountry": "QQ"}', "{"]
    segments_df = made_up.make_df(
        spark,
        "saved_segments",
        [{"segment_id": i, "payload": p} for i, p in enumerate(payloads)],
    )
    results_df = made_up.results(spark, {}, {"gender": "m"})
    curate_segments(
        results_df,
        made_up.make_degrees_df(spark),
        segments_df,
        str(tmp_path),
        "2026-01-15",
    )
    assert sorted(path.name for path in tmp_path.glob("segment_id=*")) == [
        "segment_id=0",
        "segment_id=1",
    ]
    male_segment_df = read_snapshot(spark, segment_root(str(tmp_path), 1), "2026-01-15")
    assert male_segment_df.columns == [*results_df.columns, "description"]
    assert male_segment_df.select("result_id", "gender", "description").collect() == [
        (2, "Male", "seven")
    ]


def test_command_line(spark, deployment, small_dir, tmp_path, capsys):
    common_args = [
        "--bucket",
        deployment.bucket,
        "--catalog",
        "spark_catalog",
        "--event",
    ]
    event = {**deployment.defaults, "executionDate": "2026-01-15"}
    assert (
        cli.main(
            [
                "run",
                "--null-value",
                "NA",
                "--count-raw",
                "--broad",
                *common_args,
                json.dumps(event),
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "Female" in stdout
        and "parameter filterCountry: US" in stdout
        and "count raw: 6" in stdout
    )
    assert cli.main(["publish", *common_args, json.dumps(event)]) == 0
    assert (
        cli.main(["run", *common_args, json.dumps({**event, "filterCountry": "QQ"})])
        == 1
    )
    assert "empty_segment" in capsys.readouterr().err
    assert (
        cli.main(
            ["sql", f"SELECT device FROM {resolve_request(event, deployment).table}"]
        )
        == 0
    )
    assert "tablet" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "segment_funnel",
                "--data-dir",
                small_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
