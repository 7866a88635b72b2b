"""Test data builders. All data is synthetic, including the deliberately malformed CSV and JSON."""

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources.datasets import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
NOON = datetime(2026, 1, 15, 12)

# An assessment result that belongs to the default segment.
SEGMENT_MEMBER_ROW = {
    "result_id": 1,
    "user_id": 1,
    "sitting_id": 1,
    "subtest_id": 1,
    "gender": "f",
    "age": 45.0,
    "country": "US",
    "education_level": 7.0,
    "raw_score": 400.0,
    "taken_at": NOON,
    "received_at": NOON,
}
DEGREES = [
    (6, "six"),
    (7, "seven"),
    (8, "eight"),
    (8, 'eight, "again"'),
    (9, None),
    (99, ""),
    (None, "no code"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[dataset].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def make_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows), SCHEMAS[dataset])


def results(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one assessment row per dict of overrides to ``SEGMENT_MEMBER_ROW``, numbering ``result_id`` from 1."""
    rows = [
        {**SEGMENT_MEMBER_ROW, "result_id": result_id, **values}
        for result_id, values in enumerate(overrides, 1)
    ]
    return make_df(spark, "assessments", rows)


def make_degrees_df(spark: SparkSession) -> DataFrame:
    return make_df(spark, "degree_codes", _make_degree_rows())


def write_datasets(data_dir: Path, datasets: Mapping[str, list[dict]]) -> str:
    """Write every dataset to ``data_dir`` as Parquet. Omitted datasets are written as empty tables."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, datasets.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small datasets with many nulls, ties, boundary values, duplicates and hot keys."""
    rng = random.Random(seed)
    requests = [_random_request(rng, run_id) for run_id in range(150)]
    changes = [_random_change(rng, change_id) for change_id in range(300)]
    events = [
        _random_event(
            rng, event_id, rng.choice([requests[0], *rng.sample(requests, 4)])
        )
        for event_id in range(1500)
    ]
    return {
        "assessments": _add_duplicates(
            rng, [_random_result(rng) for _ in range(1200)] + [{}]
        ),
        "assessment_changes": _add_duplicates(rng, changes),
        "csv_uploads": [_random_upload(rng, upload_id) for upload_id in range(120)],
        "degree_codes": _make_degree_rows(),
        "degree_revisions": [_revision(rng, revision_id) for revision_id in range(40)],
        "saved_segments": [
            {"segment_id": segment_id, "payload": _random_payload(rng)}
            for segment_id in range(-3, 30)
        ],
        "run_requests": _add_duplicates(rng, requests),
        "run_events": _add_duplicates(rng, events),
    }


def _make_degree_rows() -> list[dict]:
    return [{"education_level": code, "description": text} for code, text in DEGREES]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([-70, -62, -31, -30, -8, -1, 0, 1, 28, 29])
    return datetime(2026, 2, 1) + timedelta(
        days=days, microseconds=rng.choice([-1, 0, 0, 1, 3_600_000_000])
    )


def _random_result(rng: random.Random) -> dict:
    return {
        "result_id": _maybe_edge_case(rng, rng.randrange(700), None, 5, 5, -(2**63)),
        "user_id": rng.choice(
            [7, rng.randrange(60), _maybe_edge_case(rng, rng.randrange(60), None)]
        ),
        "sitting_id": _maybe_edge_case(rng, rng.randrange(150), None, 3),
        "subtest_id": _maybe_edge_case(rng, rng.randrange(1, 5), None, 2**40, -1),
        "gender": _maybe_edge_case(
            rng, rng.choice("ffm"), None, "", "F", " f", "non BINARY", "öVRIG", "NaN"
        ),
        "age": _maybe_edge_case(
            rng,
            float(rng.randrange(25, 70)),
            None,
            NAN,
            30.0,
            30.5,
            18.0,
            110.0,
            -0.0,
            0.0,
            INFINITY,
        ),
        "country": _maybe_edge_case(rng, "US", None, "", "us", "US ", "NA", "CA", "CA"),
        "education_level": _maybe_edge_case(
            rng, float(rng.randrange(4, 10)), None, NAN, 6.9, -0.5, 99.0, 10.0, 3e9
        ),
        "raw_score": _maybe_edge_case(
            rng,
            rng.randrange(800, 2000) / 4,
            None,
            NAN,
            300.0,
            0.0,
            -0.0,
            1000.0,
            -1.0,
            9999.0,
        ),
        "taken_at": _maybe_edge_case(rng, _random_timestamp(rng), None, NOON),
        "received_at": _maybe_edge_case(rng, _random_timestamp(rng), None, NOON),
        "remarks": _maybe_edge_case(
            rng,
            None,
            "",
            " padded ",
            'a, "b"',
            "back\\",
            "two\nlines\r\n",
            "休憩 🙂",
            "#",
            "x" * 20_000,
        ),
    }


def _random_change(rng: random.Random, change_id: int) -> dict:
    change_type = _maybe_edge_case(rng, "upsert", "delete", "delete", "DELETE")
    return {
        **({} if change_type == "delete" else _random_result(rng)),
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": _random_timestamp(rng),
        "result_id": _maybe_edge_case(rng, rng.randrange(600, 750), 5),
        "received_at": _random_timestamp(rng),
    }


def _revision(rng: random.Random, revision_id: int) -> dict:
    return {
        "revision_id": revision_id,
        "education_level": rng.choice([0, 6, 7, 7, 8]),
        "description": _maybe_edge_case(rng, f"label {revision_id}", None),
        "valid_from": _random_timestamp(rng),
    }


def _random_upload(rng: random.Random, upload_id: int) -> dict:
    columns = [
        "result_id",
        "gender",
        "age",
        "country",
        "education_level",
        "raw_score",
        "remarks",
    ]
    header = _maybe_edge_case(
        rng,
        columns,
        columns[::-1],
        columns[:4],
        [*columns, "age"],
        ["Age", "", "user_id", *columns],
        ['a"b'],
    )
    valid_values = {
        "gender": "f",
        "country": '"US"',
        "age": "41.5",
        "education_level": "8",
        "raw_score": "0350",
    }
    edge_cases = ["", '""', "NaN", '"41,5"', "1e3", " 7", "-3", "9" * 19, "3000000000"]
    edge_cases += ['"a ""b"""', '"cut', 'a"b', "\\", "x,y"]
    noise_rate = rng.choice([0, 0, 0.15])
    lines = [",".join(header)] + [
        ",".join(
            (
                rng.choice(edge_cases)
                if rng.random() < noise_rate
                else valid_values.get(name, str(rng.randrange(99)))
            )
            for name in header
        )
        for _ in range(rng.randrange(6))
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
    text = (
        rng.choice(["", "\ufeff", "\ufeff\r\n"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return {
        "upload_id": upload_id,
        "site": _maybe_edge_case(rng, "main", "a", "b"),
        "object_key": f"raw/{_maybe_edge_case(rng, rng.randrange(40), 0)}.csv",
        "uploaded_at": _random_timestamp(rng),
        "csv_text": _maybe_edge_case(rng, text, text, "", "\ufeff", "\n\n"),
    }


def _random_payload(rng: random.Random) -> str:
    choices = {
        "filterGender": ["m", "f", "non BINARY", "öVRIG", "", None],
        "filterCountry": ["US", "US", "CA", "QQ", None],
        "filterAgeMin": [25, "30.5", -1, "0", "forty", None, rng.randrange(70)],
        "filterEducationMin": [4, "6.9", "-0.5", "", "Infinity", 7],
        "filterRawScoreMin": [200, "300.0", "1e2", "NaN", 5000, rng.randrange(500)],
        "executionDate": [
            "2026-01-15",
            "2026-1-16",
            "2026-01-17",
            "2026-02-29",
            "2026-01-15 ",
            20260115,
            None,
        ],
        "curatedPrefix": ["trial", None],
        "tableName": ["other"],
        "rawBucket": ["elsewhere"],
        "detail": [{"filterGender": "m", "note": 'says "a": 1'}],
    }
    body = json.dumps(
        {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.3
        }
    )
    return _maybe_edge_case(
        rng,
        body,
        body[:-1],
        body + " x",
        f"[{body}]",
        "{'filterGender': 'm'}",
        "",
        "null",
    )


def _random_request(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "workflow": _maybe_edge_case(rng, "shared", "a", "A", ""),
        "origin": "manual",
        "requested_at": NOON
        + timedelta(days=rng.choice([0, 1, 4]), minutes=5 * rng.randrange(30)),
        "payload": _random_payload(rng),
    }


def _random_event(rng: random.Random, event_id: int, request: dict) -> dict:
    event_types = [
        "RUN_STARTED",
        "RUN_SUCCEEDED",
        "RUN_FAILED",
        "RUN_ABORTED",
        "run_failed",
    ]
    event_types += 3 * ["STEP_STARTED", "STEP_SUCCEEDED", "STEP_FAILED"]
    event_offset = timedelta(
        minutes=rng.choice([0, 2, 5, 15, 20]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    arrival_delay = timedelta(
        minutes=rng.choice([0, 1, 10, 10, 300]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return {
        "event_id": event_id,
        "run_id": request["run_id"],
        "workflow": _maybe_edge_case(rng, request["workflow"], "shared"),
        "event_type": rng.choice(event_types),
        "step_name": _maybe_edge_case(
            rng, rng.choice(["transform", "publish"]), None, "publish"
        ),
        "attempt": _maybe_edge_case(rng, 1, None, 2, 2, 3),
        "event_at": request["requested_at"] + event_offset,
        "received_at": request["requested_at"] + event_offset + arrival_delay,
        "error_name": rng.choice([None, "Timeout", "WorkerLost"]),
        "cause": rng.choice(
            [
                None,
                "",
                f"worker {rng.randrange(200)} silent for 1.5 s\n  line 3",
                "\nlate",
                "a\r\nb",
            ]
        ),
    }
