"""Tests that compare column expressions with plain Python. The malformed JSON and CSV inputs are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortmill.assessments import GENDER_LABELS
from cohortmill.errors import InvalidRequestError
from cohortmill.functions import csv_text, dates
from cohortmill.functions.codes import to_int_code, label
from cohortmill.functions.payloads import parse_finite_number, parse_json_object
from cohortmill.functions.predicates import greater_than
from cohortmill.session import session_settings
from cohortmill.sources.storage import create_small_df
from tests.made_up import INFINITY, NAN


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_greater_than_is_strict_and_treats_nan_as_missing(spark, either_mode):
    assert evaluate(
        spark, greater_than("x", 6), [6.0, 6.1, NAN, None, INFINITY], "double"
    ) == [False, True, False, None, True]


def test_greater_than_parses_numeric_strings(spark, either_mode):
    assert evaluate(spark, greater_than("x", 6), ["7", "007.0", "5", "NA", "NaN"]) == [
        True,
        True,
        False,
        None,
        False,
    ]


def test_to_int_code_truncates_toward_zero(spark, either_mode):
    values = [
        7.9,
        -0.5,
        2147483647.9,
        2147483648.0,
        -2147483648.9,
        NAN,
        -INFINITY,
        None,
    ]
    assert evaluate(spark, to_int_code("x"), values, "double") == [
        7,
        0,
        2**31 - 1,
        None,
        -(2**31),
        None,
        None,
        None,
    ]


def test_label_capitalises_only_the_first_character(spark):
    codes = ["f", "m", "F", " f", "non BINARY", "öVRIG", "🙂X", "", None]
    expected = ["Female", "Male", "F", " f", "Non binary", "Övrig", "🙂x", "", None]
    assert evaluate(spark, label("x", GENDER_LABELS), codes) == expected


def test_label_can_be_limited_to_one_code(spark):
    codes = ["f", "non BINARY", None]
    assert evaluate(spark, label("x", GENDER_LABELS, only="f"), codes) == [
        "Female",
        "non BINARY",
        None,
    ]
    assert evaluate(spark, label("x", GENDER_LABELS, only="non BINARY"), codes) == [
        "f",
        "Non binary",
        None,
    ]


def test_spark_and_python_run_date_parsers_agree(spark, either_mode):
    valid = {
        "2026-1-5": date(2026, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2026-02-29",
        "2026-13-01",
        "20260109",
        "2026-01",
        "2026-01-09T00",
        " 2026-01-09",
        "2026-01-09\n",
    ]
    invalid += ["0000-01-01", "26-01-09", "2026-001-09", "２０２６-01-09", ""]
    assert evaluate(spark, dates.to_run_date("x"), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)
    assert [dates.parse_run_date(text) for text in valid] == list(valid.values())
    for text in invalid:
        with pytest.raises(InvalidRequestError):
            dates.parse_run_date(text)


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 34, 59, 999_999)
    timestamps = [
        dst_gap_timestamp,
        datetime(2026, 11, 1, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    window_start = dates.period_start(dates.period_index("x", 300), 300)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate(
                spark,
                dates.timestamp_to_ntz(dates.ntz_to_timestamp("x")),
                timestamps,
                "timestamp_ntz",
            )
            == timestamps
        )
        assert evaluate(spark, window_start, timestamps, "timestamp_ntz") == [
            ts - (ts - datetime.min) % timedelta(minutes=5) for ts in timestamps
        ]


def parse_strict_json(text):
    def reject_constant(token):
        raise ValueError(token)

    try:
        value = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_json_object_preserves_number_literals_and_keeps_last_duplicate_key(
    spark,
):
    expected = {
        '{"a": 30.50}': "30.50",
        '{"a":0.00001}': "0.00001",
        '{"a": -0}': "-0",
        '{"b": "x\\": 1", "a":\n12345678901234567890.5}': "12345678901234567890.5",
        '{"a": "at: 1"}': "at: 1",
        '{"\\u0061": "\\u00f6"}': "ö",
        '{"a": 1, "a": 2}': "2",
        '{"a": 1, "a": null}': None,
        '{"A": 1, "b": {"a": 2}}': None,
        '{"b": "' + 'long \\" ' * 50_000 + '", "a": 1.0}': "1.0",
    }
    assert evaluate(spark, parse_json_object("x", ["a"]), expected) == [
        (value,) for value in expected.values()
    ]


def test_parse_json_object_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid_payloads = [
        '{"a": 1.50, "b": [1, {"a": -2e3}], "c": "x\\ny"}',
        ' {"b": true, "a": "\\u00f6: 7"}\n',
        "{}",
    ]
    valid_payloads += ['{"a":{"b":[]}}', '{"a":[1,"x"],"b":2}']
    fuzz_tokens = [
        *"{}[],:\"'\\ \t\n\f0-.ex",
        "null",
        "NaN",
        "//",
        '"a"',
        "{}",
        "\ufeff",
        "",
    ]
    payloads = [
        "",
        "null",
        "1",
        "[]",
        "{},{}",
        "{}]",
        '{},{"_seal":"0"}]',
        "{'a': 1}",
        "{a: 1}",
        "{1: 1}",
    ]
    for _ in range(5000):
        text = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randint(0, 1) :]
            )
        payloads.append(text)

    for text, parsed in zip(
        payloads, evaluate(spark, parse_json_object("x", ["a"]), payloads)
    ):
        expected = parse_strict_json(text)
        assert (parsed is None) == (expected is None), text
        if expected is not None and isinstance(expected.get("a"), str | None):
            assert parsed.a == expected.get("a"), text


def test_parse_finite_number_is_stricter_than_cast(spark):
    texts = [
        "30",
        " -1.5 ",
        "1e2",
        ".5",
        "30d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "",
        "true",
    ]
    assert (
        evaluate(spark, parse_finite_number("x"), texts)
        == [30, -1.5, 100, 0.5] + [None] * 7
    )


def reference_parse_csv_line(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('""",,a \\$\ré', k=rng.randint(1, 9))) for _ in range(5000)
    ]
    lines.append('"' + 'a"", ' * 50_000 + '",b')
    assert evaluate(spark, csv_text.split_fields("x"), lines) == [
        reference_parse_csv_line(line) for line in lines
    ]


def test_split_lines_strips_only_leading_bom_and_line_endings(spark):
    texts = ["", "\ufeff", "\ufeff\r\n\na\r\n \nb\rc\n\ufeffd", "\n\ufeffa", "a\r\r\n"]
    expected = [[], [], ["a", " ", "b\rc", "\ufeffd"], ["\ufeffa"], ["a\r"]]
    assert evaluate(spark, csv_text.split_lines("x"), texts) == expected
    assert evaluate(spark, csv_text.first_line("x"), texts) == [
        lines[0] if lines else None for lines in expected
    ]


def test_infers_narrowest_type(spark):
    expected = {
        "007": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 19: "double",
        "7.0": "double",
    }
    expected |= {
        "1E-3": "double",
        "NaN": "double",
        "nan": "string",
        " 7": "string",
        "41,5": "string",
        "-": "string",
    }
    type_indices = evaluate(spark, csv_text.infer_type_index(F.col("x")), expected)
    assert [csv_text.INFERRED_TYPES[index] for index in type_indices] == list(
        expected.values()
    )
