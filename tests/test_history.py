"""Tests for idempotency and failure safety of merges and archive loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortmill.assessments import DEFAULT_SEGMENT, describe
from cohortmill.history.archive import archive_delivery, read_archive, read_undated
from cohortmill.history.corrections import merge_changes, refresh_segment
from cohortmill.plans.sandbox import Sandbox
from cohortmill.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import SEGMENT_MEMBER_ROW, NOON


@pytest.fixture
def changes(spark):
    overrides = [
        {"raw_score": 500.0},
        {"result_id": 2, "raw_score": 1.0},
        {"result_id": 3, "change_type": "delete"},
    ]
    overrides.append({"result_id": 9})
    defaults = {**SEGMENT_MEMBER_ROW, "change_type": "upsert", "changed_at": NOON}
    rows = [
        {**defaults, "change_id": change_id, **values}
        for change_id, values in enumerate(overrides)
    ]
    return made_up.make_df(spark, "assessment_changes", rows)


@pytest.fixture(params=["plain", "keyed"])
def load_table(spark, request):
    sandbox = Sandbox(spark)
    if request.param == "plain":
        return sandbox.load_table
    return lambda df: sandbox.load_keyed_table(df, "result_id").name


def scores(spark, table):
    return read_table(spark, table).select("result_id", "raw_score").collect()


def test_merge_is_failure_safe_and_idempotent(spark, changes, load_table):
    table = load_table(made_up.results(spark, {}, {}, {}, {}))
    with pytest.raises(Exception, match="stopped on purpose"):
        merge_changes(
            table,
            changes.withColumn(
                "remarks", F.raise_error("stopped on purpose").cast("string")
            ),
        )
    assert_same_rows(
        scores(spark, table), [(result_id, 400.0) for result_id in (1, 2, 3, 4)]
    )
    for _ in range(2):
        merge_changes(table, changes)
        assert_same_rows(
            scores(spark, table), [(1, 500.0), (2, 1.0), (4, 400.0), (9, 400.0)]
        )


def test_refresh_segment_applies_inserts_updates_and_deletes_idempotently(
    spark, changes, load_table
):
    degrees_df = made_up.make_degrees_df(spark)
    table = load_table(
        describe(made_up.results(spark, {}, {}, {}, {}), degrees_df, "f")
    )
    for batch_df in (changes, changes, changes.where("change_type = 'delete'")):
        refresh_segment(table, batch_df, degrees_df, DEFAULT_SEGMENT)
        assert_same_rows(scores(spark, table), [(1, 500.0), (4, 400.0), (9, 400.0)])


def test_late_arriving_rows_are_archived_by_event_date_without_rewriting_files(
    spark, tmp_path
):
    root = str(tmp_path)
    december = datetime(2025, 12, 1)
    archive_delivery(made_up.results(spark, {}, {"taken_at": december}), 1, root)
    initial_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        archive_delivery(made_up.results(spark, {}, {"taken_at": None}), 2, root)
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        read_archive(spark, root).select("test_day", "load_id").collect(),
        [(december.date(), 1), (NOON.date(), 1), (NOON.date(), 2)],
    )
    assert read_undated(spark, root).select("result_id", "load_id").collect() == [
        (2, 2)
    ]
