"""Check that retention, compaction and erasure preserve other rows, resume after failure and delete only owned files."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cohortmill.errors import ReconciliationError
from cohortmill.history.erasure import Withdrawals, erase
from cohortmill.history.retention import load_archive_table, maintain_archive
from cohortmill.plans.sandbox import Sandbox
from cohortmill.sources import storage
from cohortmill.sources.file_tables import FileTable, StagedLoad
from cohortmill.sources.tables import ensure_table, overwrite_table
from tests import made_up
from tests.made_up import NOON

EXPIRED = "year=2025/month=11/day=30"
CROWDED = "year=2025/month=12/day=01"
TIDY = "year=2027/month=01/day=02"

# Synthetic results as (result_id, user_id, taken_at). Each row is received on a different day.
RESULTS = [
    (1, 10, datetime(2025, 11, 30, 23, 59)),
    (2, 10, datetime(2025, 12, 1)),
    *[(3, 30, datetime(2025, 12, 1))] * 3,
    (4, None, datetime(2027, 1, 2)),
    (5, None, None),
    (6, 60, None),
]


@pytest.fixture
def results(spark):
    rows = [
        {
            "result_id": result_id,
            "user_id": user_id,
            "taken_at": taken_at,
            "received_at": NOON + timedelta(day_offset),
        }
        for day_offset, (result_id, user_id, taken_at) in enumerate(RESULTS)
    ]
    return made_up.results(spark, *rows)


@pytest.fixture
def withdrawals(spark, results):
    changes = [
        (1, "delete"),
        (5, "delete"),
        (3, "delete"),
        (3, "upsert"),
        (99, "delete"),
    ]
    rows = [
        {
            "change_id": change_id,
            "changed_at": NOON,
            "result_id": result_id,
            "change_type": change_type,
        }
        for change_id, (result_id, change_type) in enumerate(changes)
    ]
    return Withdrawals.find(made_up.make_df(spark, "assessment_changes", rows), results)


@pytest.fixture
def location(tmp_path):
    return tmp_path / "stored results"


@pytest.fixture
def table(spark):
    return Sandbox(spark).table


@pytest.fixture
def archive(results, table, location):
    load_archive_table(results, table, str(location), by_delivery=True)
    return table


def read_table_ids(spark, table):
    return sorted(row.result_id for row in spark.table(table).collect())


def read_ids_on_disk(location):
    files = map(pq.ParquetFile, location.rglob("*.parquet"))
    return sorted(
        result_id
        for file in files
        for result_id in file.read()["result_id"].to_pylist()
    )


def fail_after_one_partition(monkeypatch, job):
    original_switch_to = FileTable.switch_to

    def switch_then_fail(file_table, load, replaced):
        partitions = [min(load.partitions)]
        original_switch_to(file_table, StagedLoad(load.folder, partitions), partitions)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(FileTable, "switch_to", switch_then_fail)
        job()


def test_maintenance_expires_and_compacts_only_eligible_partitions(
    spark, archive, location
):
    untouched_files = set(location.glob(f"*/{TIDY}/*.parquet"))
    outcome = maintain_archive(spark, archive, "2026-03-01", 90, rows_per_file=3)
    report = {partition: stats for partition, *stats in outcome.report.collect()}
    assert (report[EXPIRED], report[TIDY]) == (
        ["expired", 1, 0, 1, 0],
        ["kept", 1, 1, 1, 1],
    )
    assert report[CROWDED] in (["kept", 4, 4, 4, 1], ["kept", 4, 4, 4, 2])
    assert (
        read_table_ids(spark, archive)
        == read_ids_on_disk(location)
        == [2, 3, 3, 3, 4, 5, 6]
    )
    assert not outcome.leftovers and not list(location.glob(f"*/{EXPIRED}"))
    paths = set(location.rglob("*"))
    assert untouched_files and untouched_files <= paths
    maintain_archive(spark, archive, "2026-03-01", 90, rows_per_file=3)
    assert set(location.rglob("*")) == paths


def test_interrupted_maintenance_preserves_rows_and_completes_on_retry(
    spark, archive, location, monkeypatch
):
    fail_after_one_partition(
        monkeypatch, lambda: maintain_archive(spark, archive, "2026-03-01", 90)
    )
    assert read_table_ids(spark, archive) == [1, 2, 3, 3, 3, 4, 5, 6]
    maintain_archive(spark, archive, "2026-03-01", 90)
    assert (
        read_table_ids(spark, archive)
        == read_ids_on_disk(location)
        == [2, 3, 3, 3, 4, 5, 6]
    )


def test_files_from_previous_application_are_reported_but_not_deleted(
    spark, archive, location, monkeypatch
):
    monkeypatch.setattr(storage, "_own_folders", set())
    (load_dir,), paths = location.iterdir(), set(location.rglob("*"))
    dated_path, null_path = maintain_archive(spark, archive, "2026-03-01", 90).leftovers
    assert dated_path.endswith(f"{load_dir}/year=2025") and null_path.endswith(
        f"{load_dir}/year=__HIVE_DEFAULT_PARTITION__"
    )
    assert paths <= set(location.rglob("*"))
    assert read_table_ids(spark, archive) == [2, 3, 3, 3, 4, 5, 6]


def test_rewrite_with_missing_rows_is_not_committed(spark, archive):
    file_table = FileTable.require(spark, archive)
    with pytest.raises(ReconciliationError, match=CROWDED):
        file_table.rewrite(
            file_table.rows([CROWDED]).where("result_id = 3"), {CROWDED: 4}
        )
    assert read_table_ids(spark, archive) == [1, 2, 3, 3, 3, 4, 5, 6]


def test_erasure_removes_all_copies_and_skips_unaffected_partitions(
    spark, archive, location, withdrawals, either_size
):
    untouched_files = set(location.glob(f"*/{TIDY}/*.parquet"))
    outcome = erase(archive, withdrawals)
    assert (
        outcome.is_complete
        and list(outcome.erased_rows.values()) == [1, 1, 1]
        and TIDY not in outcome.erased_rows
    )
    assert (
        read_table_ids(spark, archive) == read_ids_on_disk(location) == [3, 3, 3, 4, 6]
    )
    paths = set(location.rglob("*"))
    assert untouched_files and untouched_files <= paths
    assert (
        erase(archive, withdrawals).erased_rows == {}
        and set(location.rglob("*")) == paths
    )


def test_interrupted_erasure_completes_on_retry(
    spark, archive, location, withdrawals, monkeypatch
):
    fail_after_one_partition(monkeypatch, lambda: erase(archive, withdrawals))
    assert read_table_ids(spark, archive) == [1, 3, 3, 3, 4, 5, 6]
    assert erase(archive, withdrawals).is_complete
    assert (
        read_table_ids(spark, archive) == read_ids_on_disk(location) == [3, 3, 3, 4, 6]
    )


def test_erasure_can_empty_table_and_purges_superseded_loads(
    spark, table, location, results, withdrawals
):
    ensure_table(spark, table, results.schema, str(location))
    overwrite_table(results, table)
    overwrite_table(results.where("user_id = 10"), table)
    assert erase(table, withdrawals).erased_rows == {"": 2}
    assert read_table_ids(spark, table) == read_ids_on_disk(location) == []


@pytest.mark.parametrize("partition_by", [[], ["user_id"]])
def test_erasure_reports_leftover_files_of_externally_created_table(
    spark, table, results, withdrawals, partition_by
):
    results.write.partitionBy(*partition_by).saveAsTable(table)
    original_files = spark.table(table).inputFiles()
    outcome = erase(table, withdrawals)
    assert read_table_ids(spark, table) == [3, 3, 3, 4, 6] and not outcome.is_complete
    leftover_paths = tuple(
        storage.qualify_path(spark, path) for path in outcome.leftovers
    )
    active_files = spark.table(table).inputFiles()
    for file in {*original_files, *active_files}:
        assert storage.exists(spark, file)
        assert storage.qualify_path(spark, file).startswith(leftover_paths) == (
            file not in active_files
        )
