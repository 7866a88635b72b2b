"""Tests for file, snapshot and table I/O, covering round trips and the state after failed or rejected writes."""

import os
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortmill.errors import EmptySnapshotError, ReconciliationError, SchemaChangeError
from cohortmill.plans.sandbox import Sandbox
from cohortmill.sources import tables
from cohortmill.sources.csv_files import read_csv, write_csv
from cohortmill.sources.file_tables import FileTable
from cohortmill.sources.snapshots import read_snapshot, read_snapshots, write_snapshot
from cohortmill.sources.storage import (
    CHECKPOINT_DIR,
    delete_owned_folder,
    exists,
    make_owned_folder,
    create_small_df,
    create_scratch_folder,
    scratch_scope,
)
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture
def sandbox(spark):
    return Sandbox(spark)


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).select(
        F.when(F.col("id") < 90, F.col("id"))
        .otherwise(F.raise_error("stopped on purpose"))
        .alias("id")
    )


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    "remark", [' a, "b" \\', "休憩 🙂", "NA", "one\ntwo\r\nthree\r"]
)
def test_csv_round_trip(spark, tmp_path, remark):
    edge_case = {
        "remarks": remark,
        "age": made_up.NAN,
        "raw_score": 0.1 + 0.2,
        "taken_at": datetime(2026, 1, 1, 0, 0, 0, 1),
    }
    df = made_up.results(spark, edge_case, dict.fromkeys(made_up.SEGMENT_MEMBER_ROW))
    path = str(tmp_path / "raw")
    options = write_csv(df, path)
    assert bool(options) == ("\n" in remark)
    stored_df = read_csv(spark, path, df.schema, **options)
    assert_same_rows(stored_df.collect(), df.collect())
    assert_same_rows(stored_df.select("remarks").collect(), [(remark,), (None,)])


def test_csv_types_are_inferred(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("code,age,score,country\n007,31.5,NA,US\n8,,12,\n")
    df = read_csv(spark, str(path))
    assert df.dtypes == [
        ("code", "int"),
        ("age", "double"),
        ("score", "string"),
        ("country", "string"),
    ]
    assert read_csv(spark, str(path), nullValue="NA").collect() == [
        (7, 31.5, None, "US"),
        (8, None, 12, None),
    ]


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text("score,age\n400,31\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(path), "age int, score int").collect()


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    root = str(tmp_path)
    for run_date, row_id in [("2026-01-05", 1), ("2026-01-06", 2), ("2026-1-5", 3)]:
        write_snapshot(spark.range(row_id, row_id + 1), root, run_date)
    assert (tmp_path / "year=2026" / "month=01" / "day=05").is_dir()
    assert read_snapshot(spark, root, date(2026, 1, 5)).collect() == [(3,)]
    assert_same_rows(
        read_snapshots(spark, root, "id bigint").collect(),
        [(date(2026, 1, 5), 3), (date(2026, 1, 6), 2)],
    )


def test_failed_snapshot_write_preserves_existing_rows(spark, sandbox):
    write_snapshot(spark.range(2), sandbox.root, "2026-01-05")
    with pytest.raises(Exception, match="stopped on purpose"):
        write_snapshot(make_failing_df(spark), sandbox.root, "2026-01-05")
    assert ids(read_snapshots(spark, sandbox.root, "id bigint")) == [0, 1]


def test_snapshot_rejects_partition_column_name_collisions(spark, sandbox):
    with pytest.raises(SchemaChangeError):
        write_snapshot(spark.range(1).toDF("Month"), sandbox.root, "2026-01-05")
    with pytest.raises(EmptySnapshotError):
        read_snapshot(spark, sandbox.root, "2026-01-05")


def test_failed_table_load_preserves_existing_rows(spark, sandbox):
    table = sandbox.load_table(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        tables.overwrite_table(
            make_failing_df(spark).withColumn("extra", F.lit(1)), table, evolve=True
        )
    assert tables.read_table(spark, table).columns == ["id"]
    assert ids(tables.read_table(spark, table)) == [0, 1]


def test_initial_load_with_row_count_mismatch_is_not_committed(spark, sandbox):
    tables.ensure_table(spark, sandbox.table, spark.range(1).schema, sandbox.location)
    with pytest.raises(ReconciliationError):
        tables.overwrite_table(spark.range(3), sandbox.table, expected_rows=4)
    spark.catalog.refreshTable(sandbox.table)
    assert tables.read_table(spark, sandbox.table).isEmpty()


def test_existing_reader_sees_previous_version_after_overwrite(spark, sandbox):
    table = sandbox.load_table(spark.range(2))
    original_df = tables.read_table(spark, table)
    tables.overwrite_table(original_df.select((F.col("id") + 10).alias("id")), table)
    assert (ids(original_df), ids(tables.read_table(spark, table))) == (
        [0, 1],
        [10, 11],
    )


def test_columns_resolve_by_name_and_schema_evolution_is_opt_in(spark, sandbox):
    table = sandbox.load_table(create_small_df(spark, [(1, 2)], "a bigint, b bigint"))
    tables.overwrite_table(create_small_df(spark, [(4, 3)], "B int, a bigint"), table)
    for schema, evolve in [
        ("a bigint, c bigint", False),
        ("a double, b bigint", True),
        ("a bigint", False),
    ]:
        with pytest.raises(SchemaChangeError):
            tables.overwrite_table(
                create_small_df(spark, [(5, 6)], schema), table, evolve
            )
    assert tables.read_table(spark, table).collect() == [(3, 4)]

    tables.overwrite_table(
        create_small_df(spark, [("x", 7)], "c string, b bigint"), table, evolve=True
    )
    assert tables.read_table(spark, table).first().asDict() == {
        "a": None,
        "b": 7,
        "c": "x",
    }


@pytest.mark.parametrize("provider", ["parquet", "orc"])
def test_table_supports_complex_types_and_special_characters(spark, sandbox, provider):
    schema = "`odd.name` decimal(20,2), nested struct<Inner: array<double>>, refs map<string,bigint>"
    df = create_small_df(
        spark,
        [(Decimal("1.50"), {"Inner": [None, made_up.NAN]}, [("user", None)])],
        schema,
    )
    location = sandbox.path("it's 100% é")
    properties = {"owner's note": "back\\slash'"}
    tables.ensure_table(spark, sandbox.table, df.schema, location, provider, properties)
    tables.overwrite_table(df, sandbox.table, expected_rows=1)
    stored_df = tables.read_table(spark, sandbox.table)
    assert stored_df.schema == df.schema
    assert_same_rows(stored_df.collect(), df.collect())
    assert (
        properties.items()
        <= dict(tables.table_properties(spark, sandbox.table).collect()).items()
    )


def test_table_supports_relative_location(spark, sandbox, tmp_path):
    tables.ensure_table(
        spark, sandbox.table, spark.range(1).schema, os.path.relpath(tmp_path)
    )
    tables.overwrite_table(spark.range(2), sandbox.table)
    assert ids(tables.read_table(spark, sandbox.table)) == [0, 1]


@pytest.mark.parametrize(
    "staged_formats", [["parquet"], []], ids=["staged", "in place"]
)
def test_externally_created_table_resolves_columns_by_name(
    spark, sandbox, monkeypatch, staged_formats
):
    monkeypatch.setattr("cohortmill.sources.file_tables.FILE_FORMATS", staged_formats)
    spark.sql(f"CREATE TABLE {sandbox.table} USING parquet AS SELECT 1 AS a, 2 AS b")
    tables.overwrite_table(
        create_small_df(spark, [(5, 4, 3)], "c int, b int, a int"),
        sandbox.table,
        True,
        expected_rows=1,
    )
    assert tables.read_table(spark, sandbox.table).collect() == [(3, 4, 5)]


@pytest.mark.parametrize(
    "layout",
    [
        "USING parquet",
        "USING csv OPTIONS (sep '|', header 'true')",
        "USING parquet PARTITIONED BY (part)",
        "USING orc CLUSTERED BY (id) SORTED BY (id) INTO 3 BUCKETS",
    ],
)
def test_externally_created_table_recovers_from_failed_load(spark, sandbox, layout):
    spark.sql(
        f"CREATE TABLE {sandbox.table} {layout} AS SELECT id, string(id % 2) AS part FROM range(3)"
    )
    failing_df = make_failing_df(spark).withColumns(
        {"part": F.lit("0"), "extra": F.lit(1)}
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        tables.overwrite_table(failing_df, sandbox.table, evolve=True)
    spark.catalog.refreshTable(sandbox.table)
    assert_same_rows(
        tables.read_table(spark, sandbox.table).collect(),
        [(0, "0"), (1, "1"), (2, "0")],
    )

    rows = [(7, "1"), (8, "it's a/b=c"), (9, None)]
    tables.overwrite_table(
        create_small_df(spark, rows, "id bigint, part string"),
        sandbox.table,
        expected_rows=3,
    )
    assert_same_rows(tables.read_table(spark, sandbox.table).collect(), rows)
    assert tables.read_table(spark, sandbox.table).where("id = 8").count() == 1


def test_expires_only_superseded_loads_owned_by_this_application(
    spark, sandbox, tmp_path
):
    unowned_dir = tmp_path / "load-20200101T000000-0123abcd"
    unowned_dir.mkdir()
    tables.ensure_table(spark, sandbox.table, spark.range(1).schema, str(tmp_path))
    for row_count in range(1, 6):
        tables.overwrite_table(spark.range(row_count), sandbox.table)
    assert unowned_dir.exists() and len(list(tmp_path.iterdir())) == 4
    assert FileTable.find(spark, sandbox.table).superseded_loads() == [
        f"file:{unowned_dir}"
    ]
    assert ids(tables.read_table(spark, sandbox.table)) == [0, 1, 2, 3, 4]


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_its_temporary_folders(spark, tmp_path):
    with scratch_scope(spark):
        temp_dir = create_scratch_folder(spark, "test")
        persistent_dir = create_scratch_folder(spark, "test", lasting=True)
    delete_owned_folder(spark, make_owned_folder(spark, str(tmp_path)))
    assert [
        exists(spark, path) for path in (temp_dir, persistent_dir, str(tmp_path))
    ] == [False, True, True]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
