"""Correction and history queries over a dataset directory. All writes go to a sandbox."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.assessments import CURATED_SCHEMA, DEFAULT_SEGMENT, RESULT_CHANGES
from cohortmill.functions.dates import dated_folder, day_start
from cohortmill.functions.predicates import is_true
from cohortmill.history import corrections
from cohortmill.history.archive import archive_delivery, read_archive
from cohortmill.history.erasure import Withdrawals, erase
from cohortmill.history.profiles import build_profile_history
from cohortmill.history.retention import load_archive_table, maintain_archive
from cohortmill.operators.compare import diff_rows
from cohortmill.operators.segments import select_segment
from cohortmill.operators.sizing import even_files, materialize
from cohortmill.plans.curate import curate
from cohortmill.plans.sandbox import Sandbox, aborts_logged
from cohortmill.sources.datasets import (
    RESULT_SCHEMA,
    read_changes,
    read_degrees,
    read_results,
)
from cohortmill.sources.snapshots import read_snapshots, write_snapshot, write_snapshots
from cohortmill.sources.tables import read_table


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all results into a table, merge the change feed into it, and read it back."""
    table = Sandbox(spark).load_keyed_table(
        read_results(spark, data_dir), RESULT_CHANGES.key
    )
    corrections.merge_changes(table.name, read_changes(spark, data_dir))
    return table.rows()


def segment_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default segment, refresh it incrementally from the change feed, and read it back."""
    sandbox = Sandbox(spark)
    degrees = read_degrees(spark, data_dir)
    with aborts_logged():
        curate(
            read_results(spark, data_dir),
            degrees,
            DEFAULT_SEGMENT,
            sandbox.root,
            "2026-01-15",
        )
    table = sandbox.load_keyed_table(
        sandbox.snapshot_rows("2026-01-15", CURATED_SCHEMA), RESULT_CHANGES.key
    )
    corrections.refresh_segment(
        table.name, read_changes(spark, data_dir), degrees, DEFAULT_SEGMENT
    )
    return table.rows()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the default segment before and after corrections, and return the rows that differ."""
    sandbox = Sandbox(spark)
    old_date = "2026-01-15"
    new_date = "2026-01-16"
    write_snapshot(
        even_files(select_segment(read_results(spark, data_dir), DEFAULT_SEGMENT)),
        sandbox.root,
        old_date,
    )
    old = sandbox.snapshot_rows(old_date, RESULT_SCHEMA)
    # Changes carry full rows, so the new segment can be derived from the old one without reading the raw results.
    changes = RESULT_CHANGES.within(
        read_changes(spark, data_dir), DEFAULT_SEGMENT.matches()
    )
    corrected = RESULT_CHANGES.apply(old, materialize(RESULT_CHANGES.latest(changes)))
    write_snapshot(even_files(corrected), sandbox.root, new_date)
    new = sandbox.snapshot_rows(new_date, RESULT_SCHEMA)
    return diff_rows(
        old,
        new,
        ["result_id", "user_id", "subtest_id", "age", "education_level", "raw_score"],
    )


def point_in_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time snapshots of the default segment for four month-start dates, and read them back."""
    run_dates = ["2025-12-01", "2026-01-01", "2026-02-01", "2026-03-01"]
    results = read_results(spark, data_dir)
    changes = read_changes(spark, data_dir)
    root = Sandbox(spark).root
    snapshots = corrections.segment_as_of(results, changes, DEFAULT_SEGMENT, run_dates)
    write_snapshots(even_files(snapshots, "run_date"), root, "run_date")
    return read_snapshots(spark, root, RESULT_SCHEMA)


def dated_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive results received before February, then the rest, replay the second load, and count rows per day."""
    root = Sandbox(spark).path("archive")
    results = read_results(spark, data_dir)
    before_cutoff = is_true(F.col("received_at") < day_start(date(2026, 2, 1)))
    for load_id, batch_filter in [
        (1, before_cutoff),
        (2, ~before_cutoff),
        (2, ~before_cutoff),
    ]:
        archive_delivery(results.where(batch_filter), load_id, root)
    by_day = read_archive(spark, root).groupBy("test_day")
    counts = by_day.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("load_id") == 2).alias("second_load_rows"),
    )
    return counts.select(
        dated_folder("test_day").alias("folder"), "row_count", "second_load_rows"
    )


def archive_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive dated results in per-delivery files, then apply 90-day retention as of 2026-03-01 and compact."""
    dated = read_results(spark, data_dir).where(F.col("taken_at").isNotNull())
    archive = _create_archive_table(Sandbox(spark), dated, by_delivery=True)
    return maintain_archive(
        spark, archive, today="2026-03-01", retention_days=90
    ).report


def respondent_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all results, publish the default segment, erase withdrawn respondents from both, and read both back."""
    sandbox = Sandbox(spark)
    results = read_results(spark, data_dir)
    tables = {
        "archive": _create_archive_table(sandbox, results),
        "table": sandbox.load_table(
            even_files(select_segment(results, DEFAULT_SEGMENT))
        ),
    }
    withdrawals = Withdrawals.find(read_changes(spark, data_dir), results)
    remaining = []
    for store, table in tables.items():
        erase(table, withdrawals)
        remaining.append(
            read_table(spark, table).select(
                F.lit(store).alias("store"), *results.columns
            )
        )
    return reduce(DataFrame.unionByName, remaining)


def respondent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profile history, which explains why respondents move between segments."""
    return build_profile_history(read_results(spark, data_dir))


def _create_archive_table(
    sandbox: Sandbox, results: DataFrame, by_delivery: bool = False
) -> str:
    table = f"{sandbox.database}.archive"
    load_archive_table(results, table, sandbox.path("archive"), by_delivery)
    return table
