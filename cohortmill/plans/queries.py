"""End-to-end runs of the daily jobs in a sandbox, against a dataset directory. Each returns the data it wrote."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.assessments import (
    CURATED_SCHEMA,
    DEFAULT_SEGMENT,
    SUMMARY_QUERY,
    assessment_segment,
    describe,
)
from cohortmill.errors import EmptySegmentError, NonRetryableError
from cohortmill.operators import summaries
from cohortmill.operators.compare import reconcile
from cohortmill.operators.segments import select_segment, select_segments
from cohortmill.operators.sizing import even_files
from cohortmill.plans import daily
from cohortmill.plans.curate import curate
from cohortmill.plans.request_log import resolve_requests, resolve_snapshot_paths
from cohortmill.plans.requests import resolve_request
from cohortmill.plans.sandbox import BUCKET_NAME, Sandbox, aborts_logged
from cohortmill.sources.datasets import (
    RESULT_SCHEMA,
    read_dataset,
    read_degrees,
    read_results,
)
from cohortmill.sources.snapshots import read_snapshots, write_snapshots
from cohortmill.sources.storage import create_small_df
from cohortmill.sources.tables import query

RUN_DATE = "2026-01-15"


def default_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the verification query's result for a default run without writing any data."""
    filtered = select_segment(read_results(spark, data_dir), DEFAULT_SEGMENT)
    curated = describe(
        filtered, read_degrees(spark, data_dir), DEFAULT_SEGMENT.value_of("gender")
    )
    return query(spark, SUMMARY_QUERY, results=curated)


def curate_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the default segment from raw CSV files and read its snapshot back."""
    sandbox = Sandbox(spark)
    deployment = sandbox.land(
        read_results(spark, data_dir), read_degrees(spark, data_dir)
    )
    with aborts_logged():
        daily.curate_request(
            spark, deployment, resolve_request({"executionDate": RUN_DATE}, deployment)
        )
    return sandbox.snapshot_rows(RUN_DATE, CURATED_SCHEMA)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two daily snapshots in order. The first creates the table and the second overwrites it."""
    runs = [(RUN_DATE, "f"), ("2026-01-16", "m")]
    sandbox = _build_curated_sandbox(spark, data_dir, runs)
    for run_date, _ in runs:
        sandbox.publish(run_date)
    return sandbox.table_rows(CURATED_SCHEMA)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle the scheduled noon event, which has no overrides, and verify the published table in SQL."""
    sandbox = Sandbox(spark)
    deployment = sandbox.land(
        read_results(spark, data_dir), read_degrees(spark, data_dir)
    )
    with aborts_logged():
        scheduled_event = '{"time": "2026-01-15T12:00:00Z", "detail": {}}'
        daily.run(
            spark,
            deployment,
            scheduled_event,
            now=datetime(2026, 1, 15, 12, tzinfo=UTC),
        )
    return query(spark, SUMMARY_QUERY, results=sandbox.table_rows(CURATED_SCHEMA))


def override_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle a manual request that overrides the segment, date, output prefix and table, and read that table."""
    event = """{
        "filterGender": "m", "filterAgeMin": 25, "filterEducationMin": "4", "filterRawScoreMin": "200",
        "executionDate": "2026-1-5", "curatedPrefix": "curated_men", "tableName": "men_segment",
        "rawBucket": "elsewhere"
    }"""
    sandbox = Sandbox(spark)
    deployment = sandbox.land(
        read_results(spark, data_dir), read_degrees(spark, data_dir)
    )
    with aborts_logged():
        daily.run(spark, deployment, event)
    return sandbox.table_rows(CURATED_SCHEMA, "men_segment")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's report: its parameters, overrides, ignored keys, row counts and output schema."""
    event = """{
        "rawKey": "raw/results.csv", "filterAgeMin": 17, "filterEducationMin": "0", "filterRawScoreMin": "0",
        "filterCountry": "US", "filtergender": "m", "rawBucket": "elsewhere"
    }"""
    deployment = Sandbox(spark).land(
        read_results(spark, data_dir), read_degrees(spark, data_dir), "raw/results.csv"
    )
    try:
        report = daily.run(
            spark,
            deployment,
            event,
            now=datetime(2026, 1, 15, 12, tzinfo=UTC),
            count_raw=True,
        )
    except EmptySegmentError as error:
        report = error.report
    return report.to_frame(spark)


def daily_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate two dates, rerun the first with a different segment, and read all snapshots."""
    sandbox = _build_curated_sandbox(
        spark, data_dir, [(RUN_DATE, "f"), ("2026-01-16", "f"), (RUN_DATE, "m")]
    )
    return read_snapshots(spark, sandbox.root, CURATED_SCHEMA)


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one date, backfill three earlier ones, and summarize each snapshot and the table (the last run's data)."""
    sandbox = Sandbox(spark)
    inputs = read_results(spark, data_dir), read_degrees(spark, data_dir)
    for run_date, score_min in [
        ("2026-01-02", 300),
        ("2025-12-30", 350),
        ("2026-01-01", 250),
        ("2025-12-31", 200),
    ]:
        with aborts_logged():
            event = {"executionDate": run_date, "filterRawScoreMin": score_min}
            daily.run(spark, sandbox.deployment, event, inputs=inputs)

    snapshots = read_snapshots(spark, sandbox.root, CURATED_SCHEMA)
    combined = snapshots.select(
        F.col("run_date").cast("string").alias("store"), "raw_score"
    ).unionByName(
        sandbox.table_rows(CURATED_SCHEMA).select(
            F.lit("table").alias("store"), "raw_score"
        )
    )
    return combined.groupBy("store").agg(
        F.count("*").alias("row_count"), F.min("raw_score").alias("min_raw_score")
    )


def aborted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one valid request, then four that should abort, and count the snapshot and table rows after each."""
    scenarios = [
        ({}, False),
        ({"executionDate": "2026-02-30"}, False),
        ({"filterAgeMin": "forty"}, False),
        ({"filterCountry": "QQ"}, False),
        ({"filterRawScoreMin": 200}, True),
    ]
    sandbox = Sandbox(spark)
    inputs = read_results(spark, data_dir), read_degrees(spark, data_dir)
    outcomes = []
    for run_no, (overrides, require_description) in enumerate(scenarios, 1):
        event = {"executionDate": RUN_DATE, **overrides}
        try:
            daily.run(
                spark,
                sandbox.deployment,
                event,
                inputs=inputs,
                require_description=require_description,
            )
            status = "succeeded"
        except NonRetryableError as error:
            status = error.status
        snapshot = sandbox.snapshot_rows(RUN_DATE, CURATED_SCHEMA)
        table = sandbox.table_rows(CURATED_SCHEMA)
        outcomes.append((run_no, status, snapshot.count(), table.count()))
    return create_small_df(
        spark,
        outcomes,
        "run_no int, status string, snapshot_rows bigint, table_rows bigint",
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage of a default run, from the raw input to the published table."""
    sandbox = Sandbox(spark)
    results = read_results(spark, data_dir)
    intermediate_counts = {"filtered": 0, "joined": 0}
    with aborts_logged():
        curated = curate(
            results,
            read_degrees(spark, data_dir),
            DEFAULT_SEGMENT,
            sandbox.root,
            RUN_DATE,
        )
        intermediate_counts = {
            "filtered": curated.filtered_rows,
            "joined": curated.joined_rows,
        }
        sandbox.publish(RUN_DATE)
    stage_dfs = {
        "raw": results,
        "snapshot": sandbox.snapshot_rows(RUN_DATE, CURATED_SCHEMA),
        "published": sandbox.table_rows(CURATED_SCHEMA),
    }
    intermediate_counts_df = create_small_df(
        spark, list(intermediate_counts.items()), "stage string, row_count bigint"
    )
    return summaries.count_rows_by_stage(stage_dfs).unionByName(intermediate_counts_df)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three snapshots, publish the middle one, and reconcile the table against each of them row by row."""
    segments = {
        "2026-01-14": assessment_segment(gender="m"),
        RUN_DATE: DEFAULT_SEGMENT,
        "2026-01-16": assessment_segment(score_min=250),
    }
    sandbox = Sandbox(spark)
    segmented = select_segments(read_results(spark, data_dir), segments, "run_date")
    write_snapshots(
        even_files(segmented.withColumn("run_date", F.to_date("run_date"))),
        sandbox.root,
        "run_date",
    )
    sandbox.publish(RUN_DATE)

    snapshots = {
        run_date: sandbox.snapshot_rows(run_date, RESULT_SCHEMA)
        for run_date in segments
    }
    return (
        reconcile(sandbox.table_rows(RESULT_SCHEMA), snapshots)
        .withColumn("source", F.to_date("source"))
        .withColumnsRenamed({"source": "run_date", "source_rows": "snapshot_rows"})
    )


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the parameters of every logged run for a deployment whose bucket is 'data-bucket'."""
    return resolve_requests(
        read_dataset(spark, data_dir, "run_requests"), bucket=BUCKET_NAME
    )


def date_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run date and snapshot partition path of every parseable request in the log."""
    return resolve_snapshot_paths(read_dataset(spark, data_dir, "run_requests"))


def _build_curated_sandbox(
    spark: SparkSession, data_dir: str, runs: list[tuple[str, str]]
) -> Sandbox:
    """Create a sandbox and curate the default segment for each (run date, gender) pair, in order."""
    sandbox = Sandbox(spark)
    results = read_results(spark, data_dir)
    degrees = read_degrees(spark, data_dir)
    for run_date, gender in runs:
        with aborts_logged():
            curate(results, degrees, assessment_segment(gender), sandbox.root, run_date)
    return sandbox
