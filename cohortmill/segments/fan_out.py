"""Batch curation of all saved segments with a single quality gate pass and a single write."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import describe
from cohortmill.functions.dates import PARTITION_KEYS, parse_run_date
from cohortmill.operators.checks import build_quality_report
from cohortmill.operators.sizing import even_files, materialize_summary
from cohortmill.plans.request_log import FILTER_COLUMNS, requested_segment, with_filters
from cohortmill.segments.membership import tag_segments
from cohortmill.sources.snapshots import write_snapshots
from cohortmill.sources.storage import join_path, read_parquet_folder


def segment_root(root: str, segment_id: int) -> str:
    """Return a segment's snapshot root path, which can be published from like any other snapshot root."""
    return join_path(root, f"segment_id={segment_id}")


def curate_segments(
    results: DataFrame,
    degrees: DataFrame,
    saved_segments: DataFrame,
    root: str,
    run_date: str | date,
) -> DataFrame:
    """Write a snapshot for every saved segment that is valid, is non-empty and passes its quality gate.

    Returns one row per saved segment. Its ``status`` is 'written', 'invalid', 'empty' or 'quality_failure', and
    ``row_count`` and ``gender_label`` are computed by reading back the new snapshot.
    """
    snapshot_date = parse_run_date(run_date)
    parsed_segments = materialize_summary(
        with_filters(saved_segments.select("segment_id", "payload"))
    )
    valid_segments = parsed_segments.where("valid").drop("valid")
    # Tagged rows can outnumber the input rows, so rescanning five columns is cheaper than caching.
    report = build_quality_report(
        tag_segments(results, valid_segments),
        requested_segment().gate(),
        by=valid_segments.columns,
    )
    gate_status = materialize_summary(
        report.groupBy("segment_id").agg(F.bool_and("passed").alias("passed"))
    )
    accepted_results = tag_segments(
        results,
        valid_segments.join(gate_status.where("NOT passed"), "segment_id", "left_anti"),
    )
    curated_results = even_files(
        describe(accepted_results.drop(*FILTER_COLUMNS), degrees), "segment_id"
    )
    write_snapshots(
        curated_results.withColumn("run_date", F.lit(snapshot_date)),
        root,
        "run_date",
        outer=["segment_id"],
    )

    snapshot_stats = (
        read_parquet_folder(
            results.sparkSession,
            root,
            "gender string, segment_id bigint, year int, month int, day int",
        )
        .where(F.make_date(*PARTITION_KEYS) == snapshot_date)
        .groupBy("segment_id")
        .agg(F.count("*").alias("stored_rows"), F.min("gender").alias("stored_gender"))
    )
    passed = F.col("passed")
    status = (
        F.when(~F.col("valid"), "invalid")
        .when(passed, "written")
        .when(~passed, "quality_failure")
    )
    return (
        parsed_segments.join(gate_status, "segment_id", "left")
        .join(snapshot_stats, "segment_id", "left")
        .select(
            "segment_id",
            status.otherwise("empty").alias("status"),
            F.when(passed, F.col("stored_rows")).otherwise(0).alias("row_count"),
            F.when(passed, F.col("stored_gender")).alias("gender_label"),
        )
    )
