"""Streaming jobs for incoming results and their corrections. None of them drops late data."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.assessments import RESULT_CHANGES, describe, summarize_results
from cohortmill.errors import EmptySegmentError
from cohortmill.functions.columns import row_digest
from cohortmill.operators.changes import ChangeFeed, filter_newer_records
from cohortmill.operators.checks import enforce_checks
from cohortmill.operators.segments import Segment, select_segment
from cohortmill.operators.sizing import cached, even_files, materialized
from cohortmill.segments.membership import tag_segments
from cohortmill.sources.keyed_tables import KeyedTable
from cohortmill.sources.tables import ensure_table, overwrite_table
from cohortmill.streaming.runtime import StreamRunner, write_batch


def start_curation_stream(
    runner: StreamRunner,
    results: DataFrame,
    degrees: DataFrame,
    segment: Segment,
    root: str,
) -> list[StreamingQuery]:
    """Validate and curate the segment's rows in each batch, then append them partitioned by ``arrival_date``."""

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            try:
                enforce_checks(batch_df, segment.gate())
            except EmptySegmentError:
                return
            curated_df = describe(batch_df, degrees, segment.value_of("gender"))
            output_df = curated_df.withColumn(
                "arrival_date", F.col("received_at").cast("date")
            )
            write_batch(
                even_files(output_df, "arrival_date"), root, batch_id, "arrival_date"
            )

    return [
        runner.for_each_batch("curate", select_segment(results, segment), curate_batch)
    ]


def start_dedup_stream(
    runner: StreamRunner, df: DataFrame, root: str
) -> list[StreamingQuery]:
    """Append each distinct row once, no matter how far apart its duplicates arrive.

    The state stores a 32-byte digest per distinct row, regardless of row width. Each Arrow batch is deduplicated
    before the shuffle, so a heavily duplicated row does not cause partition skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))

    hashed_df = df.withColumn("_digest", row_digest(df.schema))
    deduplicated_df = (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    return [
        runner.for_each_batch(
            "distinct",
            deduplicated_df,
            lambda batch_df, batch_id: write_batch(batch_df, root, batch_id),
        )
    ]


def start_summary_stream(
    runner: StreamRunner,
    results: DataFrame,
    segments: DataFrame,
    table: str,
    location: str,
) -> list[StreamingQuery]:
    """Overwrite a catalog table with every segment's running row count and minimum values after each batch."""
    spark = results.sparkSession
    summary_df = summarize_results(tag_segments(results, segments), ["segment_id"])
    ensure_table(spark, table, summary_df.schema, location)
    return [
        runner.into_table(
            "summary",
            summary_df,
            table,
            lambda batch_df, _: overwrite_table(batch_df, table),
            "complete",
        )
    ]


def start_merge_stream(
    runner: StreamRunner,
    changes: DataFrame,
    table: KeyedTable,
    feed: ChangeFeed = RESULT_CHANGES,
) -> list[StreamingQuery]:
    """Merge each batch of changes into a table. They are visible through the catalog as soon as the batch completes.

    A companion table, ``<name>_versions``, tracks the version of each key's latest change, including deletes, so a
    late-arriving older change cannot overwrite a newer one. It is merged last, so an interrupted batch can be
    safely retried.
    """
    key_version_cols = [feed.key, *feed.version]
    versions_name = f"{table.name}_versions"
    versions_layout = (
        f"{table.files.root}_versions",
        feed.key,
        table.partition_rule,
        table.buckets,
    )
    KeyedTable.ensure(
        changes.sparkSession,
        versions_name,
        changes.select(key_version_cols).schema,
        *versions_layout,
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        target_table, versions_table = (
            KeyedTable.find(batch_df.sparkSession, name)
            for name in (table.name, versions_name)
        )
        with materialized(
            filter_newer_records(
                feed.latest(batch_df),
                versions_table.rows(near=batch_df),
                feed.key,
                feed.version,
            )
        ) as newer_changes:
            target_table.merge(
                newer_changes, feed.new_rows(newer_changes, target_table.rows().columns)
            )
            versions_table.merge(newer_changes, newer_changes.select(key_version_cols))

    return [runner.into_table("corrections", changes, table.name, merge_batch)]
