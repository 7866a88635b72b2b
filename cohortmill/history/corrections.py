"""Applying corrections, withdrawals and late additions to stored results and segments."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import RESULT_CHANGES, describe
from cohortmill.errors import EmptySegmentError
from cohortmill.functions.dates import day_start, parse_run_date
from cohortmill.functions.predicates import is_true
from cohortmill.operators.changes import ChangeFeed, get_latest_records
from cohortmill.operators.checks import enforce_checks
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.segments import Segment, select_segment
from cohortmill.operators.sizing import materialize, materialized
from cohortmill.sources.keyed_tables import KeyedTable
from cohortmill.sources.tables import read_table, overwrite_table


def merge_changes(
    table: str, changes: DataFrame, feed: ChangeFeed = RESULT_CHANGES
) -> None:
    """Merge the latest change per key into a table. Readers see the old rows until the write completes.

    For a ``KeyedTable``, only affected partitions are rewritten; other tables are fully overwritten. The merge is
    idempotent. The table does not store row versions, so a later call overrides an earlier one; for an
    out-of-order feed, use ``streaming.results.start_merge_stream``.
    """
    with materialized(feed.latest(changes)) as latest:
        _replace_keys(
            table, feed, latest, feed.new_rows(latest, _common_columns(table, changes))
        )


def refresh_segment(
    table: str, changes: DataFrame, degrees: DataFrame, segment: Segment
) -> None:
    """Incrementally refresh a published segment from the change feed, without reading the raw results.

    Each changed result is deleted, then curated and reinserted if its new values match the segment.
    """
    with materialized(
        RESULT_CHANGES.latest(RESULT_CHANGES.within(changes, segment.matches()))
    ) as latest:
        upserts = RESULT_CHANGES.new_rows(latest, _common_columns(table, changes))
        with suppress(EmptySegmentError):
            enforce_checks(upserts, segment.gate())
        _replace_keys(
            table,
            RESULT_CHANGES,
            latest,
            describe(upserts, degrees, segment.value_of("gender")),
        )


def _common_columns(table: str, changes: DataFrame) -> list[str]:
    return [
        name
        for name in read_table(changes.sparkSession, table).columns
        if name in changes.columns
    ]


def _replace_keys(
    table: str, feed: ChangeFeed, latest: DataFrame, upserts: DataFrame
) -> None:
    if keyed_table := KeyedTable.find(latest.sparkSession, table):
        keyed_table.merge(latest, upserts)
    else:
        overwrite_table(
            feed.untouched(read_table(latest.sparkSession, table), latest).unionByName(
                upserts
            ),
            table,
        )


def segment_as_of(
    results: DataFrame,
    changes: DataFrame,
    segment: Segment,
    run_dates: Sequence[str | date],
) -> DataFrame:
    """Return the segment as of the start of each ``run_date``, using only results and changes received before then.

    All dates share one scan of the results.
    """
    exploded_dates = F.explode(
        F.lit(sorted(set(map(parse_run_date, run_dates))))
    ).alias("run_date")
    received_before_run = F.col("received_at") < day_start("run_date")

    first_changes = materialize(
        changes.groupBy("result_id").agg(F.min("received_at").alias("_changed_from"))
    )
    unchanged = (
        skew_aware_join(
            select_segment(results, segment), first_changes, ["result_id"], "left"
        )
        .select(exploded_dates, "*")
        .where(
            received_before_run
            & ~is_true(F.col("_changed_from") < day_start("run_date"))
        )
    )
    segment_changes = RESULT_CHANGES.within(
        changes, segment.matches(), keep=["received_at"]
    )
    received_changes = segment_changes.select(exploded_dates, "*").where(
        received_before_run
    )
    latest = get_latest_records(
        received_changes, ["run_date", "result_id"], RESULT_CHANGES.version
    )
    columns = ["run_date", *results.columns]
    return unchanged.select(columns).unionByName(
        RESULT_CHANGES.new_rows(latest, columns)
    )
