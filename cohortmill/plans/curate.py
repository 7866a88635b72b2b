"""The first daily job: select, validate and enrich a segment, then write it as the snapshot for a run date."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.assessments import describe
from cohortmill.functions.dates import parse_run_date
from cohortmill.operators.checks import enforce_checks, not_null
from cohortmill.operators.segments import Segment, select_segment
from cohortmill.operators.sizing import cached, even_files
from cohortmill.sources.snapshots import write_snapshot

logger = logging.getLogger(__name__)

Layout = Callable[[DataFrame], DataFrame]


def as_read(rows: DataFrame) -> DataFrame:
    """Keep the input partitioning, which avoids a shuffle and produces one file per input partition."""
    return rows


@dataclass(frozen=True)
class CurationResult:
    """A snapshot's output path, row counts before and after the lookup join, and schema."""

    path: str
    filtered_rows: int
    joined_rows: int
    schema: StructType


def curate(
    results_df: DataFrame,
    degrees_df: DataFrame,
    segment: Segment,
    root: str,
    run_date: str | date,
    require_description: bool = False,
    layout: Layout = even_files,
    cache_segment: bool = True,
) -> CurationResult:
    """Overwrite the ``run_date`` snapshot under ``root`` with the segment's enriched rows.

    An empty segment or a failed check raises before anything is written. With ``require_description``, so does
    any row whose education code has no description in the lookup table.

    The defaults suit a highly selective segment: the quality gate and the write share the cached rows, so the results
    are scanned once, and ``layout`` rebalances them into evenly sized files. For a large segment,
    ``cache_segment=False`` and ``layout=as_read`` scan twice but avoid caching and shuffling.
    """
    snapshot_date = parse_run_date(run_date)
    cache_context = cached if cache_segment else nullcontext
    with cache_context(select_segment(results_df, segment)) as segment_df:
        filtered_count = enforce_checks(segment_df, segment.gate())
        enriched_df = describe(segment_df, degrees_df, segment.value_of("gender"))
        if require_description:
            enforce_checks(enriched_df, [not_null("description")])
        write_metrics = Observation()
        path = write_snapshot(
            layout(enriched_df).observe(write_metrics, F.count("*").alias("rows")),
            root,
            snapshot_date,
        )
    result = CurationResult(
        path, filtered_count, write_metrics.get["rows"], enriched_df.schema
    )
    logger.info(
        "%s: %d rows after the filter, %d after the lookup",
        path,
        filtered_count,
        result.joined_rows,
    )
    logger.info("%s: columns %s", path, result.schema.simpleString())
    return result
