"""Daily pipeline entry point: resolve the request, curate the raw CSV files, then publish."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import count
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import describe, cast_key_columns
from cohortmill.errors import ReconciliationError, NonRetryableError
from cohortmill.monitoring.run_log import SystemClock, RunLog
from cohortmill.operators.sizing import even_files
from cohortmill.plans.curate import CurationResult, Layout, as_read, curate
from cohortmill.plans.publish import publish_rows
from cohortmill.plans.requests import Deployment, RunRequest, resolve_request
from cohortmill.sources.csv_files import read_csv
from cohortmill.sources.snapshots import read_snapshot
from cohortmill.sources.storage import create_small_df
from cohortmill.sources.tables import align_to_schema, table_exists, read_table

logger = logging.getLogger(__name__)

Inputs = tuple[DataFrame, DataFrame]
Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class RunOptions:
    """Execution options for a pipeline run.

    ``inputs`` supplies the results and lookup DataFrames in place of the request's CSV files. ``evolve`` enables
    schema evolution (added or omitted columns). ``count_raw`` also counts the raw results, which costs an extra scan.
    ``table_layout`` controls the file layout of the published table. See ``curate`` for the other options.
    """

    inputs: Inputs | None = None
    require_description: bool = False
    evolve: bool = False
    count_raw: bool = False
    cache_segment: bool = True
    snapshot_layout: Layout = even_files
    table_layout: Layout = as_read


@dataclass(frozen=True)
class RunReport:
    """A run's request and per-stage row counts. ``curated`` is None if the run aborted before writing a snapshot."""

    request: RunRequest
    raw_rows: int | None = None
    curated: CurationResult | None = None
    published_rows: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with columns ``section, name, value``."""
        filtered_count, schema = (
            (self.curated.filtered_rows, self.curated.schema)
            if self.curated
            else (0, [])
        )
        counts = {
            "raw": self.raw_rows,
            "filtered": filtered_count,
            "published": self.published_rows,
        }
        sections = {
            "parameter": self.request.parameters.values,
            "override": self.request.parameters.replaced_defaults,
            "ignored": self.request.parameters.ignored,
            "count": {
                stage: str(row_count)
                for stage, row_count in counts.items()
                if row_count is not None
            },
            "schema": {
                column.name: column.dataType.simpleString() for column in schema
            },
        }
        rows = [
            (section, *entry)
            for section, entries in sections.items()
            for entry in entries.items()
        ]
        return create_small_df(spark, rows, "section string, name string, value string")


def run(
    spark: SparkSession,
    deployment: Deployment,
    event: str | Mapping,
    *,
    now: datetime | None = None,
    log: RunLog | None = None,
    **options,
) -> RunReport:
    """Run the pipeline for one request. A scheduled event has no overrides, so it produces today's default segment.

    Reruns and backfills are requests with an ``executionDate``. Keyword ``options`` are passed to ``RunOptions``,
    and ``log`` records the run's events. Raises ``NonRetryableError`` if the request is invalid, the segment is empty,
    a data quality check fails or the data does not match the table schema. In that case the existing snapshot and
    table are left unchanged, and the partial ``report`` is attached to the error.
    """
    log, opts, report = log or RunLog(), RunOptions(**options), None

    def transform() -> int:
        nonlocal report
        results, degrees = opts.inputs or read_inputs(spark, deployment, report.request)
        report = replace(report, raw_rows=results.count() if opts.count_raw else None)
        curated = curate_request(
            spark, deployment, report.request, replace(opts, inputs=(results, degrees))
        )
        report = replace(report, curated=curated)
        return curated.joined_rows

    try:
        with log.run():
            report = RunReport(
                resolve_request(event, deployment, now or log.clock.now())
            )
            _step("transform", transform, deployment, log)
            n_rows = _step(
                "publish",
                lambda: publish_request(spark, deployment, report.request, opts),
                deployment,
                log,
            )
    except NonRetryableError as error:
        error.report = report
        raise
    return replace(report, published_rows=n_rows)


def read_inputs(
    spark: SparkSession, deployment: Deployment, request: RunRequest
) -> Inputs:
    return (
        read_csv(
            spark,
            request.results_path,
            deployment.results_schema,
            **deployment.csv_options,
        ),
        read_csv(
            spark,
            request.degrees_path,
            deployment.degrees_schema,
            **deployment.csv_options,
        ),
    )


def curate_request(
    spark: SparkSession,
    deployment: Deployment,
    request: RunRequest,
    options: RunOptions = RunOptions(),
) -> CurationResult:
    """Run the curation step. Checks the target table's schema first to avoid writing an unpublishable snapshot."""
    results, degrees = options.inputs or read_inputs(spark, deployment, request)
    results = cast_key_columns(results)
    if table_exists(spark, request.table):
        align_to_schema(
            describe(results, degrees),
            read_table(spark, request.table).schema,
            options.evolve,
        )
    return curate(
        results,
        degrees,
        request.segment,
        request.snapshot_root,
        request.run_date,
        options.require_description,
        options.snapshot_layout,
        options.cache_segment,
    )


def publish_request(
    spark: SparkSession,
    deployment: Deployment,
    request: RunRequest,
    options: RunOptions = RunOptions(),
) -> int:
    """Run the publish step. It depends only on the snapshot, so it can be rerun independently."""
    snapshot = options.table_layout(
        read_snapshot(spark, request.snapshot_root, request.run_date)
    )
    return publish_rows(
        snapshot,
        request.table,
        request.table_location,
        deployment.table_provider,
        options.evolve,
    )


def run_with_retry(
    job: Callable[[], Outcome],
    wait_seconds: float,
    any_failure: bool = False,
    clock: SystemClock = SystemClock(),
) -> Outcome:
    """Run a job, retrying once on an execution failure.

    ``NonRetryableError`` and ``AnalysisException`` are retried only if ``any_failure`` is set, which is useful when
    the input may arrive late or be corrected.
    """
    try:
        return job()
    except (
        PySparkException,
        Py4JJavaError,
        ReconciliationError,
        NonRetryableError,
    ) as error:
        if (
            isinstance(error, (AnalysisException, NonRetryableError))
            and not any_failure
        ):
            raise
        logger.warning(
            "the job failed with %s; retrying in %s seconds",
            type(error).__name__,
            wait_seconds,
        )
        clock.sleep(wait_seconds)
        return job()


def _step(
    name: str, job: Callable[[], int], deployment: Deployment, log: RunLog
) -> int:
    attempt_numbers = count(1)

    def run_attempt() -> int:
        with log.attempt(name, next(attempt_numbers)) as metrics:
            metrics["row_count"] = job()
        return metrics["row_count"]

    return run_with_retry(
        run_attempt,
        deployment.retry_wait_seconds,
        deployment.retry_any_failure,
        log.clock,
    )
