"""Command-line interface to run the pipeline, republish a snapshot, execute SQL or run a named query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortmill.assessments import SUMMARY_QUERY
from cohortmill.errors import NonRetryableError
from cohortmill.monitoring.run_log import RunLog
from cohortmill.plans import daily
from cohortmill.plans.curate import as_read
from cohortmill.plans.requests import Deployment, resolve_request
from cohortmill.registry import named_queries
from cohortmill.session import build_session
from cohortmill.sources.tables import query, read_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 on a non-retryable error, which leaves stored data unchanged."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    try:
        options.command(options)
    except NonRetryableError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    request = argparse.ArgumentParser(add_help=False)
    request.add_argument(
        "--bucket", required=True, help="the URI below which all paths of a request lie"
    )
    request.add_argument("--event", default="{}", help="a JSON object of overrides")
    request.add_argument(
        "--catalog",
        help="the catalog that holds the table, if not the session's current one",
    )
    request.add_argument(
        "--provider",
        default="parquet",
        help="the format of a table that has to be created",
    )
    request.add_argument(
        "--evolve",
        action="store_true",
        help="allow columns to be added to or omitted from the table",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of a preview",
    )

    parser = argparse.ArgumentParser(prog="cohortmill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[request], help="curate and publish a segment"
    )
    run.add_argument(
        "--results-schema",
        help="the columns of the results file as DDL; inferred if left out",
    )
    run.add_argument(
        "--null-value", help="the text that stands for a missing value in the CSV files"
    )
    run.add_argument(
        "--require-description",
        action="store_true",
        help="fail rows that the lookup does not describe",
    )
    run.add_argument(
        "--count-raw",
        action="store_true",
        help="count the raw results too, at the cost of a scan",
    )
    run.add_argument(
        "--broad",
        action="store_true",
        help="neither cache nor shuffle the segment, as it is large",
    )
    run.add_argument(
        "--event-log",
        help="a folder to which the run appends its events, for the alarms to watch",
    )
    run.add_argument(
        "--workflow",
        default="daily",
        help="the name under which those events are recorded",
    )
    run.set_defaults(command=_run)

    publish = commands.add_parser(
        "publish", parents=[request], help="publish a snapshot that is already stored"
    )
    publish.set_defaults(command=_publish)

    sql = commands.add_parser(
        "sql", parents=[output], help="run SQL text against the catalog"
    )
    sql.add_argument("text")
    sql.set_defaults(
        command=lambda options: _write_or_show(
            build_session().sql(options.text), options.output
        )
    )

    named_query = commands.add_parser(
        "query", parents=[output], help="run a named query on a folder of datasets"
    )
    named_query.add_argument("name", choices=named_queries(), metavar="name")
    named_query.add_argument("--data-dir", required=True)
    named_query.set_defaults(command=_query)

    commands.add_parser("list", help="describe the named queries").set_defaults(
        command=_list
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    deployment = Deployment(
        options.bucket,
        results_schema=options.results_schema,
        csv_options={"nullValue": options.null_value} if options.null_value else {},
        catalog=options.catalog,
        table_provider=options.provider,
    )
    spark = build_session()
    report = daily.run(
        spark,
        deployment,
        options.event,
        log=RunLog(spark, options.event_log, options.workflow),
        require_description=options.require_description,
        evolve=options.evolve,
        count_raw=options.count_raw,
        **(
            {"cache_segment": False, "snapshot_layout": as_read}
            if options.broad
            else {}
        ),
    )
    for section, name, value in report.to_frame(spark).collect():
        print(f"{section} {name}: {value}")
    query(spark, SUMMARY_QUERY, results=read_table(spark, report.request.table)).show()


def _publish(options: argparse.Namespace) -> None:
    deployment = Deployment(
        options.bucket, catalog=options.catalog, table_provider=options.provider
    )
    request = resolve_request(options.event, deployment)
    daily.publish_request(
        build_session(), deployment, request, daily.RunOptions(evolve=options.evolve)
    )


def _query(options: argparse.Namespace) -> None:
    _write_or_show(
        named_queries()[options.name](build_session(), options.data_dir), options.output
    )


def _list(_: argparse.Namespace) -> None:
    for name, query_fn in named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
