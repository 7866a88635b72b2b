"""Run requests: a JSON object of overrides, merged with the defaults and validated before any data is read.

``resolve_request`` handles the single request that triggers a run. ``request_log`` applies the same rules to
DataFrames of requests.
"""

import json
import logging
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from cohortmill.assessments import assessment_segment
from cohortmill.errors import InvalidRequestError
from cohortmill.functions.dates import parse_run_date
from cohortmill.functions.payloads import NUMBER_PATTERN
from cohortmill.operators.segments import Segment
from cohortmill.sources.storage import join_path

logger = logging.getLogger(__name__)

# Default values for the parameters that a request may override.
REQUEST_DEFAULTS = {
    "rawKey": "raw/battery14_df.csv",
    "degreesKey": "raw/degrees.csv",
    "curatedPrefix": "curated",
    "icebergPrefix": "iceberg",
    "databaseName": "assessment_db",
    "tableName": "battery_filtered",
    "filterGender": "f",
    "filterAgeMin": "30",
    "filterCountry": "US",
    "filterEducationMin": "6",
    "filterRawScoreMin": "300",
}
# The run date can be overridden too. It defaults to the request date in UTC.
DATE_KEY = "executionDate"
# The bucket is set by the deployment; request overrides are ignored.
BUCKET_KEY = "rawBucket"


@dataclass(frozen=True)
class Deployment:
    """Configuration shared by all runs of a deployment.

    ``bucket`` is any URI that Spark can read and write, or a name under the ``storage`` URI; all request paths are
    relative to it. ``defaults`` overrides entries of ``REQUEST_DEFAULTS``. The two schemas declare the types of the CSV
    inputs, which are otherwise inferred, and ``csv_options`` are passed to the CSV reader. Tables are created with
    ``table_provider`` in ``catalog``, or in the session's current catalog, and ``database_suffix`` prevents database
    name collisions between deployments that share a catalog. With ``retry_any_failure``, a step is retried even if its
    input was missing or failed validation.
    """

    bucket: str
    defaults: Mapping[str, str] = field(default_factory=dict)
    results_schema: str | None = None
    degrees_schema: str | None = None
    csv_options: Mapping[str, str] = field(default_factory=dict)
    catalog: str | None = None
    table_provider: str = "parquet"
    retry_wait_seconds: float = 30
    retry_any_failure: bool = False
    storage: str | None = None
    database_suffix: str = ""

    @property
    def root(self) -> str:
        return join_path(self.storage, self.bucket) if self.storage else self.bucket


@dataclass(frozen=True)
class Parameters:
    """A run's thirteen resolved ``values``, overridden defaults and ignored entries, all as strings."""

    values: Mapping[str, str]
    replaced_defaults: Mapping[str, str]
    ignored: Mapping[str, str]


@dataclass(frozen=True)
class RunRequest:
    """A validated request with resolved paths. The run date sets the output partition and does not filter the input."""

    run_date: date
    segment: Segment
    results_path: str
    degrees_path: str
    snapshot_root: str
    table: str
    table_location: str
    parameters: Parameters


def resolve_parameters(
    event: str | Mapping, deployment: Deployment, now: datetime | None = None
) -> Parameters:
    """Merge an event with the defaults. Unknown keys are ignored and null values are treated as missing."""
    now = now or datetime.now(UTC)
    today = (now.astimezone(UTC) if now.tzinfo else now).date()
    defaults = {**REQUEST_DEFAULTS, DATE_KEY: today.isoformat(), **deployment.defaults}
    entries = {
        key: value if isinstance(value, str) else json.dumps(value, default=str)
        for key, value in _parse_event(event).items()
        if value is not None
    }
    overrides = {key: value for key, value in entries.items() if key in defaults}
    return Parameters(
        values={**defaults, **overrides, BUCKET_KEY: deployment.bucket},
        replaced_defaults={key: defaults[key] for key in overrides},
        ignored={key: value for key, value in entries.items() if key not in defaults},
    )


def resolve_request(
    event: str | Mapping, deployment: Deployment, now: datetime | None = None
) -> RunRequest:
    """Build a request from an event and log its parameters. Raises ``InvalidRequestError`` if validation fails."""
    parameters = resolve_parameters(event, deployment, now)
    values = parameters.values
    logger.info("parameters: %s", json.dumps(values))
    for key, default in parameters.replaced_defaults.items():
        logger.info("override: %s is %r instead of %r", key, values[key], default)
    if parameters.ignored:
        logger.info("ignored keys: %s", list(parameters.ignored))
    database = _validate_identifier(values, "databaseName") + deployment.database_suffix
    table_name = _validate_identifier(values, "tableName")
    return RunRequest(
        run_date=parse_run_date(values[DATE_KEY]),
        segment=assessment_segment(
            gender=values["filterGender"],
            age_min=_parse_bound(values, "filterAgeMin"),
            country=values["filterCountry"],
            education_min=_parse_bound(values, "filterEducationMin"),
            score_min=_parse_bound(values, "filterRawScoreMin"),
        ),
        results_path=_resolve_path(deployment, values, "rawKey"),
        degrees_path=_resolve_path(deployment, values, "degreesKey"),
        snapshot_root=_resolve_path(deployment, values, "curatedPrefix"),
        table=".".join(filter(None, [deployment.catalog, database, table_name])),
        table_location=join_path(
            _resolve_path(deployment, values, "icebergPrefix"), table_name
        ),
        parameters=parameters,
    )


def _parse_event(event: str | Mapping) -> Mapping:
    def reject_non_finite(token: str):
        raise ValueError(f"{token} is not a JSON value")

    if isinstance(event, str):
        try:
            event = json.loads(
                event, parse_int=str, parse_float=str, parse_constant=reject_non_finite
            )
        except ValueError as error:
            raise InvalidRequestError(
                f"the request is not valid JSON: {error}"
            ) from error
    if not isinstance(event, Mapping):
        raise InvalidRequestError("the request must be a JSON object")
    return event


def _parse_bound(values: Mapping[str, str], key: str) -> float:
    text = values[key]
    if not re.fullmatch(
        rf"\s*{NUMBER_PATTERN}\s*", text, re.ASCII
    ) or not math.isfinite(float(text)):
        raise InvalidRequestError(f"{key} must be a finite number, not {text!r}")
    return float(text)


def _resolve_path(deployment: Deployment, values: Mapping[str, str], key: str) -> str:
    parts = [part for part in values[key].split("/") if part not in ("", ".")]
    if not parts or ".." in parts:
        raise InvalidRequestError(
            f"{key} must be a path inside the bucket, not {values[key]!r}"
        )
    return join_path(deployment.root, *parts)


def _validate_identifier(values: Mapping[str, str], key: str) -> str:
    if not re.fullmatch(r"\w+", values[key], re.ASCII):
        raise InvalidRequestError(
            f"{key} may hold only letters, digits and underscores, not {values[key]!r}"
        )
    return values[key]
