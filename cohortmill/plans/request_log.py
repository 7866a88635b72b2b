"""Request parsing and validation for DataFrames with a JSON ``payload`` column."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import assessment_segment
from cohortmill.functions.columns import all_of, evaluate_once
from cohortmill.functions.dates import dated_folder, partition_keys, to_run_date
from cohortmill.functions.payloads import parse_finite_number, parse_json_object
from cohortmill.operators.segments import Segment
from cohortmill.plans.requests import DATE_KEY, REQUEST_DEFAULTS

FILTER_KEYS = (
    "filterGender",
    "filterAgeMin",
    "filterCountry",
    "filterEducationMin",
    "filterRawScoreMin",
)
BOUND_KEYS = ("filterAgeMin", "filterEducationMin", "filterRawScoreMin")


def column_of(key: str) -> str:
    """Convert a request key to its snake_case column name, e.g. ``rawKey`` to ``raw_key``."""
    return re.sub("([A-Z])", r"_\1", key).lower()


FILTER_COLUMNS = tuple(map(column_of, FILTER_KEYS))
BOUND_COLUMNS = tuple(map(column_of, BOUND_KEYS))


def with_parameters(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``payload`` with a ``readable`` flag and one string column per key, filling in defaults.

    If the payload is not a strict JSON object, ``readable`` is false and the parameters are null. The run date
    defaults to the date of ``requested_at``.
    """
    params = F.col("_given")

    def resolve_parameter(key: str) -> Column:
        default = (
            F.col("requested_at").cast("date").cast("string")
            if key == DATE_KEY
            else F.lit(REQUEST_DEFAULTS[key])
        )
        return F.when(params.isNotNull(), F.coalesce(params[key], default)).alias(
            column_of(key)
        )

    passthrough_cols = [name for name in requests.columns if name != "payload"]
    parsed = requests.select(
        *passthrough_cols,
        evaluate_once(parse_json_object("payload", keys)).alias("_given"),
    )
    return parsed.select(
        *passthrough_cols,
        params.isNotNull().alias("readable"),
        *map(resolve_parameter, keys),
    )


def with_filters(requests: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Extract the five filters using ``with_parameters``, parse the numeric bounds and add a ``valid`` flag."""
    return (
        with_parameters(requests, [*FILTER_KEYS, *extra_keys])
        .withColumns({name: parse_finite_number(name) for name in BOUND_COLUMNS})
        .withColumn("valid", all_of(F.col(name).isNotNull() for name in BOUND_COLUMNS))
        .drop("readable")
    )


def requested_segment() -> Segment:
    """Build a segment from each row's filter columns."""
    return assessment_segment(*map(F.col, FILTER_COLUMNS))


def requested_date() -> Column:
    """Parse the date parameter column as the run date, returning null if it is invalid."""
    return to_run_date(column_of(DATE_KEY))


def resolve_requests(requests: DataFrame, bucket: str) -> DataFrame:
    """Return one row per logged run with its thirteen resolved parameters as strings."""
    keys = [*REQUEST_DEFAULTS, DATE_KEY]
    resolved = with_parameters(
        requests.select("run_id", "requested_at", "payload"), keys
    )
    raw_bucket = F.when(F.col("readable"), bucket).alias("raw_bucket")
    return resolved.select(
        "run_id", "readable", raw_bucket, *map(column_of, keys)
    ).distinct()


def resolve_snapshot_paths(requests: DataFrame) -> DataFrame:
    """Validate the run date of each parseable request and derive its partition keys and snapshot path."""
    run_dates = (
        with_parameters(
            requests.select("run_id", "requested_at", "payload"),
            [DATE_KEY, "curatedPrefix"],
        )
        .where("readable")
        .select("run_id", "curated_prefix", requested_date().alias("run_date"))
        .distinct()
    )
    return run_dates.select(
        "run_id",
        F.col("run_date").isNotNull().alias("date_valid"),
        "run_date",
        *(key.alias(f"{name}_key") for name, key in partition_keys("run_date").items()),
        F.concat(
            "curated_prefix", F.lit("/"), dated_folder("run_date"), F.lit("/")
        ).alias("snapshot_path"),
    )
