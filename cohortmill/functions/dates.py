"""Run dates, date partition paths and timestamp arithmetic that is independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.errors import InvalidRequestError
from cohortmill.functions.columns import ColumnOrName, as_column

# Run dates are year-month-day. Zero padding is optional for the month and day.
RUN_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
PARTITION_KEYS = ("year", "month", "day")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_run_date(value: str | date) -> date:
    """Parse a request's run date. Raise ``InvalidRequestError`` if it is not a valid date."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(RUN_DATE_PATTERN, value):
        raise InvalidRequestError(
            f"run date {value!r} is not written as year-month-day"
        )
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise InvalidRequestError(
            f"run date {value!r} is not a calendar day"
        ) from error


def to_run_date(column: ColumnOrName) -> Column:
    """Parse a column with the same rules as ``parse_run_date``, returning null instead of raising."""
    text = as_column(column)
    return F.when(text.rlike(rf"\A(?!0000){RUN_DATE_PATTERN}\z"), text.try_cast("date"))


def partition_keys(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the year, month and day partition values as zero-padded strings."""
    date_col = as_column(date_col)
    return {
        "year": F.lpad(F.year(date_col).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date_col).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(date_col).cast("string"), 2, "0"),
    }


def dated_folder(date_col: ColumnOrName) -> Column:
    """Return the partition path ``year=YYYY/month=MM/day=DD``, or null for a null date."""
    keys = partition_keys(date_col)
    return F.concat(
        F.lit("year="),
        keys["year"],
        F.lit("/month="),
        keys["month"],
        F.lit("/day="),
        keys["day"],
    )


def day_start(day: ColumnOrName | date) -> Column:
    """Return midnight at the start of the given day as a ``timestamp_ntz``."""
    return (F.lit(day) if isinstance(day, date) else as_column(day)).cast(
        "timestamp_ntz"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def plus_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return F.floor(seconds_between(F.expr(_EPOCH), timestamp) / period_seconds).cast(
        "long"
    )


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    return plus_seconds(F.expr(_EPOCH), as_column(index) * period_seconds)


def ntz_to_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return F.timestamp_seconds(seconds_between(F.expr(_EPOCH), timestamp_ntz))


def timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of ``ntz_to_timestamp``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        as_column(timestamp)
    )
