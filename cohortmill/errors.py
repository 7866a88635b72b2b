"""Exceptions that abort a job. All of them leave stored data unchanged."""


class NonRetryableError(ValueError):
    """The request or its data is invalid, so a retry would fail the same way.

    If a daily run aborts after its request is resolved, ``report`` holds the partial run report.
    """

    status = "refused"
    report = None


class InvalidRequestError(NonRetryableError):
    """The request is malformed or contains an invalid date, threshold, path or name."""

    status = "invalid_request"


class EmptySegmentError(NonRetryableError):
    """No row matches the segment."""

    status = "empty_segment"


class DataQualityError(NonRetryableError):
    """A data quality check failed."""

    status = "quality_failure"


class EmptySnapshotError(NonRetryableError):
    """The snapshot to publish is missing or has no rows."""

    status = "empty_snapshot"


class SchemaChangeError(NonRetryableError):
    """The incoming schema is incompatible with the table schema."""

    status = "schema_change"


class ReconciliationError(RuntimeError):
    """The row count read back does not match the row count written."""
