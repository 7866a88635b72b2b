"""Run event log helpers. Events may be duplicated, lost or out of order; duplicates share an ``event_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each terminal event type to the resulting run status.
TERMINAL_EVENT_STATUSES = {
    "RUN_SUCCEEDED": "SUCCEEDED",
    "RUN_FAILED": "FAILED",
    "RUN_ABORTED": "ABORTED",
}


def is_event(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def event_time_if(*event_types: str) -> Column:
    """Return ``event_at`` for events of the given types, otherwise null."""
    return F.when(is_event(*event_types), F.col("event_at"))


def build_step_attempts(events_df: DataFrame) -> DataFrame:
    """Return one row per step attempt with its start, end and outcome. Success takes precedence over failure."""
    succeeded = F.bool_or(is_event("STEP_SUCCEEDED"))
    return (
        events_df.dropna(subset=["step_name", "attempt"])
        .groupBy("workflow", "run_id", "step_name", "attempt")
        .agg(
            F.min(event_time_if("STEP_STARTED")).alias("started_at"),
            F.max(event_time_if("STEP_SUCCEEDED", "STEP_FAILED")).alias("ended_at"),
            succeeded.alias("succeeded"),
            (F.bool_or(is_event("STEP_FAILED")) & ~succeeded).alias("failed"),
        )
    )
