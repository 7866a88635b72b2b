"""Per-workflow failure alarms, computed in batch from the full event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.dates import period_index, period_start, plus_seconds
from cohortmill.monitoring.events import TERMINAL_EVENT_STATUSES, is_event
from cohortmill.operators.ordered import build_ordered_groups, row_number

# An alarm fires when at least ALARM_THRESHOLD runs fail within one epoch-aligned window.
ALARM_PERIOD_SECONDS = 300
ALARM_THRESHOLD = 1


def count_failures(
    events_df: DataFrame,
    period: int = ALARM_PERIOD_SECONDS,
    threshold: int = ALARM_THRESHOLD,
) -> DataFrame:
    """Count finished and failed runs per workflow and non-empty window, and flag ``breaching`` windows."""
    terminal_df = (
        events_df.where(is_event(*TERMINAL_EVENT_STATUSES))
        .select(
            "event_id", "workflow", "event_at", is_event("RUN_FAILED").alias("failed")
        )
        .distinct()
    )
    return (
        terminal_df.groupBy(
            "workflow",
            period_start(period_index("event_at", period), period).alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("finished_runs"),
            F.count_if("failed").alias("failed_runs"),
        )
        .withColumn("breaching", F.col("failed_runs") >= threshold)
    )


def detect_state_transitions(
    events_df: DataFrame,
    period: int = ALARM_PERIOD_SECONDS,
    threshold: int = ALARM_THRESHOLD,
) -> DataFrame:
    """Return each transition to 'ALARM' and back to 'OK', with the total failed runs during that alarm.

    A window without data is OK, so an alarm is a sequence of consecutive breaching windows (gaps and islands).
    Subtracting one period per breach so far gives all windows of an island the same timestamp to group by.
    """
    breaches_df = count_failures(
        events_df.where(is_event("RUN_FAILED")), period, threshold
    ).where("breaching")
    numbered_df = (
        build_ordered_groups(breaches_df, ["workflow"], ["window_start"])
        .scan(breach_no=row_number())
        .rows
    )
    alarms_df = (
        numbered_df.withColumn(
            "stretch", plus_seconds("window_start", -period * F.col("breach_no"))
        )
        .groupBy("workflow", "stretch")
        .agg(
            F.min("window_start").alias("ALARM"),
            plus_seconds(F.max("window_start"), period).alias("OK"),
            F.sum("failed_runs").alias("failed_runs"),
        )
    )
    transitions_df = alarms_df.unpivot(
        ["workflow", "failed_runs"], ["ALARM", "OK"], "new_state", "changed_at"
    )
    return transitions_df.select("workflow", "changed_at", "new_state", "failed_runs")
