"""Streaming monitors for workflow runs: failure metrics, alarm transitions and missed deadlines.

These jobs use only terminal events received within ``ALLOWED_DELAY_SECONDS`` of their event time. Lateness is a
property of the event, not of its micro-batch. As long as events are processed in arrival order, the watermark
therefore never drops an on-time event, and results do not depend on batch sizes or restarts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.functions.dates import (
    period_index,
    plus_seconds,
    seconds_between,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from cohortmill.monitoring.alarms import ALARM_PERIOD_SECONDS, ALARM_THRESHOLD
from cohortmill.monitoring.events import TERMINAL_EVENT_STATUSES, is_event
from cohortmill.operators.sizing import cached
from cohortmill.sources.storage import delete_owned_folder, join_path, make_owned_folder
from cohortmill.streaming.runtime import (
    StreamRunner,
    batch_folder,
    read_batch,
    write_batch,
)

ALLOWED_DELAY_SECONDS = 600
# A run should end within the deadline. The overdue check is delayed long enough for all on-time events to arrive.
DEADLINE_SECONDS = 900
DECISION_DELAY_SECONDS = 1800

WINDOW_SCHEMA = "workflow string, window_start timestamp_ntz, finished_runs bigint, failed_runs bigint, breaching boolean"
ALARM_SCHEMA = "workflow string, changed_at timestamp_ntz, new_state string"
OVERDUE_SCHEMA = (
    "run_id bigint, workflow string, requested_at timestamp_ntz, deadline timestamp_ntz"
)

_PERIOD = f"{ALARM_PERIOD_SECONDS} seconds"


def _is_on_time() -> Column:
    return seconds_between("event_at", "received_at").between(0, ALLOWED_DELAY_SECONDS)


def _filter_closing_events(events: DataFrame) -> DataFrame:
    return events.where(is_event(*TERMINAL_EVENT_STATUSES) & _is_on_time())


def _watermark_closing_events(events: DataFrame) -> DataFrame:
    return (
        _filter_closing_events(events)
        .withColumns(
            {"failed": is_event("RUN_FAILED"), "instant": ntz_to_timestamp("event_at")}
        )
        .select("workflow", "event_id", "failed", "instant")
        .withWatermark("instant", f"{ALLOWED_DELAY_SECONDS} seconds")
    )


def aggregate_failure_windows(events: DataFrame) -> DataFrame:
    """Count finished and failed runs per workflow and tumbling window. Each window is emitted once, after it closes."""
    # Deduplicate with groupBy, which, unlike ``dropDuplicates``, partially aggregates before the shuffle.
    deduplicated_df = (
        _watermark_closing_events(events)
        .groupBy(F.window("instant", _PERIOD), "workflow", "event_id")
        .agg(F.bool_or("failed").alias("failed"))
    )
    return (
        deduplicated_df.groupBy("window", "workflow")
        .agg(
            F.count("*").alias("finished_runs"),
            F.count_if("failed").alias("failed_runs"),
        )
        .select(
            "workflow",
            timestamp_to_ntz(F.col("window.start")).alias("window_start"),
            "finished_runs",
            "failed_runs",
        )
        .withColumn("breaching", F.col("failed_runs") >= ALARM_THRESHOLD)
    )


def detect_alarm_transitions(events: DataFrame) -> DataFrame:
    """Return a stream of each workflow's transitions to 'ALARM', on any failure in a period, and back to 'OK'.

    Each sliding window spans two periods, and the state changes at its midpoint if exactly one half has a failure.
    A failure also opens the window that clears its alarm, so the alarm clears even if the workflow sends no more events.
    """
    failed_at = F.when(F.col("failed"), F.col("instant"))
    windows_df = (
        _watermark_closing_events(events)
        .groupBy(
            F.window("instant", f"{2 * ALARM_PERIOD_SECONDS} seconds", _PERIOD),
            "workflow",
        )
        .agg(
            timestamp_to_ntz(F.min(failed_at)).alias("first_failure"),
            timestamp_to_ntz(F.max(failed_at)).alias("last_failure"),
        )
        .withColumn(
            "changed_at",
            plus_seconds(timestamp_to_ntz(F.col("window.start")), ALARM_PERIOD_SECONDS),
        )
    )
    was_failing = F.expr("first_failure < changed_at")
    is_failing = F.expr("last_failure >= changed_at")
    new_state = F.when(is_failing, "ALARM").otherwise("OK")
    return windows_df.where(was_failing != is_failing).select(
        "workflow", "changed_at", new_state.alias("new_state")
    )


def start_failure_monitor(
    runner: StreamRunner, events: DataFrame, path: str, late_path: str
) -> list[StreamingQuery]:
    """Append the output of ``aggregate_failure_windows`` to ``path``, and late terminal events to ``late_path``."""
    late_events = events.where(is_event(*TERMINAL_EVENT_STATUSES) & ~_is_on_time())
    return [
        runner.append("windows", aggregate_failure_windows(events), path),
        runner.append("late", late_events, late_path),
    ]


def start_alarm_monitor(
    runner: StreamRunner, events: DataFrame, path: str
) -> list[StreamingQuery]:
    """Append the output of ``detect_alarm_transitions`` to ``path``."""
    return [runner.append("alarms", detect_alarm_transitions(events), path)]


def start_deadline_monitor(
    runner: StreamRunner, requests: DataFrame, events: DataFrame, root: str
) -> list[StreamingQuery]:
    """Append each request whose run has no terminal event between the request time and its deadline.

    A request is evaluated once both streams have advanced more than ``DECISION_DELAY_SECONDS`` past it. Requests and
    terminal events not yet behind that watermark are saved next to the checkpoint as state for the next batch. A
    stream-stream join would truncate the watermark to milliseconds and buffer all of a run's events in one task.
    """
    combined_events = requests.selectExpr(
        "true AS is_request", "run_id", "workflow", "requested_at AS moment"
    ).unionByName(
        _filter_closing_events(events).selectExpr(
            "false AS is_request", "run_id", "event_at AS moment"
        ),
        allowMissingColumns=True,
    )
    state_root = join_path(runner.checkpoint, "undecided")

    def check_deadlines(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = read_batch(
            batch_df.sparkSession, state_root, batch_id - 1, batch_df.schema
        )
        with cached(
            _compact_events(batch_df.unionByName(previous_state_df))
        ) as state_df:
            is_expired = _is_behind_watermark(state_df)
            overdue_df = _find_overdue_requests(
                state_df.where(F.col("is_request") & is_expired),
                state_df.where("NOT is_request"),
            )
            write_batch(overdue_df, root, batch_id)
            make_owned_folder(batch_df.sparkSession, batch_folder(state_root, batch_id))
            write_batch(state_df.where(~is_expired), state_root, batch_id)
        # Keep the previous batch's state, because this batch is retried if the job stops before committing it.
        delete_owned_folder(
            batch_df.sparkSession, batch_folder(state_root, batch_id - 2)
        )

    return [runner.for_each_batch("deadlines", combined_events, check_deadlines)]


def _compact_events(events: DataFrame) -> DataFrame:
    """Deduplicate requests and keep each run's first and last terminal event per ``DEADLINE_SECONDS`` period.

    Any interval of that length that contains a terminal event also contains one of the retained events.
    """
    return (
        events.groupBy(
            "is_request", "run_id", "workflow", period_index("moment", DEADLINE_SECONDS)
        )
        .agg(
            F.array_distinct(F.array(F.min("moment"), F.max("moment"))).alias("moments")
        )
        .select(
            "is_request", "run_id", "workflow", F.explode("moments").alias("moment")
        )
    )


def _is_behind_watermark(events: DataFrame) -> Column:
    max_event_times = (
        events.groupBy("is_request")
        .agg(F.max("moment").cast("string").alias("reached"))
        .collect()
    )
    if len(max_event_times) < 2:
        return F.lit(False)
    slowest_stream_time = F.least(
        *(F.lit(row.reached).cast("timestamp_ntz") for row in max_event_times)
    )
    return F.col("moment") < plus_seconds(slowest_stream_time, -DECISION_DELAY_SECONDS)


def _find_overdue_requests(
    requests: DataFrame, terminal_events: DataFrame
) -> DataFrame:
    deadline = plus_seconds("moment", DEADLINE_SECONDS).alias("deadline")
    deadlines_df = requests.select(
        "run_id", "workflow", F.col("moment").alias("requested_at"), deadline
    )
    ended_runs_df = terminal_events.selectExpr(
        "run_id AS ended_run", "moment AS ended_at"
    )
    return deadlines_df.join(
        ended_runs_df,
        F.expr("run_id = ended_run AND ended_at BETWEEN requested_at AND deadline"),
        "left_anti",
    )
