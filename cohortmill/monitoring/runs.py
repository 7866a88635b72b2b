"""Run and step outcome reports. Results are unaffected by duplicate or out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.dates import seconds_between
from cohortmill.monitoring.events import (
    TERMINAL_EVENT_STATUSES,
    is_event,
    build_step_attempts,
    event_time_if,
)
from cohortmill.operators.ordered import build_ordered_groups, sum_before
from cohortmill.operators.quantiles import compute_distribution, percentile_of
from cohortmill.operators.sizing import materialize

JOB_KEYS = ["workflow", "step_name"]


def summarize_run_outcomes(events_df: DataFrame) -> DataFrame:
    """Return each run's status (from its latest terminal event, else 'OPEN'), duration, retries and failed step."""
    order_cols = ("event_at", "event_id")
    runs_df = events_df.groupBy("workflow", "run_id").agg(
        F.min(event_time_if("RUN_STARTED")).alias("started_at"),
        F.max(
            F.when(
                is_event(*TERMINAL_EVENT_STATUSES), F.struct(*order_cols, "event_type")
            )
        ).alias("closing"),
        F.max(
            F.when(
                is_event("STEP_FAILED"),
                F.struct(*order_cols, "step_name", "error_name"),
            )
        ).alias("fault"),
        F.count_distinct(F.when(F.col("attempt") > 1, F.col("step_name")))
        .cast("int")
        .alias("retried_steps"),
    )
    terminal_type = F.col("closing.event_type")
    ended_at = F.col("closing.event_at")
    status = F.coalesce(
        *(
            F.when(terminal_type == event, name)
            for event, name in TERMINAL_EVENT_STATUSES.items()
        ),
        F.lit("OPEN")
    )
    last_failure = F.when(terminal_type == "RUN_FAILED", F.col("fault"))
    return runs_df.select(
        "workflow",
        "run_id",
        status.alias("status"),
        "started_at",
        ended_at.alias("ended_at"),
        seconds_between("started_at", ended_at)
        .cast("double")
        .alias("duration_seconds"),
        "retried_steps",
        last_failure["step_name"].alias("failed_step"),
        last_failure["error_name"].alias("error_name"),
    )


def compute_step_reliability(events_df: DataFrame) -> DataFrame:
    """Compute attempts, failures, runs recovered by retry, and total and exact median duration per workflow step."""
    attempts_df = materialize(build_step_attempts(events_df))
    counts_df = (
        attempts_df.groupBy(*JOB_KEYS, "run_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.expr(
                "bool_or(failed AND attempt = 1) AND bool_or(succeeded AND attempt > 1)"
            ).alias("saved"),
        )
        .groupBy(*JOB_KEYS)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failed_attempts"),
            F.count_if("saved").alias("saved_by_retry"),
        )
    )
    durations_df = attempts_df.withColumn(
        "seconds", seconds_between("started_at", "ended_at")
    ).dropna(subset="seconds")
    duration_stats_df = (
        compute_distribution(durations_df, JOB_KEYS, "seconds")
        .groupBy(*JOB_KEYS)
        .agg(
            F.max("group_total").cast("double").alias("total_seconds"),
            percentile_of("seconds", 0.5).alias("median_seconds"),
        )
    )
    return counts_df.join(duration_stats_df, JOB_KEYS, "left")


def summarize_failure_causes(events_df: DataFrame) -> DataFrame:
    """Group failed attempts by step, error and ``signature`` (the message's first line with numbers masked)."""
    signature = F.regexp_replace(F.substring_index("cause", "\n", 1), "[0-9]+", "#")
    return (
        events_df.where(is_event("STEP_FAILED"))
        .withColumn("signature", signature)
        .groupBy("step_name", "error_name", "signature")
        .agg(
            F.count_distinct("event_id").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("workflow").alias("workflows"),
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
    )


def find_overlapping_attempts(events_df: DataFrame) -> DataFrame:
    """Return attempts that started while others of the same workflow and step were running, with the overlap count.

    Uses a sweep line to avoid a self-join. Each attempt increments a running count at its start and decrements
    it at its end. The count is read at the attempt's start time, after all starts and ends with that timestamp.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    sweep_events = F.stack(
        F.lit(3), start, F.lit(1), end, F.lit(-1), start, F.lit(0)
    ).alias("moment", "change")
    timeline_df = (
        build_step_attempts(events_df)
        .where(start < end)
        .select(*JOB_KEYS, "run_id", "attempt", sweep_events)
        .withColumn("reading", F.col("change") == 0)
    )
    running_counts = build_ordered_groups(
        timeline_df, JOB_KEYS, ["moment", "reading", "run_id", "attempt"]
    ).scan(running=sum_before("change"))
    return running_counts.rows.where("reading AND running > 1").selectExpr(
        "workflow",
        "run_id",
        "step_name",
        "attempt",
        "moment AS started_at",
        "running - 1 AS others_running",
    )
