"""Lineage of run outputs: missing dates, overwritten snapshots and the history of each published table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.predicates import is_true
from cohortmill.monitoring.events import is_event
from cohortmill.operators.ordered import lead, max_before, build_ordered_groups, lag
from cohortmill.plans.request_log import (
    FILTER_COLUMNS,
    requested_date,
    with_filters,
    with_parameters,
)
from cohortmill.plans.requests import DATE_KEY


def find_missing_dates(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the dates between each workflow's first and last request that have no successful run.

    ``reason`` is 'never_requested' or 'no_success'.
    """
    dated_df = with_parameters(requests_df, [DATE_KEY]).select(
        "run_id", "workflow", requested_date().alias("run_date")
    )
    requested_dates_df = (
        _with_last_event(
            dated_df.dropna(),
            events_df,
            is_event("RUN_SUCCEEDED"),
            "succeeded_at",
            how="left",
        )
        .groupBy("workflow", "run_date")
        .agg(
            F.count("*").alias("requests"), F.max("succeeded_at").alias("succeeded_at")
        )
    )
    submission_date = F.col("requested_at").cast("date")
    date_spine_df = (
        requests_df.groupBy("workflow")
        .agg(
            F.min(submission_date).alias("first"), F.max(submission_date).alias("last")
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.date_diff("last", "first")))
        )
        .select("workflow", F.date_add("first", "offset").alias("run_date"))
    )
    return (
        date_spine_df.join(requested_dates_df, ["workflow", "run_date"], "left")
        .where("succeeded_at IS NULL")
        .select(
            "workflow",
            "run_date",
            F.coalesce("requests", F.lit(0)).alias("requests"),
            F.when(F.col("requests").isNull(), "never_requested")
            .otherwise("no_success")
            .alias("reason"),
        )
    )


def find_snapshot_overwrites(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return writes that overwrote another segment's snapshot. Paths include the date but not the segment."""
    snapshot_keys = ["workflow", "curated_prefix", "run_date"]
    targets_df = (
        with_filters(requests_df, [DATE_KEY, "curatedPrefix"])
        .withColumn("run_date", requested_date())
        .where("valid AND run_date IS NOT NULL")
        .select("run_id", *snapshot_keys, *FILTER_COLUMNS)
    )
    writes_df = _with_last_event(
        targets_df, events_df, _step_succeeded("transform"), "written_at"
    )
    filters = F.struct(*FILTER_COLUMNS)
    write_history = build_ordered_groups(
        writes_df, snapshot_keys, ["written_at", "run_id"]
    ).scan(replaced_run_id=lag("run_id"), replaced_filters=lag(filters))
    overwrites_df = write_history.rows.where(filters != F.col("replaced_filters"))
    return overwrites_df.select(
        "run_id", *snapshot_keys, "written_at", "replaced_run_id"
    )


def build_table_history(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return each table load's validity interval, flagged ``stale`` if an earlier load had a later run date."""
    table_keys = ["workflow", "database_name", "table_name"]
    targets_df = with_parameters(
        requests_df, [DATE_KEY, "databaseName", "tableName"]
    ).select("run_id", *table_keys, requested_date().alias("run_date"))
    loads_df = _with_last_event(
        targets_df.dropna(), events_df, _step_succeeded("publish"), "published_at"
    )
    history = build_ordered_groups(
        loads_df, table_keys, ["published_at", "run_id"]
    ).scan(replaced_at=lead("published_at"), newest_shown=max_before("run_date"))
    return history.rows.withColumn(
        "stale", is_true(F.expr("newest_shown > run_date"))
    ).drop("newest_shown")


def _step_succeeded(step_name: str) -> Column:
    return is_event("STEP_SUCCEEDED") & (F.col("step_name") == step_name)


def _with_last_event(
    requests_df: DataFrame,
    events_df: DataFrame,
    condition: Column,
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate requests and join each run's latest matching event time. The join is one-to-one on ``run_id``."""
    event_times_df = (
        events_df.where(condition)
        .groupBy("run_id")
        .agg(F.max("event_at").alias(output_col))
    )
    return requests_df.dropDuplicates(["run_id"]).join(event_times_df, "run_id", how)
