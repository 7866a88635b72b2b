"""Segment audience metrics: respondent reach and churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.sizing import materialize_summary
from cohortmill.operators.summaries import fill_missing_periods

# 2**14 registers: a standard error of 0.8% from a sketch of at most 16 kB.
HLL_LG_CONFIG_K = 14


def compute_weekly_churn(results: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned respondents week over week. Weeks start on Monday."""
    week = F.col("week_start")
    memberships = (
        results.dropna(subset=["user_id", "taken_at"])
        .select(
            "user_id",
            F.trunc(F.col("taken_at").cast("date"), "week").alias("week_start"),
        )
        .distinct()
    )
    # Window partitions stay small: even a very active account has at most one row per calendar week.
    gap_days = F.date_diff(
        week, F.lag(week).over(Window.partitionBy("user_id").orderBy(week))
    )
    weekly_counts = materialize_summary(
        memberships.withColumn("days_away", gap_days)
        .groupBy(week)
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("days_away").isNull()).alias("first_time"),
            F.count_if(F.col("days_away") == 7).alias("stayed"),
            F.count_if(F.col("days_away") > 7).alias("came_back"),
        )
    )
    previous_week_counts = weekly_counts.select(
        F.date_add(week, 7).alias("week_start"),
        F.col("members").alias("members_before"),
    )
    return (
        fill_missing_periods(weekly_counts, "week_start", step_days=7)
        .join(previous_week_counts, "week_start", "left")
        .withColumn(
            "dropped_out", F.coalesce("members_before", F.lit(0)) - F.col("stayed")
        )
        .drop("members_before")
    )


def build_monthly_sketches(results: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``records`` count and a storable HyperLogLog ``sketch`` of respondents per group and month."""
    return (
        results.dropna(subset=["user_id", "taken_at"])
        .groupBy(
            *group_cols,
            F.trunc(F.col("taken_at").cast("date"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def reach(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct respondents per month, and over all months as period 'all', from sketches alone.

    ``group_cols`` may be any subset of the grouping columns used to build the sketches.
    """
    periods = F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all"))
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy(*group_cols, "period")
        .agg(
            F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
        )
        .select(*group_cols, "period", "records", estimate.alias("respondents"))
    )
