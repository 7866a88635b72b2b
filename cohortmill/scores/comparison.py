"""Score distribution comparisons: segment versus the rest, and month-over-month drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.assessments import has_valid_score
from cohortmill.functions.predicates import is_true
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.ordered import build_ordered_groups, sum_before
from cohortmill.operators.segments import Segment
from cohortmill.operators.sizing import materialize, materialize_summary


def compare_with_rest(results: DataFrame, segment: Segment) -> DataFrame:
    """Compare the segment with the rest on each subtest, returning row counts, means, Cohen's d and Welch's t.

    Both statistics are null if either group has fewer than two rows or both have zero variance.
    """
    score = F.col("raw_score")
    in_segment = F.col("inside")
    group_stats = (
        results.where(has_valid_score())
        .groupBy("subtest_id", is_true(segment.matches()).alias("inside"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(score).alias("mean"),
            F.when(F.min(score) < F.max(score), F.var_samp(score))
            .when(F.count("*") > 1, 0)
            .alias("variance"),
        )
    )
    pivoted_stats = group_stats.groupBy("subtest_id").agg(
        *(
            F.max(F.when(condition, F.col(stat))).alias(f"{prefix}_{stat}")
            for stat in ("rows", "mean", "variance")
            for prefix, condition in (("segment", in_segment), ("rest", ~in_segment))
        )
    )
    mean_diff = F.expr("segment_mean - rest_mean")
    pooled_variance = F.try_divide(
        F.expr(
            "(segment_rows - 1) * segment_variance + (rest_rows - 1) * rest_variance"
        ),
        F.expr("segment_rows + rest_rows - 2"),
    )
    squared_std_error = F.expr(
        "segment_variance / segment_rows + rest_variance / rest_rows"
    )
    return (
        pivoted_stats.withColumn(
            "cohens_d", F.try_divide(mean_diff, F.sqrt(pooled_variance))
        )
        .withColumn("welch_t", F.try_divide(mean_diff, F.sqrt(squared_std_error)))
        .drop("segment_variance", "rest_variance")
        .fillna(0, ["segment_rows", "rest_rows"])
    )


def compute_monthly_drift(results: DataFrame, threshold: float) -> DataFrame:
    """Compute the row count, mean, share above ``threshold`` and drift ``distance`` per subtest and month.

    The distance is the two-sample Kolmogorov-Smirnov statistic against the previous month with data, computed
    exactly from value counts.
    """
    month_keys = ["subtest_id", "month_start"]
    frequency = F.col("copies")
    score = F.col("raw_score")
    value_counts = materialize(
        results.where(has_valid_score() & F.col("taken_at").isNotNull())
        .groupBy(
            "subtest_id",
            F.trunc(F.col("taken_at").cast("date"), "month").alias("month_start"),
            score,
        )
        .agg(F.count("*").alias("copies"))
    )
    monthly_stats = materialize_summary(
        value_counts.groupBy(*month_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            (F.sum(score * frequency) / F.sum(frequency)).alias("mean_score"),
            (
                F.sum(F.when(score > threshold, frequency).otherwise(0))
                / F.sum(frequency)
            ).alias("share_above"),
        )
        .withColumn(
            "month_no",
            F.row_number().over(
                Window.partitionBy("subtest_id").orderBy("month_start")
            ),
        )
    )

    # Add each score's share to its own month and subtract it from the next. The running sum is then the
    # difference between the two empirical CDFs.
    share = frequency / F.col("row_count")
    month_no = F.col("month_no")
    share_diffs = (
        skew_aware_join(value_counts, monthly_stats, month_keys)
        .select(
            "subtest_id",
            score,
            F.stack(F.lit(2), month_no, share, month_no + 1, -share).alias(
                "month_no", "step"
            ),
        )
        .groupBy("subtest_id", "month_no", score)
        .agg(F.sum("step").alias("step"))
    )
    cdf_diffs = (
        build_ordered_groups(share_diffs, ["subtest_id", "month_no"], ["raw_score"])
        .scan(gap=sum_before("step"))
        .rows
    )
    distances = (
        cdf_diffs.where(month_no > 1)
        .groupBy("subtest_id", "month_no")
        .agg(F.max(F.abs("gap")).alias("distance"))
    )
    capped_distances = distances.withColumn("distance", F.least("distance", F.lit(1.0)))
    return monthly_stats.join(
        capped_distances, ["subtest_id", "month_no"], "left"
    ).drop("month_no")
