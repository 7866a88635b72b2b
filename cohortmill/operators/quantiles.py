"""Exact ranks and percentiles from value counts, so that no task holds all values of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.ordered import group_sum, build_ordered_groups, sum_before


def compute_distribution(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its frequency and the number of rows with a lower value.

    These are ``copies`` and ``below``. Each row also has its group's row count (``group_size``) and sum of
    values (``group_total``).
    """
    value_counts_df = df.groupBy(*by, value_col).agg(F.count("*").alias("copies"))
    groups = build_ordered_groups(value_counts_df, by, [value_col]).scan(
        below=sum_before("copies"),
        group_size=group_sum("copies"),
        group_total=group_sum(F.col(value_col) * F.col("copies")),
    )
    return groups.rows


def percentile_of(value_col: str, quantile: float) -> Column:
    """Aggregate a group from ``compute_distribution`` to a percentile, interpolating between the two nearest rows."""
    position = (F.col("group_size") - 1) * quantile

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value_col).cast("double")))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
