"""Count and minimum aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.predicates import as_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("total"))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the number of rows matching each named condition."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def column_minimums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``min_<column>`` for each given numeric column, ignoring null and NaN."""
    return summarize(
        df, [], {f"min_{name}": as_number(name) for name in columns}, count=False
    )


def summarize(
    df: DataFrame, by: Sequence[str], minimums: Mapping[str, Column], count: bool = True
) -> DataFrame:
    """Compute the minimum of each named expression per group and, optionally, the row count as ``records``."""
    count_exprs = [F.count("*").alias("records")] if count else []
    return df.groupBy(*by).agg(
        *count_exprs, *(F.min(expr).alias(name) for name, expr in minimums.items())
    )


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named stage with its ``row_count``."""
    return union_all(
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )


def fill_missing_periods(
    counts_df: DataFrame, date_col: str, step_days: int = 1
) -> DataFrame:
    """Zero-fill missing periods between the first and last date of daily or weekly counts."""
    date_range_df = counts_df.agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    )
    offsets = F.sequence(F.lit(0), F.date_diff("last", "first"), F.lit(step_days))
    date_spine_df = date_range_df.select(
        "first", F.explode(offsets).alias("offset")
    ).select(F.date_add("first", "offset").alias(date_col))
    return date_spine_df.join(counts_df, date_col, "left").fillna(0)
