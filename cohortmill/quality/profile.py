"""Column profiling and daily data quality metrics for the raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import any_of, as_column
from cohortmill.functions.predicates import is_missing
from cohortmill.operators.segments import Segment
from cohortmill.operators.sizing import materialize_summary
from cohortmill.operators.summaries import fill_missing_periods, union_all

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, NaN and exact distinct counts, and its range or maximum length.

    Each column is scanned and aggregated separately. Columnar files are therefore read only once in total, and
    the shuffle carries value counts rather than a null-padded copy of each row per column.
    """
    return union_all(
        _profile_column(df, col_name, dtype) for col_name, dtype in df.dtypes
    )


def _profile_column(df: DataFrame, col_name: str, dtype: str) -> DataFrame:
    numeric_expr = (
        "CAST(value AS DOUBLE)"
        if dtype in ("double", "float")
        else "CAST(NULL AS DOUBLE)"
    )
    string_expr = "value" if dtype == "string" else "CAST(NULL AS STRING)"
    value_counts = df.groupBy(as_column(col_name)).count().toDF("value", "copies")
    stats = value_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count",
        f"coalesce(sum(copies) FILTER (WHERE isnan({numeric_expr})), 0) AS nan_count",
        f"count(value) - count_if(isnan({numeric_expr})) AS distinct_count",
        f"min(nanvl({numeric_expr}, NULL)) AS min_value",
        f"max(nanvl({numeric_expr}, NULL)) AS max_value",
        f"max(length({string_expr})) AS max_length",
    )
    return stats.select(F.lit(col_name).alias("column_name"), "*")


def compute_daily_trend(results: DataFrame, segment: Segment) -> DataFrame:
    """Count total, incomplete, late and in-segment rows per received date, with the prior seven days' row count.

    Dates with no data are filled with zeros.
    """
    received_date = F.col("received_date")
    daily_counts = materialize_summary(
        results.where(F.col("received_at").isNotNull())
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(
                any_of(is_missing(results, col_name) for col_name in segment.columns)
            ).alias("incomplete_rows"),
            F.count_if(
                F.col("received_at") - F.col("taken_at")
                > F.expr(LATE_ARRIVAL_THRESHOLD)
            ).alias("late_rows"),
            F.count_if(segment.matches()).alias("segment_rows"),
        )
    )
    previous_week_counts = (
        daily_counts.withColumn("days_later", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .groupBy(F.date_add(received_date, "days_later").alias("received_date"))
        .agg(F.sum("row_count").alias("previous_week_rows"))
    )
    return (
        fill_missing_periods(daily_counts, "received_date")
        .join(previous_week_counts, "received_date", "left")
        .fillna(0)
    )
