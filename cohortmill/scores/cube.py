"""Results aggregated by every combination of demographic dimensions, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import SCORE_RANGE, age_band
from cohortmill.functions.codes import to_int_code
from cohortmill.operators.sizing import spread

DIMENSIONS = ("gender", "country", "age_band", "education_code")


def build_demographic_cube(results: DataFrame) -> DataFrame:
    """Compute row count, exact distinct respondents, and min and mean valid score for each subset of ``DIMENSIONS``.

    Rolled-up dimensions are null and are flagged in the ``rolled_up`` bitmask as 8, 4, 2 and 1 respectively.

    ``cube`` with a distinct count would shuffle every respondent sixteen times. Instead, rows are pre-aggregated to
    one per respondent and cell, so even a shared account has no more rows than the cube has cells. They are
    partitioned by respondent before being exploded, so each task can count its distinct respondents locally.
    """
    valid_score = F.when(F.col("raw_score").between(*SCORE_RANGE), F.col("raw_score"))
    user_cell_stats = (
        results.withColumns(
            {"age_band": age_band(), "education_code": to_int_code("education_level")}
        )
        .groupBy("user_id", *DIMENSIONS)
        .agg(
            F.count("*").alias("records"),
            F.min(valid_score).alias("min_score"),
            F.sum(valid_score).alias("total"),
            F.count(valid_score).alias("scored"),
        )
    )
    dimension_bits = enumerate(reversed(DIMENSIONS))
    masked_dimensions = {
        dim: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(dim))
        for bit, dim in dimension_bits
    }
    agg_exprs = [
        F.sum(col_name).alias(col_name) for col_name in ("records", "total", "scored")
    ]
    agg_exprs.append(F.min("min_score").alias("min_score"))
    return (
        spread(user_cell_stats, "user_id")
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))),
        )
        .withColumns(masked_dimensions)
        .groupBy("user_id", "rolled_up", *DIMENSIONS)
        .agg(*agg_exprs)
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(F.count("user_id").alias("respondents"), *agg_exprs)
        .withColumn("mean_score", F.try_divide("total", "scored"))
        .select(
            "rolled_up",
            *DIMENSIONS,
            "records",
            "respondents",
            "min_score",
            "mean_score"
        )
    )
