"""Norm tables, percentile ranks and score cut-offs by reference group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import age_band, has_valid_age, has_valid_score
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.quantiles import compute_distribution, percentile_of
from cohortmill.operators.sizing import materialize

# The rank error of an approximate percentile is at most the group's row count divided by this value.
APPROX_PERCENTILE_ACCURACY = 1000


def _valid_results_with_age_band(results: DataFrame) -> DataFrame:
    return results.where(has_valid_score() & has_valid_age()).withColumn(
        "age_band", age_band()
    )


def build_norm_table(
    results: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute row count, mean, sample standard deviation and exact percentiles per subtest, gender and age band."""
    group_cols = ["subtest_id", "gender", "age_band"]
    group_size = F.col("group_size")
    mean = F.col("group_total") / F.col("group_size")
    sum_of_squares = F.sum(F.col("copies") * (F.col("raw_score") - mean) ** 2)
    return (
        compute_distribution(
            _valid_results_with_age_band(results), group_cols, "raw_score"
        )
        .groupBy(*group_cols)
        .agg(
            F.max(group_size).alias("row_count"),
            F.max(mean).alias("mean_score"),
            F.sqrt(F.try_divide(sum_of_squares, F.max(group_size) - 1)).alias(
                "sd_score"
            ),
            *(
                percentile_of("raw_score", pct / 100).alias(f"p{pct}")
                for pct in percentiles
            ),
        )
    )


def compute_percentile_ranks(results: DataFrame) -> DataFrame:
    """Compute each result's mid-rank percentile within its subtest and age band.

    Ranks are computed per distinct score and joined back to avoid sorting the results.
    """
    group_cols = ["subtest_id", "age_band"]
    valid_results = _valid_results_with_age_band(results).select(
        "result_id", *group_cols, "raw_score"
    )
    rank_expr = F.expr("100 * (below + copies / 2) / group_size").alias(
        "percentile_rank"
    )
    ranks = materialize(
        compute_distribution(valid_results, group_cols, "raw_score").select(
            *group_cols, "raw_score", rank_expr
        )
    )
    return skew_aware_join(valid_results, ranks, [*group_cols, "raw_score"])


def estimate_score_percentiles(
    results: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate score percentiles, returning one row per group and ``level_pct``."""
    percentile_scores = F.percentile_approx(
        "raw_score", [pct / 100 for pct in percentiles], APPROX_PERCENTILE_ACCURACY
    )
    return (
        results.where(has_valid_score())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), percentile_scores).alias(
                "cut_offs"
            ),
        )
        .select(
            *group_cols, "row_count", F.explode("cut_offs").alias("level_pct", "score")
        )
        .select(*group_cols, "level_pct", "row_count", "score")
    )
