"""Outlier detection by iterative sigma clipping, so that extreme outliers cannot mask smaller ones."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.predicates import is_finite
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import (
    coalesce_if_small,
    materialize,
    materialize_summary,
)
from cohortmill.operators.summaries import union_all

# Widen the bounds slightly so that floating-point error does not clip a value exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-11


def clip_outliers(
    df: DataFrame, group: str, value: str, num_sigmas: float = 3
) -> DataFrame:
    """Return the rows removed by sigma clipping, with the iteration that removed each as ``round_no``.

    Each iteration removes values more than ``num_sigmas`` population standard deviations from their group's
    mean, until convergence. A group's retained values always form an interval, so iterations only tighten two
    bounds and operate on value counts. The input rows are scanned twice and never shuffled.
    """
    valid_df = df.where(F.col(group).isNotNull() & is_finite(value))
    value_counts = coalesce_if_small(
        materialize(
            valid_df.groupBy(group, F.col(value).alias("value")).agg(
                F.count("*").alias("copies")
            )
        )
    )
    inlier_counts, bounds_history = value_counts, []
    for iteration in count(1):
        bounds = materialize_summary(
            _compute_next_bounds(inlier_counts, group, num_sigmas)
        )
        bounds_history.append(
            bounds.select(
                group,
                F.struct(F.lit(iteration).alias("number"), "low", "high").alias("step"),
            )
        )
        if bounds.isEmpty():
            break
        inlier_counts = skew_aware_join(
            value_counts,
            bounds,
            [group],
            "left_semi",
            where=F.expr("value BETWEEN low AND high"),
        )

    def is_out_of_bounds(step: Column) -> Column:
        return ~F.col(value).between(step["low"], step["high"])

    group_bounds = materialize_summary(
        coalesce_if_small(union_all(bounds_history))
        .groupBy(group)
        .agg(F.sort_array(F.collect_list("step")).alias("_steps"))
    )
    outliers = skew_aware_join(valid_df, group_bounds, [group]).where(
        is_out_of_bounds(F.element_at("_steps", -1))
    )
    return outliers.select(
        *df.columns, F.filter("_steps", is_out_of_bounds)[0]["number"].alias("round_no")
    )


def _compute_next_bounds(
    inlier_counts: DataFrame, group: str, num_sigmas: float
) -> DataFrame:
    """Compute the next ``low`` and ``high`` bounds for groups that still have outliers, omitting converged groups."""
    group_stats = inlier_counts.groupBy(group).agg(
        F.expr("sum(value * copies) / sum(copies) AS mean"),
        F.expr("min(value) AS smallest"),
        F.expr("max(value) AS largest"),
    )
    # Centre on the precomputed mean and scale by the range for numerical stability. Squaring the raw values would
    # let a single extreme value cause precision loss or overflow.
    scaled_stddev = F.expr(
        "sqrt(sum(power((value - mean) / (largest - smallest), 2) * copies) / sum(copies))"
    )
    return (
        skew_aware_join(
            inlier_counts,
            materialize_summary(group_stats.where("smallest < largest")),
            [group],
        )
        .groupBy(*group_stats.columns)
        .agg(
            (
                scaled_stddev
                * F.expr("largest - smallest")
                * (num_sigmas * _TOLERANCE_FACTOR)
            ).alias("reach")
        )
        .where(
            is_finite("reach")
            & F.expr("smallest < mean - reach OR largest > mean + reach")
        )
        .selectExpr(
            group,
            "greatest(smallest, mean - reach) AS low",
            "least(largest, mean + reach) AS high",
        )
    )
