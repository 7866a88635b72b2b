"""What-if analysis: compute segment sizes without curating the segments."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import KEY_COLUMNS
from cohortmill.functions.columns import all_of, quote_name, sum_of
from cohortmill.functions.predicates import greater_than, is_missing, is_true
from cohortmill.operators.dominance import count_above
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.segments import Segment
from cohortmill.operators.sizing import materialize
from cohortmill.plans.request_log import FILTER_COLUMNS, with_filters

_WORD_BITS = 63


def compute_filter_funnel(df: DataFrame, segment: Segment) -> DataFrame:
    """Return one row per criterion with its effect on the segment's row count.

    ``passing_alone`` counts rows that pass the criterion, ``remaining`` rows that pass it and all earlier ones,
    ``missing`` rows with no value in its column, and ``lost_only_here`` rows that fail only this criterion.
    """
    predicates = [is_true(criterion.holds()) for criterion in segment.criteria]
    only_one_fails = sum_of((~predicate).cast("int") for predicate in predicates) == 1
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("column_name"),
            F.count_if(predicate).alias("passing_alone"),
            F.count_if(cumulative_predicate).alias("remaining"),
            F.count_if(is_missing(df, name)).alias("missing"),
            F.count_if(~predicate & only_one_fails).alias("lost_only_here"),
        )
        for step_no, (name, predicate, cumulative_predicate) in enumerate(
            zip(segment.columns, predicates, accumulate(predicates, and_)), 1
        )
    ]
    return df.agg(F.array(*steps).alias("steps")).select(F.inline_outer("steps"))


def dry_run_requests(results_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return ``matching_rows`` and a status of 'ok', 'empty' or 'invalid' for each logged request."""
    filters_df = materialize(
        with_filters(requests_df.select("run_id", "payload"))
        .withColumnsRenamed(dict(zip(FILTER_COLUMNS, KEY_COLUMNS)))
        .distinct()
    )
    counts_df = count_above(
        results_df,
        filters_df,
        keys=["gender", "country"],
        values=["age", "education_level", "raw_score"],
    )
    is_valid = F.col("valid")
    matching_rows = F.col("matching_rows")
    return skew_aware_join(
        filters_df, materialize(counts_df), KEY_COLUMNS, "left"
    ).select(
        "run_id",
        F.when(~is_valid, "invalid")
        .when(matching_rows.isNull(), "empty")
        .otherwise("ok")
        .alias("status"),
        F.when(is_valid, F.coalesce(matching_rows, F.lit(0))).alias("matching_rows"),
    )


def sweep(
    results_df: DataFrame, group_cols: Sequence[str], grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Count ``matching_rows`` and distinct ``respondents`` per group at every point of a grid of lower bounds.

    ``grid`` maps each column to its candidate bounds, which appear in the output under the same column name. The
    grid points that a row passes are encoded as a bitmask, and a respondent's mask is the bitwise OR of their row
    masks. This avoids cross joining rows with the grid: only the distinct masks, with their counts, are exploded.
    """
    grid = {name: sorted(bounds) for name, bounds in grid.items()}
    points = list(product(*grid.values()))
    points_by_word = {
        f"word_{start}": points[start : start + _WORD_BITS]
        for start in range(0, len(points), _WORD_BITS)
    }
    masks_df = (
        results_df.dropna(subset=list(group_cols))
        .where(all_of(greater_than(name, bounds[0]) for name, bounds in grid.items()))
        .select(
            *group_cols,
            "user_id",
            *(
                _grid_pass_bitmask(grid, chunk).alias(word)
                for word, chunk in points_by_word.items()
            ),
        )
    )
    # Each row mask covers a hyperrectangle of the grid, so a respondent has at most one distinct mask per grid point.
    user_mask_counts_df = masks_df.groupBy(masks_df.columns).agg(
        F.count("*").alias("matching_rows")
    )
    row_masks = F.collect_list(
        F.struct(*points_by_word, "matching_rows", F.lit(False).alias("is_respondent"))
    )
    merged_words = [F.bit_or(word).alias(word) for word in points_by_word]
    is_respondent = F.col("user_id").isNotNull()
    respondent_mask = F.struct(
        *merged_words,
        F.expr("0L AS matching_rows"),
        is_respondent.alias("is_respondent"),
    )
    mask_counts_df = (
        user_mask_counts_df.groupBy(*group_cols, "user_id")
        .agg(F.array_append(row_masks, respondent_mask).alias("sets"))
        .select(*group_cols, F.inline("sets"))
        .groupBy(*group_cols, *points_by_word)
        .agg(
            F.sum("matching_rows").alias("matching_rows"),
            F.count_if("is_respondent").alias("respondents"),
        )
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("matching_rows", "respondents")]
    return (
        mask_counts_df.select(
            "*", F.posexplode(F.array(*points_by_word)).alias("word_no", "word")
        )
        .groupBy(*group_cols, "word_no", "word")
        .agg(*sum_exprs)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .where("bit_get(word, bit) = 1")
        .groupBy(
            *group_cols, (F.col("word_no") * _WORD_BITS + F.col("bit")).alias("point")
        )
        .agg(*sum_exprs)
        .select(*group_cols, *_grid_point_bounds(grid), "matching_rows", "respondents")
    )


def _grid_pass_bitmask(
    grid: Mapping[str, Sequence[int]], points: Sequence[tuple[int, ...]]
) -> Column:
    """Build a bitmask with one bit per entry in ``points``, set if the row exceeds all of that point's bounds."""
    column_masks = []
    for axis, (name, bounds) in enumerate(grid.items()):
        mask_by_bound = {
            bound: sum(
                1 << bit for bit, point in enumerate(points) if point[axis] <= bound
            )
            for bound in bounds
        }
        cases = " ".join(
            f"WHEN {quote_name(name)} > {bound} THEN {mask_by_bound[bound]}L"
            for bound in reversed(bounds)
        )
        column_masks.append(f"CASE {cases} ELSE 0L END")
    return F.expr(" & ".join(column_masks))


def _grid_point_bounds(grid: Mapping[str, Sequence[int]]) -> Iterator[Column]:
    """Decode the row-major grid index ``point`` (last column varies fastest) into each column's bound."""
    stride = math.prod(map(len, grid.values()))
    for name, bounds in grid.items():
        stride //= len(bounds)
        yield F.expr(
            f"array({', '.join(map(str, bounds))})[point DIV {stride} % {len(bounds)}]"
        ).alias(name)
