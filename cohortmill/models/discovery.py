"""Subgroup discovery: find unusually high-scoring demographic groups and build a request payload for each."""

import json
import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortmill.assessments import SCORE_RANGE, has_valid_score
from cohortmill.functions.predicates import greater_than
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import (
    coalesce_if_small,
    materialize,
    materialize_summary,
)
from cohortmill.sources.storage import create_small_df

# Range bounds are multiples of these bin widths: the most frequent bins' edges, plus one below and one above all values.
STEP_WIDTHS = {"age": 10, "education": 1}
COMMON_STEPS = 16

_POPULATION_COLUMNS = ["gender", "country"]
_RANGE_COLUMNS = ["age_min", "age_max", "education_min", "education_max"]
_MAX_STEP = 1e12


def propose_segments(
    results: DataFrame, proposals: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Return the top disjoint groups by lift, each defined by gender, country, age range and education code range.

    A group's lift is the mean z-score of its rows. Accounts whose id is divisible by 3 are held out of the search,
    so ``holdout_lift`` shows how much of ``train_lift`` is overfitting. Groups are selected greedily, and each must
    contain at least ``min_share`` of the training rows. Ranges exclude their minimum and include their maximum.

    Requests have no upper bounds, so a proposal's ``payload`` selects a superset of its group. ``request_respondents``
    and ``request_holdout_lift`` describe that superset. Respondents are distinct accounts.
    """
    scored = _standard_scores(results)
    bin_columns = {
        f"{name}_step": _step(name, width) for name, width in STEP_WIDTHS.items()
    }
    grouped_train = (
        scored.where("NOT held_out")
        .withColumns(bin_columns)
        .groupBy(*_POPULATION_COLUMNS, *bin_columns)
    )
    bin_stats = coalesce_if_small(
        materialize(
            grouped_train.agg(F.count("*").alias("size"), F.sum("score").alias("total"))
        )
    )
    min_rows = min_share * (bin_stats.agg(F.sum("size")).first()[0] or 0)
    selected_groups = _pick_disjoint(
        materialize(_candidate_groups(bin_stats, min_rows)), proposals
    )
    return _evaluate_proposals(scored, selected_groups)


def _standard_scores(results: DataFrame) -> DataFrame:
    valid_results = results.where(has_valid_score() & F.col("user_id").isNotNull())
    sd = F.when(F.min("raw_score") < F.max("raw_score"), F.stddev_pop("raw_score"))
    subtest_stats = materialize_summary(
        valid_results.groupBy("subtest_id").agg(
            F.avg("raw_score").alias("mean"), sd.alias("sd")
        )
    )
    return skew_aware_join(valid_results, subtest_stats, ["subtest_id"]).selectExpr(
        *_POPULATION_COLUMNS,
        "age",
        "education_level AS education",
        "user_id",
        "user_id % 3 = 0 AS held_out",
        "coalesce(try_divide(raw_score - mean, sd), 0) AS score",
    )


def _step(col_name: str, width: int) -> Column:
    """Bin a column by rounding up to a multiple of ``width``. Values outside every possible range become null."""
    rounded = F.when(F.col(col_name) > _MAX_STEP, math.inf).otherwise(
        F.ceil(F.col(col_name) / width) * float(width)
    )
    return F.when(greater_than(col_name, -_MAX_STEP), rounded)


def _candidate_groups(bin_stats: DataFrame, min_rows: float) -> DataFrame:
    """Enumerate grid groups with at least ``min_rows`` rows, aggregating and pruning one dimension at a time."""
    groups = bin_stats.dropna()
    for name, width in STEP_WIDTHS.items():
        bin_col, min_col, max_col = f"{name}_step", f"{name}_min", f"{name}_max"
        bounds = _bin_edges(bin_stats.dropna(), bin_col, width)
        ranges = F.from_json(
            F.lit(json.dumps(list(combinations(bounds, 2)))), "array<array<double>>"
        )
        group_cols = [
            column
            for column in groups.columns
            if column not in (bin_col, "size", "total")
        ]
        groups = (
            groups.withColumn("range", F.explode(ranges))
            .withColumns({min_col: F.col("range")[0], max_col: F.col("range")[1]})
            .where(f"{min_col} < {bin_col} AND {bin_col} <= {max_col}")
            .groupBy(*group_cols, min_col, max_col)
            .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
            .where(F.col("size") >= min_rows)
        )
    return groups.select(
        *_POPULATION_COLUMNS, *_RANGE_COLUMNS, F.expr("total / size AS train_lift")
    )


def _bin_edges(bin_stats: DataFrame, bin_col: str, width: int) -> list[float]:
    bin_sizes = bin_stats.groupBy(bin_col).agg(F.sum("size").alias("size"))
    selected_bins = bin_sizes.orderBy(F.desc("size"), bin_col).take(
        COMMON_STEPS
    ) + bin_sizes.orderBy(bin_col).take(1)
    return sorted(
        {
            math.inf,
            *(
                edge
                for row in selected_bins
                for edge in (row[bin_col] - width, row[bin_col])
            ),
        }
    )


def _pick_disjoint(groups: DataFrame, max_groups: int) -> list[Row]:
    """Greedily select disjoint groups by lift. Ties go to the narrowest, which excludes the fewest candidates."""
    tie_breakers = [
        F.desc("age_min"),
        "age_max",
        F.desc("education_min"),
        "education_max",
    ]
    selected_groups = []
    while len(selected_groups) < max_groups and (
        best := groups.orderBy(
            F.round("train_lift", 12).desc(), *tie_breakers, *_POPULATION_COLUMNS
        ).first()
    ):
        selected_groups.append(best)
        overlaps = (F.col("gender") == best.gender) & (F.col("country") == best.country)
        for min_col, max_col in (_RANGE_COLUMNS[:2], _RANGE_COLUMNS[2:]):
            overlaps &= (F.col(min_col) < best[max_col]) & (
                F.col(max_col) > best[min_col]
            )
        groups = groups.where(~overlaps)
    return selected_groups


def _evaluate_proposals(scored: DataFrame, selected_groups: Sequence[Row]) -> DataFrame:
    """Evaluate the proposals on all rows, aggregating by account first so that each respondent is counted once."""
    range_fields = ", ".join(f"{name} double" for name in _RANGE_COLUMNS)
    schema = f"proposal_no int, gender string, country string, {range_fields}, train_lift double, payload string"
    rows = [
        (proposal_no, *group, _build_request_payload(group))
        for proposal_no, group in enumerate(selected_groups, 1)
    ]
    proposals = create_small_df(scored.sparkSession, rows, schema)
    matches_request = greater_than("age", F.col("age_min")) & greater_than(
        "education", F.col("education_min")
    )
    metrics = (
        scored.join(F.broadcast(proposals), _POPULATION_COLUMNS)
        .where(matches_request)
        .withColumn(
            "group_score",
            F.expr("if(age <= age_max AND education <= education_max, score, NULL)"),
        )
        .groupBy("proposal_no", "user_id", "held_out")
        .agg(
            *(
                F.expr(f"{agg}({column}) AS {column}_{agg}")
                for column in ("score", "group_score")
                for agg in ("sum", "count")
            )
        )
        .groupBy("proposal_no")
        .agg(
            F.expr("count_if(group_score_count > 0) AS respondents"),
            _holdout_mean("group_score").alias("holdout_lift"),
            F.count("*").alias("request_respondents"),
            _holdout_mean("score").alias("request_holdout_lift"),
        )
    )
    metric_cols = [
        "respondents",
        "train_lift",
        "holdout_lift",
        "request_respondents",
        "request_holdout_lift",
    ]
    evaluated = metrics.join(F.broadcast(proposals), "proposal_no")
    return evaluated.select(
        "proposal_no", *_POPULATION_COLUMNS, *_RANGE_COLUMNS, *metric_cols, "payload"
    )


def _holdout_mean(col_name: str) -> Column:
    return F.try_divide(
        *(
            F.sum(F.when(F.col("held_out"), F.col(f"{col_name}_{agg}")))
            for agg in ("sum", "count")
        )
    )


def _build_request_payload(group: Row) -> str:
    return json.dumps(
        {
            "filterGender": group.gender,
            "filterCountry": group.country,
            "filterAgeMin": group.age_min,
            "filterEducationMin": group.education_min,
            "filterRawScoreMin": SCORE_RANGE[0] - 1,
        }
    )
