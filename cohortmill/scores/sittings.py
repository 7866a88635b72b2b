"""Score aggregations per sitting. A sitting is one session in which a respondent takes several subtests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import has_valid_score
from cohortmill.functions.dates import seconds_between
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.ordered import (
    max_before,
    build_ordered_groups,
    row_number,
    lag,
)
from cohortmill.operators.sizing import materialize, materialize_summary

MAX_PIVOT_SUBTESTS = 32
SECONDS_PER_DAY = 86_400


def aggregate_sitting_scores(results: DataFrame) -> DataFrame:
    """Return one row per sitting with its minimum ``user_id`` and best ``scores``, sorted by ``subtest_id``.

    Up to ``MAX_PIVOT_SUBTESTS`` subtests are pivoted in a single aggregation, so a sitting is shuffled as one
    row. Larger batteries fall back to a two-stage aggregation.
    """
    valid_results = results.where(has_valid_score() & F.col("sitting_id").isNotNull())
    subtest_ids = sorted(
        row.subtest_id
        for row in valid_results.select("subtest_id")
        .distinct()
        .take(MAX_PIVOT_SUBTESTS + 1)
    )
    min_user_id = F.min("user_id").alias("user_id")
    if not 0 < len(subtest_ids) <= MAX_PIVOT_SUBTESTS:
        best_scores = valid_results.groupBy("sitting_id", "subtest_id").agg(
            min_user_id, F.max("raw_score").alias("score")
        )
        scores = F.sort_array(F.collect_list(F.struct("subtest_id", "score")))
        return best_scores.groupBy("sitting_id").agg(
            min_user_id, scores.alias("scores")
        )

    pivot_sql = ", ".join(
        f"struct({subtest_id}L AS subtest_id, max(if(subtest_id = {subtest_id}L, raw_score, NULL)) AS score)"
        for subtest_id in subtest_ids
    )
    return valid_results.groupBy("sitting_id").agg(
        min_user_id,
        F.expr(f"filter(array({pivot_sql}), s -> s.score IS NOT NULL) AS scores"),
    )


def compute_subtest_stats(sittings: DataFrame) -> DataFrame:
    """Compute each subtest's ``mean`` and population ``sd`` over one score per sitting; ``sd`` is null if constant."""
    return (
        sittings.select(F.inline("scores"))
        .groupBy("subtest_id")
        .agg(
            F.avg("score").alias("mean"),
            F.when(F.min("score") < F.max("score"), F.stddev_pop("score")).alias("sd"),
        )
    )


def compute_composite_index(results: DataFrame) -> DataFrame:
    """Compute each sitting's composite index: 100 plus 15 times the mean z-score of its subtests."""
    sittings = materialize(aggregate_sitting_scores(results))
    z_score = F.coalesce(F.try_divide(F.expr("score - mean"), "sd"), F.lit(0.0))
    scores = sittings.select("sitting_id", "user_id", F.inline("scores"))
    return (
        skew_aware_join(
            scores, materialize_summary(compute_subtest_stats(sittings)), ["subtest_id"]
        )
        .groupBy("sitting_id", "user_id")
        .agg(
            F.count("*").cast("int").alias("subtests"),
            (100 + 15 * F.avg(z_score)).alias("composite"),
        )
    )


def compute_retest_changes(results: DataFrame) -> DataFrame:
    """Compare each repeat attempt at a subtest with the account's previous attempt and previous best score."""
    partition_cols = ["user_id", "subtest_id"]
    attempts = (
        results.where(has_valid_score())
        .dropna(subset=["user_id", "sitting_id", "taken_at"])
        .groupBy(*partition_cols, "sitting_id")
        .agg(F.max("raw_score").alias("score"), F.min("taken_at").alias("taken_at"))
    )
    ordered_attempts = build_ordered_groups(
        attempts, partition_cols, ["taken_at", "sitting_id"]
    ).scan(
        attempt_no=row_number(),
        before=lag(F.struct("score", "taken_at")),
        best_before=max_before("score"),
    )
    return ordered_attempts.rows.where("attempt_no > 1").select(
        *partition_cols,
        "sitting_id",
        "attempt_no",
        "score",
        (F.col("score") - F.col("before.score")).alias("score_change"),
        (
            seconds_between(F.col("before.taken_at"), "taken_at").cast("double")
            / SECONDS_PER_DAY
        ).alias("gap_days"),
        (F.col("score") > F.col("best_before")).alias("personal_best"),
    )
