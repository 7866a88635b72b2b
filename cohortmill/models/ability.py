"""Estimate sitting ability separately from subtest difficulty when not every sitting includes every subtest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import (
    coalesce_if_small,
    materialize,
    materialize_summary,
)
from cohortmill.scores.sittings import aggregate_sitting_scores


def fit_abilities(results: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ``1 + score = sitting factor * subtest factor`` by alternating least squares in log space.

    Returns one row per subtest and one per sitting. Both update steps compute means, so sittings with the same set
    of subtests can be pre-aggregated without changing the result. The iterations run on those aggregates, and the
    sittings are scanned only twice.
    """
    scores = (
        materialize(aggregate_sitting_scores(results).drop("user_id"))
        .withColumn("taken", F.col("scores.subtest_id"))
        .select("sitting_id", "taken", F.inline("scores"))
        .withColumn("log_score", F.log1p("score"))
    )
    pooled_scores = scores.groupBy("taken", "subtest_id").agg(
        F.count("*").alias("size"), F.avg("log_score").alias("log_score")
    )
    levels = _fit_levels(coalesce_if_small(materialize(pooled_scores)), iterations)

    abilities = (
        skew_aware_join(scores, levels.drop("scores"), ["subtest_id"])
        .groupBy("sitting_id")
        .agg(
            F.count("*").alias("scores"),
            F.avg(F.expr("log_score - level")).alias("ability"),
        )
    )
    return levels.selectExpr(
        "'subtest' AS kind", "subtest_id AS entity_id", "scores", "exp(level) AS factor"
    ).union(abilities.selectExpr("'sitting'", "sitting_id", "scores", "exp(ability)"))


def _fit_levels(pooled_scores: DataFrame, iterations: int) -> DataFrame:
    """Return each subtest's ``scores`` count and final fitted ``level``, with abilities initialised to zero."""
    agg_exprs = [
        F.sum("size").alias("scores"),
        F.expr("sum(size * (log_score - ability)) / sum(size)").alias("level"),
    ]
    ability = F.avg(F.expr("log_score - level")).over(Window.partitionBy("taken"))

    levels = materialize_summary(
        pooled_scores.withColumn("ability", F.lit(0.0))
        .groupBy("subtest_id")
        .agg(*agg_exprs)
    )
    for _ in range(iterations - 1):
        with_ability = skew_aware_join(
            pooled_scores, levels, ["subtest_id"]
        ).withColumn("ability", ability)
        levels = materialize_summary(with_ability.groupBy("subtest_id").agg(*agg_exprs))
    return levels
