"""Membership of results and respondents in saved segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import materialize_summary
from cohortmill.operators.summaries import summarize
from cohortmill.plans.request_log import requested_segment, with_filters


def parse_valid_segments(saved_segments: DataFrame) -> DataFrame:
    """Return the ``segment_id`` and five filter columns of each saved segment with a valid payload."""
    return (
        with_filters(saved_segments.select("segment_id", "payload"))
        .where("valid")
        .drop("valid")
    )


def tag_segments(results: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each result to every segment it matches. ``results`` may be a streaming DataFrame.

    A single hash join on gender and country covers all segments, with the range filters as its residual condition.
    """
    keyed_segments = segments.withColumns(
        {"gender": F.col("filter_gender"), "country": F.col("filter_country")}
    )
    range_filters = requested_segment().without("gender", "country")
    return skew_aware_join(
        results, keyed_segments, ["gender", "country"], where=range_filters.matches()
    )


def summarize_segments(tagged_results: DataFrame) -> DataFrame:
    """Return each segment's gender, country, and minimum age and score, to verify that its filters were applied."""
    min_cols = {"min_age": F.col("age"), "min_score": F.col("raw_score")}
    return summarize(
        tagged_results, ["segment_id", "gender", "country"], min_cols, count=False
    )


def rank_top_scorers(tagged_results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` respondents by best score per segment and subtest, breaking ties by lowest ``user_id``."""
    best_scores = (
        tagged_results.dropna(subset=["user_id", "subtest_id"])
        .groupBy("segment_id", "subtest_id", "user_id")
        .agg(F.max("raw_score").alias("best_score"))
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("segment_id", "subtest_id").orderBy(
        F.desc("best_score"), "user_id"
    )
    top_scorers = best_scores.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    return top_scorers.select(
        "segment_id", "subtest_id", "place", "user_id", "best_score"
    )


def compute_overlap(tagged_results: DataFrame) -> DataFrame:
    """Compute the sizes, intersection size and Jaccard index for each pair of segments that share a respondent.

    Respondents are first counted by their set of segments. Pairs are then generated from these few distinct
    sets rather than per respondent.
    """
    segment_set_counts = (
        tagged_results.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("segment_id")).alias("segments"))
        .groupBy("segments")
        .agg(F.count("*").alias("respondents"))
    )
    pair_counts = materialize_summary(
        segment_set_counts.select(
            "*", F.posexplode("segments").alias("index", "segment_a")
        )
        .withColumn(
            "segment_b",
            F.explode(F.slice("segments", F.col("index") + 1, F.size("segments"))),
        )
        .groupBy("segment_a", "segment_b")
        .agg(F.sum("respondents").alias("shared"))
    )
    segment_sizes = pair_counts.where("segment_a = segment_b").select(
        "segment_a", "shared"
    )
    union_size = F.col("respondents_a") + F.col("respondents_b") - F.col("shared")
    return (
        pair_counts.where("segment_a < segment_b")
        .join(segment_sizes.toDF("segment_a", "respondents_a"), "segment_a")
        .join(segment_sizes.toDF("segment_b", "respondents_b"), "segment_b")
        .select("segment_a", "segment_b", "respondents_a", "respondents_b", "shared")
        .withColumn("jaccard", F.col("shared") / union_size)
    )
