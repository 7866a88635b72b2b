"""Tests that compare approximate aggregations and samples with exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmill.quality.audit import find_heavy_hitters, stratified_sample
from cohortmill.quality.outliers import clip_outliers
from cohortmill.quality.queries import stratified_audit_sample
from cohortmill.scores.queries import approx_score_quantiles
from cohortmill.segments.audience import build_monthly_sketches, reach
from cohortmill.segments.queries import approx_segment_reach
from cohortmill.sources.datasets import read_results
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows
from tests.made_up import INFINITY, NAN


def test_reach_is_within_five_percent(spark, either_dir):
    users_by_group = defaultdict(list)
    for row in (
        read_results(spark, either_dir).dropna(subset=["user_id", "taken_at"]).collect()
    ):
        for period in (f"{row.taken_at:%Y-%m}", "all"):
            users_by_group[row.gender, row.country, period].append(row.user_id)

    estimates = approx_segment_reach(spark, either_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(ids)) for group, ids in users_by_group.items()],
    )
    for row in estimates:
        assert row.respondents == pytest.approx(
            len(set(users_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_reach_counts_distinct_respondents_across_months_regardless_of_duplicates_and_order(
    spark,
):
    month = F.expr("make_timestamp_ntz(2026, 1 + id DIV 100000, 1, 0, 0, 0)")
    results_df = spark.range(300_000).select(
        (F.col("id") % 150_000).alias("user_id"), month.alias("taken_at")
    )

    def estimate_reach(df):
        return {
            row.period: row.respondents
            for row in reach(build_monthly_sketches(df, []), []).collect()
        }

    estimates = estimate_reach(results_df.coalesce(1))
    assert estimates == estimate_reach(results_df.union(results_df).repartition(5))
    assert estimates == pytest.approx(
        {"2026-01": 1e5, "2026-02": 1e5, "2026-03": 1e5, "all": 1.5e5}, rel=0.05
    )


def test_approx_quantiles_are_within_one_percentage_point(spark, either_dir):
    scores_by_group = defaultdict(list)
    for row in read_results(spark, either_dir).collect():
        if None not in (row.subtest_id, row.raw_score) and 0 <= row.raw_score <= 1000:
            scores_by_group[row.subtest_id, row.country].append(row.raw_score)

    quantiles = approx_score_quantiles(spark, either_dir).collect()
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(scores_by_group, 6)
    for row in quantiles:
        group_scores = np.array(scores_by_group[row[:2]])
        assert row.row_count == len(group_scores) and row.score in group_scores
        assert 100 * np.mean(group_scores < row.score) <= row.level_pct + 1
        assert 100 * np.mean(group_scores <= row.score) >= row.level_pct - 1


def test_heavy_hitter_threshold_is_inclusive(spark):
    keys = [None] * 50 + [1] * 10 + [2] * 9 + list(range(100, 1081))
    assert find_heavy_hitters(
        create_small_df(spark, [(key,) for key in keys], "key int"), "key", 100
    ).collect() == [(1, 10, 1000)]


def test_audit_sample_has_exact_size_per_stratum(spark, either_dir, either_size):
    ids_by_stratum = defaultdict(set)
    for row in read_results(spark, either_dir).dropna(subset="result_id").collect():
        ids_by_stratum[row.gender, row.country].add(row.result_id)

    sample = stratified_audit_sample(spark, either_dir).collect()
    sample_sizes = Counter(row[:2] for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(len(ids) / 100) for stratum, ids in ids_by_stratum.items()
    }
    assert len(set(sample)) == len(sample)
    for row in sample:
        assert row.result_id in ids_by_stratum[row[:2]]
        assert (row.stratum_size, row.weight) == (
            len(ids_by_stratum[row[:2]]),
            row.stratum_size / sample_sizes[row[:2]],
        )


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    population_df = spark.range(100_000).withColumn("stratum", F.col("id") < 0)

    def sample_ids(df, seed=0):
        return sorted(
            row.id
            for row in stratified_sample(df, ["stratum"], "id", seed=seed).collect()
        )

    sample = sample_ids(population_df)
    assert 0.45 < np.mean(np.array(sample) < 50_000) < 0.55
    assert (
        sample
        == sample_ids(population_df.union(population_df).repartition(5))
        != sample_ids(population_df, seed=1)
    )


def test_sigma_clipping_detects_masked_outliers_and_keeps_boundary_values(spark):
    groups = {
        "layered": [9.0, 10.0, 11.0] * 20 + [25.0, 1e15, 1e300, NAN, INFINITY, None],
        "exactly three sigmas": [700.1] * 9 + [700.2],
        "constant": [0.1] * 30,
    }
    df = create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    assert_same_rows(
        clip_outliers(df, "name", "x").collect(),
        [("layered", 1e300, 1), ("layered", 1e15, 2), ("layered", 25.0, 3)],
    )
