"""Tests that compare the models with NumPy on the full dataset and check holdout accuracy."""

import random
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortmill.models import queries
from cohortmill.models.clusters import cluster_sittings
from cohortmill.models.discovery import propose_segments
from cohortmill.models.factors import principal_components
from cohortmill.models.imputation import holdout_accuracy, impute_education
from cohortmill.models.regression import fit_norms
from cohortmill.operators.segments import select_segment
from cohortmill.plans.requests import Deployment, resolve_request
from cohortmill.scores.correlation import compute_correlations
from cohortmill.scores.sittings import MAX_PIVOT_SUBTESTS
from cohortmill.session import session_settings
from cohortmill.sources.datasets import read_results
from tests import made_up
from tests.comparing import assert_same_rows

FEBRUARY = date(2026, 2, 1)


def filter_valid_scores(results_df) -> pd.DataFrame:
    pdf = results_df.toArrow().to_pandas()
    return pdf[pdf.subtest_id.notna() & pdf.raw_score.between(0, 1000)].astype(
        {"subtest_id": int}
    )


def pivot_max_scores(results_df) -> pd.DataFrame:
    return filter_valid_scores(results_df).pivot_table(
        "raw_score", "sitting_id", "subtest_id", "max"
    )


def compute_score_profiles(results_df) -> pd.DataFrame:
    scores = pivot_max_scores(results_df)
    return ((scores - scores.mean()) / scores.std(ddof=0)).fillna(0)


def fit_least_squares(results_df) -> list[tuple]:
    pdf = filter_valid_scores(results_df)
    fits = []
    for subtest_id, group in pdf[
        pdf.gender.isin(["f", "m"]) & pdf.age.between(18, 110)
    ].groupby("subtest_id"):
        scaled_age = (group.age - 40) / 10
        design_matrix = np.column_stack(
            [np.ones(len(group)), scaled_age, scaled_age**2, group.gender == "f"]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, group.raw_score)
        rmse = float(
            np.sqrt(np.mean((design_matrix @ coefficients - group.raw_score) ** 2))
        )
        if len(group) >= 10:
            fits.append(
                (
                    subtest_id,
                    len(group),
                    *([*coefficients.tolist(), rmse] if rank == 4 else [None] * 5),
                )
            )
    return fits


def test_regression_matches_least_squares(spark, either_dir):
    expected = fit_least_squares(read_results(spark, either_dir))
    assert_same_rows(queries.regression_norms(spark, either_dir).collect(), expected)


def test_regression_is_null_exactly_when_rank_deficient(spark):
    age_cases = [
        ([20, 30, 40], []),
        ([20], [30]),
        ([20, 50], [30]),
        ([20, 50], [30, 40]),
        ([20, 50], [30, 45]),
        ([20, 30, 40], [60]),
        ([20], []),
    ]
    rows = [
        {
            "subtest_id": subtest_id,
            "gender": gender,
            "age": float(age),
            "raw_score": float(age * replicate % 37),
        }
        for subtest_id, ages_by_gender in enumerate(age_cases)
        for gender, ages in zip("fm", ages_by_gender)
        for age in ages
        for replicate in range(6)
    ]
    results_df = made_up.results(spark, *rows)
    fits = fit_norms(results_df).collect()
    assert {fit.subtest_id for fit in fits if fit.rmse is not None} == {4, 5}
    assert_same_rows(fits, fit_least_squares(results_df))


def test_factors_match_covariance_matrix_eigenvectors(spark, either_dir):
    profiles = compute_score_profiles(read_results(spark, either_dir))
    _, singular_values, components = np.linalg.svd(profiles, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    expected = [
        (
            component_no,
            subtest_id,
            float(loading * np.sign(max(component, key=abs))),
            float(variance_ratio),
        )
        for component_no, component, variance_ratio in zip(
            (1, 2, 3), components, variance_ratios
        )
        for subtest_id, loading in zip(profiles.columns, component)
    ]
    assert_same_rows(queries.subtest_factors(spark, either_dir).collect(), expected)


def test_explained_variance_is_null_for_constant_scores(spark):
    assert principal_components(
        made_up.results(spark, {}, {"sitting_id": 2})
    ).collect() == [(1, 1, 1.0, None)]


def test_correlations_match_pandas_when_subtests_exceed_pivot_limit(spark):
    rng = random.Random(0)
    subtests = range(MAX_PIVOT_SUBTESTS + 8)
    rows = [
        {
            "sitting_id": i % 90,
            "subtest_id": rng.choice(subtests),
            "raw_score": rng.uniform(0, 999),
        }
        for i in range(3000)
    ]
    results_df = made_up.results(spark, *rows)
    expected = pivot_max_scores(results_df).corr()
    assert_same_rows(
        compute_correlations(results_df).drop("sittings").collect(),
        [
            (a, b, float(expected.loc[a, b]))
            for a in subtests
            for b in subtests
            if a < b
        ],
    )


def test_clusters_converge_with_inertia_no_worse_than_quartile_baseline(
    spark, either_dir
):
    results_df = read_results(spark, either_dir)
    profiles = compute_score_profiles(results_df)
    assignments = (
        queries.score_profile_clusters(spark, either_dir)
        .toPandas()
        .set_index("sitting_id")
        .sort_index()
    )
    assert (
        assignments.subtests.to_dict()
        == pivot_max_scores(results_df).count(axis=1).to_dict()
    )
    assert set(assignments.cluster_no) == {0, 1, 2, 3}

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    labels = assignments.cluster_no.to_numpy()
    distances = (
        (profiles.to_numpy()[:, None] - profiles.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert compute_inertia(labels) <= compute_inertia(
        pd.qcut(profiles.sum(axis=1).rank(method="first"), 4, labels=False)
    )


@pytest.mark.parametrize("rare_scores", [[], [401.0], [400.001, 400.002, 999.0]])
def test_rare_profiles_fill_otherwise_empty_clusters(spark, rare_scores):
    scores = [400.0] * 20_000 + rare_scores
    results_df = made_up.results(
        spark,
        *({"sitting_id": i, "raw_score": score} for i, score in enumerate(scores)),
    )
    assert cluster_sittings(results_df).select(
        "cluster_no"
    ).distinct().count() == 1 + len(rare_scores)


def test_clustering_recovers_synthetic_clusters_with_many_subtests(spark):
    rng = random.Random(0)
    rows = [
        {
            "sitting_id": sitting,
            "subtest_id": subtest,
            "raw_score": rng.gauss(600 if subtest % 4 == sitting % 4 else 300, 9),
        }
        for sitting in range(40)
        for subtest in rng.sample(range(200), 150)
    ]
    assignments = cluster_sittings(made_up.results(spark, *rows)).collect()
    assert (
        len({(row.sitting_id % 4, row.cluster_no) for row in assignments})
        == len({row.cluster_no for row in assignments})
        == 4
    )


def test_imputation_accuracy_meets_mode_by_age_decade_baseline(spark, medium_dir):
    pdf = read_results(spark, medium_dir).toArrow().to_pandas()
    labelled = pdf[pdf.education_level.isin(range(1, 9))].assign(decade=pdf.age // 10)
    is_training = labelled.taken_at < pd.Timestamp(FEBRUARY)
    training = labelled[is_training]
    holdout = labelled[~is_training]
    mode_by_decade = training.groupby("decade").education_level.agg(
        lambda codes: codes.mode()[0]
    )
    baseline_predictions = holdout.decade.map(mode_by_decade).fillna(
        training.education_level.mode()[0]
    )

    predictions_df = queries.education_imputation(spark, medium_dir)
    role_counts = dict(
        predictions_df.where("predicted_code BETWEEN 1 AND 8")
        .groupBy("row_role")
        .count()
        .collect()
    )
    assert role_counts == {
        "holdout": len(holdout),
        "missing": pdf.education_level.isna().sum(),
    }
    assert (
        holdout_accuracy(predictions_df)
        >= np.mean(baseline_predictions == holdout.education_level) - 0.01
    )


def test_overrepresented_respondent_does_not_bias_predictions_for_other_ages(spark):
    other_rows = [
        {"age": 25.0, "education_level": code, "gender": "m", "country": "CA"}
        for code in (3.0, 3.0, 7.0)
    ] * 2000
    results_df = made_up.results(
        spark, *other_rows, *[{}] * 3000, {"age": 25.0, "education_level": None}
    )
    assert impute_education(results_df, FEBRUARY).first().predicted_code == 3


def test_imputation_does_not_train_on_holdout(spark):
    holdout_row = {"taken_at": datetime(2026, 2, 1), "education_level": 2.0}
    unlabelled_row = {
        "education_level": None,
        "age": None,
        "gender": None,
        "raw_score": made_up.NAN,
    }
    training_rows = [{"age": 25.0, "education_level": 3.0}] * 5 + [
        {"age": 65.0, "education_level": 6.0}
    ] * 9
    results_df = made_up.results(
        spark, *training_rows, *[{**holdout_row, "age": 25.0}] * 50, unlabelled_row
    )
    predictions_df = (
        impute_education(results_df, FEBRUARY)
        .select("row_role", "predicted_code")
        .distinct()
    )
    assert_same_rows(predictions_df.collect(), [("holdout", 3), ("missing", 6)])
    assert (
        impute_education(made_up.results(spark, holdout_row), FEBRUARY)
        .first()
        .predicted_code
        is None
    )


def test_imputation_returns_one_row_per_input_for_every_null_pattern(
    spark, either_size
):
    feature_values = {
        "age": [35.0, None],
        "gender": ["f", None],
        "subtest_id": [3, None],
        "raw_score": [1.2, None],
    }
    null_patterns = [
        dict(zip(feature_values, values))
        for values in product(*feature_values.values())
    ]
    rows = [
        {**pattern, "education_level": code}
        for code in (None, 3.0, 6.0)
        for pattern in null_patterns
    ]
    predictions = impute_education(made_up.results(spark, *rows), FEBRUARY).collect()
    assert sorted(row.result_id for row in predictions) == list(
        range(1, len(null_patterns) + 1)
    )


def test_correlations_and_factors_are_numerically_stable_on_nearly_constant_scores(
    spark,
):
    rng = random.Random(0)
    rows = [
        {
            "sitting_id": i // 2,
            "subtest_id": i % 2,
            "raw_score": 900 + rng.uniform(0, 1e-5),
        }
        for i in range(2000)
    ]
    results_df = made_up.results(spark, *rows)
    expected = (pivot_max_scores(results_df) - 900).corr().loc[0, 1]
    assert principal_components(results_df).first().variance_share == pytest.approx(
        (1 + abs(expected)) / 2, abs=1e-6
    )
    with_outlier_df = results_df.union(
        made_up.results(spark, {"sitting_id": -1, "raw_score": 0.0})
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        assert compute_correlations(
            with_outlier_df
        ).first().correlation == pytest.approx(expected, abs=1e-6)


def test_models_support_more_than_a_thousand_subtests(spark):
    rng = random.Random(0)
    rows = [
        {
            "sitting_id": i % 300,
            "subtest_id": i % 1001,
            "raw_score": rng.uniform(0, 999),
        }
        for i in range(3003)
    ]
    results_df = made_up.results(spark, *rows)
    assert principal_components(results_df).count() == 3 * 1001
    assert {row.cluster_no for row in cluster_sittings(results_df).collect()} == {
        0,
        1,
        2,
        3,
    }


def prepare_model_scores(results_df) -> pd.DataFrame:
    pdf = filter_valid_scores(results_df).dropna(subset="user_id")
    by_subtest = pdf.groupby("subtest_id").raw_score
    z_scores = (pdf.raw_score - by_subtest.transform("mean")) / by_subtest.transform(
        "std", ddof=0
    )
    return pdf.assign(score=z_scores.fillna(0), held_out=pdf.user_id % 3 == 0)


def test_proposals_are_disjoint_and_metrics_match_source_rows(spark, either_dir):
    pdf = prepare_model_scores(read_results(spark, either_dir))
    proposals = sorted(queries.segment_discovery(spark, either_dir).collect())
    seen_indices = set()
    assert [
        row.proposal_no for row in sorted(proposals, key=lambda row: -row.train_lift)
    ] == [1, 2, 3, 4, 5]
    for proposal in proposals:
        population = pdf[
            (pdf.gender == proposal.gender) & (pdf.country == proposal.country)
        ]
        request_rows = population[
            (population.age > proposal.age_min)
            & (population.education_level > proposal.education_min)
        ]
        members = request_rows[
            (request_rows.age <= proposal.age_max)
            & (request_rows.education_level <= proposal.education_max)
        ]
        metrics = [
            members.user_id.nunique(),
            members.score[~members.held_out].mean(),
            members.score[members.held_out].mean(),
        ]
        metrics += [
            request_rows.user_id.nunique(),
            request_rows.score[request_rows.held_out].mean(),
        ]
        assert np.array(proposal[7:], float) == pytest.approx(metrics, nan_ok=True)
        assert (~members.held_out).sum() >= 0.01 * (
            ~pdf.held_out
        ).sum() and seen_indices.isdisjoint(members.index)
        seen_indices.update(members.index)


def test_discovery_finds_synthetic_segment_and_counts_users_once_across_groups(spark):
    rng = random.Random(0)
    rows = []
    for i in range(6000):
        row = {
            "user_id": i % 900,
            "gender": rng.choice("fm"),
            "country": rng.choice(["US", "CA"]),
        }
        row |= {
            "age": float(rng.randint(18, 80)),
            "education_level": float(rng.randint(1, 3)),
        }
        is_target = (row["gender"], row["country"], row["education_level"]) == (
            "m",
            "CA",
            2,
        ) and 30 < row["age"] <= 40
        is_holdout_decoy = row["user_id"] % 3 == 0 and row["gender"] == "f"
        rows.append(
            {
                **row,
                "raw_score": rng.gauss(
                    900 if is_holdout_decoy else 400 if is_target else 300, 20
                ),
            }
        )
    results_df = made_up.results(spark, *rows)

    (top_proposal,) = propose_segments(
        results_df, proposals=1, min_share=0.005
    ).collect()
    assert top_proposal[:7] == (1, "m", "CA", 30, 40, 1, 2)
    segment_df = select_segment(
        results_df, resolve_request(top_proposal.payload, Deployment("bucket")).segment
    )
    assert (
        segment_df.count()
        > segment_df.agg(F.count_distinct("user_id")).first()[0]
        == top_proposal.request_respondents
    )


@pytest.mark.parametrize(
    "name", ["segment_discovery", "score_profile_clusters", "subtest_factors"]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()
