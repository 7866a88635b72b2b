"""Query entry points that fit models to the results dataset in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmill.assessments import KEY_COLUMNS
from cohortmill.models.ability import fit_abilities
from cohortmill.models.clusters import cluster_sittings
from cohortmill.models.discovery import propose_segments
from cohortmill.models.factors import principal_components
from cohortmill.models.imputation import holdout_accuracy, impute_education
from cohortmill.models.raking import compute_raking_weights
from cohortmill.models.regression import fit_norms
from cohortmill.operators.sizing import materialize, materialize_summary
from cohortmill.sources.datasets import read_results

logger = logging.getLogger(__name__)


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that make countries demographically comparable."""
    return compute_raking_weights(read_results(spark, data_dir))


def ability_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an ability factor for each sitting and a score level factor for each subtest."""
    return fit_abilities(read_results(spark, data_dir))


def regression_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each subtest's expected score by age and gender, for ages whose bands have too few samples."""
    return fit_norms(read_results(spark, data_dir))


def education_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict education codes for results that lack one, and for a holdout set taken from February 2026 onwards."""
    predictions = impute_education(
        read_results(spark, data_dir), train_before=date(2026, 2, 1)
    )
    predictions = materialize(
        predictions.select(
            "result_id", "subtest_id", *KEY_COLUMNS, "row_role", "predicted_code"
        )
    )
    logger.info(
        "holdout accuracy of the education model: %s", holdout_accuracy(predictions)
    )
    return predictions


def score_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sitting to one of four score profile clusters."""
    return cluster_sittings(read_results(spark, data_dir))


def subtest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the subtest scores."""
    return principal_components(read_results(spark, data_dir))


def segment_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five disjoint high-scoring groups, evaluate them on a holdout set, and log their request payloads."""
    proposals = materialize_summary(propose_segments(read_results(spark, data_dir)))
    for proposal_no, payload in sorted(
        proposals.select("proposal_no", "payload").collect()
    ):
        logger.info("request for proposal %d: %s", proposal_no, payload)
    return proposals.drop("payload")
