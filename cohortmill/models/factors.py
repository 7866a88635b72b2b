"""Principal component analysis (PCA) of the sittings' subtest z-scores."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortmill.scores.correlation import compute_pair_moments
from cohortmill.scores.sittings import aggregate_sitting_scores
from cohortmill.sources.storage import create_small_df

_SCHEMA = "component_no int, subtest_id bigint, loading double, variance_share double"


def principal_components(results: DataFrame, num_components: int = 3) -> DataFrame:
    """Return each subtest's ``loading`` on the leading components, and each component's explained variance ratio.

    Missing subtest scores are imputed with the mean. Spark reduces the sittings to a covariance matrix in one pass,
    and only that matrix is decomposed on the driver. Each component's largest-magnitude loading is made positive.
    """
    moments = (
        compute_pair_moments(aggregate_sitting_scores(results)).toArrow().to_pandas()
    )
    diagonal = moments[moments.subtest_a == moments.subtest_b].sort_values("subtest_a")
    eigenvalues, eigenvectors = np.linalg.eigh(_scatter_matrix(moments, diagonal))
    rows = []
    for component_no, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:num_components], eigenvectors.T[::-1]), 1
    ):
        magnitudes = np.abs(eigenvector)
        loadings = eigenvector * np.sign(
            eigenvector[np.argmax(magnitudes >= magnitudes.max() - 1e-9)]
        )
        variance_share = (
            float(max(eigenvalue, 0) / eigenvalues.sum())
            if eigenvalues.sum() > 0
            else None
        )
        rows += [
            (component_no, subtest_id, float(loading), variance_share)
            for subtest_id, loading in zip(diagonal.subtest_a, loadings)
        ]
    return create_small_df(results.sparkSession, rows, _SCHEMA)


def _scatter_matrix(moments: pd.DataFrame, diagonal: pd.DataFrame) -> np.ndarray:
    """Return the summed cross-products of z-scores, i.e. the covariance matrix times the number of sittings."""
    a = diagonal.subtest_a.searchsorted(moments.subtest_a)
    b = diagonal.subtest_a.searchsorted(moments.subtest_b)
    has_variance = (diagonal.min_a < diagonal.max_a) & (diagonal.squares_a > 0)
    means = diagonal.mean_a.to_numpy()
    sds = np.where(
        has_variance, np.sqrt(diagonal.squares_a / diagonal.sittings), np.inf
    )
    cross_products = moments.products + moments.sittings * (
        moments.mean_a - means[a]
    ) * (moments.mean_b - means[b])
    matrix = np.zeros((len(diagonal), len(diagonal)))
    matrix[a, b] = matrix[b, a] = cross_products / (sds[a] * sds[b])
    return matrix
