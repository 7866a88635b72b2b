"""Pairwise correlation of subtest scores across sittings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import materialize, materialize_summary
from cohortmill.scores.sittings import aggregate_sitting_scores
from cohortmill.sources.shipping import ship_library

_PAIR_KEYS = ["subtest_a", "subtest_b"]
_MOMENT_COLUMNS = [
    "sittings",
    "products",
    *(f"{stat}_{side}" for side in "ab" for stat in ("mean", "squares", "min", "max")),
]


def compute_pair_moments(sittings: DataFrame) -> DataFrame:
    """Compute score moments for each pair ``subtest_a <= subtest_b`` over the ``sittings`` that include both.

    Returns each subtest's mean, minimum and maximum. ``squares_a``, ``squares_b`` and ``products`` are centred sums
    of squares and cross products, so they are numerically stable for nearly constant scores. Pairs are emitted once
    per batch, not per sitting, and the batches are merged with the formula of Chan, Golub and LeVeque.
    """
    ship_library(sittings.sparkSession)
    schema = "subtest_a bigint, subtest_b bigint, " + ", ".join(
        f"{col_name} double" for col_name in _MOMENT_COLUMNS
    )
    batch_moments = materialize(
        sittings.select("scores").mapInArrow(_compute_batch_moments, schema)
    )
    pooled_means = [
        F.expr(f"sum(sittings * mean_{side}) / sum(sittings) AS centre_{side}")
        for side in "ab"
    ]

    def build_moment_expr(col_name: str, left: str, right: str) -> str:
        return f"sum({col_name} + sittings * (mean_{left} - centre_{left}) * (mean_{right} - centre_{right})) AS {col_name}"

    agg_exprs = ["sum(sittings) AS sittings", build_moment_expr("products", "a", "b")]
    for side in "ab":
        agg_exprs += [
            f"min(centre_{side}) AS mean_{side}",
            build_moment_expr(f"squares_{side}", side, side),
        ]
        agg_exprs += [
            f"{stat}({stat}_{side}) AS {stat}_{side}" for stat in ("min", "max")
        ]
    moments_with_means = skew_aware_join(
        batch_moments,
        materialize_summary(batch_moments.groupBy(_PAIR_KEYS).agg(*pooled_means)),
        _PAIR_KEYS,
    )
    return moments_with_means.groupBy(_PAIR_KEYS).agg(*map(F.expr, agg_exprs))


def compute_correlations(results: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each subtest pair over sittings with both; null if either is constant."""
    coefficient = F.expr("try_divide(products, sqrt(squares_a) * sqrt(squares_b))")
    return (
        compute_pair_moments(aggregate_sitting_scores(results))
        .where("subtest_a < subtest_b")
        .select(
            *_PAIR_KEYS,
            F.col("sittings").cast("long"),
            F.when(F.expr("min_a < max_a AND min_b < max_b"), coefficient).alias(
                "correlation"
            ),
        )
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["scores"].flatten()
        subtest_ids, subtest_indices = np.unique(
            entries.field("subtest_id").to_numpy(), return_inverse=True
        )
        sitting_indices = np.repeat(
            np.arange(len(batch)), batch["scores"].value_lengths().to_numpy()
        )
        score_matrix = np.full((len(subtest_ids), len(batch)), np.nan)
        score_matrix[subtest_indices, sitting_indices] = entries.field(
            "score"
        ).to_numpy()
        for index_b, subtest_b in enumerate(subtest_ids):
            submatrix = score_matrix[: index_b + 1, ~np.isnan(score_matrix[index_b])]
            indices_a = np.flatnonzero(~np.isnan(submatrix).all(axis=1))
            pair_mask = ~np.isnan(submatrix[indices_a])
            deviations_a, *stats_a = _compute_marginal_stats(submatrix[indices_a])
            deviations_b, *stats_b = _compute_marginal_stats(
                np.where(pair_mask, submatrix[index_b], np.nan)
            )
            pair_ids = [subtest_ids[indices_a], np.full(len(indices_a), subtest_b)]
            joint_stats = [
                pair_mask.sum(axis=1, dtype=float),
                (deviations_a * deviations_b).sum(axis=1),
            ]
            yield pa.record_batch(
                [*pair_ids, *joint_stats, *stats_a, *stats_b],
                names=_PAIR_KEYS + _MOMENT_COLUMNS,
            )


def _compute_marginal_stats(scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the deviations and each row's mean, sum of squared deviations, minimum and maximum, ignoring NaNs."""
    means = np.nanmean(scores, axis=1)
    deviations = np.nan_to_num(scores - means[:, None])
    return (
        deviations,
        means,
        (deviations**2).sum(axis=1),
        np.nanmin(scores, axis=1),
        np.nanmax(scores, axis=1),
    )
