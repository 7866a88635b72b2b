"""K-means clustering of sittings by their profile of subtest z-scores."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.sizing import materialize
from cohortmill.scores.sittings import aggregate_sitting_scores, compute_subtest_stats
from cohortmill.sources.shipping import ship_library
from cohortmill.sources.storage import create_empty_df

# A run has converged once updating the centroids would reassign at most this fraction of the sittings.
CONVERGENCE_TOLERANCE = 0.02
_CELLS_PER_BATCH = 2**20
_DISTANCE_EPSILON = 1e-18

# Maps profiles to their cluster labels and their squared distances from the assigned centroids.
AssignmentFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def cluster_sittings(results: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each sitting a ``cluster_no``. Missing subtest scores are imputed with the mean.

    Lloyd's algorithm runs over all sittings from two initialisations that share each scan, and the result with the
    lower inertia is kept. One starts from the means of total score quantile bins; the other is farthest-first.
    """
    sittings = materialize(aggregate_sitting_scores(results).drop("user_id"))
    subtest_stats = (
        compute_subtest_stats(sittings)
        .fillna(np.inf, "sd")
        .toArrow()
        .sort_by("subtest_id")
    )
    if not len(subtest_stats):
        return create_empty_df(
            results.sparkSession, "sitting_id bigint, subtests int, cluster_no int"
        )
    ship_library(results.sparkSession)
    battery = _Battery(*(column.to_numpy() for column in subtest_stats.columns))
    total_scores = battery.map(
        sittings, lambda _, profiles: {"level": profiles.sum(axis=1)}, "level double"
    )
    quantiles = total_scores.approxQuantile(
        "level", [i / num_clusters for i in range(1, num_clusters)], 1e-3
    )

    def assign_by_quantile(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(quantiles, profiles.sum(axis=1)), np.zeros(len(profiles))

    (initial_stats,) = _compute_cluster_stats(
        sittings, battery, num_clusters, [(assign_by_quantile, assign_by_quantile)]
    )
    runs = [
        _KMeansRun(_Centroids(initial_stats.means)),
        _KMeansRun(_Centroids(np.zeros_like(initial_stats.means))),
    ]
    while active_runs := [run for run in runs if not run.settled]:
        assignment_pairs = [
            (run.centres, run.checked or run.centres) for run in active_runs
        ]
        for run, stats in zip(
            active_runs,
            _compute_cluster_stats(sittings, battery, num_clusters, assignment_pairs),
        ):
            run.advance(stats)
    best_centroids = min(runs, key=lambda run: run.spread).checked

    def assign_clusters(batch: pa.RecordBatch, profiles: np.ndarray) -> dict:
        subtest_counts = batch["scores"].value_lengths()
        labels = best_centroids(profiles)[0].astype(np.int32)
        return {
            "sitting_id": batch["sitting_id"],
            "subtests": subtest_counts,
            "cluster_no": labels,
        }

    return battery.map(
        sittings, assign_clusters, "sitting_id bigint, subtests int, cluster_no int"
    )


@dataclass(frozen=True)
class _Battery:
    """Sorted subtest ids with their means and SDs. A constant subtest has an infinite ``sd``, so its z-scores are 0."""

    subtests: np.ndarray
    means: np.ndarray
    sds: np.ndarray

    def map(
        self,
        sittings: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each size-limited batch of sittings and its profile matrix."""
        chunk_size = max(_CELLS_PER_BATCH // len(self.subtests), 1)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[start : start + chunk_size]
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                yield pa.record_batch(func(chunk, self._profiles(chunk["scores"])))

        return sittings.mapInArrow(process_partition, schema)

    def _profiles(self, scores: pa.ListArray) -> np.ndarray:
        subtest_ids, values = (field.to_numpy() for field in scores.flatten().flatten())
        row_indices = np.repeat(
            np.arange(len(scores)), scores.value_lengths().to_numpy()
        )
        col_indices = np.searchsorted(self.subtests, subtest_ids)
        profiles = np.zeros((len(scores), len(self.subtests)))
        profiles[row_indices, col_indices] = (
            values - self.means[col_indices]
        ) / self.sds[col_indices]
        return profiles


@dataclass(frozen=True)
class _Centroids:
    """An assignment function that maps each profile to its nearest centroid."""

    points: np.ndarray

    def __call__(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.array(
            [((profiles - centroid) ** 2).sum(axis=1) for centroid in self.points]
        )
        return distances.argmin(axis=0), distances.min(axis=0)


@dataclass(frozen=True)
class _ClusterStats:
    """Statistics of one assignment. ``radius`` is the ``farthest`` profile's squared distance from its centroid."""

    sizes: np.ndarray
    means: np.ndarray
    moved: float
    spread: float
    radius: float
    farthest: np.ndarray


@dataclass
class _KMeansRun:
    """State of one run of Lloyd's algorithm. ``centres`` are the means of the clusters assigned by ``checked``."""

    centres: _Centroids
    checked: _Centroids | None = None
    spread: float = np.inf
    settled: bool = False

    def advance(self, stats: _ClusterStats) -> None:
        """Update the centroids, reseeding an empty cluster at the farthest profile. Each update lowers the inertia."""
        centroids = np.where(stats.sizes[:, None] > 0, stats.means, self.centres.points)
        if not stats.sizes.all() and stats.radius > _DISTANCE_EPSILON:
            centroids = self.centres.points.copy()
            centroids[stats.sizes.argmin()], self.checked = stats.farthest, None
        elif self.checked and (
            stats.moved <= CONVERGENCE_TOLERANCE * stats.sizes.sum()
            or stats.spread >= self.spread
        ):
            self.settled = True
        else:
            self.checked = self.centres
        self.centres, self.spread = _Centroids(centroids), stats.spread


def _compute_cluster_stats(
    sittings: DataFrame,
    battery: _Battery,
    num_clusters: int,
    assignment_pairs: Sequence[tuple[AssignmentFn, AssignmentFn]],
) -> list[_ClusterStats]:
    """Compute statistics for each (current, previous) pair of assignment functions in one scan of the sittings."""

    def compute_partial_sums(_: pa.RecordBatch, profiles: np.ndarray) -> dict:
        rows = []
        for pair_index, (assign_current, assign_previous) in enumerate(
            assignment_pairs
        ):
            labels, distances = assign_current(profiles)
            membership = labels == np.arange(num_clusters)[:, None]
            num_reassigned = np.sum(labels != assign_previous(profiles)[0])
            sums = np.concatenate(
                [
                    [num_reassigned, distances.sum()],
                    membership.sum(axis=1),
                    *(membership @ profiles),
                ]
            )
            rows.append(
                (pair_index, sums, distances.max(), profiles[distances.argmax()])
            )
        return dict(
            zip(["grouping", "sums", "radius", "farthest"], map(list, zip(*rows)))
        )

    totals = (
        battery.map(
            sittings,
            compute_partial_sums,
            "grouping long, sums array<double>, radius double, farthest array<double>",
        )
        .select(
            "grouping",
            F.struct("radius", "farthest").alias("worst"),
            F.posexplode("sums").alias("place", "sum"),
        )
        .groupBy("grouping", "place")
        .agg(
            F.sum("sum").alias("sum"),
            F.max(F.when(F.col("place") == 0, F.col("worst"))).alias("worst"),
        )
        .toArrow()
        .sort_by([("grouping", "ascending"), ("place", "ascending")])
    )
    stats = []
    for sums, outlier in zip(
        np.split(totals["sum"].to_numpy(), len(assignment_pairs)),
        totals["worst"].drop_null().to_pylist(),
    ):
        (num_reassigned, inertia), sizes, coordinate_sums = np.split(
            sums, [2, 2 + num_clusters]
        )
        means = (
            coordinate_sums.reshape(num_clusters, -1) / np.maximum(sizes, 1)[:, None]
        )
        stats.append(
            _ClusterStats(
                sizes,
                means,
                num_reassigned,
                inertia,
                outlier["radius"],
                np.array(outlier["farthest"]),
            )
        )
    return stats
