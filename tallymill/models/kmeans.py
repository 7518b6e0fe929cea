"""K-Means with caller-supplied initial centres.

Each iteration assigns every point to its nearest centre by Euclidean distance, breaking ties by
lowest ``cid``, and then updates each centre to the mean of its points. Empty clusters keep their
centres. Each iteration is a single pass that does not shuffle the points.

Spark ML's KMeans does not accept initial centres or expose per-iteration results, hence this
implementation. ``points`` is a DataFrame with a ``vector`` column, dense or sparse as described in
`tallymill.models.blocks`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.blocks import make_block, to_list_array, squared_norms
from tallymill.models.passes import (
    MAX_MODEL_VALUES,
    Passes,
    open_passes,
    validate_model_size,
)

TOLERANCE = 1e-6
MAX_ROUNDS = 100

# The fraction by which a sample may underestimate the full cost before a refit is considered.
MAX_EXCESS_COST_FRACTION = 0.1


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centres in ascending order of their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dimension(self) -> int:
        """The number of coordinates per centre."""
        return self.vectors.shape[1]

    def first(self, k: int) -> "Centers":
        """Return the ``k`` centres with the lowest ids."""
        return Centers(self.ids[:k], self.vectors[:k])

    def moved_to_means(self, sums: np.ndarray, counts: np.ndarray) -> "Centers":
        """Return centres updated to their cluster means, leaving empty clusters unchanged."""
        means = sums / counts.clip(min=1)[:, None]
        return Centers(self.ids, np.where(counts[:, None] > 0, means, self.vectors))

    def to_frame(self, spark: SparkSession, **metrics: np.ndarray) -> DataFrame:
        """Return ``(cid, vector, *metrics)``, where each metric has one value per centre."""
        table = pa.table(
            {"cid": self.ids, "vector": to_list_array(self.vectors), **metrics}
        )
        return spark.createDataFrame(table)


def collect_centers(df: DataFrame, dimension: int) -> Centers:
    """Collect ``(id, vector)`` centres to the driver, rejecting empty input and duplicate ids."""
    rows = sorted(df.select("id", "vector").take(MAX_MODEL_VALUES // dimension + 1))
    validate_model_size(len(rows) * dimension, "give fewer centres")
    if not rows:
        raise ValueError("There is no valid initial centre")
    ids = np.array([row.id for row in rows], dtype=np.int64)
    if duplicate_ids := ids[1:][ids[1:] == ids[:-1]].tolist():
        raise ValueError(f"Centre id {duplicate_ids[0]} is given twice")
    return Centers(ids, np.array([row.vector for row in rows], dtype=float))


@dataclass(frozen=True, eq=False)
class ClusterStats:
    """Per-cluster statistics from assigning points to the ``before`` centres: point count, vector
    sum, sum of squared distances (``costs``) and number of newly assigned points (``arrivals``).
    """

    before: Centers
    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray
    arrivals: np.ndarray

    @cached_property
    def after(self) -> Centers:
        """The centres updated to their cluster means."""
        return self.before.moved_to_means(self.sums, self.counts)

    @property
    def shifts(self) -> np.ndarray:
        """The Euclidean distance each centre moves in the update."""
        return np.sqrt(squared_norms(self.after.vectors - self.before.vectors))

    @property
    def costs_after(self) -> np.ndarray:
        """The sum of squared distances to each updated centre, without reassigning points."""
        return (self.costs - self.counts * self.shifts**2).clip(min=0)

    @property
    def n_empty(self) -> int:
        """The number of empty clusters."""
        return int((self.counts == 0).sum())


@dataclass(frozen=True)
class IterationResult:
    """The result of one iteration; ``converged`` means no centre moved more than the tolerance."""

    number: int
    tally: ClusterStats
    converged: bool

    @property
    def centers(self) -> Centers:
        """The centres at the end of the iteration."""
        return self.tally.after

    def __str__(self) -> str:
        state = "settled" if self.converged else "still moving"
        cost = self.tally.costs_after.sum()
        return f"{len(self.centers)} centres {state} in round {self.number}, cost {cost:.6g}"


def nearest_center(centers: Centers) -> Column:
    """Return a ``struct<cid, distance>`` column for the centre nearest to each row's ``vector``."""
    ids, vectors = centers.ids, centers.vectors

    @F.arrow_udf("cid bigint, distance double")
    def nearest(points: pa.Array) -> pa.Array:
        labels, sq_distances = make_block(points, vectors.shape[1]).nearest(vectors)
        return pa.StructArray.from_arrays(
            [ids[labels], np.sqrt(sq_distances)], ["cid", "distance"]
        )

    return nearest("vector")


def assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the ``cid`` of each point's nearest centre and the ``distance`` to it."""
    assignments = points.withColumn("_nearest", nearest_center(centers))
    return assignments.select(*points.columns, "_nearest.*")


def _aggregate_cluster_stats(
    passes: Passes, models: Sequence[Centers], previous_models: Sequence[Centers | None]
) -> list[ClusterStats]:
    """Compute each model's stats in one pass, counting reassignments since ``previous_models``."""
    dimension = models[0].dimension
    center_pairs = [
        (current.vectors, previous and previous.vectors)
        for current, previous in zip(models, previous_models)
    ]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = make_block(batch["vector"], dimension)
        batch_stats = []
        for current, previous in center_pairs:
            labels, sq_distances = block.nearest(current)
            reassigned = (
                None if previous is None else labels != block.nearest(previous)[0]
            )
            totals = [
                np.bincount(labels, weight, len(current))
                for weight in (None, sq_distances, reassigned)
            ]
            batch_stats.append(
                np.column_stack([*totals, block.sums_by_label(labels, len(current))])
            )
        return np.vstack(batch_stats)

    end_offsets = np.cumsum([len(model) for model in models])
    stats_by_model = np.split(
        passes.sum(aggregate_batch, (end_offsets[-1], 3 + dimension)), end_offsets[:-1]
    )
    return [
        ClusterStats(
            model,
            stats[:, 0].astype(np.int64),
            stats[:, 3:],
            stats[:, 1],
            stats[:, 2].astype(np.int64),
        )
        for model, stats in zip(models, stats_by_model)
    ]


def compute_cluster_stats(
    points: DataFrame, models: Sequence[Centers]
) -> list[ClusterStats]:
    """Compute cluster statistics for several sets of centres in a single pass."""
    with Passes(points.select("vector"), repeated=False) as passes:
        return _aggregate_cluster_stats(passes, models, [None] * len(models))


def tally(points: DataFrame, centers: Centers) -> ClusterStats:
    """Run one assignment pass and return the cluster statistics, including the updated centres."""
    return compute_cluster_stats(points, [centers])[0]


def run_iterations(
    points: DataFrame | Passes,
    centers: Centers,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ROUNDS,
    start_iteration: int = 1,
    count_arrivals: bool = False,
) -> Iterator[IterationResult]:
    """Yield each iteration's result until convergence or iteration ``max_iterations`` has run.

    ``count_arrivals`` counts reassigned points by recomputing the previous assignment, which costs
    extra computation but needs no per-point state. Without it every point counts as reassigned.
    """
    previous_centers = None
    with open_passes(points) as passes:
        for iteration in range(start_iteration, max_iterations + 1):
            (stats,) = _aggregate_cluster_stats(passes, [centers], [previous_centers])
            result = _build_iteration_result(iteration, stats, tolerance)
            yield result
            if result.converged:
                return
            previous_centers = centers if count_arrivals else None
            centers = result.centers


def _build_iteration_result(
    iteration: int, stats: ClusterStats, tolerance: float
) -> IterationResult:
    return IterationResult(iteration, stats, bool(stats.shifts.max() <= tolerance))


def fit_many(
    points: DataFrame,
    initial_models: Sequence[Centers],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ROUNDS,
) -> list[IterationResult]:
    """Fit independent runs and return each one's final iteration. Active runs share each pass."""
    if max_iterations < 1:
        raise ValueError("K-Means needs at least one round")
    results: dict[int, IterationResult] = {}
    active_runs = dict(enumerate(initial_models))
    with Passes(points.select("vector")) as passes:
        for iteration in range(1, max_iterations + 1):
            run_stats = _aggregate_cluster_stats(
                passes, list(active_runs.values()), [None] * len(active_runs)
            )
            results |= {
                run: _build_iteration_result(iteration, stats, tolerance)
                for run, stats in zip(active_runs, run_stats)
            }
            active_runs = {
                run: results[run].centers
                for run in active_runs
                if not results[run].converged
            }
            if not active_runs:
                break
    return list(results.values())


def fit(
    points: DataFrame,
    centers: Centers,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ROUNDS,
) -> IterationResult:
    """Run K-Means until convergence or ``max_iterations``, and return the final iteration."""
    return fit_many(points, [centers], tolerance, max_iterations)[0]


def fit_on_sample(
    points: DataFrame,
    centers: Centers,
    sample_fraction: float = 0.1,
    min_points: int = 2000,
    seed: int = 0,
) -> ClusterStats:
    """Fit on a uniform sample of at least roughly ``min_points`` and return stats for all points.

    A sample can miss a few outliers that dominate the cost. If the full cost is well above the
    sample's estimate because of the farthest points, they are added to the sample and the model is
    refitted.
    """
    points = points.select("vector")
    fraction = min(1.0, max(sample_fraction, min_points / max(points.count(), 1)))
    sample = points.sample(fraction=fraction, seed=seed)
    sample_result = fit(sample, centers)
    estimated_cost = sample_result.tally.costs_after.sum() / fraction
    best_stats = tally(points, sample_result.centers)
    while estimated_cost < (1 - MAX_EXCESS_COST_FRACTION) * (
        cost := best_stats.costs.sum()
    ):
        by_distance = assign_clusters(points, best_stats.before).orderBy(
            F.desc("distance")
        )
        outliers = by_distance.limit(len(centers)).toArrow()
        if (
            outliers["distance"].to_numpy() ** 2
        ).sum() < MAX_EXCESS_COST_FRACTION * cost:
            break
        sample = sample.union(
            points.sparkSession.createDataFrame(outliers.select(["vector"]))
        )
        refit_stats = tally(points, fit(sample, centers).centers)
        if refit_stats.costs.sum() >= cost:
            break
        best_stats = refit_stats
    return best_stats
