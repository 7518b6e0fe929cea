"""K-means|| initialization, based on Bahmani et al., "Scalable K-Means++" (2012).

A few passes sample candidates, favouring points far from those already sampled. One more pass
weights each candidate by the number of points nearest to it, and that small weighted set is reduced
to k centres. Sampling is hash-based, so the result is independent of row order and partitioning.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models import kmeans
from tallymill.models.blocks import DenseBlock, to_list_array, squared_norms
from tallymill.models.kmeans import Centers
from tallymill.models.passes import validate_model_size

SAMPLING_ROUNDS = 3
CANDIDATES_PER_CENTER = 5
TRIALS_PER_CENTER = 8


def choose_initial_centers(
    points: DataFrame, k: int, dimension: int, seed: int = 0
) -> Centers:
    """Return ``k`` distinct centres, numbered from 0, for materialized ``(id, vector)`` points.

    Each centre is the nearest one for at least one point. Fewer than ``k`` centres are returned
    only if there are fewer than ``k`` distinct points.
    """
    samples_per_round = k * CANDIDATES_PER_CENTER
    validate_model_size(
        (SAMPLING_ROUNDS + 1) * samples_per_round * dimension, "ask for fewer centres"
    )
    candidates = np.empty((0, dimension))
    round_index = 0
    while round_index < SAMPLING_ROUNDS or len(candidates) < k:
        sampled = _sample_candidates(
            points, candidates, samples_per_round, f"{seed}/{round_index}"
        )
        if not len(sampled):
            break
        candidates = np.unique(np.vstack([candidates, sampled]), axis=0)
        round_index += 1
    if len(candidates) <= k:
        return _to_centers(candidates)
    weights = kmeans.tally(points, _to_centers(candidates)).counts
    initial_centers = _greedy_kmeans_plus_plus(
        candidates, weights, k, np.random.default_rng(seed)
    )
    return _to_centers(_refine_centers(candidates, weights, initial_centers))


def _to_centers(vectors: np.ndarray) -> Centers:
    return Centers(np.arange(len(vectors)), vectors)


def _sample_candidates(
    points: DataFrame, candidates: np.ndarray, n: int, salt: str
) -> np.ndarray:
    """Sample up to ``n`` points, weighted by squared distance to the nearest existing candidate.

    Each point gets an exponentially distributed sort key with its weight as the rate, and the
    points with the smallest keys are selected.
    """
    distance = (
        kmeans.nearest_center(_to_centers(candidates)).distance
        if len(candidates)
        else F.lit(1.0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), "id", "vector"), 11) + 1
    ) / 2.0**53
    sampled_rows = (
        points.withColumn("rate", distance**2)
        .select("vector", F.try_divide(-F.log(uniform), "rate").alias("wait"))
        .orderBy(F.asc_nulls_last("wait"), "vector")
        .take(n)
    )
    return np.array([row.vector for row in sampled_rows if row.wait is not None])


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy K-Means++: each step samples a few candidates and adds the lowest-cost one."""
    center_indices = [weights.argmax()]
    costs = weights * squared_norms(candidates - candidates[center_indices[0]])
    while len(center_indices) < k and costs.any():
        trials = rng.choice(len(candidates), TRIALS_PER_CENTER, p=costs / costs.sum())
        trial_costs = np.array(
            [
                np.minimum(costs, weights * squared_norms(candidates - candidates[t]))
                for t in trials
            ]
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        center_indices.append(trials[best_trial])
        costs = trial_costs[best_trial]
    return candidates[center_indices]


def _refine_centers(
    candidates: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations, stopping at convergence or before a cluster becomes empty."""
    block = DenseBlock(to_list_array(candidates), candidates.shape[1])
    labels = block.nearest(centers)[0]
    for _ in range(kmeans.MAX_ROUNDS):
        member_weights = (labels == np.arange(len(centers))[:, None]) * weights
        means = member_weights @ candidates / member_weights.sum(axis=1, keepdims=True)
        labels = block.nearest(means)[0]
        if np.array_equal(means, centers) or len(np.unique(labels)) < len(centers):
            break
        centers = means
    return centers
