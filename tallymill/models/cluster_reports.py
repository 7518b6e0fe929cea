"""Diagnostics and evaluation metrics for K-Means clusters."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import ranking_score
from tallymill.models import kmeans
from tallymill.models.blocks import DenseBlock, squared_norms
from tallymill.models.kmeans import Centers, ClusterStats
from tallymill.operators.grouped import top_n_per_group
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.scratch import materialize


def trace_convergence(points: DataFrame, centers: Centers) -> DataFrame:
    """Fit K-Means and return ``(round_no, cost, n_reassigned, n_empty, max_shift)`` per iteration.

    The cost is measured before the centres are updated. A shift within tolerance is reported as 0.
    """
    metrics = [
        (
            result.number,
            result.tally.costs.sum(),
            result.tally.arrivals.sum(),
            result.tally.n_empty,
            0.0 if result.converged else result.tally.shifts.max(),
        )
        for result in kmeans.run_iterations(points, centers, count_arrivals=True)
    ]
    schema = (
        "round_no int, cost double, n_reassigned bigint, n_empty int, max_shift double"
    )
    return create_small_dataframe(points.sparkSession, metrics, schema)


def sweep_cluster_counts(
    points: DataFrame, centers: Centers, cluster_counts: Sequence[int]
) -> DataFrame:
    """Return ``(k, rounds, converged, n_empty, cost)`` for each ``k`` in ``cluster_counts``.

    Each fit starts from the first ``k`` centres, and its cost is measured against its final
    centres. The fits share passes over the data, so together they take as many as the longest one.
    """
    results = kmeans.fit_many(points, [centers.first(k) for k in cluster_counts])
    final_stats = kmeans.compute_cluster_stats(
        points, [result.centers for result in results]
    )
    metrics = [
        (k, result.number, result.converged, result.tally.n_empty, stats.costs.sum())
        for k, result, stats in zip(cluster_counts, results, final_stats)
    ]
    schema = "k int, rounds int, converged boolean, n_empty int, cost double"
    return create_small_dataframe(points.sparkSession, metrics, schema)


def evaluate_clusters(points: DataFrame, stats: ClusterStats) -> DataFrame:
    """Return ``(cid, n_points, cost, radius, silhouette)`` for each non-empty cluster in ``stats``.

    The silhouette uses squared distances. A point's mean squared distance to a cluster's points is
    its squared distance to the cluster mean plus the cluster variance, so no pairwise distances
    are needed.
    """
    non_empty = stats.counts > 0
    ids = stats.before.ids[non_empty]
    assignment_centers = stats.before.vectors[non_empty]
    means = stats.after.vectors[non_empty]
    sizes = stats.counts[non_empty]
    variances = stats.costs_after[non_empty] / sizes

    @F.arrow_udf("cid bigint, squared double, silhouette double")
    def score_points(vectors: pa.Array) -> pa.Array:
        block = DenseBlock(vectors, means.shape[1])
        labels = block.nearest(assignment_centers)[0]
        sq_distances = squared_norms(block.matrix - means[labels])
        intra_dist = (
            (sq_distances + variances[labels])
            * sizes[labels]
            / (sizes[labels] - 1).clip(min=1)
        )
        inter_dist = np.full(len(labels), np.inf)
        for cluster_idx, mean in enumerate(means):
            cluster_dist = squared_norms(block.matrix - mean) + variances[cluster_idx]
            np.minimum(
                inter_dist, cluster_dist, out=inter_dist, where=labels != cluster_idx
            )
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & (max_dist > 0) & np.isfinite(max_dist)
        silhouette = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(labels)),
            where=is_defined,
        )
        return pa.StructArray.from_arrays(
            [ids[labels], sq_distances, silhouette], ["cid", "squared", "silhouette"]
        )

    return (
        points.select(score_points("vector").alias("point"))
        .select("point.*")
        .groupBy("cid")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("squared").alias("cost"),
            F.sqrt(F.max("squared")).alias("radius"),
            F.avg("silhouette").alias("silhouette"),
        )
    )


def find_outliers(
    points: DataFrame, centers: Centers, tie_break: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` points in each cluster that are farthest from its centre.

    Adds ``cid``, ``place`` (the rank), ``distance`` and the whole cluster's ``mean_distance``.
    """
    assignments = materialize(kmeans.assign_clusters(points, centers).drop("vector"))
    mean_distances = assignments.groupBy("cid").agg(
        F.avg("distance").alias("mean_distance")
    )
    outliers = top_n_per_group(
        assignments, "cid", [ranking_score("distance").desc(), tie_break], n
    )
    return outliers.join(mean_distances, "cid")


def compute_label_purity(
    points: DataFrame, centers: Centers, label_col: str
) -> DataFrame:
    """Return ``(cid, top_label, purity)``: each cluster's most frequent non-null label and the
    fraction of its labelled points with that label. Ties go to the lowest label.
    """
    label_counts = (
        kmeans.assign_clusters(points.filter(F.isnotnull(label_col)), centers)
        .groupBy("cid", label_col)
        .count()
    )
    return label_counts.groupBy("cid").agg(
        F.min_by(label_col, F.struct(-F.col("count"), label_col)).alias("top_label"),
        (F.max("count") / F.sum("count")).alias("purity"),
    )
