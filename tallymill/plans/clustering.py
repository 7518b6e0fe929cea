"""K-Means clustering queries."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import clustering
from tallymill.models import cluster_reports, kmeans
from tallymill.models.embeddings import cluster_embeddings
from tallymill.models.kmeans import Centers
from tallymill.plans import inputs, sql
from tallymill.plans.results import explode_vector
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.tables import load_table

SWEPT_CLUSTER_COUNTS = (5, 10, 15, 20)
ROUNDS_BEFORE_STOP = 3


def _materialize_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(inputs.points(spark, sf_dir))


def _evaluate_centers(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each center's coordinates with the size and cost of its cluster."""
    counts, costs = np.zeros(0, np.int64), np.zeros(0)
    if len(centers):
        stats = kmeans.tally(points, centers)
        counts, costs = stats.counts, stats.costs
    return explode_vector(
        centers.to_frame(points.sparkSession, n_points=counts, cost=costs)
    )


def kmeans_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to its nearest initial center and report the distance."""
    points = inputs.points(spark, sf_dir)
    centers = inputs.initial_centers(spark, sf_dir)
    return kmeans.assign_clusters(points, centers).drop("vector")


NEAREST_CENTERS_SQL = (
    f"WITH {sql.ASSIGNED_POINTS} SELECT line_id, id, cid, distance FROM assigned"
)


def kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one K-Means iteration from the initial centers and return the updated centers."""
    stats = kmeans.tally(
        inputs.points(spark, sf_dir), inputs.initial_centers(spark, sf_dir)
    )
    return explode_vector(
        stats.after.to_frame(spark, n_points=stats.counts, shift=stats.shifts)
    )


UPDATED_CENTERS_SQL = f"""
    WITH {sql.ASSIGNED_POINTS},
    means AS (
        SELECT cid, i, avg(vector[i]) AS mean, count(*) AS n
        FROM assigned, range(1, 17) AS coordinate(i) GROUP BY ALL)
    SELECT id AS cid, (c.i - 1)::INT AS pos, coalesce(mean, vector[c.i]) AS x,
           coalesce(n, 0) AS n_points,
           sqrt(sum((x - vector[c.i]) ^ 2) OVER (PARTITION BY id)) AS shift
    FROM {sql.vectors("center_lines")} CROSS JOIN range(1, 17) AS c(i)
    LEFT JOIN means ON means.cid = id AND means.i = c.i
"""


def kmeans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit from the initial centers until convergence, then write and return the final centers."""
    lines = load_table(spark, sf_dir, "point_lines")
    centers = inputs.initial_centers(spark, sf_dir)
    result = clustering.write_kmeans(lines, centers, scratch_path(spark, "centers"))
    return explode_vector(
        result.centers.to_frame(spark, n_points=result.tally.counts)
    ).withColumns(
        {"rounds": F.lit(result.number), "converged": F.lit(result.converged)}
    )


def kmeans_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a fit after three iterations, then resume it from its checkpoint in a second run."""
    points = _materialize_points(spark, sf_dir)
    centers = inputs.initial_centers(spark, sf_dir)
    checkpoint_dir = scratch_path(spark, "progress")
    partial_result = clustering.fit_with_checkpoints(
        points, centers, checkpoint_dir, max_rounds=ROUNDS_BEFORE_STOP
    )
    result = clustering.fit_with_checkpoints(points, centers, checkpoint_dir)
    clustering.write_centers(spark, result.centers, scratch_path(spark, "centers"))
    return explode_vector(result.centers.to_frame(spark)).withColumns(
        {"resumed_after": F.lit(partial_result.number), "rounds": F.lit(result.number)}
    )


def kmeans_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report cost, reassigned points, empty clusters and center movement for each iteration."""
    points = inputs.points(spark, sf_dir)
    centers = inputs.initial_centers(spark, sf_dir)
    return cluster_reports.trace_convergence(points, centers)


def kmeans_label_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit K-Means and write each point with its final cluster assignment."""
    points = _materialize_points(spark, sf_dir)
    centers = inputs.initial_centers(spark, sf_dir)
    output = scratch_path(spark, "labelled")
    return clustering.write_labelled_points(
        points, centers, output, key="line_id"
    ).drop("vector")


def kmeans_cluster_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size, cost, radius and silhouette score of each fitted cluster."""
    points = _materialize_points(spark, sf_dir)
    result = kmeans.fit(points, inputs.initial_centers(spark, sf_dir))
    return cluster_reports.evaluate_clusters(points, result.tally)


def kmeans_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten points in each fitted cluster that are farthest from its center."""
    points = _materialize_points(spark, sf_dir)
    result = kmeans.fit(points, inputs.initial_centers(spark, sf_dir))
    return cluster_reports.find_outliers(
        points, result.centers, tie_break="line_id"
    ).select("cid", "place", "line_id", "id", "distance", "mean_distance")


def kmeans_k_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit with 5, 10, 15 and 20 of the initial centers and compare costs to help choose k."""
    points = _materialize_points(spark, sf_dir)
    centers = inputs.initial_centers(spark, sf_dir)
    return cluster_reports.sweep_cluster_counts(points, centers, SWEPT_CLUSTER_COUNTS)


def kmeans_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on a 10% random sample for speed, then evaluate the centers on all points."""
    points = _materialize_points(spark, sf_dir)
    stats = kmeans.fit_on_sample(points, inputs.initial_centers(spark, sf_dir))
    return explode_vector(
        stats.before.to_frame(spark, n_points=stats.counts, cost=stats.costs)
    )


def kmeans_initial_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select and write twenty initial centers, then evaluate them on all points."""
    points = _materialize_points(spark, sf_dir)
    return _evaluate_centers(
        points, clustering.write_initial_centers(points, scratch_path(spark, "seeds"))
    )


def kmeans_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embeddings table and compare each cluster with the ground-truth labels."""
    renames = {"vec_id": "id", "embedding": "vector"}
    return cluster_embeddings(
        load_table(spark, sf_dir, "embeddings").withColumnsRenamed(renames)
    )
