"""K-Means jobs over text files of ``id TAB x1,x2,...`` lines."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.exports import REJECTED_DIR
from tallymill.models import kmeans
from tallymill.models.kmeans import Centers, IterationResult, ClusterStats
from tallymill.models.seeding import choose_initial_centers
from tallymill.sources import exports, files
from tallymill.sources.exports import DEFAULT_DIMENSION
from tallymill.sources.journal import Journal
from tallymill.sources.parquet import write_partitioned_table, write_table
from tallymill.sources.scratch import materialize, scratch_scope
from tallymill.sources.text import read_lines, write_sorted_text

_CLUSTER_STATS_FIELDS = ("counts", "sums", "costs", "arrivals")


def read_centers(
    spark: SparkSession, source: DataFrame | str, dimension: int = DEFAULT_DIMENSION
) -> Centers:
    """Read centers from the valid lines of a path or DataFrame, using each line's id as the cid."""
    return kmeans.collect_centers(
        exports.read_vectors(spark, source, dimension), dimension
    )


def write_centers(spark: SparkSession, centers: Centers, output: str) -> None:
    """Write ``cid TAB x1,x2,...`` lines in cid order, which `read_centers` reads back exactly."""
    values = F.array_join(F.col("vector").cast("array<string>"), ",")
    write_sorted_text(centers.to_frame(spark), output, ["cid", values], order=["cid"])


def fit_with_checkpoints(
    points: DataFrame,
    centers: Centers,
    progress_dir: str,
    tolerance: float = kmeans.TOLERANCE,
    max_rounds: int = kmeans.MAX_ROUNDS,
) -> IterationResult:
    """Fit like `kmeans.fit`, but checkpoint every iteration and resume from the latest checkpoint.

    ``max_rounds`` limits the total iterations across all runs. The points must not change between
    runs.
    """
    journal = Journal(points.sparkSession, progress_dir)
    fingerprint = hashlib.sha256(
        centers.ids.tobytes() + centers.vectors.tobytes()
    ).hexdigest()
    result, start_iteration = None, 1
    if checkpoint := journal.latest():
        if checkpoint["origin"] != fingerprint:
            raise ValueError(
                f"{progress_dir} belongs to a run from other initial centres"
            )
        result = _deserialize_iteration(checkpoint, centers.ids)
        if result.converged:
            return result
        centers = result.centers
        start_iteration = result.number + 1
    for result in kmeans.run_iterations(
        points, centers, tolerance, max_rounds, start_iteration
    ):
        journal.append({"origin": fingerprint, **_serialize_iteration(result)})
    return result


def _serialize_iteration(result: IterationResult) -> dict:
    return {
        "number": result.number,
        "converged": result.converged,
        "centers_before": result.tally.before.vectors.tolist(),
        "centers_after": result.centers.vectors.tolist(),
        **{
            name: getattr(result.tally, name).tolist() for name in _CLUSTER_STATS_FIELDS
        },
    }


def _deserialize_iteration(
    checkpoint: dict, cluster_ids: np.ndarray
) -> IterationResult:
    previous_centers = Centers(cluster_ids, np.array(checkpoint["centers_before"]))
    stats = ClusterStats(
        previous_centers,
        **{name: np.array(checkpoint[name]) for name in _CLUSTER_STATS_FIELDS},
    )
    return IterationResult(checkpoint["number"], stats, checkpoint["converged"])


def write_kmeans(
    point_lines: DataFrame,
    centers: Centers,
    output: str,
    tolerance: float = kmeans.TOLERANCE,
    max_rounds: int = kmeans.MAX_ROUNDS,
    progress_dir: str | None = None,
) -> IterationResult:
    """Fit K-Means on the valid points, write the final centers and quarantine invalid lines.

    If ``progress_dir`` is set, an interrupted run resumes from its latest checkpoint.
    """
    spark = point_lines.sparkSession
    with files.drafted(spark, output) as staging_dir, scratch_scope():
        parsed = exports.parse_vectors(point_lines, centers.dimension)
        points, rejected = exports.split_valid_and_rejected(parsed, ["vector"])
        if progress_dir:
            result = fit_with_checkpoints(
                points, centers, progress_dir, tolerance, max_rounds
            )
        else:
            result = kmeans.fit(points, centers, tolerance, max_rounds)
        write_centers(spark, result.centers, staging_dir)
        write_table(rejected, f"{staging_dir}/{REJECTED_DIR}")
    return result


def run_kmeans(
    spark: SparkSession,
    points: str,
    output: str,
    initial_centers: str,
    dimension: int = DEFAULT_DIMENSION,
    tolerance: float = kmeans.TOLERANCE,
    max_rounds: int = kmeans.MAX_ROUNDS,
    progress_dir: str | None = None,
) -> IterationResult:
    """Cluster a file of points with K-Means, starting from a file of initial centers."""
    centers = read_centers(spark, initial_centers, dimension)
    lines = read_lines(spark, points)
    return write_kmeans(lines, centers, output, tolerance, max_rounds, progress_dir)


def write_labelled_points(
    points: DataFrame, centers: Centers, output: str, key: str = "id"
) -> DataFrame:
    """Fit K-Means, then write ``<output>/points``, partitioned by cid, and ``<output>/centers``.

    Large clusters are range-partitioned into multiple files by ``key``. Returns the written points
    with added ``cid`` and ``distance`` columns.
    """
    files.require_new_path(points.sparkSession, output)
    final_centers = kmeans.fit(points, centers).centers
    write_centers(points.sparkSession, final_centers, f"{output}/centers")
    with scratch_scope():
        labelled = materialize(kmeans.assign_clusters(points, final_centers))
        return write_partitioned_table(
            labelled, f"{output}/points", "cid", spread_by=key
        )


def write_initial_centers(
    points: DataFrame, output: str, k: int = 20, dimension: int = DEFAULT_DIMENSION
) -> Centers:
    """Choose ``k`` initial centers for materialized points and write them for `run_kmeans`."""
    files.require_new_path(points.sparkSession, output)
    centers = choose_initial_centers(points, k, dimension)
    write_centers(points.sparkSession, centers, output)
    return centers


def run_initial_centers(
    spark: SparkSession,
    points: str,
    output: str,
    k: int = 20,
    dimension: int = DEFAULT_DIMENSION,
) -> None:
    """Choose initial K-Means centers for a file of points."""
    with scratch_scope():
        points_df = materialize(exports.read_vectors(spark, points, dimension))
        write_initial_centers(points_df, output, k, dimension)
