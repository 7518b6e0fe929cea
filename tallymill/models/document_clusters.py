"""K-Means over the sparse vectors of a document matrix."""

from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models import kmeans
from tallymill.models.blocks import SparseBlock
from tallymill.models.document_matrix import DocumentMatrix, word_weights
from tallymill.models.factors import fit_factors
from tallymill.models.kmeans import Centers, ClusterStats
from tallymill.models.passes import Passes
from tallymill.operators.joins import join_lookup
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.scratch import materialize


class DocumentClusters(NamedTuple):
    """Clusters as ``members (doc, cid, distance)`` and ``centers (cid, term_id, term, weight)``."""

    members: DataFrame
    centers: DataFrame


def cluster_documents(
    matrix: DocumentMatrix,
    k: int = 20,
    max_reassigned_fraction: float = 0.01,
    seed: int = 0,
) -> DocumentClusters:
    """Group documents into up to ``k`` clusters, with each one's ``distance`` to its cluster mean.

    The last few assignments take many iterations to converge and barely move the centres, so
    fitting stops early once at most ``max_reassigned_fraction`` of the documents would change
    cluster.
    """
    initial_centers = _sample_initial_centers(matrix, k, seed)
    if not len(initial_centers):
        empty_members = create_small_dataframe(
            matrix.rows.sparkSession, [], "doc string, cid int, distance double"
        )
        return DocumentClusters(
            empty_members,
            word_weights(matrix.word_vectors(initial_centers.vectors), "cid"),
        )

    with Passes(matrix.rows.select("vector")) as passes:
        stats = _iterate_until_stable(
            passes,
            _project_onto_top_factors(initial_centers, passes, seed),
            max_reassigned_fraction,
        )
    assignment_centers = stats.before.vectors
    means = stats.after.vectors

    @F.arrow_udf("cid int, distance double")
    def assign_documents(vectors: pa.Array) -> pa.Array:
        block = SparseBlock(vectors, means.shape[1])
        labels = block.nearest(assignment_centers)[0].astype(np.int32)
        sq_distances = block.squared_distances(means)[np.arange(len(labels)), labels]
        return pa.StructArray.from_arrays(
            [labels, np.sqrt(sq_distances)], ["cid", "distance"]
        )

    members = matrix.rows.select(
        "doc", assign_documents("vector").alias("place")
    ).select("doc", "place.*")
    if matrix.is_folded:
        return _compute_exact_clusters(
            matrix, materialize(members.select("doc", "cid"))
        )
    return DocumentClusters(members, word_weights(matrix.word_vectors(means), "cid"))


def _compute_exact_clusters(
    matrix: DocumentMatrix, members: DataFrame
) -> DocumentClusters:
    """Compute the given clusters' means and member distances over the full, unhashed vocabulary."""
    weight, mean = F.col("weight"), F.col("mean")
    cells = join_lookup(matrix.cells, members, "doc")
    sums = cells.groupBy("cid", "term_id").agg(
        F.sum(weight).alias("total"), F.count("*").alias("n_cells")
    )
    sums_with_counts = join_lookup(sums, members.groupBy("cid").count(), "cid")
    means = materialize(
        sums_with_counts.withColumn("mean", F.col("total") / F.col("count"))
    )
    center_sq_norms = materialize(
        means.groupBy("cid").agg(F.sum(mean * mean).alias("squared_length"))
    )
    partial_sq_distances = (
        join_lookup(cells, means, ["cid", "term_id"], rows_per_key="n_cells")
        .groupBy("doc", "cid")
        .agg(F.sum(weight * (weight - 2 * mean)).alias("own_part"))
    )
    distance = F.sqrt(F.abs(F.col("own_part") + F.col("squared_length"))).alias(
        "distance"
    )
    means_with_terms = means.join(matrix.vocabulary, "term_id")
    return DocumentClusters(
        join_lookup(partial_sq_distances, center_sq_norms, "cid").select(
            "doc", "cid", distance
        ),
        means_with_terms.select("cid", "term_id", "term", mean.alias("weight")),
    )


def _iterate_until_stable(
    passes: Passes, initial_centers: Centers, max_reassigned_fraction: float
) -> ClusterStats:
    """Return the first stats whose means reassign at most the given fraction of documents."""
    with closing(
        kmeans.run_iterations(passes, initial_centers, count_arrivals=True)
    ) as iterations:
        stats = next(iterations).tally
        for next_result in iterations:
            if (
                next_result.tally.arrivals.sum()
                <= max_reassigned_fraction * stats.counts.sum()
            ):
                break
            stats = next_result.tally
    return stats


def _project_onto_top_factors(centers: Centers, passes: Passes, seed: int) -> Centers:
    """Project the initial centres onto the corpus's top latent factors and L2-normalize them.

    A single document is dominated by its rare terms. Used directly as a centre, it is assigned no
    other documents, and the corpus collapses into the first cluster that grows. A small fraction of
    the original vector is added back to keep the centres distinct.
    """
    n_factors = max(1, len(centers) // 2)
    directions = fit_factors(passes, centers.dimension, n_factors, 0.2, seed).directions
    projected = centers.vectors @ directions.T @ directions + 0.05 * centers.vectors
    return Centers(
        centers.ids, projected / np.linalg.norm(projected, axis=1, keepdims=True)
    )


def _sample_initial_centers(matrix: DocumentMatrix, k: int, seed: int) -> Centers:
    """Sample up to ``k`` distinct document vectors, counting duplicates as a single candidate.

    Normalized text vectors are roughly equidistant, so distance-based seeding has no benefit.
    """
    hashed_rows = matrix.rows.select(
        F.xxhash64(F.lit(seed), "vector").alias("ticket"), "vector"
    )
    sampled_hashes = [
        row.ticket
        for row in hashed_rows.select("ticket").distinct().orderBy("ticket").take(k)
    ]
    sampled_rows = (
        hashed_rows.filter(F.col("ticket").isin(sampled_hashes))
        .dropDuplicates(["ticket"])
        .collect()
    )
    vectors = np.zeros((len(sampled_rows), matrix.width))
    for row in sampled_rows:
        vectors[sampled_hashes.index(row.ticket), row.vector["indices"]] = row.vector[
            "values"
        ]
    return Centers(np.arange(len(sampled_rows)), vectors)
