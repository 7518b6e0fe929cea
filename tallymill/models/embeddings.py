"""K-Means over a typed table of embeddings that may contain invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite_vector
from tallymill.models import kmeans
from tallymill.models.cluster_reports import compute_label_purity
from tallymill.sources.frames import create_small_dataframe

_RESULT_SCHEMA = (
    "cid bigint, n_points bigint, cost double, top_label int, purity double"
)


def cluster_embeddings(embeddings: DataFrame, k: int = 20) -> DataFrame:
    """Cluster ``(id, vector, label)`` rows and return ``(cid, n_points, cost, top_label, purity)``.

    Only finite vectors of the most common dimension are used, with ties going to the smaller
    dimension. The ``k`` vectors with the lowest ids provide the initial centres and cluster ids.
    """
    finite_embeddings = embeddings.filter(is_finite_vector(F.col("vector")))
    dimension = finite_embeddings.agg(
        F.mode(F.size("vector"), deterministic=True)
    ).first()[0]
    if dimension is None:
        return create_small_dataframe(embeddings.sparkSession, [], _RESULT_SCHEMA)

    points = finite_embeddings.filter(F.size("vector") == dimension)
    initial_centers = kmeans.collect_centers(points.orderBy("id").limit(k), dimension)
    stats = kmeans.fit(points, initial_centers).tally
    summary = stats.after.to_frame(
        points.sparkSession, n_points=stats.counts, cost=stats.costs_after
    )
    return summary.drop("vector").join(
        compute_label_purity(points, stats.before, "label"), "cid", "left"
    )
