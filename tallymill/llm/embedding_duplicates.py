"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity means a small Euclidean distance. Each hash table quantizes
a few Gaussian projections, so nearby vectors tend to share a bucket. All pairs in a bucket are then
compared exactly, in tiles, and each pair is counted only in the first table where it collides.

Exact duplicates are collapsed into one weighted vector to avoid comparing them. In an oversized
bucket, vectors within half the threshold angle of the bucket's leader form a core cluster (the
``family`` column). The triangle inequality guarantees that they are all linked to each other, so
their link counts are derived from the cluster size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite
from tallymill.llm.batches import slice_by_avg_row_size, mix64, rebatch_by_group
from tallymill.llm.components import connected_components, label_components
from tallymill.llm.tiles import (
    TILE_KEYS,
    deal_tiles,
    repartition_by_tile,
    iter_tile_slices,
)
from tallymill.operators.joins import join_lookup, join_salted
from tallymill.sources.scratch import materialize

# The low bits of a bucket key store the hash table index.
_TABLE_BITS = 12


@dataclass(frozen=True)
class HashTables:
    """``n_tables`` LSH tables, each using ``n_projections`` projections binned by ``width``."""

    n_tables: int
    n_projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        min_cosine: float,
        miss_rate: float,
        bucket_rows: int,
        seed: int = 0,
    ) -> "HashTables":
        """Choose the projection and table counts for the target bucket size and miss rate."""
        distance = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        width = 4 * distance
        n_buckets = max(n_vectors / bucket_rows, 2)
        p_unrelated = collision_probability(math.sqrt(2), width)
        n_projections = math.ceil(math.log(n_buckets) / -math.log(p_unrelated))
        recall_per_table = collision_probability(distance, width) ** n_projections
        n_tables = math.ceil(math.log(miss_rate) / math.log1p(-recall_per_table))
        if n_tables > 1 << _TABLE_BITS:
            raise ValueError(
                f"{n_tables} tables are too many; raise bucket_rows or min_cosine"
            )
        return cls(n_tables, n_projections, width, seed)

    def directions(self, dimension: int) -> np.ndarray:
        """Return the projection matrix, scaled to unit-width bins, with offsets in the last row."""
        rng = np.random.default_rng([self.seed, dimension])
        total_projections = self.n_tables * self.n_projections
        projections = rng.normal(size=(dimension, total_projections)) / self.width
        return np.vstack([projections, rng.random(total_projections)])

    def keys(self, unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each table."""
        bins = (
            np.floor(unit_vectors @ directions[:-1] + directions[-1])
            .astype(np.int64)
            .view(np.uint64)
        )
        multipliers = mix64(np.arange(self.n_projections, dtype=np.uint64))
        hashes = mix64(
            bins.reshape(-1, self.n_tables, self.n_projections) @ multipliers
        )
        return hashes.view(np.int64) << _TABLE_BITS | np.arange(self.n_tables)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart share a bin in one projection."""
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 0.001,
    bucket_rows: int = 256,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate vectors in a ``(vec_id, embedding)`` DataFrame.

    Returns one ``(vec_id, n_links, component_id, kept)`` row per id. ``n_links`` is the number of
    other vectors linked directly, ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for the vector with that id.

    Pairs with cosine similarity below ``min_cosine`` are never linked. Regardless of input size, a
    pair exactly at the threshold is missed with probability at most ``miss_rate``, and more similar
    pairs are missed far less often. ``bucket_rows`` is the expected number of unrelated vectors per
    bucket; ``block_rows`` bounds memory use per task.

    Null, empty and zero vectors, and vectors containing null or non-finite values, are invalid and
    never linked. Vectors of different dimensions are not linked to each other. Rows are
    deduplicated by id, keeping the greatest valid vector, and rows with a null id are dropped.
    Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    vectors = materialize(_deduplicate_vectors_by_id(embeddings))
    distinct_vectors = materialize(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    )
    tables = HashTables.sized_for(
        distinct_vectors.count(), min_cosine, miss_rate, bucket_rows, seed
    )
    bucket_members = materialize(
        distinct_vectors.mapInArrow(
            partial(_hash_to_buckets, tables), "bucket bigint, id bigint"
        )
    )
    core_clusters = materialize(
        _find_core_clusters(bucket_members, distinct_vectors, min_cosine, block_rows)
    )

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, core_clusters, "id", "left")
        return joined.withColumn("family", F.coalesce("family", "id"))

    tiled = deal_tiles(
        with_cluster_id(bucket_members).withColumn("load", F.lit(1 / block_rows))
    )
    tile_links = materialize(
        repartition_by_tile(tiled.join(distinct_vectors, "id")).mapInArrow(
            partial(_compare_tile_vectors, tables, min_cosine),
            "id bigint, root bigint, n_links bigint",
        )
    )
    roots = connected_components(
        tile_links.select("id", "root").union(core_clusters)
    ).toDF("id", "root")
    return _build_duplicate_report(
        vectors, with_cluster_id(distinct_vectors), tile_links, roots
    )


def _deduplicate_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``(id, vector)`` row per id, with a null vector if the id has no valid one."""
    all_finite = F.forall(
        "embedding", lambda value: F.isnotnull(value) & is_finite(value)
    )
    is_valid = all_finite & F.exists("embedding", lambda value: value != 0)
    return (
        embeddings.filter(F.isnotnull("vec_id"))
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(F.when(is_valid, F.col("embedding"))).alias("vector"))
    )


def _find_core_clusters(
    bucket_members: DataFrame,
    distinct_vectors: DataFrame,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Return ``(id, family)`` for vectors near the leader of their largest oversized bucket."""
    oversized_buckets = materialize(
        bucket_members.groupBy("bucket")
        .agg(
            F.count("*").alias("n_members"),
            F.min_by("id", F.xxhash64("id")).alias("family"),
        )
        .filter(F.col("n_members") > block_rows)
    )
    if oversized_buckets.isEmpty():
        return oversized_buckets.select(F.col("family").alias("id"), "family")
    candidates = materialize(
        join_lookup(
            bucket_members, oversized_buckets, "bucket", rows_per_key="n_members"
        )
        .groupBy("id")
        .agg(F.max(F.struct("n_members", "family"))["family"].alias("family"))
    )
    leaders = distinct_vectors.select(
        F.col("id").alias("family"), F.col("vector").alias("center")
    )
    pairs = join_salted(candidates, leaders, "family").join(distinct_vectors, "id")
    norm_product = F.sqrt(_dot("vector", "vector")) * F.sqrt(_dot("center", "center"))
    cosine = F.try_divide(_dot("vector", "center"), norm_product)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    return pairs.filter(is_finite(cosine) & (cosine >= half_angle_cosine)).select(
        "id", "family"
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _build_duplicate_report(
    vectors: DataFrame,
    distinct_vectors: DataFrame,
    tile_links: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    cluster_sizes = distinct_vectors.groupBy("family").agg(
        F.sum("weight").alias("n_family")
    )
    cluster_sizes = materialize(cluster_sizes.filter("n_family > 1"))
    cross_cluster_links = tile_links.groupBy("id").agg(
        F.sum("n_links").alias("n_outside")
    )
    n_links = F.zeroifnull("n_outside") + F.zeroifnull(F.col("n_family") - 1)
    linked_vectors = materialize(
        join_lookup(
            distinct_vectors, cluster_sizes, "family", "left", rows_per_key="n_family"
        )
        .join(cross_cluster_links, "id", "left")
        .join(roots, "id", "left")
        .withColumns({"n_links": n_links, "root": F.coalesce("root", "id")})
        .select("vector", "weight", "n_links", "root")
        .filter("n_links > 0")
    )
    component_id = F.coalesce("root", "id")
    return join_lookup(vectors, linked_vectors, "vector", "left").select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _normalize_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its L2-normalized vectors."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        values = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def _hash_to_buckets(
    tables: HashTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_avg_row_size(batches):
        for rows, unit_vectors in _normalize_by_dimension(batch):
            keys = tables.keys(unit_vectors, tables.directions(unit_vectors.shape[1]))
            ids = np.repeat(rows["id"].to_numpy(), tables.n_tables)
            yield pa.record_batch({"bucket": keys.ravel(), "id": ids})


def _compare_tile_vectors(
    tables: HashTables, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and tile-local component root of each linked vector in each tile."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        for rows, unit_vectors in _normalize_by_dimension(batch):
            directions = tables.directions(unit_vectors.shape[1])
            ids, cluster_ids, weights = (
                rows[name].to_numpy() for name in ("id", "family", "weight")
            )
            table_indices = rows["bucket"].to_numpy() & ((1 << _TABLE_BITS) - 1)
            roots = ids.copy()
            n_links = np.zeros(len(rows), np.int64)
            for left, right in iter_tile_slices(rows):
                is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
                is_linked &= cluster_ids[left, None] != cluster_ids[None, right]
                if not is_linked.any():
                    continue
                tile = slice(left.start, right.stop)
                keys = tables.keys(unit_vectors[tile], directions)
                src, dst = np.nonzero(
                    np.triu(is_linked) if left == right else is_linked
                )
                dst = dst + right.start - left.start
                for earlier_keys in keys.T[: table_indices[left.start]]:
                    no_collision = earlier_keys[src] != earlier_keys[dst]
                    src, dst = src[no_collision], dst[no_collision]
                np.add.at(n_links[tile], src, weights[tile][dst])
                np.add.at(n_links[tile], dst, weights[tile][src])
                roots[tile] = ids[tile][label_components(len(keys), src, dst)]
            tile_links = pa.record_batch({"id": ids, "root": roots, "n_links": n_links})
            yield tile_links.filter(n_links > 0)
