"""Near-duplicate document detection with HyperMinHash.

1. Compute a 512-byte sketch per document in one pass. Group documents with identical shingle sets
   into equivalence classes, and use one representative per class in the remaining steps.
2. Hash bands of registers into locality-sensitive hashing (LSH) buckets. Text is read again only
   for classes that share a bucket.
3. Select the most central class in each bucket as its leader, and compare each class with its most
   similar leader. This builds a cluster of near duplicates with one comparison per member.
4. Run a tiled all-pairs comparison on buckets that still contain multiple clusters.

Steps 3 and 4 filter on estimated Jaccard similarity, then verify against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    build_binary_array,
    mix64,
    get_string_buffers,
    slice_by_text_bytes,
    rebatch_by_group,
)
from tallymill.llm.columns import ROW_STRUCT, nest_columns, unnest_columns
from tallymill.llm.components import EDGE_SCHEMA, connected_components
from tallymill.llm.hyperminhash import (
    N_BUCKETS,
    REGISTER_DTYPE,
    estimate_jaccard,
    compute_sketches,
)
from tallymill.llm.shingles import OverlapCounter, build_shingle_sets
from tallymill.llm.tiles import (
    TILE_KEYS,
    deal_tiles,
    repartition_by_tile,
    iter_tile_slices,
)
from tallymill.operators.joins import fits_broadcast, join_lookup, join_salted
from tallymill.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "id bigint, text_hash bigint, n_shingles bigint, digest bigint, sketch binary"
)

# The low bits of a bucket key store the band index.
_BAND_MASK = N_BUCKETS - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default 42 bands of six registers, the LSH false negative rate is about 3e-6 at 80%
    similarity and 2e-9 at 85%. Each block contains about ``block_documents`` documents or
    ``block_shingles`` shingles; neither setting affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_registers: int = 6
    block_documents: int = 256
    block_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or not 0 < self.band_registers <= N_BUCKETS:
            raise ValueError(
                f"min_percent must be 1 to 100, and band_registers 1 to {N_BUCKETS}"
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")

    @property
    def n_bands(self) -> int:
        return N_BUCKETS // self.band_registers

    @property
    def min_estimate(self) -> float:
        """Minimum estimated similarity to verify a pair: six standard errors below the threshold."""
        threshold = self.min_percent / 100
        return (
            threshold
            - 6 * math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
            - 1 / N_BUCKETS
        )


def near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster the near-duplicate documents in a ``(doc_id, text)`` DataFrame.

    Returns ``(doc_id, n_shingles, component_id, kept, n_rows)`` for each id. Two documents match if
    the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Text that is null or has no words produces no shingles or matches. Text is never truncated. Rows
    with the same id are treated as one document and counted in ``n_rows``; if their texts differ,
    the one with the lowest hash is used. Rows with a null id are dropped. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    sketches = materialize(_build_document_sketches(texts, rule))
    classes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("n_shingles", "digest", "sketch")
        .agg(
            F.min("id").alias("id"),
            F.min_by("text_hash", "id").alias("text_hash"),
            F.count("*").alias("n_copies"),
        )
    )
    roots = _link_classes(classes, texts, rule).withColumnRenamed("node", "id")

    # The digest and sketch hash form a 128-bit set key. Empty sets use the id so they never match.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.col("id"))
    set_key = F.array(digest, F.xxhash64("sketch")).alias("set_key")
    duplicate_classes = materialize(
        classes.select("id", set_key, "n_copies")
        .join(roots, "id", "left")
        .filter("n_copies > 1 OR root IS NOT NULL")
        .select("set_key", "n_copies", F.coalesce("root", "id").alias("root"))
    )
    keyed_docs = sketches.select("id", "n_shingles", "n_rows", set_key)
    component_id = F.coalesce("root", "id")
    return join_salted(
        keyed_docs, duplicate_classes, "set_key", "left", rows_per_key="n_copies"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster found by `near_duplicates`, preserving all columns.

    If a retained id has multiple rows, one row with the text used for matching is kept. All rows
    with a null id are kept.
    """
    duplicates = materialize(
        near_duplicates(docs, rule).filter("NOT kept OR n_rows > 1")
    )
    nested_docs = nest_columns(docs, doc_id="doc_id", text_hash=F.xxhash64("text"))
    result = join_lookup(
        nested_docs, duplicates.select("doc_id"), "doc_id", "left_anti"
    ).select(ROW_STRUCT)
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = join_lookup(
            nested_docs, repeated_ids, "doc_id", "left_semi"
        ).groupBy("doc_id")
        result = result.union(
            rows_by_id.agg(F.min_by(ROW_STRUCT, "text_hash").alias(ROW_STRUCT)).select(
                ROW_STRUCT
            )
        )
    return unnest_columns(result)


def _build_document_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketches = texts.mapInArrow(partial(_sketch_texts, rule), _SKETCH_SCHEMA)
    canonical_version = F.min(
        F.struct("text_hash", "n_shingles", "digest", "sketch")
    ).alias("version")
    sketches_by_id = sketches.groupBy("id").agg(
        canonical_version, F.count("*").alias("n_rows")
    )
    return sketches_by_id.select("id", "version.*", "n_rows")


def _link_classes(
    classes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for each class connected to a class with a smaller id."""
    members = materialize(_find_candidate_buckets(classes, rule))
    # An original document has more bucket collisions than any of its modified copies.
    centrality = members.groupBy("id").agg(F.sum("n_members").alias("n_mates"))
    candidates = materialize(join_lookup(classes, materialize(centrality), "id"))
    candidate_keys = candidates.select("id", "text_hash")
    candidate_texts = materialize(
        join_lookup(texts, candidate_keys, candidate_keys.columns, "left_semi")
        .select("id", "text")
        .distinct()
    )
    sketches = candidates.select("id", "n_shingles", "sketch")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = materialize(tiles)
        if fits_broadcast(tiles):
            with_texts = candidate_texts.join(F.broadcast(tiles), "id")
        else:
            with_texts = join_salted(tiles, candidate_texts, "id")
        return materialize(
            repartition_by_tile(with_texts).mapInArrow(
                partial(_verify_candidates, rule), EDGE_SCHEMA
            )
        )

    leader_assignments = materialize(
        _assign_bucket_leaders(members, candidates.select("id", "n_mates"))
    )
    clusters = connected_components(
        verify_tiles(_build_leader_tiles(leader_assignments, sketches, rule))
    )
    cross_cluster_edges = verify_tiles(
        _build_remaining_tiles(members, clusters, sketches, rule)
    )
    return (
        clusters
        if cross_cluster_edges.isEmpty()
        else connected_components(clusters.union(cross_cluster_edges))
    )


def _find_candidate_buckets(classes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, id, load, n_members, n_blocks)`` for LSH buckets with multiple classes."""
    band_bytes = rule.band_registers * REGISTER_DTYPE.itemsize
    band = F.col("band")
    band_hash = F.xxhash64(F.substring("sketch", band * band_bytes + 1, band_bytes))
    bucketed_classes = classes.withColumn(
        "band", F.explode(F.lit(list(range(rule.n_bands))))
    ).select(
        (band_hash.bitwiseAND(~_BAND_MASK) + band).alias("bucket"), "id", "n_shingles"
    )
    load = F.greatest(
        F.col("n_shingles") / rule.block_shingles, F.lit(1 / rule.block_documents)
    )
    bucket_stats = bucketed_classes.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.sum(load)).alias("n_blocks"),
    )
    bucket_stats = materialize(bucket_stats.filter("n_members > 1"))
    return join_lookup(
        bucketed_classes, bucket_stats, "bucket", rows_per_key="n_members"
    ).select("bucket", "id", load.alias("load"), "n_members", "n_blocks")


def _assign_bucket_leaders(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each class with the leaders of its buckets, returning ``(id, leader, n_blocks)``."""
    leaders = (
        members.join(centrality, "id")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n_mates", "id"))["id"].alias("leader"),
            F.count("*").alias("n_led"),
        )
    )
    return (
        join_lookup(members, materialize(leaders), "bucket", rows_per_key="n_led")
        .filter("id != leader")
        .groupBy("id", "leader")
        .agg(F.max("n_blocks").alias("n_blocks"))
    )


def _build_leader_tiles(
    leader_assignments: DataFrame, sketches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair a leader with a block of the classes for which it is the best match."""
    leaders = sketches.toDF("leader", "leader_shingles", "leader_sketch")
    pairs = join_salted(leader_assignments, leaders, "leader").join(sketches, "id")
    estimate = F.arrow_udf(_estimate_pair_similarity, "double")(
        "sketch", "leader_sketch", "n_shingles", "leader_shingles"
    )
    best_matches = (
        pairs.withColumn(
            "offer", F.struct(estimate.alias("estimate"), "leader", "n_blocks")
        )
        .groupBy("id")
        .agg(F.max("offer").alias("offer"))
        .filter(F.col("offer.estimate") >= rule.min_estimate)
        .select(
            F.col("offer.leader").alias("bucket"),
            F.lit(-1).alias("low"),
            F.pmod(F.xxhash64("id"), "offer.n_blocks").alias("high"),
            "id",
        )
    )
    tile_entries = F.array(
        F.struct(F.col("low").alias("block"), F.col("bucket").alias("id")),
        F.struct(F.col("high").alias("block"), "id"),
    )
    return (
        best_matches.select(*TILE_KEYS, F.inline(tile_entries))
        .distinct()
        .withColumn("family", F.col("id"))
    )


def _build_remaining_tiles(
    members: DataFrame, clusters: DataFrame, sketches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build tiles of classes with an estimated match in the same bucket but a different cluster."""
    labelled_members = members.join(clusters.toDF("id", "root"), "id", "left").select(
        "bucket", "id", F.coalesce("root", "id").alias("family"), "load"
    )
    tiles = materialize(deal_tiles(labelled_members))
    select_candidates = partial(_select_candidates, rule, tiles.columns)
    return repartition_by_tile(join_salted(tiles, sketches, "id")).mapInArrow(
        select_candidates, tiles.schema
    )


def _sketch_texts(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
        registers = compute_sketches(shingle_sets)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": shingle_sets.sizes,
                "digest": shingle_sets.digests(),
                "sketch": build_binary_array(
                    registers, np.arange(len(batch) + 1) * registers[0].nbytes
                ),
            }
        )


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return get_string_buffers(sketches)[0].view(REGISTER_DTYPE).reshape(-1, N_BUCKETS)


def _estimate_pair_similarity(
    left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
) -> pa.Array:
    sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
    return pa.array(
        estimate_jaccard(_decode_registers(left), _decode_registers(right), *sizes)
    )


def _select_candidates(
    rule: SimilarityConfig, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_KEYS):
        registers = _decode_registers(batch["sketch"])
        band_keys = _compute_band_keys(registers, rule)
        sizes = batch["n_shingles"].to_numpy()
        cluster_ids = batch["family"].to_numpy()
        band_indices = batch["bucket"].to_numpy() & _BAND_MASK
        is_candidate = np.zeros(len(batch), bool)
        for left, right in iter_tile_slices(batch):
            estimates = estimate_jaccard(
                registers[left, None],
                registers[None, right],
                sizes[left, None],
                sizes[None, right],
            )
            is_cross_cluster = cluster_ids[left, None] != cluster_ids[None, right]
            left_rows, right_rows = np.nonzero(
                is_cross_cluster & (estimates >= rule.min_estimate)
            )
            left_rows = left_rows + left.start
            right_rows = right_rows + right.start
            # Check each pair only in its first matching band to avoid duplicate comparisons.
            is_first_band = (band_keys[left_rows] == band_keys[right_rows]).argmax(
                axis=1
            ) == band_indices[left.start]
            is_candidate[left_rows[is_first_band]] = is_candidate[
                right_rows[is_first_band]
            ] = True
        yield batch.select(columns).filter(is_candidate)


def _compute_band_keys(registers: np.ndarray, rule: SimilarityConfig) -> np.ndarray:
    width = rule.band_registers
    bands = registers[:, : rule.n_bands * width].reshape(-1, rule.n_bands, width)
    return bands.astype(np.uint64) @ mix64(np.arange(width, dtype=np.uint64))


def _verify_candidates(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarity within each tile and yield edges between merged clusters."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
        overlap_counter = OverlapCounter(shingle_sets)
        sizes = shingle_sets.sizes
        cluster_ids = batch["family"].to_numpy().copy()
        for left, right in iter_tile_slices(batch):
            tile_cluster_ids = cluster_ids[left.start : right.stop]
            for row in range(left.start, left.stop):
                is_cross_cluster = cluster_ids[right] != cluster_ids[row]
                if is_cross_cluster.any():
                    intersection_sizes = overlap_counter.count(row, right)
                    union_sizes = sizes[row] + sizes[right] - intersection_sizes
                    is_match = is_cross_cluster & (
                        100 * intersection_sizes >= rule.min_percent * union_sizes
                    )
                    tile_cluster_ids[
                        np.isin(tile_cluster_ids, cluster_ids[right][is_match])
                    ] = cluster_ids[row]
        edges = pa.record_batch({"node": batch["family"], "root": cluster_ids})
        yield edges.filter(batch["family"].to_numpy() != cluster_ids)
